"""Incremental forms of the author dimension and the profile history."""

import pytest
import datetime as dt
import os

from pyspark.sql import functions as F

from echolens.operators.profiles import (
    author_profile_history,
    author_profile_upsert,
    merge_author_dimension,
    merge_profile_history,
    profile_history,
    profile_states,
)
from echolens.plans import jobs
from echolens.sources.tables import Tables

from conftest import data_dir

CUT = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def test_dimension_merge_is_idempotent(spark, scratch_dir):
    root = data_dir("odd")
    profiles, typed = Tables(spark, root).author_profiles, jobs.typed_retweets(spark, root)
    stored = os.path.join(scratch_dir, "authors")
    first = merge_author_dimension(spark, stored, typed, initial=profiles)
    again = merge_author_dimension(spark, stored, typed)
    assert _rows(first) == _rows(again) == _rows(author_profile_upsert(profiles, typed))
    assert spark.read.parquet(stored).select("version").distinct().count() == 2


def test_history_merge_equals_full_history(spark):
    root = data_dir("odd")
    profiles, typed = Tables(spark, root).author_profiles, jobs.typed_retweets(spark, root)
    early = typed.where(F.col("retweeted_at") < F.lit(CUT))
    late = typed.where(F.col("retweeted_at") >= F.lit(CUT))
    stored = author_profile_history(profiles, early)
    new_states = profile_states(profiles.limit(0), late)
    merged = merge_profile_history(stored, new_states)
    full = profile_history(profile_states(profiles, typed.where(F.col("retweeted_at").isNotNull())))
    assert _rows(merged) == _rows(full)
    assert merged.where("is_current").groupBy("author_id").count().where("count > 1").count() == 0


def test_damaged_tables_stop_the_job(spark, scratch_dir):
    import os

    from echolens.operators.profiles import read_current_version
    from echolens.streaming.refresh import read_typed_table

    assert read_current_version(spark, scratch_dir + "/none") is None and read_typed_table(spark, scratch_dir + "/none") is None
    with open(os.path.join(scratch_dir, "part-0.parquet"), "w") as f:
        f.write("not a Parquet file")  # deliberately damaged for the test
    for read in (read_current_version, read_typed_table):
        with pytest.raises(Exception, match="(?i)parquet|schema|footer"):
            read(spark, scratch_dir)


def test_history_merge_keeps_one_row_for_a_state_without_a_time(spark):
    states = "author_id long, screen_name string, name string, location string, at timestamp, seq long"
    stored = profile_history(spark.createDataFrame([(1, "a", "A", None, None, None)], states))
    later = spark.createDataFrame([(1, "a", "A", "here", CUT, 5)], states)
    rows = merge_profile_history(stored, later).orderBy("is_current").collect()
    assert [(r.location, r.valid_from is None, r.is_current) for r in rows] == [(None, True, False), ("here", False, True)]
