"""Physical plans: no Python in batch jobs, pruned scans, no needless shuffles."""

import os

import pytest

from pyspark.sql import functions as F

from echolens.operators.landing import serving_rows
from echolens.plans import jobs
from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.sources.landing import read_landing, write_landing
from echolens.sources.tables import Tables

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS_WITH_PANDAS = {"approx_trending_hashtags"}
SKIP = {"retweet_pagerank", "retweet_communities", "feed_schema_drift", "cascade_depth", "cascade_summary",
        "author_depth_influence", "engagement_forecast", "viral_post_classifier", "author_segments"}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(
    n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
    and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__ and n not in SKIP
))
def test_no_python_in_batch_jobs(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("odd")))
    if name in JOBS_WITH_PANDAS:
        assert "MapInPandas" in plan
    else:
        assert not any(node in plan for node in PYTHON_NODES), name


def test_serving_rows_have_no_shuffle_and_prune_columns(spark):
    df = serving_rows(Tables(spark, data_dir("odd")).landed_records)
    plan = _plan(df)
    assert "Exchange" not in plan
    assert "landing_file" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_month_scan_prunes_partitions(spark, scratch_dir):
    landed = Tables(spark, data_dir("odd")).landed_records.limit(200)
    write_landing(landed, scratch_dir)
    df = read_landing(spark, scratch_dir, month="2026-10", topic="coldbrew")
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "isnotnull(year" in plan and "(month" in plan and "topic" in plan


def test_typed_scan_pushes_nothing_it_cannot_and_reads_declared_columns(spark):
    plan = _plan(jobs.latest_costs(spark, data_dir("odd")))
    assert "PushedFilters: [IsNotNull(author_id)]" in plan


def test_each_landing_folder_gets_one_file(spark, scratch_dir):
    rows = spark.range(200).select(
        F.lit("Sun Nov 01 00:00:20 +0000 2026").alias("status_created_at"), F.col("id").cast("string").alias("status_id"), (F.col("id") % 2).cast("string").alias("searched_names"))
    write_landing(rows.repartition(7), scratch_dir)
    files = [f for _, _, names in os.walk(scratch_dir) for f in names if f.endswith(".json")]
    assert len(files) == 2 and spark.read.json(scratch_dir).count() == 200


def test_dashboard_deduplicates_retweets_once(spark, scratch_dir, monkeypatch):
    given, whole = {"status_created_at": "Sun Nov 01 00:00:20 +0000 2026", "landed_at": "2026-11-01", "rt_status_retweeted": "true"}, jobs.cube.dashboard_cube
    spark.range(1).select(*[F.lit(given.get(f.name, "1")).cast(f.dataType).alias(f.name) for f in LANDED_TABLE_SCHEMA]).write.parquet(f"{scratch_dir}/landed_records.parquet")
    spark.createDataFrame([("1", "here", 5)], "alias string, place string, audience long").write.parquet(f"{scratch_dir}/places.parquet")
    seen = []
    monkeypatch.setattr(jobs.cube, "dashboard_cube", lambda typed, placed: seen.append(typed) or whole(typed, placed))
    assert jobs.dashboard_cube(spark, scratch_dir).count() == 16
    assert "Aggregate" not in seen[0]._jdf.queryExecution().executedPlan().toString()
