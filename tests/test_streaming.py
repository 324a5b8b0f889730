"""Streaming jobs: batch equivalence, restarts, replayed batches, bounds."""

import datetime as dt
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from echolens.operators.feed import ingest
from echolens.sources.feed import read_feed_stream
from echolens.sources.landing import read_landing
from echolens.sources.tables import Tables
from echolens.streaming import dedup, serving, windows
from echolens.streaming.ingest import ingest_batch, read_rejects, run_feed_ingest

from conftest import data_dir


def _chunks(df, col, n):
    lo, hi = df.agg(F.min(col), F.max(col)).first()
    if isinstance(lo, dt.datetime):
        lo, hi = lo.timestamp(), hi.timestamp()
        key = F.unix_micros(F.col(col)) / 1e6
    else:
        key = F.col(col)
    step = (hi - lo) / n
    for i in range(n):
        a, b = lo + i * step, lo + (i + 1) * step
        yield df.where((key >= a) & ((key < b) if i < n - 1 else F.lit(True)))


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


def _stage_feed(feed, root, n=3):
    for part in _chunks(feed, "arrival_id", n):
        part.write.mode("append").parquet(root)
    return root


def _stage_landing(landed, root):
    """One file per landed day, oldest first, so a file stream meets records in landing order."""
    rows = landed.where(F.col("landed_at").isNotNull()).withColumn("_d", F.to_date("landed_at"))
    for (d,) in rows.select("_d").distinct().orderBy("_d").collect():
        rows.where(F.col("_d") == F.lit(d)).drop("_d").coalesce(1).write.mode("append").json(os.path.join(root, f"day={d}"))
    return root


def test_feed_ingest_stream_equals_batch_and_restarts_cleanly(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    feed = _stage_feed(t.feed_messages, os.path.join(scratch_dir, "feed"))
    landing, rejects, ck = (os.path.join(scratch_dir, x) for x in ("landing", "rejects", "ck"))
    for _ in range(2):
        q = run_feed_ingest(read_feed_stream(spark, feed, max_files_per_trigger=1), t.campaigns, t.lexicon,
                            landing, rejects, ck, available_now=True)
        q.awaitTermination()
    want_landed, want_rejects = ingest(t.feed_messages, t.campaigns, t.lexicon)
    key = ["status_id", "searched_names", "rt_status_text", "sentiment"]
    got = read_landing(spark, landing).select(*key).withColumn("sentiment", F.col("sentiment").cast("int"))
    assert _rows(got) == _rows(want_landed.select(*key))
    assert _rows(read_rejects(spark, rejects)) == _rows(want_rejects)


def test_replayed_ingest_batch_rewrites_only_itself(spark, scratch_dir):
    t = Tables(spark, data_dir("odd"))
    landing, rejects = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "rejects")
    first = t.feed_messages.where(F.col("arrival_id") % 2 == 0)
    second = t.feed_messages.where(F.col("arrival_id") % 2 == 1)
    ingest_batch(first, 0, t.campaigns, t.lexicon, landing, rejects)
    ingest_batch(second, 1, t.campaigns, t.lexicon, landing, rejects)
    before = read_landing(spark, landing).count()
    ingest_batch(first, 0, t.campaigns, t.lexicon, landing, rejects)
    assert read_landing(spark, landing).count() == before
    assert read_rejects(spark, rejects).count() == read_rejects(spark, rejects).distinct().count()


def test_serving_refresh_loads_each_retweet_once(spark, scratch_dir):
    landed = Tables(spark, data_dir("odd")).landed_records
    landing = _stage_landing(landed, os.path.join(scratch_dir, "landing"))
    table = "serving_" + uuid.uuid4().hex
    for _ in range(2):
        q = serving.run_serving_refresh(spark, landing, table, os.path.join(scratch_dir, "serving"),
                                        os.path.join(scratch_dir, "ck"), available_now=True, max_files_per_trigger=3)
        q.awaitTermination()
    got = spark.read.table(table)
    want = serving.first_copies(read_landing(spark, landing))
    assert got.count() == got.select("status_id").distinct().count()
    assert _rows(got) == _rows(want)
    serving.refresh_batch(read_landing(spark, landing), table)
    assert spark.read.table(table).count() == got.count()


def test_activity_stream_counts_within_bounds(spark, scratch_dir):
    landed = Tables(spark, data_dir("odd")).landed_records
    landing = _stage_landing(landed, os.path.join(scratch_dir, "landing"))
    stream = windows.read_landing_stream(spark, landing, max_files_per_trigger=3)
    out = os.path.join(scratch_dir, "windows")
    q = windows.run_window_counts(windows.activity_counts(stream), out, os.path.join(scratch_dir, "ck"), available_now=True)
    q.awaitTermination()
    got = {(r.topic, r.window_start): r.retweets for r in windows.latest_windows(spark, out, ["topic", "window_start"]).collect()}
    rows = (
        landed.where(F.col("landed_at").isNotNull() & F.col("status_id").rlike(r"^[+-]?[0-9]+\z"))
        .select(F.col("searched_names").alias("topic"), "landed_at",
                F.to_timestamp(F.substring("status_created_at", 5, 64), "MMM dd HH:mm:ss Z yyyy").alias("t"))
        .where(F.col("t").isNotNull()).toPandas()
    )
    rows = rows.sort_values("landed_at")
    rows["seen_max"] = rows["t"].cummax()
    rows["on_time"] = rows["t"] >= rows["seen_max"] - pd.Timedelta(hours=1)
    rows["w"] = rows["t"].dt.floor("15min")
    upper = rows.groupby(["topic", "w"]).size()
    lower = rows[rows["on_time"]].groupby(["topic", "w"]).size()
    for (topic, w), n in upper.items():
        g = got.get((topic, w.to_pydatetime()), 0)
        assert lower.get((topic, w), 0) <= g <= n


def test_dedup_stream_keeps_first_copies(spark, scratch_dir):
    feed_df = Tables(spark, data_dir("odd")).feed_messages
    feed = _stage_feed(feed_df, os.path.join(scratch_dir, "feed"))
    out = os.path.join(scratch_dir, "out")
    for _ in range(2):
        q = dedup.run_feed_dedup(read_feed_stream(spark, feed, max_files_per_trigger=1), out, os.path.join(scratch_dir, "ck"),
                                 available_now=True)
        q.awaitTermination()
    got = spark.read.parquet(out).toPandas()
    src = feed_df.toPandas().sort_values("arrival_id")
    assert got["arrival_id"].is_unique
    first = src.groupby("value", sort=False).head(1)
    assert set(first["arrival_id"]) <= set(got["arrival_id"])
    assert set(got["value"]) == set(src["value"])
    firsts = first.set_index("value")["received_at"]
    for r in got.itertuples():
        if r.arrival_id not in set(first["arrival_id"]):
            assert r.received_at - firsts[r.value] > pd.Timedelta(hours=24)


def test_dedup_stream_keeps_texts_that_come_late_and_spaced_copies(spark, scratch_dir):
    day = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    # Made up for the test: text "b" was received nine days before the messages around it.
    turns = [[(1, 0, "a"), (2, 9, "c"), (3, 9, "c")], [(4, 9, "d"), (5, 9.5, "c")], [(6, 0, "b"), (7, 10.5, "c"), (8, 12, "c")], [(9, 12, "b"), (10, 12.5, "c")]]
    for rows in turns:
        feed = spark.createDataFrame([(i, day + dt.timedelta(days=d), v) for i, d, v in rows], "arrival_id long, received_at timestamp, value string")
        feed.write.mode("append").parquet(os.path.join(scratch_dir, "feed"))
        out = os.path.join(scratch_dir, "out")
        dedup.run_feed_dedup(read_feed_stream(spark, os.path.join(scratch_dir, "feed")), out, os.path.join(scratch_dir, "ck"), available_now=True).awaitTermination()
    assert sorted(r.arrival_id for r in spark.read.parquet(out).collect()) == [1, 2, 4, 6, 7, 8, 9]


def _landed(spark, days):
    """One landing record a number, over so many days; made up for the test."""
    from echolens.schemas import LANDED_TABLE_SCHEMA

    at = dt.datetime(2026, 10, 1, tzinfo=dt.timezone.utc)
    rows = [{"status_id": str(i), "searched_names": "a", "landed_at": at, "landing_file": "f", "status_created_at": f"Thu Oct {1 + i % days:02} 08:00:00 +0000 2026"} for i in range(60)]
    return spark.createDataFrame([tuple(r.get(c) for c in LANDED_TABLE_SCHEMA.fieldNames()) for r in rows], LANDED_TABLE_SCHEMA)


def test_typed_table_has_one_file_a_folder_however_many_tasks_there_are(spark, tmp_path):
    from echolens.operators.typed import typed_retweets
    from echolens.streaming.refresh import read_typed_table, write_typed_table

    typed = typed_retweets(_landed(spark, 2)).cache()
    write_typed_table(typed.repartition(16), str(tmp_path / "typed"))
    folders = [p.parent for p in (tmp_path / "typed").rglob("*.parquet")]
    assert len(folders) == len(set(folders)) == typed.select(F.to_date("retweeted_at")).distinct().count()
    assert read_typed_table(spark, str(tmp_path / "typed")).count() == 60


def test_board_stores_each_retweet_of_a_batch_once(spark, tmp_path):
    from echolens.streaming.board import begin_board

    landed = _landed(spark, 1)
    begin_board(landed.unionByName(landed), str(tmp_path / "typed"))
    assert spark.read.parquet(str(tmp_path / "typed")).count() == 60
