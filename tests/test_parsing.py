"""Integer and time parsing of landed text."""

import datetime as dt

from pyspark.sql import functions as F

from echolens.functions.parsing import decimal_int, decimal_long, feed_timestamp, utc_day, utc_hour


def test_decimal_int(spark):
    cases = {"68": 68, "-1": -1, "+5": 5, "2147483647": 2147483647, "None": None, "": None,
             "2147483648": None, "1.9": None, "1e3": None, "1_000": None, " 12": None, "12\n": None}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.i for r in df.select("v", decimal_int("v").alias("i")).collect()}
    assert got == cases


def test_decimal_long(spark):
    df = spark.createDataFrame([("3000000000",), ("99999999999999999999",)], "v string")
    got = [r.x for r in df.select(decimal_long("v").alias("x")).orderBy("v").collect()]
    assert got == [3000000000, None]


def test_feed_timestamp_and_utc_parts(spark):
    df = spark.createDataFrame([("Sun Nov 01 23:59:20 +0000 2026",), ("garbage",), ("Sun Nov 01 23:59:20 +0100 2026",)], "v string")
    rows = df.select("v", feed_timestamp("v").alias("t")).collect()
    got = {r.v: r.t for r in rows}
    assert got["garbage"] is None
    assert got["Sun Nov 01 23:59:20 +0100 2026"] is None
    t = got["Sun Nov 01 23:59:20 +0000 2026"]
    assert t.replace(tzinfo=None) == dt.datetime(2026, 11, 1, 23, 59, 20)
    parts = df.select(utc_day(feed_timestamp("v")).alias("d"), utc_hour(feed_timestamp("v")).alias("h")).where(
        F.col("d").isNotNull()
    ).first()
    assert parts.d == dt.date(2026, 11, 1)
    assert parts.h == dt.datetime(2026, 11, 1, 23, 0)


def test_json_lines_keep_nulls(spark):
    import json

    from echolens.sources.landing import encode_json_lines

    df = spark.createDataFrame([("1", None, True)], "status_id string, rt_status_user_location string, rt_status_retweeted boolean")
    line = encode_json_lines(df).first().value
    assert json.loads(line) == {"status_id": "1", "rt_status_user_location": None, "rt_status_retweeted": True}
