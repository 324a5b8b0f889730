"""Time-based reports over typed retweets: sentiment mix, volume, windows,
latency, delays, growth and daily rankings.

Days and hours are UTC, computed from epoch microseconds so that the
session time zone never changes a result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.functions.parsing import seconds_between, utc_day, utc_hour
from echolens.operators.ranking import top_k

WINDOW_MICROS_15_MIN = 15 * 60 * 1_000_000


def _sentiment_counts(col: str = "sentiment"):
    s = F.col(col)
    return [
        F.count_if(s == 1).alias("positive"),
        F.count_if(s == 0).alias("neutral"),
        F.count_if(s == -1).alias("negative"),
        F.count_if(s.isNull()).alias("unknown"),
    ]


def sentiment_summary(typed: DataFrame) -> DataFrame:
    """Daily sentiment mix per topic from the landed labels."""
    return (
        typed.withColumn("day", utc_day("retweeted_at"))
        .groupBy("topic", "day")
        .agg(*_sentiment_counts(), F.avg("sentiment").alias("mean_sentiment"))
    )


def window_start(ts: str, micros: int):
    m = F.unix_micros(F.col(ts))
    return F.timestamp_micros(m - F.pmod(m, F.lit(micros)))


def campaign_activity(typed: DataFrame, window_micros: int = WINDOW_MICROS_15_MIN) -> DataFrame:
    """Retweet and sentiment counts per topic in tumbling UTC windows."""
    rows = typed.where(F.col("retweeted_at").isNotNull()).withColumn(
        "window_start", window_start("retweeted_at", window_micros)
    )
    return (
        rows.groupBy("topic", "window_start")
        .agg(F.count("*").alias("retweets"), *_sentiment_counts())
        .select(
            "topic", "window_start",
            F.timestamp_micros(F.unix_micros("window_start") + F.lit(window_micros)).alias("window_end"),
            "retweets", "positive", "neutral", "negative", "unknown",
        )
    )


def hourly_topic_volume(typed: DataFrame) -> DataFrame:
    return (
        typed.withColumn("hour", utc_hour("retweeted_at"))
        .groupBy("topic", "hour")
        .agg(
            F.count("*").alias("retweets"),
            F.count_distinct("post_id").alias("posts"),
            F.count_distinct("author_id").alias("authors"),
            F.count_distinct("retweeter_id").alias("retweeters"),
        )
    )


def daily_top_posts(typed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most retweeted posts of each topic and day."""
    per_post = (
        typed.withColumn("day", utc_day("retweeted_at"))
        .groupBy("topic", "day", "post_id")
        .agg(F.count("*").alias("retweets"), F.max("author_id").alias("author_id"))
    )
    order = [F.col("retweets").desc(), F.col("post_id").asc_nulls_last()]
    return top_k(per_post, ["topic", "day"], order, k, salt_cols=["post_id"]).select(
        "topic", "day", "rank", "post_id", "author_id", "retweets"
    )


def late_arrivals(typed: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Landing delay per topic and day, to size watermarks."""
    delay = seconds_between("landed_at", "retweeted_at")
    return (
        typed.withColumn("day", utc_day("retweeted_at")).withColumn("_delay", delay)
        .groupBy("topic", "day")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("_delay") > late_seconds).alias("late_rows"),
            F.max("_delay").alias("max_delay_seconds"),
        )
    )


def retweet_latency(typed: DataFrame) -> DataFrame:
    """Time to first observed retweet and retweets in the first hour, per post."""
    rows = typed.where(F.col("post_created_at").isNotNull())
    in_first_hour = F.unix_micros("retweeted_at") < F.unix_micros("post_created_at") + F.lit(3_600_000_000)
    return (
        rows.groupBy("topic", "post_id")
        .agg(
            F.min("retweeted_at").alias("_first"),
            F.min("post_created_at").alias("_created"),
            F.count_if(in_first_hour).alias("first_hour_retweets"),
        )
        .select("topic", "post_id", seconds_between("_first", "_created").alias("first_latency_seconds"), "first_hour_retweets")
    )


def post_engagement_growth(typed: DataFrame) -> DataFrame:
    """Counter growth between each post's first and last observed snapshot."""
    snap = F.struct("retweet_count", "favorite_count", "retweeted_at")
    order = F.struct("retweeted_at", "status_id")
    g = typed.groupBy("topic", "post_id").agg(F.min_by(snap, order).alias("f"), F.max_by(snap, order).alias("l"))
    hours = (F.unix_micros("l.retweeted_at") - F.unix_micros("f.retweeted_at")).cast("double") / F.lit(3_600_000_000.0)
    return g.select(
        "topic", "post_id",
        F.col("f.retweet_count").alias("first_retweets"),
        F.col("l.retweet_count").alias("last_retweets"),
        F.col("f.favorite_count").alias("first_favorites"),
        F.col("l.favorite_count").alias("last_favorites"),
        (F.col("l.retweet_count") - F.col("f.retweet_count")).alias("retweet_growth"),
        hours.alias("observed_hours"),
    )


def follower_growth_daily(typed: DataFrame) -> DataFrame:
    """Each author's daily follower count and change from the previous observed day."""
    daily = (
        typed.where(F.col("followers").isNotNull())
        .withColumn("day", utc_day("retweeted_at"))
        .groupBy("author_id", "day")
        .agg(F.max_by("followers", F.struct("retweeted_at", "status_id", "followers")).alias("followers"))
    )
    w = Window.partitionBy("author_id").orderBy(F.col("day").asc_nulls_first())
    return daily.withColumn("followers_change", F.col("followers") - F.lag("followers").over(w))


def cumulative_days(typed: DataFrame) -> DataFrame:
    """Every ``(topic, day)`` from each topic's first to last retweet date."""
    span = typed.where(F.col("retweeted_at").isNotNull()).groupBy("topic").agg(
        F.min(utc_day("retweeted_at")).alias("_d0"), F.max(utc_day("retweeted_at")).alias("_d1")
    )
    return span.select("topic", F.explode(F.sequence("_d0", "_d1")).alias("day"))
