"""Typed retweets and latest snapshots: the base of every analytic.

Landing records are flat text, one retweet per row, possibly landed more than
once.  ``typed_retweets`` parses and deduplicates them; the snapshot helpers
pick the newest observed state of a post or author, because counters are
snapshots taken at retweet time and must never be summed over raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import (
    decimal_long,
    feed_timestamp,
    none_to_null,
    sentiment_label,
)

TYPED_COLUMNS = (
    "topic", "status_id", "retweeted_at", "post_id", "post_created_at", "author_id",
    "retweeter_id", "retweet_count", "favorite_count", "followers", "friends",
    "favourites", "listed", "statuses", "location", "author_name", "screen_name",
    "text", "sentiment", "landed_at",
)


def typed_landing_rows(landed: DataFrame) -> DataFrame:
    """Parse every landing row (copies included) into analytics types.

    Rows whose ``status_id`` is not a decimal integer are dropped.
    """
    retweeter = (
        F.col("retweeter_id") if "retweeter_id" in landed.columns else F.lit(None).cast("string")
    )
    return landed.select(
        F.col("searched_names").alias("topic"),
        decimal_long("status_id").alias("status_id"),
        feed_timestamp("status_created_at").alias("retweeted_at"),
        decimal_long("rt_status_id").alias("post_id"),
        feed_timestamp("rt_status_created_at").alias("post_created_at"),
        decimal_long("rt_status_user_id").alias("author_id"),
        decimal_long(retweeter).alias("retweeter_id"),
        decimal_long("rt_status_retweet_count").alias("retweet_count"),
        decimal_long("rt_status_favorite_count").alias("favorite_count"),
        decimal_long("rt_status_user_followers_count").alias("followers"),
        decimal_long("rt_status_user_friends_count").alias("friends"),
        decimal_long("rt_status_user_favourites_count").alias("favourites"),
        decimal_long("rt_status_user_listed_count").alias("listed"),
        decimal_long("rt_status_user_statuses_count").alias("statuses"),
        none_to_null("rt_status_user_location").alias("location"),
        F.col("rt_status_user_name").alias("author_name"),
        F.col("rt_status_user_screen_name").alias("screen_name"),
        F.col("rt_status_text").alias("text"),
        sentiment_label("sentiment").alias("sentiment"),
        F.col("landed_at"),
        F.col("landing_file"),
    ).where(F.col("status_id").isNotNull())


def first_copies(rows: DataFrame) -> DataFrame:
    """One row per ``(topic, status_id)`` of typed landing rows.

    Among copies the earliest ``landed_at`` wins, then the smallest
    ``landing_file``; remaining columns only break ties between exact copies,
    so the choice is deterministic.  The aggregation combines map-side, and
    its key is the retweet id, so a hot post or author does not skew it.
    """
    rest = [c for c in TYPED_COLUMNS if c not in ("topic", "status_id", "landed_at")]
    winner = F.min(F.struct("landed_at", "landing_file", *rest)).alias("w")
    return rows.groupBy("topic", "status_id").agg(winner).select("topic", "status_id", "w.*")


def typed_retweets(landed: DataFrame) -> DataFrame:
    """One typed row per ``(topic, status_id)``: the copy that landed first."""
    return first_copies(typed_landing_rows(landed)).select(*TYPED_COLUMNS)


def latest_post_snapshot(typed: DataFrame) -> DataFrame:
    """Newest observed state of each post per topic, with its observation span."""
    return (
        typed.groupBy("topic", "post_id")
        .agg(
            F.max_by(
                F.struct("author_id", "retweet_count", "favorite_count", "text", F.col("retweeted_at").alias("as_of")),
                F.struct("retweeted_at", "status_id"),
            ).alias("s"),
            F.count("*").alias("retweets_observed"),
            F.min("retweeted_at").alias("first_seen"),
        )
        .select(
            "topic", "post_id", "s.author_id", "s.retweet_count", "s.favorite_count", "s.text", "s.as_of",
            "retweets_observed", "first_seen",
        )
    )


def latest_author_snapshot(typed: DataFrame) -> DataFrame:
    """Newest observed profile of each author per topic."""
    return (
        typed.groupBy("topic", "author_id")
        .agg(
            F.max_by(
                F.struct(
                    "followers", "friends", "favourites", "listed", "statuses", "location",
                    "author_name", "screen_name", F.col("retweeted_at").alias("as_of"),
                ),
                F.struct("retweeted_at", "status_id"),
            ).alias("s")
        )
        .select(
            "topic", "author_id", "s.followers", "s.friends", "s.favourites", "s.listed", "s.statuses",
            "s.location", "s.author_name", "s.screen_name", "s.as_of",
        )
    )


def latest_costs(costs: DataFrame) -> DataFrame:
    """Current price per author: the quote with the greatest ``(quoted_at, quote_id)``.

    A quote without a price means "no price now", even if an older one had one.
    """
    return (
        costs.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.max_by(F.struct("quote_id", "cost_cents", "quoted_at"), F.struct("quoted_at", "quote_id")).alias("q"))
        .select("author_id", "q.quote_id", "q.cost_cents", "q.quoted_at")
    )
