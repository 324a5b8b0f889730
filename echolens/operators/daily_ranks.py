"""Day-by-day influencer rankings over the cumulative retweet history.

For each topic and UTC day D, scores are computed from every retweet up to
the end of D.  Instead of re-running the whole pipeline per day, each post
and author contributes its last snapshot of every day it was seen; that
snapshot stays valid until the next day it was seen, and its validity span
is exploded to exactly one row per day on which it is the current
snapshot.  Nothing here groups raw rows by topic alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day
from echolens.operators.activity import cumulative_days
from echolens.operators.influence import SCALED_FEATURES, influence_score_column, min_max_scale, rank_scores


def _as_of_days(daily: DataFrame, keys, calendar: DataFrame) -> DataFrame:
    """Expand per-day snapshots to one row per calendar day on which each is current.

    A snapshot is current from its day until the day before the key's next
    snapshot (or the topic's last day): the span is exploded directly, so no
    range join is needed and only the tiny per-topic last day is joined.
    """
    w = Window.partitionBy(*keys).orderBy("day")
    last = calendar.groupBy(F.col("topic").alias("_ct")).agg(F.max("day").alias("_last"))
    spans = daily.withColumn("_until", F.lead("day").over(w))
    spans = spans.join(last, spans["topic"] == last["_ct"])
    end_day = F.coalesce(F.date_sub(F.col("_until"), 1), F.col("_last"))
    return spans.withColumn("as_of", F.explode(F.sequence(F.col("day"), end_day))).drop("_ct", "_until", "_last")


def daily_scores(typed: DataFrame) -> DataFrame:
    """Influence score of every author seen so far, for every topic day."""
    rows = typed.where(F.col("retweeted_at").isNotNull()).withColumn("day", utc_day("retweeted_at"))
    calendar = cumulative_days(typed)
    order = F.struct("retweeted_at", "status_id")
    post_day = rows.groupBy("topic", "post_id", "day").agg(
        F.max_by(F.struct("author_id", "retweet_count", "favorite_count"), order).alias("p")
    ).select("topic", "post_id", "day", "p.*")
    author_day = rows.groupBy("topic", "author_id", "day").agg(
        F.max_by(F.col("followers"), order).alias("followers")
    )
    posts = _as_of_days(post_day, ["topic", "post_id"], calendar)
    sums = posts.groupBy("topic", "as_of", "author_id").agg(
        F.sum("retweet_count").alias("retweet_sum"), F.sum("favorite_count").alias("favorite_sum")
    )
    authors = _as_of_days(author_day, ["topic", "author_id"], calendar).select("topic", "as_of", "author_id", "followers")
    cond = (authors["topic"] == sums["topic"]) & (authors["as_of"] == sums["as_of"]) & authors["author_id"].eqNullSafe(sums["author_id"])
    metrics = authors.join(sums, cond, "left").select(
        authors["topic"], authors["as_of"], authors["author_id"], "retweet_sum", "favorite_sum", "followers"
    )
    scaled = min_max_scale(metrics, SCALED_FEATURES, by=("topic", "as_of"))
    return scaled.select("topic", F.col("as_of").alias("day"), "author_id", influence_score_column().alias("score"))


def daily_influencer_ranks(typed: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` per topic and day with each author's rank on the previous day."""
    ranked = rank_scores(daily_scores(typed), k, by=("topic", "day"))
    prev = ranked.select(
        F.col("topic").alias("_t"), F.date_add("day", 1).alias("_d"), F.col("author_id").alias("_a"),
        F.col("rank").alias("previous_rank"),
    )
    cond = (ranked["topic"] == prev["_t"]) & (ranked["day"] == prev["_d"]) & ranked["author_id"].eqNullSafe(prev["_a"])
    return ranked.join(prev, cond, "left").select("topic", "day", "rank", "author_id", "score", "previous_rank")
