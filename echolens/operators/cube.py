"""Subtotals for dashboards: every combination of filters, with true distinct counts.

Distinct counts can't be added up over filters, so each id is put in place once,
with the labels it occurs under.  There it is known under which of the 16 kinds of
subtotal it counts, and from then on only ones are summed.  An id meets at most as
many rows as there are combinations of labels, however often it was retweeted.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day
from echolens.operators.geo import UNKNOWN_PLACE

LABELS = ("topic", "day", "place", "mood")
MEASURES = (("retweets", "status_id"), ("posts", "post_id"), ("authors", "author_id"), ("retweeters", "retweeter_id"))
AUTHOR_SLICES = 8  # tasks that share the retweets of one author


def labelled_retweets(typed: DataFrame, placed: DataFrame) -> DataFrame:
    """The four labels and the four ids of each retweet whose time is known."""
    s = F.col("sentiment")
    mood = F.when(s == 1, "positive").when(s == 0, "neutral").when(s == -1, "negative").otherwise("unlabelled")
    rows = typed.where(F.col("retweeted_at").isNotNull()).select(
        "topic", utc_day("retweeted_at").alias("day"), mood.alias("mood"), *[c for _, c in MEASURES],
        F.pmod(F.xxhash64("status_id"), F.lit(AUTHOR_SLICES)).cast("int").alias("slice"))
    authors = placed.where(F.col("author_id").isNotNull()).select(
        "topic", "author_id", "place", F.explode(F.sequence(F.lit(0), F.lit(AUTHOR_SLICES - 1))).alias("slice"))
    return rows.join(authors, ["topic", "author_id", "slice"], "left").withColumn("place", F.coalesce("place", F.lit(UNKNOWN_PLACE)))


def dashboard_cube(typed: DataFrame, placed: DataFrame) -> DataFrame:
    """Distinct retweets, posts, authors and retweeters for all subtotals by topic, day, place and mood.

    A null label means all its values.
    """
    ids = F.explode(F.array(*[F.struct(F.lit(name).alias("measure"), F.col(c).alias("id")) for name, c in MEASURES]))
    seen = labelled_retweets(typed, placed).select(*LABELS, ids.alias("i")).select("i.*", *LABELS).where(F.col("id").isNotNull()).distinct()
    subtotals = F.array(*[
        F.struct(*[(F.col(c) if kept else F.lit(None)).alias(c) for c, kept in zip(LABELS, choice)])
        for choice in product((True, False), repeat=len(LABELS))
    ])
    # With all rows of an id in one partition, the second distinct needs no shuffle.
    once = seen.repartition("measure", "id").select("measure", "id", F.explode(subtotals).alias("s")).select("measure", "id", "s.*").distinct()
    return once.groupBy(*LABELS).agg(*[F.count_if(F.col("measure") == name).alias(name) for name, _ in MEASURES])
