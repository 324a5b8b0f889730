"""Training rows for influence models: what was known of an author when a day began.

A retweet is known from the day after it landed and counts as recent for the seven
days after it happened.  So it changes an author's figures on at most three days:
when it becomes known, when it becomes recent and when it stops being so.  These
changes are summed per day, and running totals over an author's days give the
features, without repeating a retweet for every day on which it counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day

RECENT_DAYS = 7
AUTHOR = ("topic", "author_id")
SUMS = ("known", "recent", "mood", "rated", "target")


def _changes(rows: DataFrame) -> DataFrame:
    """One row per day on which a retweet changes its author's figures."""
    known, happened, s = F.date_add(utc_day("landed_at"), 1), utc_day("retweeted_at"), F.col("sentiment")
    begins, ends = F.greatest(known, F.date_add(happened, 1)), F.date_add(happened, RECENT_DAYS + 1)
    newest = F.struct("retweeted_at", "status_id", "followers")

    def change(day, when=F.lit(True), **sums):
        state = F.when(F.lit("known" in sums), newest).alias("state")
        return F.when(when, F.struct(day.alias("day"), *[sums.get(c, F.lit(0)).cast("long").alias(c) for c in SUMS], state))

    rated, is_recent = s.isNotNull().cast("long"), known.isNotNull() & (begins < ends)
    mood = F.coalesce(s, F.lit(0))
    changes = F.array_compact(F.array(
        change(happened, target=F.lit(1)),
        change(known, known.isNotNull(), known=F.lit(1)),
        change(begins, is_recent, recent=F.lit(1), mood=mood, rated=rated),
        change(ends, is_recent, recent=F.lit(-1), mood=-mood, rated=-rated),
    ))
    return rows.select(*AUTHOR, F.explode(changes).alias("c")).select(*AUTHOR, "c.*")


def author_day_features(typed: DataFrame, costs: DataFrame) -> DataFrame:
    """Per topic, author and UTC day: figures known when the day began, and the retweets it brought (``target``).

    Days run from the first on which a retweet of the author is known to the
    topic's last day with retweets.  A retweet that lands later changes no
    feature of an earlier day.
    """
    rows = typed.where(F.col("author_id").isNotNull() & F.col("retweeted_at").isNotNull())
    daily = _changes(rows).groupBy(*AUTHOR, "day").agg(*[F.sum(c).alias(c) for c in SUMS], F.max("state").alias("state"))

    last = rows.groupBy("topic").agg(F.max(utc_day("retweeted_at")).alias("last"))
    spans = rows.groupBy(*AUTHOR).agg(F.date_add(F.min(utc_day("landed_at")), 1).alias("first")).join(last, "topic").where("first <= last")
    days = spans.select(*AUTHOR, F.explode(F.sequence("first", "last")).alias("day"), F.lit(True).alias("listed"))

    quote = F.struct("quoted_at", "quote_id", "cost_cents")
    quotes = costs.groupBy("author_id", F.date_add(utc_day("quoted_at"), 1).alias("day")).agg(F.max(quote).alias("quote"))
    quotes = spans.select(*AUTHOR).join(quotes.where(F.col("day").isNotNull()), "author_id")

    events = daily.unionByName(days, allowMissingColumns=True).unionByName(quotes, allowMissingColumns=True)
    merged = events.groupBy(*AUTHOR, "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in SUMS], *[F.max(c).alias(c) for c in ("state", "quote", "listed")])
    so_far = Window.partitionBy(*AUTHOR).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = merged.select(
        *AUTHOR, "day", "listed", "target", *[F.sum(c).over(so_far).alias(c) for c in ("known", "recent", "mood", "rated")],
        *[F.max(c).over(so_far).alias(c) for c in ("state", "quote")])
    return totals.where("listed").select(
        *AUTHOR, "day", F.col("known").alias("retweets_total"), F.col("recent").alias("retweets_7d"),
        F.when(F.col("rated") > 0, F.col("mood").cast("double") / F.col("rated")).alias("sentiment_7d"),
        F.col("state.followers").alias("followers"), F.col("quote.cost_cents").cast("long").alias("cost_cents"), "target")
