"""Exact numbers of distinct followers that groups of users reach.

Followers get consecutive numbers, cut into ranges of 32,768.  The followers of a
large account in one range are a bitmap of 4 KB, which is merged with those of
other accounts as it is, so that a popular account never turns into a row for each
follower and group.  Followers of small accounts stay numbers, as bitmaps would
be larger; each of them counts if the group's bitmap lacks it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day
from echolens.operators.network import clean_follows, post_spreaders
from echolens.session import cut_lineage

RANGE = 32_768  # bits in one of Spark's bitmaps
LARGE = 512  # from here on, followers in a range take less room as a bitmap than as numbers


def numbered_audiences(follows: DataFrame) -> DataFrame:
    """``user_id``, ``range`` and ``bit`` of each of the user's followers."""
    pairs = clean_follows(follows).select("follower_id", F.col("followee_id").alias("user_id"))
    # Numbers depend on how rows lie in partitions, so they are written once and not computed again.
    numbers = cut_lineage(pairs.select("follower_id").distinct().withColumn("number", F.monotonically_increasing_id()))
    return pairs.join(numbers, "follower_id").select("user_id", F.floor(F.col("number") / RANGE).alias("range"), (F.col("number") % RANGE).alias("bit"))


def distinct_reach(members: DataFrame, keys: list[str], follows: DataFrame, large: int = LARGE) -> DataFrame:
    """``reach``: the distinct followers of all users of each group; groups without followers have no row.

    ``members`` has the columns ``keys`` and ``user_id``, each user once a group.
    """
    audiences = cut_lineage(numbered_audiences(follows).join(members.select("user_id").distinct(), "user_id", "left_semi"))
    sizes = audiences.groupBy("user_id", "range").agg(F.count("*").alias("n")).where(F.col("n") >= large).drop("n")
    bitmaps = audiences.join(sizes, ["user_id", "range"], "left_semi").groupBy("user_id", "range").agg(F.bitmap_construct_agg("bit").alias("bits"))
    merged = members.join(bitmaps, "user_id").groupBy(*keys, "range").agg(F.bitmap_or_agg("bits").alias("bits"))

    few = members.join(audiences.join(sizes, ["user_id", "range"], "left_anti"), "user_id").select(*keys, "range", "bit").distinct()
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.coalesce(F.getbit(byte, (F.col("bit") % 8).cast("int")) == 1, F.lit(False))
    more = few.join(merged, [*keys, "range"], "left").where(~is_set).groupBy(*keys).agg(F.count("*").alias("reach"))
    return merged.select(*keys, F.bitmap_count("bits").alias("reach")).union(more).groupBy(*keys).agg(F.sum("reach").alias("reach"))


def retweeter_reach_daily(typed: DataFrame, follows: DataFrame) -> DataFrame:
    """Per topic and UTC day: users who retweet for the first time in the topic, and their distinct followers."""
    rows = typed.where(F.col("retweeter_id").isNotNull() & F.col("retweeted_at").isNotNull())
    first = rows.groupBy("topic", F.col("retweeter_id").alias("user_id")).agg(F.min("retweeted_at").alias("at"))
    first = first.select("topic", utc_day("at").alias("day"), "user_id")
    counts = first.groupBy("topic", "day").agg(F.count("*").alias("retweeters"))
    reached = distinct_reach(first, ["topic", "day"], follows)
    return counts.join(reached, ["topic", "day"], "left").select("topic", "day", "retweeters", F.coalesce("reach", F.lit(0)).alias("reach"))


def cascade_reach(typed: DataFrame, follows: DataFrame) -> DataFrame:
    """Per post: distinct followers of its author and of everyone who retweeted it."""
    spreaders = post_spreaders(typed).withColumnRenamed("spreader", "user_id")
    counts = spreaders.groupBy("topic", "post_id").agg(F.count("*").alias("spreaders"))
    # Every row of a post names the same author.
    posts = typed.groupBy("topic", "post_id").agg(F.max("author_id").alias("author_id"))
    audience = clean_follows(follows).groupBy(F.col("followee_id").alias("author_id")).agg(F.count("*").alias("author_audience"))
    out = posts.join(counts, ["topic", "post_id"], "left").join(distinct_reach(spreaders, ["topic", "post_id"], follows), ["topic", "post_id"], "left")
    return out.join(audience, "author_id", "left").select(
        "topic", "post_id", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("spreaders", "author_audience", "reach")))
