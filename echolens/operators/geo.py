"""Places of authors and geographic reports.

An author's place comes from the free-text location of their latest
snapshot: the part after the last comma, trimmed and lower-cased, looked up
in the alias table.  Reports place each retweet by its *author's* place.
Typed rows are first counted per author, so the join with author places
sees one row per author, however hot that author is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echolens.functions.text import WHITESPACE_CLASS
from echolens.operators.ranking import top_k

UNKNOWN_PLACE = "unknown"


def location_key(location: Column) -> Column:
    """Part after the last comma, white space trimmed, lower-cased."""
    tail = F.substring_index(location, ",", -1)
    trimmed = F.regexp_replace(tail, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.lower(trimmed)


def place_names(places: DataFrame) -> DataFrame:
    """One place per alias (the smallest name if an alias is listed twice)."""
    return (
        places.where(F.col("alias").isNotNull() & F.col("place").isNotNull())
        .groupBy(F.col("alias").alias("_alias"))
        .agg(F.min("place").alias("_place"))
    )


def place_audiences(places: DataFrame) -> DataFrame:
    return places.groupBy(F.col("place").alias("place")).agg(F.max("audience").alias("audience"))


def author_places(author_snapshot: DataFrame, places: DataFrame) -> DataFrame:
    """Resolve each ``(topic, author_id)``'s location to a place or ``unknown``."""
    keyed = author_snapshot.select("topic", "author_id", "location", location_key(F.col("location")).alias("_key"))
    names = place_names(places)
    joined = keyed.join(names, keyed["_key"] == names["_alias"], "left")
    place = F.when(F.col("location").isNull() | (F.col("_key") == "") | F.col("_place").isNull(), F.lit(UNKNOWN_PLACE)).otherwise(
        F.col("_place")
    )
    return joined.select("topic", "author_id", "location", place.alias("place"))


def _per_author(typed: DataFrame, *aggs) -> DataFrame:
    return typed.groupBy("topic", "author_id").agg(F.count("*").alias("n"), *aggs)


def _with_place(per_author: DataFrame, placed: DataFrame) -> DataFrame:
    p = placed.select(F.col("topic").alias("_t"), F.col("author_id").alias("_a"), "place")
    cond = (per_author["topic"] == p["_t"]) & per_author["author_id"].eqNullSafe(p["_a"])
    return per_author.join(p, cond, "left").drop("_t", "_a").withColumn(
        "place", F.coalesce(F.col("place"), F.lit(UNKNOWN_PLACE))
    )


def geo_penetration(typed: DataFrame, placed: DataFrame, places: DataFrame) -> DataFrame:
    """Per topic and place: authors, retweets, share of the topic, authors per head."""
    per_place = _with_place(_per_author(typed), placed).groupBy("topic", "place").agg(
        F.count("author_id").alias("authors"), F.sum("n").alias("retweets")
    )
    totals = typed.groupBy(F.col("topic").alias("_t")).agg(F.count("*").alias("_total"))
    aud = place_audiences(places).withColumnRenamed("place", "_p")
    out = per_place.join(totals, per_place["topic"].eqNullSafe(totals["_t"]), "left").join(
        aud, per_place["place"] == aud["_p"], "left"
    )
    penetration = F.when(
        (F.col("place") != UNKNOWN_PLACE) & (F.col("audience") != 0),
        F.col("authors").cast("double") / F.col("audience").cast("double"),
    )
    return out.select(
        "topic", "place", "authors", "retweets",
        (F.col("retweets").cast("double") / F.col("_total").cast("double")).alias("share"),
        penetration.alias("penetration"),
    )


def place_sentiment(typed: DataFrame, placed: DataFrame) -> DataFrame:
    s = F.col("sentiment")
    per_author = _per_author(
        typed,
        F.count_if(s == 1).alias("positive"),
        F.count_if(s == 0).alias("neutral"),
        F.count_if(s == -1).alias("negative"),
        F.count_if(s.isNull()).alias("unknown"),
        F.sum(s).alias("_sum"),
        F.count(s).alias("_known"),
    )
    g = _with_place(per_author, placed).groupBy("topic", "place").agg(
        *[F.sum(c).alias(c) for c in ("positive", "neutral", "negative", "unknown", "_sum", "_known")]
    )
    return g.select(
        "topic", "place", "positive", "neutral", "negative", "unknown",
        F.when(F.col("_known") > 0, F.col("_sum").cast("double") / F.col("_known").cast("double")).alias("mean_sentiment"),
    )


def unresolved_locations(typed: DataFrame, places: DataFrame) -> DataFrame:
    """Location keys that match no alias, by retweets affected."""
    keyed = (
        typed.where(F.col("location").isNotNull())
        .withColumn("key", location_key(F.col("location")))
        .where(F.col("key") != "")
        .groupBy("key", "author_id").agg(F.count("*").alias("n"))
    )
    names = place_names(places)
    unmatched = keyed.join(names, keyed["key"] == names["_alias"], "left_anti")
    return unmatched.groupBy("key").agg(F.count("author_id").alias("authors"), F.sum("n").alias("retweets"))


def top_influencers_by_place(scores: DataFrame, placed: DataFrame, k: int = 5) -> DataFrame:
    p = placed.select(F.col("topic").alias("_t"), F.col("author_id").alias("_a"), "place")
    cond = (scores["topic"] == p["_t"]) & scores["author_id"].eqNullSafe(p["_a"])
    rows = scores.join(p, cond, "left").drop("_t", "_a").withColumn("place", F.coalesce("place", F.lit(UNKNOWN_PLACE)))
    order = [F.round("score", 6).desc(), F.col("author_id").asc_nulls_last()]
    return top_k(rows, ["topic", "place"], order, k, salt_cols=["author_id"]).select(
        "topic", "place", "rank", "author_id", "score"
    )
