"""Start a campaign with the history already stored.

Its posts lie under other topics' landing records and among feed messages that
matched no campaign when they came.  Both are filtered where they lie, by an
expression built from the few terms of the one campaign, and meet in one grouping
by retweet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echolens.functions.parsing import is_decimal_integer
from echolens.functions.sentiment import score_texts
from echolens.functions.text import term_runs
from echolens.operators.feed import classify, flatten, parse_messages
from echolens.schemas import LANDING_COLUMNS
from echolens.session import path_exists
from echolens.sources.landing import read_landing, write_landing

RECORD = tuple(c for c in LANDING_COLUMNS if c not in ("searched_names", "sentiment")) + ("retweeter_id",)


def has_term(text: str, terms: list[str]) -> Column:
    """Whether all words of at least one term occur in the text; terms are lower-case."""
    words = [sorted(set(term.split())) for term in terms]
    found = [F.size(F.array_except(F.array(*map(F.lit, w)), term_runs(text))) == 0 for w in words if w]
    return reduce(Column.__or__, found, F.lit(False))


def campaign_history(landed: DataFrame, feed: DataFrame, lexicon: DataFrame, topic: str, terms: list[str]) -> DataFrame:
    """Landing records of a new campaign, one per retweet, from records of any topic and from the raw feed.

    Of several copies the one that landed first counts, stored records before
    feed messages of the same time.  Sentiment is scored anew for all.
    """
    old = landed.where(has_term("rt_status_text", terms)).select(
        "landed_at", F.lit(0).alias("from_feed"), "landing_file", *RECORD)
    accepted = classify(parse_messages(feed)).where(F.col("reject_reason").isNull() & F.col("is_english"))
    new = flatten(accepted, with_retweeter=True).where(has_term("rt_text", terms)).select(
        F.col("received_at").alias("landed_at"), F.lit(1).alias("from_feed"), F.lpad(F.col("arrival_id").cast("string"), 20, "0").alias("landing_file"), *RECORD)
    copies = old.unionByName(new).where(is_decimal_integer("status_id"))
    first = copies.groupBy("status_id").agg(F.min(F.struct(*[c for c in copies.columns if c != "status_id"])).alias("r")).select("status_id", "r.*")
    scored = score_texts(first, "rt_status_text", lexicon, keep=("label",)).withColumnRenamed("label", "sentiment")
    return scored.withColumn("searched_names", F.lit(topic)).select(*LANDING_COLUMNS, "retweeter_id", "landed_at", "landing_file")


def land_history(records: DataFrame, landing_root: str, topic: str) -> DataFrame:
    """Add those records to the topic's landing folders that aren't there yet; returns all of the topic."""
    spark = records.sparkSession
    if path_exists(spark, f"{landing_root}/topic={topic}"):
        records = records.join(read_topic(spark, landing_root, topic).select("status_id"), "status_id", "left_anti")
    write_landing(records, landing_root)
    return read_topic(spark, landing_root, topic)


def read_topic(spark: SparkSession, landing_root: str, topic: str) -> DataFrame:
    rows = read_landing(spark, landing_root, topic=topic)
    return rows.withColumn("sentiment", F.col("sentiment").cast("int")).select(*LANDING_COLUMNS, "retweeter_id")
