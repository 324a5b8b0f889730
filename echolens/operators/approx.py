"""Approximate reports with bounded memory per group.

* distinct retweeters: HyperLogLog sketches, exact for small groups;
* follower quantiles: Spark's quantile sketch (``percentile_approx``);
* trending hashtags: Misra-Gries heavy-hitter summaries.  Each partition
  keeps at most ``capacity`` counters per topic, and summaries are merged by adding
  counters.  A partition undercounts by at most its rows / ``(capacity + 1)``,
  so every estimate undercounts by at most the topic's rows / ``(capacity + 1)``,
  and memory never depends on the number of tags.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day
from echolens.functions.text import hashtags
from echolens.operators.ranking import top_k

QUANTILES = (0.25, 0.5, 0.75, 0.9)
HEAVY_HITTER_CAPACITY = 500
SKETCH_SIZE = 14  # two to this power registers: a standard error below 1%


def approx_distinct_retweeters(typed: DataFrame, sketch_size: int = SKETCH_SIZE) -> DataFrame:
    rows = typed.where(F.col("retweeter_id").isNotNull())
    return rows.groupBy("topic", "author_id", utc_day("retweeted_at").alias("day")).agg(
        F.count("*").alias("retweets"),
        F.hll_sketch_estimate(F.hll_sketch_agg("retweeter_id", sketch_size)).cast("double").alias("retweeters_estimate"),
    )


def approx_follower_quantiles(author_snapshot: DataFrame, accuracy: int = 10_000) -> DataFrame:
    rows = author_snapshot.where(F.col("followers").isNotNull())
    q = F.percentile_approx("followers", list(QUANTILES), accuracy)
    return rows.groupBy("topic").agg(F.count("*").alias("authors"), q.alias("_q")).select(
        "topic", "authors",
        *[F.col("_q")[i].cast("bigint").alias(f"p{int(round(p * 100))}") for i, p in enumerate(QUANTILES)],
    )


def _cut(counts: dict, capacity: int) -> dict:
    """Misra-Gries reduction: keep at most ``capacity`` counters."""
    if len(counts) <= capacity:
        return counts
    threshold = sorted(counts.values(), reverse=True)[capacity]
    return {k: v - threshold for k, v in counts.items() if v > threshold}


def _summaries(capacity: int):
    def summarize(batches):
        per_topic: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            counts = pdf.groupby(["topic", "hashtag"], dropna=False).size()
            for (topic, tag), n in counts.items():
                d = per_topic.setdefault(topic, {})
                d[tag] = d.get(tag, 0) + int(n)
            for topic, d in per_topic.items():
                per_topic[topic] = _cut(d, capacity)
        rows = [(t, tag, c) for t, d in per_topic.items() for tag, c in d.items()]
        yield pd.DataFrame(rows, columns=["topic", "hashtag", "counter"])

    return summarize


def heavy_hitter_hashtags(typed: DataFrame, k: int = 20, capacity: int = HEAVY_HITTER_CAPACITY) -> DataFrame:
    """Top ``k`` hashtags per topic from mergeable Misra-Gries summaries."""
    tags = typed.select("topic", F.explode(hashtags("text")).alias("hashtag"))
    local = tags.mapInPandas(_summaries(capacity), "topic string, hashtag string, counter long")
    merged = local.groupBy("topic", "hashtag").agg(F.sum("counter").alias("estimate"))
    order = [F.col("estimate").desc(), F.col("hashtag").asc()]
    return top_k(merged, ["topic"], order, k, salt_cols=["hashtag"]).select(
        "topic", "hashtag", F.col("estimate").cast("bigint").alias("retweets_estimate")
    )
