"""Scheduled influence refresh over the stored typed table.

Every run (a 15-minute trigger, or ``availableNow`` from a scheduler):

1. newly landed files arrive as a stream; their records are typed and
   deduplicated, and only ``(topic, status_id)`` pairs the typed table lacks
   are appended to it (Parquet partitioned by topic and date);
2. influence scores and ranks are recomputed from the whole typed table -
   never from the newest files alone - and published as a new complete
   version, so readers switch from one full table to the next.

A replayed batch appends nothing and republishes the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.functions.parsing import utc_day
from echolens.operators.influence import (
    author_metrics,
    influence_scores,
    influence_with_ranks,
    scaled_author_features,
)
from echolens.operators.typed import TYPED_COLUMNS, typed_retweets
from echolens.operators.profiles import read_current_version
from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.streaming.windows import read_landing_stream
from echolens.session import path_exists

DEFAULT_EVERY = "15 minutes"


def write_typed_table(typed: DataFrame, root: str, mode: str = "append") -> None:
    """Store typed retweets as Parquet partitioned by topic and UTC date, each folder's rows in few files."""
    typed.withColumn("date", utc_day("retweeted_at")).hint("rebalance", F.col("topic"), F.col("date")).write.mode(mode).partitionBy("topic", "date").parquet(root)


def read_typed_table(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored typed table, or None if there is none.

    Its schema is declared: topics stay text even if they look like numbers,
    and a table without rows can be read too.
    """
    if not path_exists(spark, root):
        return None
    declared = typed_retweets(spark.createDataFrame([], LANDED_TABLE_SCHEMA)).schema
    table = spark.read.schema(declared).parquet(root).select(*TYPED_COLUMNS)
    table.isEmpty()  # reads the first file now, so that damage there stops the job here
    return table


def append_new_typed(batch: DataFrame, root: str) -> None:
    """Append the batch's typed retweets whose ``(topic, status_id)`` is not stored yet."""
    fresh = typed_retweets(batch)
    stored = read_typed_table(batch.sparkSession, root)
    if stored is not None:
        fresh = fresh.join(stored.select("topic", "status_id"), ["topic", "status_id"], "left_anti")
    write_typed_table(fresh, root)


def publish_scores(spark: SparkSession, typed_root: str, published_root: str, version: int, k: int = 10) -> None:
    """Recompute scores with ranks from the whole typed table and publish them as ``version``."""
    typed = read_typed_table(spark, typed_root)
    scores = influence_scores(scaled_author_features(author_metrics(typed)))
    (
        influence_with_ranks(scores, k).withColumn("version", F.lit(version))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("version").parquet(published_root)
    )


def read_published(spark: SparkSession, published_root: str) -> DataFrame:
    """The latest complete published version."""
    return read_current_version(spark, published_root)


def run_influence_refresh(spark: SparkSession, landing_root: str, typed_root: str, published_root: str,
                          checkpoint: str, available_now: bool = False, every: str = DEFAULT_EVERY,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the refresh: new landing files into the typed table, then republish the scores."""
    def each(batch: DataFrame, batch_id: int) -> None:
        append_new_typed(batch, typed_root)
        publish_scores(batch.sparkSession, typed_root, published_root, batch_id)

    stream = read_landing_stream(spark, landing_root, max_files_per_trigger)
    writer = stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
