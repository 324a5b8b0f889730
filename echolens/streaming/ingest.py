"""Restartable feed ingest: raw messages in, landing files and rejects out.

Each micro-batch is turned into landing records and rejects by the same
batch rules as ``echolens.operators.feed.ingest``, parsed once for both
outputs.  These are written under a ``batch=<id>`` partition with dynamic
partition overwrite, so a batch replayed after a failure rewrites exactly its
own files: the stream neither loses nor repeats a message across stops and
restarts.
A fixed processing-time trigger flushes landed output on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.operators.feed import flat_messages, split_messages
from echolens.sources.landing import write_landing

DEFAULT_FLUSH = "300 seconds"
FEED_FILES = "~feed/"  # sorts behind the names of delivered files, so that these win among copies landed at the same time


def ingest_batch(batch: DataFrame, batch_id: int, campaigns: DataFrame, lexicon: DataFrame,
                 landing_root: str, rejects_root: str, with_retweeter: bool = True, keep_unicode: bool = False) -> None:
    """Land one batch of feed messages and quarantine its rejects, idempotently.

    Messages that say when they were received have landed at that time.
    """
    flat = flat_messages(batch, with_retweeter, keep_unicode).persist()
    try:
        landed, rejects = split_messages(flat, campaigns, lexicon)
        # Rejects come first: their one stage parses all messages, on which the many stages of landing would wait for each other.
        (
            rejects.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(rejects_root)
        )
        if "received_at" in landed.columns:
            name = F.concat(F.lit(FEED_FILES), F.lpad(F.col("arrival_id").cast("string"), 20, "0"))
            landed = landed.withColumn("landing_file", name).withColumnRenamed("received_at", "landed_at")
        landed = landed.withColumn("batch", F.lit(batch_id))
        write_landing(landed, landing_root, extra_partitions=("batch",), mode="overwrite")
    finally:
        flat.unpersist()


def run_feed_ingest(feed_stream: DataFrame, campaigns: DataFrame, lexicon: DataFrame, landing_root: str,
                    rejects_root: str, checkpoint: str, available_now: bool = False,
                    flush_every: str = DEFAULT_FLUSH, with_retweeter: bool = True, keep_unicode: bool = False) -> StreamingQuery:
    """Start the ingest stream.

    ``available_now`` processes everything present and stops (a scheduled
    run); otherwise landed output is flushed every ``flush_every``.
    ``keep_unicode`` keeps authors whose name or location isn't ASCII.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        ingest_batch(batch, batch_id, campaigns, lexicon, landing_root, rejects_root, with_retweeter, keep_unicode)

    writer = feed_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=flush_every)
    return writer.start()


def read_rejects(spark: SparkSession, rejects_root: str) -> DataFrame:
    """The quarantine table: ``arrival_id`` (unless the feed had none), ``reject_reason`` and ``value``."""
    return spark.read.parquet(rejects_root).drop("batch")
