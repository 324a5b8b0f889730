"""Streaming removal of repeated feed deliveries with bounded state.

A message's identity is its exact text, kept as a SHA-256 digest.  A copy is
emitted only when no copy was emitted in the 24 hours before it, so the first
copy by arrival always appears and copies within 24 hours never do.

The output table also holds each row's digest and batch.  A batch is compared
with the rows emitted up to 24 hours before its own oldest message; older ones
are never looked at.  It is written under its number, so a batch that is
repeated after a stop replaces its own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.session import path_exists

WINDOW_MICROS = 24 * 3600 * 1_000_000
MINUTE_MICROS = 60 * 1_000_000
OUTPUT_SCHEMA = "arrival_id long, received_at timestamp, value string, identity string, batch int"


def _emitted(copies: Column, last: Column) -> Column:
    """Of a text's copies in order of arrival, those that come more than 24 hours after the one emitted before."""
    start = F.struct(last.alias("last"), F.filter(copies, lambda c: F.lit(False)).alias("kept"))

    def step(state, copy):
        new = state["last"].isNull() | (copy["micros"] - state["last"] > WINDOW_MICROS)
        return F.when(new, F.struct(copy["micros"].alias("last"), F.concat(state["kept"], F.array(copy)).alias("kept"))).otherwise(state)

    return F.aggregate(copies, start, step, lambda state: state["kept"])


def first_copies(batch: DataFrame, emitted: DataFrame) -> DataFrame:
    """Rows of ``batch`` without deliveries repeated within 24 hours, given the rows ``emitted`` before."""
    micros = F.coalesce(F.unix_micros("received_at"), F.lit(0))
    rows = batch.select("arrival_id", "received_at", "value", F.coalesce(F.sha2("value", 256), F.lit("none")).alias("identity"), micros.alias("micros"))
    # One copy a minute is enough to decide, so that a text sent all the time stays small.
    minutes = rows.groupBy("identity", F.floor(F.col("micros") / MINUTE_MICROS).alias("minute")).agg(
        F.min(F.struct("arrival_id", "received_at", "micros")).alias("copy"), F.any_value("value").alias("value"))
    texts = minutes.groupBy("identity").agg(F.array_sort(F.collect_list("copy")).alias("copies"), F.any_value("value").alias("value"))
    last = emitted.groupBy("identity").agg(F.max(F.coalesce(F.unix_micros("received_at"), F.lit(0))).alias("last"))
    kept = texts.join(last, "identity", "left").select("identity", "value", F.explode(_emitted(F.col("copies"), F.col("last"))).alias("copy"))
    return kept.select("copy.arrival_id", "copy.received_at", "value", "identity")


def dedup_batch(batch: DataFrame, batch_id: int, out_path: str) -> None:
    """Add a batch's first copies to the table at ``out_path``."""
    spark = batch.sparkSession
    oldest = batch.agg(F.min(F.coalesce(F.unix_micros("received_at"), F.lit(0)))).first()[0]
    emitted = batch.where(F.lit(False)).select("received_at", F.lit("").alias("identity"))
    if oldest is not None and path_exists(spark, out_path):
        recent = F.col("received_at").isNull() | (F.col("received_at") >= F.timestamp_micros(F.lit(oldest - WINDOW_MICROS)))
        emitted = spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).where((F.col("batch") < batch_id) & recent)
    first_copies(batch, emitted).withColumn("batch", F.lit(batch_id)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(out_path)


def run_feed_dedup(feed_stream: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                   every: str = "1 minute") -> StreamingQuery:
    """Write first copies to a Parquet table, each once across stops and restarts."""
    writer = feed_stream.writeStream.foreachBatch(lambda batch, number: dedup_batch(batch, number, out_path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_deduplicated(spark: SparkSession, out_path: str) -> DataFrame:
    """All rows emitted so far."""
    return spark.read.schema(OUTPUT_SCHEMA).parquet(out_path).drop("identity", "batch")
