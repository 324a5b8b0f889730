"""Live windowed counts over landing files read as a stream.

Rows are placed in tumbling event-time windows with a one-hour watermark:
state for a window is dropped once the watermark passes its end, and rows
arriving later than that are not counted.  Counts are written in update
mode: every micro-batch stores the windows it changed under its batch id
(replays overwrite their own batch), and a window's current count is its
version from the latest batch.  A window whose end has passed the
watermark is final.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.functions.parsing import feed_timestamp, is_decimal_integer
from echolens.functions.text import hashtags
from echolens.schemas import LANDED_TABLE_SCHEMA

WATERMARK = "1 hour"


def read_landing_stream(spark: SparkSession, landing_root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landing records as a stream of files, oldest files first."""
    reader = spark.readStream.schema(LANDED_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(landing_root)


def _timed(stream: DataFrame) -> DataFrame:
    return (
        stream.where(is_decimal_integer("status_id"))
        .withColumn("event_time", feed_timestamp("status_created_at"))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", WATERMARK)
    )


def activity_counts(stream: DataFrame, duration: str = "15 minutes") -> DataFrame:
    """Retweets and positive/negative labels per topic and window."""
    s = F.col("sentiment")
    return (
        _timed(stream)
        .groupBy(F.col("searched_names").alias("topic"), F.window("event_time", duration).alias("w"))
        .agg(
            F.count("*").alias("retweets"),
            F.count_if(s == "1").alias("positive"),
            F.count_if(s == "-1").alias("negative"),
        )
        .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "retweets", "positive", "negative")
    )


def hashtag_counts(stream: DataFrame, duration: str = "1 hour") -> DataFrame:
    """Rows per topic, window and hashtag (a tag counts once per row)."""
    return (
        _timed(stream)
        .select(F.col("searched_names").alias("topic"), "event_time", F.explode(hashtags("rt_status_text")).alias("hashtag"))
        .groupBy("topic", F.window("event_time", duration).alias("w"), "hashtag")
        .agg(F.count("*").alias("retweets"))
        .select("topic", F.col("w.start").alias("window_start"), "hashtag", "retweets")
    )


def run_window_counts(counts: DataFrame, out_root: str, checkpoint: str, available_now: bool = False,
                      every: str = "1 minute") -> StreamingQuery:
    """Write changed windows of each micro-batch under ``batch=<id>``."""
    def each(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch").parquet(out_root)
        )

    writer = counts.writeStream.outputMode("update").foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def latest_windows(spark: SparkSession, out_root: str, keys) -> DataFrame:
    """Current value of every window: its row from the latest batch that changed it."""
    df = spark.read.parquet(out_root)
    keys = list(keys)
    values = [c for c in df.columns if c not in keys and c != "batch"]
    return df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )
