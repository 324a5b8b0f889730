"""The raw feed as a stream.

Any source with a ``value`` column of JSON text can drive the ingest; this
module reads a folder of Parquet or text files as a stream (files are taken
in modification order, which is arrival order for an append-only folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

FEED_TABLE_SCHEMA = StructType([
    StructField("arrival_id", LongType()),
    StructField("received_at", TimestampType()),
    StructField("value", StringType()),
])


def read_feed_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream feed messages from files under ``path`` (``parquet`` rows or ``text`` lines)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.text(path)
    return reader.schema(FEED_TABLE_SCHEMA).format(fmt).load(path)
