"""Delivery of landing records in files of bounded age and size.

Each topic fills one JSON-lines file at a time, in landing order.  A file closes
once it holds enough bytes, or when a record comes too long after its first one, so
that the backlog after a stop becomes many files of the usual size.

Under the delivery folder, ``files`` holds the closed files (one folder per topic
and number), ``open`` the lines of files still being filled, one part per batch, and
``ledger`` one row for each closed file.  A batch starts from what the batches before
it left, so one that is run again after a stop writes the same files again.

Records arrive in landing order, and those of the same time arrive together.  Where a
file ends depends on all before it; a topic's times and sizes, summed per landing
time, therefore pass through one task in order.  The lines themselves don't.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.schemas import LANDING_SCHEMA
from echolens.session import path_exists

MAX_BYTES = 5_000_000
MAX_SECONDS = 300
OPEN_SCHEMA = "topic string, landed long, at long, line string, file_number long, opened long, batch long"
LEDGER_SCHEMA = "topic string, file_number long, opened_at timestamp, records long, bytes long, closed_by string, batch long, afterwards boolean"
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def delivery_lines(records: DataFrame, resumed_at: dt.datetime = EPOCH) -> DataFrame:
    """Each record as a JSON line with its topic, landing time and delivery time (microseconds).

    Records that landed before ``resumed_at``, when delivery started again, are all delivered at that time.
    """
    landed = F.unix_micros("landed_at")
    return records.select(
        F.col("searched_names").alias("topic"), landed.alias("landed"), F.greatest(landed, F.unix_micros(F.lit(resumed_at))).alias("at"),
        F.to_json(F.struct(*LANDING_SCHEMA.fieldNames()), {"ignoreNullFields": "false"}).alias("line"))


def _line_bytes():
    return F.sum(F.octet_length("line") + 1)


def number_files(lines: DataFrame, last: DataFrame, max_bytes: int, max_seconds: int) -> DataFrame:
    """Add to each line the number of its file and the time when that opened; ``last`` has each topic's last closed file."""
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        topic, number, opened, held = None, 0, 0, 0
        for times in batches:
            files = []
            for name, at, size, closed in zip(times["topic"], times["at"], times["bytes"], times["closed"]):
                if name != topic:
                    topic, number, opened, held = name, closed + 1, at, 0
                elif held >= max_bytes or at - opened >= max_seconds * 1_000_000:
                    number, opened, held = number + 1, at, 0
                held += size
                files.append((number, opened))
            yield times[["topic", "landed"]].assign(file_number=[n for n, _ in files], opened=[t for _, t in files])

    times = lines.groupBy("topic", "landed").agg(F.max("at").alias("at"), _line_bytes().alias("bytes"))
    times = times.join(last, "topic", "left").withColumn("closed", F.coalesce("closed", F.lit(0)))
    ordered = times.repartition("topic").sortWithinPartitions("topic", "landed")
    return lines.join(ordered.mapInPandas(scan, "topic string, landed long, file_number long, opened long"), ["topic", "landed"])


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """One row for each closed file."""
    if not path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{root}/ledger")


def _open_lines(spark: SparkSession, root: str, ledger: DataFrame, before: int | None = None) -> tuple[DataFrame, int | None]:
    """Lines of files not closed by the last batch (of those before ``before``), and that batch."""
    if not path_exists(spark, f"{root}/open"):
        return spark.createDataFrame([], OPEN_SCHEMA), None
    lines = spark.read.schema(OPEN_SCHEMA).parquet(f"{root}/open")
    lines = lines if before is None else lines.where(F.col("batch") < before)
    batch = lines.agg(F.max("batch")).first()[0]
    return lines.where(F.col("batch") == batch).join(ledger, ["topic", "file_number"], "left_anti"), batch


def _summaries(numbered: DataFrame, max_bytes: int) -> DataFrame:
    files = numbered.groupBy("topic", "file_number").agg(
        F.timestamp_micros(F.min("opened")).alias("opened_at"), F.count("*").alias("records"), _line_bytes().alias("bytes"))
    return files.withColumn("closed_by", F.when(F.col("bytes") >= max_bytes, "size").otherwise("time"))


def _write_files(lines: DataFrame, root: str) -> None:
    (
        lines.repartition("topic", "file_number").select("topic", "file_number", F.col("line").alias("value"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("topic", "file_number").text(f"{root}/files")
    )


def deliver_batch(batch: DataFrame, batch_id: int, root: str, resumed_at: dt.datetime = EPOCH,
                  max_bytes: int = MAX_BYTES, max_seconds: int = MAX_SECONDS) -> None:
    """Add a batch of landing records to the topics' files and write those that close."""
    spark = batch.sparkSession
    ledger = read_ledger(spark, root).where(F.col("batch") < batch_id)
    waiting, _ = _open_lines(spark, root, ledger, batch_id)
    lines = delivery_lines(batch, resumed_at)
    last = ledger.groupBy("topic").agg(F.max("file_number").alias("closed"))
    numbered = number_files(lines.unionByName(waiting.select(*lines.columns)), last, max_bytes, max_seconds).persist()
    try:
        files = _summaries(numbered, max_bytes)
        newest = files.groupBy("topic").agg(F.max("file_number").alias("newest"))
        closed = files.join(newest, "topic").where((F.col("closed_by") == "size") | (F.col("file_number") < F.col("newest"))).drop("newest")
        _write_files(numbered.join(closed, ["topic", "file_number"], "left_semi"), root)
        still_open = numbered.join(closed, ["topic", "file_number"], "left_anti").withColumn("batch", F.lit(batch_id))
        still_open.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{root}/open")
        closed.withColumns({"batch": F.lit(batch_id), "afterwards": F.lit(False)}).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch", "afterwards").parquet(f"{root}/ledger")
    finally:
        numbered.unpersist()


def close_open_files(spark: SparkSession, root: str, now: dt.datetime | None = None, max_bytes: int = MAX_BYTES, max_seconds: int = MAX_SECONDS) -> None:
    """Write the open files whose time is up at ``now``, or all of them; run it while the stream rests.

    A quiet topic's last file waits for this, as no later record closes it.
    """
    waiting, batch = _open_lines(spark, root, read_ledger(spark, root))
    if batch is None:
        return
    if now is not None:
        waiting = waiting.where(F.col("opened") + max_seconds * 1_000_000 <= F.unix_micros(F.lit(now)))
    _write_files(waiting, root)
    _summaries(waiting, max_bytes).withColumns({"batch": F.lit(batch), "afterwards": F.lit(True)}).write.mode("append").partitionBy(
        "batch", "afterwards").parquet(f"{root}/ledger")


def run_delivery(landing_stream: DataFrame, root: str, checkpoint: str, resumed_at: dt.datetime = EPOCH, max_bytes: int = MAX_BYTES,
                 max_seconds: int = MAX_SECONDS, available_now: bool = False, every: str = "60 seconds") -> StreamingQuery:
    """Start delivering a stream of landing records."""
    def each(batch: DataFrame, batch_id: int) -> None:
        deliver_batch(batch, batch_id, root, resumed_at, max_bytes, max_seconds)

    writer = landing_stream.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def read_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Every closed file with its topic, number, opening time, records, bytes and what closed it."""
    return read_ledger(spark, root).drop("batch", "afterwards")
