"""Loading landed records into the SQL serving table.

* ``serving_load`` - a batch job: one month of landing files (only that
  month's folders are listed) into the 14-column serving table, appended.
* ``run_serving_refresh`` - the incremental form: landing files are read as
  a stream, so each run picks up only files it has not loaded; every
  micro-batch keeps the first landed copy of each retweet and inserts only
  the status ids the table lacks.  A replayed batch therefore adds nothing,
  and the table is the same whether the files arrive in one batch or many.

The serving table is a Spark SQL table (Parquet files at a location the
caller chooses); ``echolens.sources.jdbc`` writes the same rows to a
database instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from echolens.operators.landing import serving_rows, valid_status
from echolens.schemas import LANDED_TABLE_SCHEMA, SERVING_COLUMNS
from echolens.sources.jdbc import sink_jdbc_append
from echolens.sources.landing import read_landing

DEFAULT_REFRESH = "15 minutes"


def ensure_table(spark: SparkSession, table: str, location: str) -> None:
    """Create the (empty) serving table at ``location`` unless it exists."""
    if spark.catalog.tableExists(table):
        return
    empty = serving_rows(spark.createDataFrame([], LANDED_TABLE_SCHEMA))
    empty.write.format("parquet").option("path", location).mode("ignore").saveAsTable(table)


def append_serving(rows: DataFrame, table: str) -> None:
    """Append serving rows to the table, in its column order."""
    rows.select(*SERVING_COLUMNS).write.insertInto(table)


def serving_load(spark: SparkSession, landing_root: str, table: str, location: str,
                 month: str = "2026-10", topic: str | None = None) -> DataFrame:
    """Append one month of landed records (optionally one topic) to the serving table.

    Returns the serving table after the append.
    """
    ensure_table(spark, table, location)
    append_serving(serving_rows(read_landing(spark, landing_root, month=month, topic=topic)), table)
    return spark.read.table(table)


def serving_load_jdbc(spark: SparkSession, landing_root: str, url: str, table: str, options: dict | None = None,
                      month: str = "2026-10", topic: str | None = None, connections: int | None = None) -> None:
    """The same monthly load appended to a database table over JDBC."""
    rows = serving_rows(read_landing(spark, landing_root, month=month, topic=topic))
    sink_jdbc_append(rows, url, table, options, num_partitions=connections)


def first_copies(batch: DataFrame) -> DataFrame:
    """The first landed copy of each status id, by ``landed_at`` then ``landing_file``."""
    rows = valid_status(batch)
    rest = [c for c in SERVING_COLUMNS if c != "status_id"]
    pick = F.min_by(F.struct(*rest), F.struct("landed_at", "landing_file", *rest)).alias("r")
    first = rows.groupBy("status_id").agg(pick).select("status_id", *[F.col(f"r.{c}").alias(c) for c in rest])
    return serving_rows(first)


def refresh_batch(batch: DataFrame, table: str) -> None:
    """Insert the batch's first copies whose status ids the table lacks."""
    spark = batch.sparkSession
    fresh = first_copies(batch)
    if spark.catalog.tableExists(table):
        fresh = fresh.join(spark.read.table(table).select("status_id"), "status_id", "left_anti")
    append_serving(fresh, table)


def run_serving_refresh(spark: SparkSession, landing_root: str, table: str, location: str, checkpoint: str,
                        available_now: bool = False, every: str = DEFAULT_REFRESH,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the incremental load: new landing files into the serving table."""
    ensure_table(spark, table, location)
    reader = spark.readStream.schema(LANDED_TABLE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.json(landing_root)
    writer = stream.writeStream.foreachBatch(lambda df, _id: refresh_batch(df, table)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()


def read_serving(spark: SparkSession, table: str, slices: int | None = None) -> DataFrame:
    """Read the serving table back for reporting, spread over ``slices`` partitions
    (by status id) so reporting queries run in parallel."""
    df = spark.read.table(table)
    return df.repartition(slices, "status_id") if slices else df
