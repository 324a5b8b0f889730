"""The landing area: JSON-lines files of landing records, one folder per topic and hour.

Our writer uses Hive-style folders (``topic=<t>/year=<y>/month=<m>/day=<d>/hour=<h>``)
so that a reader scanning one month or one topic prunes every other folder
before opening a file.  Files laid out as bare ``<topic>/<yyyy>/<MM>/<dd>/<HH>/<file>``
folders (the layout of an external delivery service) are read with a path glob.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from echolens.functions.parsing import MICROS_PER_DAY, MICROS_PER_HOUR, feed_timestamp, utc_day
from echolens.schemas import LANDED_TABLE_SCHEMA

MICROSECONDS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"  # JSON files keep only milliseconds unless told otherwise
PARTITION_COLUMNS = ("topic", "year", "month", "day", "hour")


def with_landing_partitions(records: DataFrame) -> DataFrame:
    """Add topic and the UTC year/month/day/hour of the retweet as partition columns.

    Computed from epoch microseconds, so the session time zone never moves a
    record into another folder.  Records without a parsable time go to 1970.
    """
    micros = F.coalesce(F.unix_micros(feed_timestamp("status_created_at")), F.lit(0).cast("bigint"))
    date = utc_day(F.timestamp_micros(micros))
    return records.withColumns({
        "topic": F.col("searched_names"),
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR)).cast("int"),
    })


def write_landing(records: DataFrame, root: str, extra_partitions=(), mode: str = "append") -> None:
    """Write landing records as JSON lines under ``root``, one folder per topic and UTC hour.

    Null values are written as JSON nulls rather than left out.  With
    ``extra_partitions`` (such as a batch id) and ``mode='overwrite'`` the
    write replaces only the partitions it produces, so a replayed batch
    rewrites its own files and nothing else.  A folder's records meet in one
    task, or in a few if they are many, so files are few however many tasks there are.
    """
    parts = list(PARTITION_COLUMNS) + list(extra_partitions)
    writer = with_landing_partitions(records).hint("rebalance", *[F.col(c) for c in PARTITION_COLUMNS]).write.mode(mode).option("ignoreNullFields", "false").option("timestampFormat", MICROSECONDS)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).json(root)


def landing_read_schema(with_landed: bool = True) -> StructType:
    """Declared schema for reading landing files (no inference pass)."""
    fields = [f for f in LANDED_TABLE_SCHEMA.fields if with_landed or f.name not in ("landed_at", "landing_file")]
    return StructType(fields)


def read_landing(spark: SparkSession, root: str, month: str | None = None, topic: str | None = None,
                 schema: StructType | None = None) -> DataFrame:
    """Read Hive-style landing folders, pruned to one ``YYYY-MM`` month and/or one topic.

    Records that carry no ``landed_at`` / ``landing_file`` get them from the
    file they were read from (modification time and path).
    """
    schema = schema or landing_read_schema()
    df = spark.read.schema(schema).option("basePath", root).json(root)
    if topic is not None:
        df = df.where(F.col("topic") == topic)
    if month is not None:
        y, m = (int(x) for x in month.split("-"))
        df = df.where((F.col("year") == y) & (F.col("month") == m))
    return _fill_file_columns(df)


def read_bare_landing(spark: SparkSession, root: str, month: str, topic: str | None = None,
                      schema: StructType | None = None) -> DataFrame:
    """Read ``<topic>/<yyyy>/<MM>/<dd>/<HH>/<file>`` folders of one month by path glob."""
    y, m = month.split("-")
    pattern = f"{root.rstrip('/')}/{topic or '*'}/{y}/{m}/*/*/*"
    df = spark.read.schema(schema or landing_read_schema()).json(pattern)
    return _fill_file_columns(df)


def _fill_file_columns(df: DataFrame) -> DataFrame:
    cols = {}
    if "landing_file" in df.columns:
        cols["landing_file"] = F.coalesce(F.col("landing_file"), F.col("_metadata.file_path"))
    if "landed_at" in df.columns:
        cols["landed_at"] = F.coalesce(F.col("landed_at"), F.col("_metadata.file_modification_time"))
    return df.withColumns(cols) if cols else df


def encode_json_lines(records: DataFrame) -> DataFrame:
    """Each landing record as one JSON line in a ``value`` column, nulls kept as JSON nulls.

    The form a record takes on a delivery stream or message queue.
    """
    return records.select(F.to_json(F.struct(*records.columns), {"ignoreNullFields": "false"}).alias("value"))
