"""Landing-area audits and the serving-table transform.

These read landing records as they were written (text values, copies and
all) to trace loads: duplicates, per-file inventory, cast failures, and
the 14-column serving rows with integer counters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.functions.parsing import DECIMAL_INTEGER, decimal_int, feed_timestamp
from echolens.schemas import SERVING_COLUMNS, SERVING_INT_COLUMNS

BLANK = r"^[ \t\n\x0B\f\r]*\z"


def valid_status(landed: DataFrame) -> DataFrame:
    """Drop rows whose ``status_id`` is the literal ``None`` (or SQL null)."""
    return landed.where(F.col("status_id") != F.lit("None"))


def serving_rows(landed: DataFrame) -> DataFrame:
    """The 14 serving columns, counters and sentiment as INT (null when not a decimal INT)."""
    casts = {c: decimal_int(c) for c in SERVING_INT_COLUMNS}
    return valid_status(landed).withColumns(casts).select(*SERVING_COLUMNS)


def month_prefix_filter(month: str = "2026-10", topic: str | None = None):
    """Predicate on ``landing_file`` for one month (``YYYY-MM``) and optionally one topic."""
    year, mon = month.split("-")
    if topic is None:
        return F.col("landing_file").rlike(f"^[^/]+/{year}/{mon}/")
    return F.col("landing_file").startswith(f"{topic}/{year}/{mon}/")


def cast_failures(landed: DataFrame) -> DataFrame:
    """Count serving-cast inputs that would become null, by column and cause."""
    rows = valid_status(landed)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v")) for c in SERVING_INT_COLUMNS]))
    v = F.col("p.v")
    decimal = v.rlike(DECIMAL_INTEGER)
    cause = (
        F.when(v.isNull() | (v == "None"), F.lit("none"))
        .when(v.rlike(BLANK), F.lit("empty"))
        .when(decimal & v.try_cast("int").isNull(), F.lit("overflow"))
        .when(~decimal, F.lit("not_integer"))
    )
    return (
        rows.select(pairs.alias("p"))
        .select(F.col("p.column_name").alias("column_name"), cause.alias("cause"))
        .where(F.col("cause").isNotNull())
        .groupBy("column_name", "cause")
        .agg(F.count("*").alias("row_count"))
    )


def landing_duplicates(landed: DataFrame) -> DataFrame:
    """Retweets landed more than once, per topic and status id.

    Full rows are counted first (one aggregation over all columns), so the
    number of distinct rows per retweet needs no second pass or join.
    """
    rows = landed.where((F.col("status_id") != F.lit("None")))
    per_row = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    g = per_row.groupBy(F.col("searched_names").alias("topic"), "status_id").agg(
        F.sum("_n").alias("copies"),
        F.count_distinct("landing_file").alias("files"),
        F.count("*").alias("_distinct_rows"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return g.where(F.col("copies") > 1).select(
        "topic", "status_id", "copies", "files",
        (F.col("copies") - F.col("_distinct_rows")).alias("exact_copies"),
        "first_landed_at", "last_landed_at",
    )


def landing_file_stats(landed: DataFrame) -> DataFrame:
    """Rows, bad ids and event-time range per landed file."""
    ts = feed_timestamp("status_created_at")
    return landed.groupBy("landing_file").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("status_id") == "None").alias("none_ids"),
        F.min("landed_at").alias("landed_at"),
        F.min(ts).alias("first_event"),
        F.max(ts).alias("last_event"),
    ).select(
        "landing_file", F.substring_index("landing_file", "/", 1).alias("topic"), "row_count", "none_ids",
        "landed_at", "first_event", "last_event",
    )
