"""Readers for the stored tables that the jobs start from.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Reads are
lazy, so Spark prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "feed_messages",
    "landed_records",
    "follows",
    "author_profiles",
    "author_costs",
    "places",
    "lexicon",
    "campaigns",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored under folder ``root``."""
    return spark.read.parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).landed_records``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
