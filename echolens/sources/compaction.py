"""Merging the many small landing files into few large ones.

Delivery writes a file every few minutes.  A run takes the files that no run has
taken yet, merges their records with those stored for the same topic and day, and
writes these folders anew.  A manifest names the valid version of each folder;
it is one file and is replaced last, after the written records were compared with
their source.  Readers see all old folders until then and all new ones afterwards, and a
run that stops on its way leaves nothing but a version that no manifest names.

Small files and old versions stay where they are: what the manifest no longer
needs can be deleted by the storage's own rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType

from echolens.operators.profiles import read_current_version, write_next_version
from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.session import path_exists

FOLDER = [StructField("run", StringType()), StructField("folder_topic", StringType()), StructField("folder_day", DateType())]
MANIFEST_SCHEMA = StructType(FOLDER)
COLUMNS = LANDED_TABLE_SCHEMA.fieldNames()


def _with_folder(records: DataFrame) -> DataFrame:
    """Add the topic and day under which each record's file was delivered."""
    part = lambda i: F.get(F.split("landing_file", "/"), F.lit(i))
    day = F.try_to_date(F.concat_ws("-", part(1), part(2), part(3)), "yyyy-MM-dd")
    return records.withColumns({"folder_topic": F.coalesce(F.nullif(part(0), F.lit("")), F.lit("unknown")), "folder_day": F.coalesce(day, F.lit("1970-01-01").cast("date"))})


def _manifest(spark: SparkSession, root: str) -> DataFrame:
    found = read_current_version(spark, f"{root}/manifest")
    return spark.createDataFrame([], MANIFEST_SCHEMA) if found is None else found


def _new_files(spark: SparkSession, landing_root: str, root: str, manifest: DataFrame) -> list[str]:
    """Paths of landing files that no finished run has taken, as the reader of a run needs them."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(landing_root).select("path")  # names only
    if path_exists(spark, f"{root}/sources"):
        taken = spark.read.schema("path string, run string").parquet(f"{root}/sources")
        files = files.join(taken.join(manifest.select("run").distinct(), "run", "left_semi"), "path", "left_anti")
    return [r["path"] for r in files.collect()]


def _sum_of(records: DataFrame, distinct: bool = False) -> tuple:
    """The number of (distinct) records and a checksum that does not depend on their order."""
    text = F.to_json(F.struct(*COLUMNS), {"ignoreNullFields": "false"})
    each = records.select(F.xxhash64(text).alias("one"), F.xxhash64(F.lit(1), text).alias("two"))
    each = each.distinct() if distinct else each
    return tuple(each.agg(F.count("*"), F.sum(F.col("one").cast("decimal(20,0)"))).first())


def compact_landing(spark: SparkSession, landing_root: str, root: str) -> bool:
    """Take new landing files into the compacted table under ``root``; returns whether there were any.

    Records that are equal in all columns become one.  Only folders with new files
    are written, each with as few files as its size allows.
    """
    manifest = _manifest(spark, root)
    paths = _new_files(spark, landing_root, root, manifest)
    if not paths:
        return False
    run = uuid.uuid4().hex
    incoming = _with_folder(spark.read.schema(LANDED_TABLE_SCHEMA).json(paths))
    touched = incoming.select("folder_topic", "folder_day").distinct()
    records = incoming
    if path_exists(spark, f"{root}/data"):
        stored = _read_folders(spark, root, manifest.join(touched, ["folder_topic", "folder_day"], "left_semi"))
        records = incoming.unionByName(stored)
    # Rebalancing merges small folders' rows into one file each and splits large ones.
    records.distinct().hint("rebalance", "folder_topic", "folder_day").withColumn("run", F.lit(run)).write.mode("append").partitionBy("run", "folder_topic", "folder_day").parquet(f"{root}/data")
    spark.createDataFrame([(p, run) for p in paths], "path string, run string").write.mode("append").partitionBy("run").parquet(f"{root}/sources")

    written = _all_folders(spark, root).where(F.col("run") == run)
    if _sum_of(written) != _sum_of(records, distinct=True):  # digests are moved, not whole records
        raise RuntimeError(f"the records written by run {run} differ from their source; the manifest was left as it is")
    fresh = written.select("run", "folder_topic", "folder_day").distinct()
    # A run whose folders were all written again later still counts as finished.
    kept = manifest.join(fresh, ["folder_topic", "folder_day"], "left_anti").select(*MANIFEST_SCHEMA.fieldNames())
    finished = manifest.select("run").distinct().select("run", F.lit(None).cast("string").alias("folder_topic"), F.lit(None).cast("date").alias("folder_day"))
    write_next_version(kept.union(fresh).union(finished).distinct().coalesce(1), f"{root}/manifest")
    return True


def _all_folders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(StructType(LANDED_TABLE_SCHEMA.fields + FOLDER)).parquet(f"{root}/data")


def _read_folders(spark: SparkSession, root: str, manifest: DataFrame) -> DataFrame:
    return _all_folders(spark, root).join(manifest, MANIFEST_SCHEMA.fieldNames(), "left_semi").drop("run")


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    """All records of the compacted table, with the columns of the landing table."""
    return _read_folders(spark, root, _manifest(spark, root)).select(*COLUMNS)
