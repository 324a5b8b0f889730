"""Budget allocation in whole cents by largest remainder, at two levels.

Per campaign, the budget ``B`` is split over places by penetration weight,
then each place's share over its authors by efficiency-per-cent weight.
At each level an item gets ``B * w div W`` and the cents left over go one
each to the largest remainders ``B * w mod W`` (ties to the smaller key).
All arithmetic is exact ``DECIMAL(38, 0)``, so the parts always sum to ``B``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echolens.operators.geo import UNKNOWN_PLACE
from echolens.session import path_exists

WEIGHT_SCALE = 1_000_000
DEC = "decimal(38,0)"


def _weight(ratio: str):
    return F.floor(F.col(ratio) * F.lit(float(WEIGHT_SCALE))).cast("bigint")


def _split(items: DataFrame, group_cols, key: str, amount: str) -> DataFrame:
    """Split ``amount`` (constant per group) over the group's items by weight ``w``.

    Every step is a window over the same ``group_cols`` partitioning, so a
    level costs one shuffle and its input is read once.
    """
    group = Window.partitionBy(*group_cols)
    ranked = Window.partitionBy(*group_cols).orderBy(F.col("_r").desc(), F.col(key).asc())
    prod = F.col(amount).cast(DEC) * F.col("w").cast(DEC)
    x = items.withColumn("_W", F.sum(F.col("w").cast(DEC)).over(group))
    x = x.withColumn("_q", F.expr(f"cast({amount} as {DEC}) * cast(w as {DEC}) div _W").cast(DEC))
    x = x.withColumn("_r", (prod - F.col("_q") * F.col("_W")).cast(DEC))
    x = x.withColumn("_left", F.col(amount).cast(DEC) - F.sum("_q").over(group))
    x = x.withColumn("_pos", F.row_number().over(ranked))
    share = (F.col("_q") + F.when(F.col("_pos") <= F.col("_left"), F.lit(1)).otherwise(F.lit(0))).cast("bigint")
    return x.withColumn("cents", share).drop("_W", "_q", "_r", "_left", "_pos")


def budget_allocation(efficiency: DataFrame, penetration: DataFrame, placed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per eligible ``(topic, place, author_id)`` with its cents."""
    authors = (
        efficiency.where(F.col("per_cent").isNotNull() & F.col("author_id").isNotNull())
        .select("topic", "author_id", _weight("per_cent").alias("aw"))
        .where(F.col("aw") > 0)
    )
    places = (
        penetration.where(F.col("penetration").isNotNull() & (F.col("place") != UNKNOWN_PLACE))
        .select("topic", "place", _weight("penetration").alias("pw"))
        .where(F.col("pw") > 0)
    )
    where = placed.where(F.col("place") != UNKNOWN_PLACE).select("topic", "author_id", "place")
    eligible = authors.join(where, ["topic", "author_id"]).join(places, ["topic", "place"])
    budgets = campaigns.select("topic", F.col("budget_cents").alias("B")).where(F.col("B").isNotNull())
    place_items = (
        eligible.select("topic", "place", F.col("pw").alias("w")).distinct().join(budgets, "topic")
    )
    place_cents = _split(place_items, ["topic"], "place", "B").select("topic", "place", F.col("cents").alias("A"))
    author_items = eligible.select("topic", "place", "author_id", F.col("aw").alias("w")).join(place_cents, ["topic", "place"])
    return _split(author_items, ["topic", "place"], "author_id", "A").select("topic", "place", "author_id", "cents")


def _versions(spark: SparkSession, folder: str) -> int:
    """How many times a run was published in full."""
    n = 0
    while path_exists(spark, f"{folder}/version={n}/_SUCCESS"):
        n += 1
    return n


def publish_allocation(allocation: DataFrame, root: str, run: str) -> None:
    """Publish a budget run under its name; it replaces an earlier one of that name once it is complete."""
    folder = f"{root}/run={run}"
    allocation.write.mode("overwrite").parquet(f"{folder}/version={_versions(allocation.sparkSession, folder)}")


def read_allocation(spark: SparkSession, root: str, run: str) -> DataFrame:
    """The budget run published last under ``run``."""
    folder = f"{root}/run={run}"
    return spark.read.parquet(f"{folder}/version={_versions(spark, folder) - 1}")


def budget_drift(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Each author's cents and place in two budget runs, and the change; authors in neither run have no row."""
    def side(run: DataFrame, name: str) -> DataFrame:
        return run.withColumnsRenamed({"place": f"{name}_place", "cents": f"{name}_cents"})

    before, after = (F.coalesce(f"{name}_cents", F.lit(0)) for name in ("earlier", "later"))
    return side(earlier, "earlier").join(side(later, "later"), ["topic", "author_id"], "full").select(
        "topic", "author_id", "earlier_place", "later_place", before.alias("earlier_cents"), after.alias("later_cents"), (after - before).alias("change_cents"))
