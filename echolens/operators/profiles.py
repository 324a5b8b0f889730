"""The author dimension: upserts from landed snapshots and a validity history.

``author_profile_upsert`` merges each author's newest landed snapshot into
the stored dimension (update when newer, insert when new, keep otherwise).
``merge_author_dimension`` applies it to a versioned Parquet table: each
merge writes a complete new version and readers take the latest, so a
failed merge leaves the previous version intact and a rerun with the same
input yields the same rows.

``profile_history`` turns profile states into validity intervals.  Runs of
equal consecutive states are found in two stages - first inside
``(author, day)`` slices, then across the per-slice runs of an author - so
an author with millions of snapshots is never sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from echolens.functions.parsing import utc_day
from echolens.session import path_exists

COUNTERS = (
    ("followers", "followers_count"),
    ("friends", "friends_count"),
    ("favourites", "favourites_count"),
    ("listed", "listed_count"),
    ("statuses", "statuses_count"),
)
DIMENSION_COLUMNS = (
    "author_id", "screen_name", "name", "location", "followers_count", "friends_count",
    "favourites_count", "listed_count", "statuses_count", "updated_at",
)
STATE = ("screen_name", "name", "location")


def newest_snapshots(typed: DataFrame) -> DataFrame:
    """Each author's newest snapshot over all topics, by ``(retweeted_at, status_id)``."""
    vals = F.struct(
        "screen_name", F.col("author_name").alias("name"), "location",
        *[F.col(src) for src, _ in COUNTERS], F.col("retweeted_at").alias("at"),
    )
    return (
        typed.where(F.col("author_id").isNotNull())
        .groupBy("author_id")
        .agg(F.max_by(vals, F.struct("retweeted_at", "status_id", "topic")).alias("s"))
        .select("author_id", "s.*")
    )


def author_profile_upsert(profiles: DataFrame, typed: DataFrame) -> DataFrame:
    """The author dimension after merging the newest snapshots into ``profiles``."""
    snap = newest_snapshots(typed)
    old = profiles.select(*DIMENSION_COLUMNS)
    j = old.alias("o").join(snap.alias("s"), F.col("o.author_id") == F.col("s.author_id"), "full")
    is_new = F.col("o.author_id").isNull()
    newer = F.col("s.author_id").isNotNull() & (is_new | (F.col("s.at") > F.col("o.updated_at")))
    out = [F.coalesce(F.col("o.author_id"), F.col("s.author_id")).alias("author_id")]
    for c in STATE:
        out.append(F.when(newer, F.col(f"s.{c}")).otherwise(F.col(f"o.{c}")).alias(c))
    for src, dst in COUNTERS:
        out.append(F.when(newer, F.coalesce(F.col(f"s.{src}"), F.col(f"o.{dst}"))).otherwise(F.col(f"o.{dst}")).alias(dst))
    out.append(F.when(newer, F.col("s.at")).otherwise(F.col("o.updated_at")).alias("updated_at"))
    return j.select(*out)


def read_current_version(spark: SparkSession, root: str) -> DataFrame | None:
    """Latest version of a versioned table (``<root>/version=<n>``), or None if there is none."""
    if not path_exists(spark, root):
        return None
    df = spark.read.parquet(root)
    if "version" not in df.columns:
        return df
    top = df.agg(F.max("version")).collect()[0][0]
    return df.where(F.col("version") == top).drop("version")


def write_next_version(table: DataFrame, root: str) -> DataFrame:
    """Store ``table`` as the newest version under ``root``; returns it as stored."""
    spark, version = table.sparkSession, 0
    if path_exists(spark, root):
        version = spark.read.parquet(root).agg(F.max("version")).collect()[0][0] + 1
    table.withColumn("version", F.lit(version)).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy("version").parquet(root)
    return read_current_version(spark, root)


def merge_author_dimension(spark: SparkSession, root: str, typed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Merge newest snapshots into the dimension stored at ``root``; returns the new version."""
    current = read_current_version(spark, root)
    base = current if current is not None else initial
    if base is None:
        raise ValueError("no stored author dimension and no initial one given")
    return write_next_version(author_profile_upsert(base, typed), root)


def profile_states(profiles: DataFrame, typed: DataFrame) -> DataFrame:
    """``(author_id, screen_name, name, location, at, seq)`` from both sources.

    ``seq`` orders states at the same time: profile rows (null) first, then
    snapshots by status id.
    """
    p = profiles.select("author_id", *STATE, F.col("updated_at").alias("at"), F.lit(None).cast("bigint").alias("seq"))
    s = typed.select("author_id", "screen_name", F.col("author_name").alias("name"), "location",
                     F.col("retweeted_at").alias("at"), F.col("status_id").alias("seq"))
    return p.unionByName(s).where(F.col("author_id").isNotNull())


def _same_state(prefix_a: str, prefix_b: str):
    cond = None
    for c in STATE:
        part = F.col(f"{prefix_a}{c}").eqNullSafe(F.col(f"{prefix_b}{c}"))
        cond = part if cond is None else cond & part
    return cond


def _runs(df: DataFrame, part_cols, order_cols) -> DataFrame:
    """Label runs of equal consecutive states within ``part_cols``."""
    w = Window.partitionBy(*part_cols).orderBy(*order_cols)
    prev = df.select("*", *[F.lag(c).over(w).alias(f"_prev_{c}") for c in STATE], F.row_number().over(w).alias("_rn"))
    change = (F.col("_rn") == 1) | ~_same_state("", "_prev_")
    wc = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return prev.withColumn("_run", F.sum(change.cast("int")).over(wc)).drop(
        "_rn", *[f"_prev_{c}" for c in STATE]
    )


def profile_history(states: DataFrame) -> DataFrame:
    """Validity intervals of each author's profile states."""
    order = [F.col("at").asc_nulls_first(), F.col("seq").asc_nulls_first()]
    sliced = states.withColumn("_slice", utc_day("at"))
    local = _runs(sliced, ["author_id", "_slice"], order)
    pieces = local.groupBy("author_id", "_slice", "_run").agg(
        F.min_by(F.struct(*STATE), F.struct("at", "seq")).alias("st"),
        F.min(F.struct("at", "seq")).alias("first"),
    ).select("author_id", "st.*", "first")
    order2 = [F.col("first.at").asc_nulls_first(), F.col("first.seq").asc_nulls_first()]
    merged = _runs(pieces, ["author_id"], order2)
    runs = merged.groupBy("author_id", "_run").agg(
        F.min_by(F.struct(*STATE), F.col("first")).alias("st"),
        F.min("first").alias("first"),
    )
    w = Window.partitionBy("author_id").orderBy(F.col("first"))
    return runs.select(
        "author_id", "st.screen_name", "st.name", "st.location",
        F.col("first.at").alias("valid_from"),
        F.lead("first.at").over(w).alias("valid_to"),
        F.lead("first").over(w).isNull().alias("is_current"),
    )


def merge_profile_history(history: DataFrame, new_states: DataFrame) -> DataFrame:
    """Merge newer states into a stored history.

    For every author with new states the current row is reopened as a seed
    state; runs are recomputed over the seed and the new states, which
    closes the old current row (its ``valid_to`` becomes the next run's
    start) or extends it when the first new state equals it.  Closed rows
    and authors without new states are kept unchanged.
    """
    touched = new_states.select("author_id", F.lit(True).alias("_touched")).distinct()
    marked = history.join(touched, "author_id", "left")
    reopened = F.col("is_current") & F.col("_touched").isNotNull()
    current, kept = marked.where(reopened), marked.where(~reopened).select(*history.columns)
    seed = current.select("author_id", *STATE, F.col("valid_from").alias("at"), F.lit(None).cast("bigint").alias("seq"))
    fresh = profile_history(seed.unionByName(new_states.select(*seed.columns)))
    return kept.unionByName(fresh).select(*history.columns)


def merge_history_table(spark: SparkSession, root: str, new_states: DataFrame) -> DataFrame:
    """Merge newer states into the history stored at ``root``, if there is one; returns the new version."""
    history = read_current_version(spark, root)
    return write_next_version(profile_history(new_states) if history is None else merge_profile_history(history, new_states), root)


def author_profile_history(profiles: DataFrame, typed: DataFrame) -> DataFrame:
    return profile_history(profile_states(profiles, typed))
