"""Top-k per group that stays balanced when one group holds most rows.

A plain ``row_number()`` over ``partitionBy(group)`` sends a whole group to
one task.  ``top_k`` first ranks inside ``(group, salt)`` buckets, keeps k
rows per bucket, and only then ranks the survivors per group - at most
``buckets * k`` rows per group reach the final window.  The order must be
total (end it with a unique key) so both stages agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 32


def top_k(df: DataFrame, group_cols, order_cols: list[Column], k: int, rank_col: str = "rank",
          salt_cols=None, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Rows ranked ``1..k`` within each group by ``order_cols``.

    ``salt_cols`` (default: all columns) are hashed to spread one group over
    ``buckets`` tasks before the final ranking.
    """
    group_cols = list(group_cols)
    salt_src = [F.col(c) for c in (salt_cols or df.columns)]
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_src), F.lit(buckets)))
    first = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    survivors = salted.withColumn("_r", F.row_number().over(first)).where(F.col("_r") <= k).drop("_r", "_salt")
    final = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return survivors.withColumn(rank_col, F.row_number().over(final).cast("int")).where(F.col(rank_col) <= k)


def round_significant(c: Column, digits: int) -> Column:
    """Round a double to ``digits`` significant digits (via its decimal form)."""
    return F.format_string(f"%.{digits - 1}e", c).cast("double")
