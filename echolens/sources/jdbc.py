"""SQL tables over JDBC: append serving rows, read them back in parallel.

Connection details (URL, table, user, driver, batch size) always come from the
caller; nothing is hard-coded.  Writes use Spark's JDBC writer, which inserts
in batches from every partition; reads split the table into ranges of a
numeric column so that each task fetches one slice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def sink_jdbc_append(df: DataFrame, url: str, table: str, options: dict | None = None,
                     num_partitions: int | None = None) -> None:
    """Append ``df`` to ``table`` at ``url``; ``num_partitions`` caps concurrent connections."""
    out = df.coalesce(num_partitions) if num_partitions else df
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def scan_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower_bound: int | None = None, upper_bound: int | None = None, num_partitions: int = 8,
              options: dict | None = None) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range slices of ``partition_column``.

    Without bounds they are looked up first with one ``min``/``max`` query.
    """
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    if partition_column is None:
        return reader.option("dbtable", table).load()
    if lower_bound is None or upper_bound is None:
        bounds = (
            spark.read.format("jdbc").option("url", url)
            .options(**(options or {}))
            .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi FROM {table}")
            .load().collect()[0]
        )
        lower_bound = bounds["lo"] if lower_bound is None else lower_bound
        upper_bound = bounds["hi"] if upper_bound is None else upper_bound
        if lower_bound is None:
            return reader.option("dbtable", table).load()
    return (
        reader.option("dbtable", table)
        .option("partitionColumn", partition_column)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(int(upper_bound) + 1))
        .option("numPartitions", str(num_partitions))
        .load()
    )
