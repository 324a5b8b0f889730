"""A live influencer board: from new feed messages to one published ranking.

Two streams follow each other.  The first lands feed messages as files
(``echolens.streaming.ingest``).  The second takes each landed file once: it loads the
records into the serving table, adds them to the typed retweets, and publishes the
board anew from all retweets stored so far.

Each batch's typed retweets are kept under its own number, with the copy that landed
first in that batch.  Which of the batches' copies counts is decided when the board is
made, so the result is the same whether the feed came in one batch or many, and a
repeated batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, StructField, StructType

from echolens.operators.influence import SCORED, author_metrics, influence_scores, influence_with_ranks, scaled_author_features
from echolens.operators.profiles import read_current_version
from echolens.operators.typed import first_copies, typed_landing_rows
from echolens.schemas import LANDED_TABLE_SCHEMA
from echolens.streaming.ingest import FEED_FILES
from echolens.streaming.refresh import DEFAULT_EVERY
from echolens.streaming.serving import ensure_table, refresh_batch
from echolens.streaming.windows import read_landing_stream

STORED_BEFORE = -1  # the batch number of everything that landed before the board began


def _ranked(typed: DataFrame, k: int) -> DataFrame:
    return influence_with_ranks(influence_scores(scaled_author_features(author_metrics(typed))), k)


def _store(records: DataFrame, batch: int, root: str) -> None:
    """Type these landing records and store them under their batch's number, in place of what was there."""
    first_copies(typed_landing_rows(records)).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(root)


def _stored(spark: SparkSession, root: str) -> DataFrame:
    declared = first_copies(typed_landing_rows(spark.createDataFrame([], LANDED_TABLE_SCHEMA))).schema
    return spark.read.schema(StructType([*declared, StructField("batch", IntegerType())])).parquet(root)


def influence_board(rows: DataFrame, k: int = 10) -> DataFrame:
    """Scores and ranks from all typed ``rows``, each author's rank before the feed, and their retweets from the feed."""
    return _board(first_copies(rows), first_copies(rows.where(F.col("batch") == STORED_BEFORE)), k)


def _board(kept: DataFrame, kept_before: DataFrame, k: int = 10) -> DataFrame:
    """The board from the copies that count now and those that counted before the feed."""
    scored, before = _ranked(kept, k), _ranked(kept_before, k)
    new = kept.where(F.col("landing_file").startswith(FEED_FILES)).groupBy("topic", "author_id").agg(F.count("*").alias("new_retweets"))
    parts = scored.unionByName(before.select("topic", "author_id", F.col("rank").alias("previous_rank")), allowMissingColumns=True).unionByName(new, allowMissingColumns=True)
    return parts.groupBy("topic", "author_id").agg(
        F.max("score").alias("score"), F.max("rank").alias("rank"), F.max("previous_rank").alias("previous_rank"), F.sum(F.coalesce("new_retweets", F.lit(0))).alias("new_retweets")
    )


def begin_board(landed: DataFrame, typed_root: str) -> None:
    """Store what landed before the feed; doing so again changes nothing."""
    _store(landed, STORED_BEFORE, typed_root)


def run_influence_board(spark: SparkSession, landing_root: str, table: str, serving_location: str, typed_root: str, board_root: str, checkpoint: str,
                        available_now: bool = False, every: str = DEFAULT_EVERY, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the stream that takes landed feed files into the serving table and republishes the board.

    Call ``begin_board`` before.  Readers take the newest whole board (``read_board``).
    """
    ensure_table(spark, table, serving_location)

    def each(batch: DataFrame, number: int) -> None:
        refresh_batch(batch, table)
        _store(batch, number, typed_root)
        rows = _stored(spark, typed_root)
        kept = first_copies(rows).select("topic", "status_id", "landing_file", *SCORED).persist()  # read several times
        try:
            board = _board(kept, rows.where(F.col("batch") == STORED_BEFORE)).withColumn("version", F.lit(number))
            board.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(board_root)
        finally:
            kept.unpersist()

    writer = read_landing_stream(spark, landing_root, max_files_per_trigger).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()


def read_board(spark: SparkSession, board_root: str) -> DataFrame:
    """The newest published board."""
    return read_current_version(spark, board_root)
