"""Choosing training text by importance resampling.

Two generative models give the probability of hashed words and word pairs: one
for text labelled as wanted, one for all text there is.  A document's
importance is the ratio of the two.  Gumbel noise on its logarithm, followed by
taking the k largest, draws k documents without replacement in proportion to
their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from echolens.llm.encoding import by_bytes
from echolens.llm.storage import stored

BUCKETS = 1 << 15
SMOOTHING = 30.0
LABELLED_ROWS = 20_000
FEW_ROWS = 1_000


def hashed_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The text's number and the bucket of every word and word pair; runs of other characters are words too."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"([^\p{L}\p{N}\s]+)", r" \1 ")
    lists = pc.utf8_split_whitespace(spaced)
    coded = lists.flatten().dictionary_encode()
    kinds = coded.dictionary.to_numpy(zero_copy_only=False)
    each = (pd.util.hash_array(kinds) if len(kinds) else np.zeros(0, np.uint64))[coded.indices.to_numpy(zero_copy_only=False)]
    doc = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    filled = pc.greater(pc.binary_length(coded.dictionary), 0).to_numpy(zero_copy_only=False)[coded.indices.to_numpy(zero_copy_only=False)]
    doc, each = doc[filled], each[filled]
    same = doc[1:] == doc[:-1]
    pairs = (each[:-1] * np.uint64(0x9E3779B97F4A7C15) + each[1:])[same] * np.uint64(0xBF58476D1CE4E5B9)
    grams = np.concatenate([each >> np.uint64(7), pairs >> np.uint64(20)]) % np.uint64(BUCKETS)
    return np.concatenate([doc, doc[1:][same]]), grams.astype(np.int64)


def gram_counts(docs: DataFrame) -> np.ndarray:
    """Counts in all text and in wanted text, over every row of ``docs`` (``text``, boolean ``wanted``)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for b in batches:
            at, wanted = 0, b.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for texts in by_bytes(pc.fill_null(b.column(0), "")):
                doc, grams = hashed_grams(texts)
                total[0] += np.bincount(grams, minlength=BUCKETS)
                total[1] += np.bincount(grams[wanted[at: at + len(texts)][doc]], minlength=BUCKETS)
                at += len(texts)
        some = np.flatnonzero(total[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[0, some]), pa.array(total[1, some])], names=["bucket", "raw", "wanted"])

    rows = docs.select("text", "wanted").mapInArrow(count, "bucket long, raw long, wanted long").groupBy("bucket").agg(F.sum("raw"), F.sum("wanted")).collect()
    total = np.zeros((2, BUCKETS))
    for bucket, raw, wanted in rows:  # as many rows as there are buckets, whatever the input
        total[:, bucket] = raw, wanted
    return total


def log_ratios(counts: np.ndarray) -> np.ndarray:
    """What each bucket adds to a document's log importance; the mean over wanted text is 0, so length alone gives no weight."""
    raw = (counts[0] + 1) / (counts[0] + 1).sum()
    wanted = counts[1] + raw * len(raw) * SMOOTHING
    wanted /= wanted.sum()
    ratio = np.log(wanted / raw)
    return ratio - (wanted * ratio).sum()


def importance(docs: DataFrame, labels: DataFrame, seed: int = 1) -> tuple[DataFrame, float]:
    """``doc_id`` and ``log_ratio`` of every document, and the share of labelled documents that are wanted.

    The model of wanted text is fitted to at most ``LABELLED_ROWS`` labelled
    documents, the model of all text to every document.
    """
    known = labels.where(F.col("wanted").isNotNull())
    share, wanted = known.agg(F.coalesce(F.avg(F.col("wanted").cast("int")), F.lit(1.0)), F.count_if("wanted")).first()
    some = known.where("wanted").where(F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 20)) < (1 << 20) * min(1.0, LABELLED_ROWS / max(wanted, 1)))
    some = F.broadcast(some.select(F.col("doc_id").alias("labelled")).distinct().limit(2 * LABELLED_ROWS))
    ratios = log_ratios(gram_counts(docs.join(some, F.col("doc_id") == F.col("labelled"), "left").select("text", F.col("labelled").isNotNull().alias("wanted"))))
    sent = docs.sparkSession.sparkContext.broadcast(ratios)
    out = StructType([docs.schema["doc_id"], StructField("log_ratio", DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for texts in by_bytes(pc.fill_null(b.column(1), "")):
                doc, grams = hashed_grams(texts)
                yield pa.RecordBatch.from_arrays([b.column(0).slice(at, len(texts)), pa.array(np.bincount(doc, sent.value[grams], len(texts)))], names=out.names)
                at += len(texts)

    return docs.select("doc_id", "text").mapInArrow(score, out), share


def kth_largest(rows: DataFrame, value: str, k: int) -> float:
    """The ``k``-th largest value of a column; ``k`` is from 1 to the number of rows.

    Ranges of values are counted and narrowed until few rows are left in the
    one that holds the k-th, so no task sorts the whole table.
    """
    low, high, within = rows.agg(F.min(value), F.max(value), F.count("*")).first()
    above = 0
    while within > FEW_ROWS and low < high:
        part = F.floor((F.col(value) - low) * (1000 / (high - low)))
        inside = rows.where(F.col(value).between(low, high)).groupBy(part).agg(F.count("*"), F.min(value), F.max(value)).collect()
        for _, within, low, high in sorted(inside, key=lambda r: -r[0]):
            if above + within >= k:
                break
            above += within
    if low == high:
        return low
    return rows.where(F.col(value).between(low, high)).orderBy(F.desc(value)).select(value).take(k - above)[-1][0]


def resample(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", share: float | None = None, seed: int = 1) -> DataFrame:
    """Draw documents by importance: a row for each with ``doc_id``, ``log_ratio`` and ``selected``.

    ``labels`` has ``doc_id`` and boolean ``wanted``.  ``share`` of all
    documents are drawn, by default as many as the labels want.  A null or
    empty text has the log ratio 0.  Without labels all documents are equal.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    scored, wanted = importance(rows, labels, seed)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(2**52)) + 0.5) / 2.0**52
    scored = stored(scored.withColumn("drawn_by", F.col("log_ratio") - F.log(-F.log(uniform))), "importance")
    k = round(scored.count() * (wanted if share is None else share))
    drawn = F.col("drawn_by") >= kth_largest(scored, "drawn_by", k) if k else F.lit(False)
    return scored.select("doc_id", "log_ratio", drawn.alias("selected"))
