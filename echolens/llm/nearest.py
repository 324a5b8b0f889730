"""Nearest neighbours by multi-index hashing.

Vectors become binary codes: a rotation learned on a bounded sample turns them
so that their signs lose little, and each sign is a bit.  A code is split into
substrings of 8 bits, and each substring has an index of its own.  If two codes
differ in at most r bits, then one of their m substrings differs in at most r/m
bits, so probing every index that far finds every code within r bits.  Those
are ranked by the exact distance between the original vectors.

Rows are indexed in blocks of bounded size.  Blocks of queries visit all of
them, and each query's best finds are merged at the end.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from echolens.llm.storage import stored

SAMPLE_ROWS = 8_000
BLOCK_ROWS = 16_384
BLOCK_QUERIES = 16_384
COVERED = 0.99
NEAR_BYTES = [np.argsort(np.bitwise_count(np.arange(256, dtype=np.uint8) ^ np.uint8(v)), kind="stable") for v in range(256)]
WITHIN = [1, 9, 37, 93, 163, 219, 247, 255, 256]  # bytes that differ in at most 0, 1, ... 8 bits from a given one


@dataclass
class Codes:
    """Turns vectors into codes: ``centre`` is taken off, ``turn`` rotates; ``radius`` is how far to search."""

    centre: np.ndarray
    turn: np.ndarray
    radius: int = 0

    def of(self, x: np.ndarray) -> np.ndarray:
        return np.packbits((x - self.centre) @ self.turn > 0, axis=1)


def learn_codes(sample: np.ndarray, k: int, covered: float = COVERED, rounds: int = 20, seed: int = 1) -> Codes:
    """Fit the rotation, then the radius within which ``covered`` of the sample's true neighbours lie.

    Neighbours in a sample are further away than in all rows, so the radius errs on the wide side.
    """
    rng, centre = np.random.default_rng(seed), sample.mean(0)
    x = sample - centre
    main = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, : min(64, x.shape[1])]
    x, turn = x @ main, np.linalg.qr(rng.normal(size=(main.shape[1],) * 2))[0]
    for _ in range(rounds):  # the rotation that brings the vectors closest to their signs
        u, _, v = np.linalg.svd(np.sign(x @ turn).T @ x)
        turn = (u @ v).T
    codes = Codes(centre, main @ turn)
    some = sample[rng.permutation(len(sample))[:300]]
    bits, seen = codes.of(some), codes.of(sample)
    distance = ((some * some).sum(1)[:, None] - 2 * some @ sample.T) + (sample * sample).sum(1)
    best = np.argsort(distance, 1)[:, : k + 1]
    apart = np.bitwise_count(bits[:, None] ^ seen[best]).sum(-1)
    codes.radius = int(np.quantile(apart, covered, method="higher"))
    return codes


class BlockIndex:
    """The substring indexes of one block of rows."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: Codes):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors, self.codes = ids[order], vectors[order], codes
        self.bits = codes.of(self.vectors)
        self.rows = [np.argsort(self.bits[:, s], kind="stable") for s in range(self.bits.shape[1])]
        self.starts = [np.searchsorted(self.bits[r, s], np.arange(257)) for s, r in enumerate(self.rows)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """The rows whose codes differ from ``code`` in at most ``radius`` bits."""
        marked = np.zeros(len(self.ids), bool)
        for s, (rows, starts) in enumerate(zip(self.rows, self.starts, strict=True)):
            for v in NEAR_BYTES[code[s]][: WITHIN[min(8, radius // len(code))]]:
                marked[rows[starts[v]: starts[v + 1]]] = True
        found = np.flatnonzero(marked)
        return found[np.bitwise_count(self.bits[found] ^ code).sum(1) <= radius]

    def nearest(self, query_id: int, query: np.ndarray, code: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest rows but the query's own; the search widens until it has so many."""
        radius, most = self.codes.radius, 8 * len(code)
        while True:
            found = self.within(code, radius)
            found = found[self.ids[found] != query_id]
            if len(found) >= k or radius >= most:
                break
            radius = min(most, radius + len(code))
        distance = np.sqrt(((self.vectors[found] - query) ** 2).sum(1))
        best = np.argsort(distance, kind="stable")[:k]  # rows stand by id, so ties go to the smaller one
        return self.ids[found[best]], distance[best]


def as_matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(len(column), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, row_id: str = "vec_id", vector: str = "embedding",
                       block_rows: int = BLOCK_ROWS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` to each row of ``queries`` by Euclidean distance.

    Returns ``query_id``, ``rank`` from 1, the found row's id as ``vec_id``, and
    the distance as ``score``; ties go to the smaller id, and a query doesn't
    find itself.  Both tables have the same two columns.  Vectors that are null
    or zero, hold a null, NaN or infinity, or differ in length from most others
    take no part.  Queries without candidates have no rows.
    """
    def usable(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(row_id).alias("id"), F.col(vector).cast("array<double>").alias("v"))
        finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        return rows.where(F.col("id").isNotNull() & finite & F.exists("v", lambda x: x != 0))

    rows, asked = usable(vectors), usable(queries)
    widths = {r["n"]: r["count"] for r in rows.groupBy(F.size("v").alias("n")).count().collect()}
    width = max(widths, key=lambda n: (widths[n], n), default=0)
    total = widths.get(width, 0)
    out = "query_id long, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows, asked = rows.where(F.size("v") == width), asked.where(F.size("v") == width)
    sample = rows.where(F.rand(1) < 1.2 * SAMPLE_ROWS / total).limit(SAMPLE_ROWS).toArrow() if total > SAMPLE_ROWS else rows.toArrow()
    codes = vectors.sparkSession.sparkContext.broadcast(learn_codes(as_matrix(sample["v"]), k))

    blocks, visits = ceil(total / block_rows), max(1, ceil(asked.count() / block_queries))
    each = lambda df, own, n, other, m: df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long"))))
    left, right = each(rows, "block", blocks, "visit", visits), each(asked, "visit", visits, "block", blocks)

    def search(data: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(data) and len(wanted):
            index = BlockIndex(data["id"].to_numpy(), as_matrix(data["v"]), codes.value)
            q = as_matrix(wanted["v"])
            for i, x, code in zip(wanted["id"].to_pylist(), q, codes.value.of(q), strict=True):
                ids, distance = index.nearest(i, x, code, k)
                found.append((np.full(len(ids), i), ids, distance))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    best = left.groupBy("block", "visit").cogroup(right.groupBy("block", "visit")).applyInArrow(search, out)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return stored(best, "neighbours").withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
