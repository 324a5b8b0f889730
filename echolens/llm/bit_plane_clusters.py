"""Clustering vectors around centroids with bit planes.

Components become integers, counted from the smallest one in the table.  Bit i of
all 64 components of a vector is packed into one 64-bit number, its plane i.  The dot product of
two vectors is then the sum of 2 ** (i + j) times the number of bits set in both
plane i of the one and plane j of the other; distances follow from dot products.
All values are exact integers, so the result does not depend on how rows are
spread over tasks.

Each round reads the packed vectors once.  A task adds up the members of each
cluster by itself, so that a shuffle moves a few sums a task and none of the vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echolens.llm.storage import stored

COMPONENTS = 64
SCALE = 1024
LARGEST = 1 << 26  # squared distances of larger components may not fit 64 bits
ROWS_AT_ONCE = 16_384


def packed(values: np.ndarray, planes: int) -> np.ndarray:
    """The bit planes of rows of 64 integers from 0 to 2 ** ``planes`` - 1, one unsigned number each."""
    bits = (values[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little").view("<u8")[:, :, 0]


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The dot product of each packed vector of ``left`` with each one of ``right``."""
    out = np.zeros((len(left), len(right)), np.int64)
    for i in range(left.shape[1]):
        for j in range(right.shape[1]):
            out += np.bitwise_count(left[:, i, None] & right[None, :, j]).astype(np.int64) << (i + j)
    return out


def squared_lengths(rows: np.ndarray) -> np.ndarray:
    """The dot product of each packed vector with itself."""
    out = np.zeros(len(rows), np.int64)
    for i in range(rows.shape[1]):
        for j in range(rows.shape[1]):
            out += np.bitwise_count(rows[:, i] & rows[:, j]).astype(np.int64) << (i + j)
    return out


def nearest(rows: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed vector, the first of several, and its squared distance."""
    distances = squared_lengths(rows)[:, None] - 2 * dot_products(rows, centroids) + squared_lengths(centroids)[None, :]
    cluster = distances.argmin(1)
    return cluster, distances[np.arange(len(rows)), cluster]


def member_sums(rows: np.ndarray, cluster: np.ndarray, clusters: int) -> np.ndarray:
    """The sum of each cluster's packed vectors, component by component."""
    bits = np.unpackbits(np.ascontiguousarray(rows).view(np.uint8).reshape(len(rows), -1, 8), axis=2, bitorder="little")
    counts = np.stack([bits[cluster == c].sum(0, dtype=np.int64) for c in range(clusters)])
    return (counts << np.arange(rows.shape[1])[None, :, None]).sum(1)


def rows_of(planes: pa.Array, count: int) -> np.ndarray:
    """Packed vectors of an Arrow list column."""
    return planes.flatten().to_numpy().view(np.uint64).reshape(-1, count)


def whole_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and the integer components of all vectors that can take part."""
    x = F.col(embedding).cast("array<double>")
    usable = (F.size(x) == COMPONENTS) & F.forall(x, lambda v: F.coalesce(F.abs(v) < LARGEST / SCALE, F.lit(False)))  # false for NaN and infinity too
    return vectors.where(F.coalesce(usable, F.lit(False))).select(F.col(vec_id).alias("vec_id"), F.transform(x, lambda v: F.floor(v * SCALE)).alias("values"))


def cluster(vectors: DataFrame, clusters: int = 8, rounds: int = 10, seed: int = 3, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """Each vector's ``cluster``, its squared ``distance`` from the centroid, and figures of its cluster.

    Components count as ``floor(1024 * x)``.  The first centroids are the vectors whose
    ids have the smallest digests, by ``seed``.  ``rounds`` times, every vector goes to the
    nearest centroid (ties: the first), and each centroid moves to the floor of its
    members' mean; one without members stays.  Then vectors are assigned once more.

    Vectors that are null, do not have 64 components or hold a null, NaN, infinite or
    very large component (65,536 or more) are left out.  Equal rows count and are returned as often
    as they occur.  With fewer vectors than ``clusters``, each row is a first centroid.
    Columns other than these two are not used.
    """
    whole = whole_vectors(vectors, vec_id, embedding)
    low, high = whole.agg(F.min(F.array_min("values")), F.max(F.array_max("values"))).first()
    if low is None:
        return whole.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in {"cluster": "int", "distance": "long", "cluster_inertia": "long", "inertia": "long", "centroid_sha256": "string"}.items()))
    planes = max(int(high - low).bit_length(), 1)

    def packing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                found = packed(part.column(1).flatten().to_numpy().reshape(-1, COMPONENTS) - low, planes)
                ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * planes)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.ListArray.from_arrays(ends, pa.array(found.reshape(-1).view(np.int64)))], names=["vec_id", "planes"])

    kind = whole.schema["vec_id"].dataType.simpleString()
    rows = stored(whole.mapInArrow(packing, f"vec_id {kind}, planes array<long>"), "bit-planes")
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = whole.orderBy(order, "values").limit(clusters).collect()
    centroids = np.array([r["values"] for r in first], np.int64) - low

    def added_up(batches: Iterator[pa.RecordBatch], places: np.ndarray) -> Iterator[pa.RecordBatch]:
        """Members and sums of each cluster over one task's vectors."""
        count, sums = np.zeros(len(places), np.int64), np.zeros((len(places), COMPONENTS), np.int64)
        for b in batches:
            for at in range(0, len(b), ROWS_AT_ONCE):
                part = rows_of(b.column(0).slice(at, ROWS_AT_ONCE), planes)
                number, _ = nearest(part, places)
                count += np.bincount(number, minlength=len(places))
                sums += member_sums(part, number, len(places))
        table = np.concatenate([count[:, None], sums], 1)
        at = np.indices(table.shape).reshape(2, -1)
        yield pa.RecordBatch.from_arrays([pa.array(at[0]), pa.array(at[1]), pa.array(table.ravel())], names=["cluster", "component", "total"])

    for _ in range(rounds):
        places = packed(centroids, planes)
        partial = rows.select("planes").mapInArrow(lambda b, p=places: added_up(b, p), "cluster long, component long, total long")
        table = np.zeros((len(centroids), COMPONENTS + 1), np.int64)
        for r in partial.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect():  # 65 numbers a cluster
            table[r["cluster"], r["component"]] = r["total"]
        filled = table[:, 0] > 0
        centroids[filled] = table[filled, 1:] // table[filled, :1]

    places = packed(centroids, planes)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in (centroids + low).tolist()]

    def assigning(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for at in range(0, len(b), ROWS_AT_ONCE):
                part = b.slice(at, ROWS_AT_ONCE)
                number, distance = nearest(rows_of(part.column(1), planes), places)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(number.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"])

    assigned = stored(rows.mapInArrow(assigning, f"vec_id {kind}, cluster int, distance long"), "clusters")
    inertia = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row a cluster
    of = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("cluster") + 1)
    return assigned.select("vec_id", "cluster", "distance", of([inertia.get(c, 0) for c in range(len(centroids))]).cast("long").alias("cluster_inertia"), F.lit(sum(inertia.values())).cast("long").alias("inertia"), of(digests).alias("centroid_sha256"))
