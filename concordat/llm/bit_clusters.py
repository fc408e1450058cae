"""Cluster whole-number vectors around centroids, with exact distances counted on bit planes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from concordat.session import shared_dir

DIMENSIONS = 64
#: Components below this size keep every squared distance of two vectors within 64 bits.
LARGEST = 1 << 27

_ONES = np.uint64(1) << np.arange(DIMENSIONS, dtype=np.uint64)


def to_planes(vectors: np.ndarray) -> np.ndarray:
    """Bit planes of whole-number vectors of 64 components: one 64-bit number for each bit of the components.

    Component ``i`` has its bits at place ``i`` of all planes, in two's complement: the last plane holds the signs.
    """
    widest = int(np.abs(vectors).max(initial=0))
    if widest >= LARGEST:
        raise ArithmeticError(f"component {widest} is too large: squared distances would exceed 64 bits")
    bits = (vectors[:, None, :] >> np.arange(widest.bit_length() + 1)[None, :, None]) & 1
    return (bits.astype(np.uint64) * _ONES).sum(axis=2, dtype=np.uint64)


def weights(planes: int) -> np.ndarray:
    """What a bit of each plane counts; the sign plane counts negative."""
    powers = np.int64(1) << np.arange(planes, dtype=np.int64)
    powers[-1] *= -1
    return powers


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The vectors that ``to_planes`` packed."""
    bits = (planes[:, :, None] & _ONES) != 0
    return np.einsum("nbi,b->ni", bits, weights(planes.shape[1]))


def dot(planes: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Inner products of packed vectors with another one, or row by row with as many others.

    Two planes contribute the number of places where both have a bit, times the weights of both.
    """
    total = np.zeros(len(planes), np.int64)
    for a, own in enumerate(weights(planes.shape[1])):
        for b, its in enumerate(weights(other.shape[-1])):
            total += own * its * np.bitwise_count(planes[:, a] & other[..., b]).astype(np.int64)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each packed vector, ties to the smaller number, and the squared distance to it."""
    packed = [to_planes(c[None, :])[0] for c in centroids]
    own = dot(planes, planes)
    distances = np.stack([own - 2 * dot(planes, c) + dot(c[None, :], c) for c in packed], axis=1)
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(planes)), cluster]


def _blocks(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and planes of the rows of a list column, those with equally many planes together."""
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    starts = np.cumsum(lengths) - lengths
    for n in np.unique(lengths):
        at = np.flatnonzero(lengths == n)
        yield at, values[starts[at][:, None] + np.arange(n)]


def pack_vectors(vectors: DataFrame, scale: int, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``planes`` of every vector of exactly 64 finite components, each as ``floor(scale * x)``."""
    v = F.col("v")
    whole = v.isNotNull() & (F.size(v) == DIMENSIONS) & F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(whole)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.floor(scale * batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, DIMENSIONS))
                planes = to_planes(np.clip(values, -LARGEST, LARGEST).astype(np.int64))
                offsets = np.arange(len(planes) + 1, dtype=np.int32) * planes.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, planes.ravel().view(np.int64))], ["id", "planes"])

    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(pack, f"id {id_type}, planes array<bigint>")


def _next_centroids(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Assign all vectors and replace each centroid by its vectors' mean, rounded down; one without vectors stays."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
        for batch in batches:
            for _, planes in _blocks(batch.column(0)):
                cluster, _ = nearest(planes, centroids)
                vectors = from_planes(planes)
                for c in np.unique(cluster):
                    own = cluster == c
                    sums[c, :DIMENSIONS] += vectors[own].sum(axis=0)
                    sums[c, DIMENSIONS] += own.sum()
        cluster, place = np.nonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(place), pa.array(sums[cluster, place])], ["cluster", "place", "total"])

    # One number for each centroid and component comes back, whatever the number of vectors.
    totals = packed.select("planes").mapInArrow(add_up, "cluster long, place long, total long").groupBy("cluster", "place").agg(F.sum("total").alias("total"))
    sums = np.zeros((len(centroids), DIMENSIONS + 1), np.int64)
    for row in totals.collect():
        sums[row["cluster"], row["place"]] = row["total"]
    counts = sums[:, DIMENSIONS:]
    return np.where(counts > 0, sums[:, :DIMENSIONS] // np.maximum(counts, 1), centroids)


def cluster_vectors(
    vectors: DataFrame, k: int = 8, rounds: int = 10, scale: int = 1024, seed: int = 3, id_col: str = "vec_id", vector_col: str = "embedding"
) -> tuple[DataFrame, DataFrame]:
    """Group vectors around ``k`` centroids by squared Euclidean distance, in whole numbers throughout.

    Returns two tables. The first has the id, ``cluster`` and ``distance`` of every vector of exactly 64 components,
    none of them null or non-finite; other vectors take no part, and rows that repeat count as often as they occur. The
    second has ``cluster``, ``centroid``, ``size`` and ``inertia`` (its distances added up) of every centroid that has vectors.

    The first centroids are the vectors whose ids have the smallest SHA-256 with the seed; rows without an id come last
    there. With fewer vectors than ``k`` there are fewer centroids, and without any both tables are empty. Components of
    2**27 or more after scaling raise an error, because distances would exceed 64 bits; so does an inertia that exceeds them.
    """
    shared_dir(vectors.sparkSession)
    packed = pack_vectors(vectors, scale, id_col, vector_col).checkpoint()
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = packed.orderBy(lot.asc_nulls_last(), "planes").limit(k).collect()
    centroids = np.array([from_planes(np.array([r["planes"]], np.int64).view(np.uint64))[0] for r in first], np.int64).reshape(-1, DIMENSIONS)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _next_centroids(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.zeros((2, batch.num_rows), np.int64)
            for at, planes in _blocks(batch.column(1)):
                found[:, at] = nearest(planes, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[0].astype(np.int32)), pa.array(found[1])], [id_col, "cluster", "distance"])

    id_type = packed.schema["id"].dataType.simpleString()
    assigned = packed.mapInArrow(assign, f"`{id_col}` {id_type}, cluster int, distance long").checkpoint()
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("distance").alias("inertia"))
    rows = [(i, c.tolist()) for i, c in enumerate(centroids)]
    named = vectors.sparkSession.createDataFrame(rows, "cluster int, centroid array<long>")
    return assigned, named.join(sizes, "cluster")


def with_inertia(assigned: DataFrame, centroids: DataFrame) -> DataFrame:
    """Add to each vector its cluster's inertia, that of all clusters and the digest of its centroid."""
    total = F.sum("inertia").over(Window.partitionBy())  # over one row for each centroid
    digest = F.sha2(F.array_join("centroid", ","), 256)
    facts = centroids.select("cluster", F.col("inertia").alias("cluster_inertia"), total.alias("inertia"), digest.alias("centroid_sha256"))
    return assigned.join(F.broadcast(facts), "cluster").select(*[c for c in assigned.columns], "cluster_inertia", "inertia", "centroid_sha256")
