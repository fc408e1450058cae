"""Exact nearest vectors by integer inner product, with a KD-tree per shard of the data."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows of a shard (one tree) and of a block of queries, on average; a task holds one of each.
SHARD_ROWS = 8192
LEAF_ROWS = 512


class KdTree:
    """Vectors in leaves made by median splits of the widest dimension, with a tight box around each leaf.

    Rows must come in the order in which ties are decided. Splits are by rank, so any number of
    equal vectors is spread over leaves.
    """

    def __init__(self, vectors: np.ndarray):
        leaves, todo = [], [np.arange(len(vectors))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF_ROWS:
                leaves.append(np.sort(rows))
                continue
            own = vectors[rows]
            widest = int(np.argmax(own.max(axis=0) - own.min(axis=0)))
            order = np.argpartition(own[:, widest], len(rows) // 2)
            todo += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.leaves = leaves
        self.vectors = vectors
        self.low = np.stack([vectors[x].min(axis=0) for x in leaves])
        self.high = np.stack([vectors[x].max(axis=0) for x in leaves])

    def search(self, queries: np.ndarray, k: int, floor: np.ndarray, skip: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each query the ``k`` best rows, highest score first and ties to the smaller row, and their scores.

        ``floor`` is a score that the k-th best of all shards surely reaches; ``skip`` is each query's own
        row here, or -1. Each query meets its leaves in the order of their boxes' bounds, until no
        bound reaches its k-th score; queries that are at the same leaf are scored together. If
        there are fewer than ``k`` rows, row ``NONE`` fills up.
        """
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(bounds, axis=1, kind="stable")[:, ::-1]
        rows = np.full((len(queries), k), NONE)
        scores = np.full((len(queries), k), lowest(queries.dtype))
        for step in range(len(self.leaves)):
            leaf = order[:, step]
            open_ = bounds[np.arange(len(queries)), leaf] >= np.maximum(floor, scores[:, -1])
            if not open_.any():
                break
            for x in np.unique(leaf[open_]):
                at, members = np.flatnonzero(open_ & (leaf == x)), self.leaves[x]
                found = np.hstack([scores[at], queries[at] @ self.vectors[members].T])
                owners = np.hstack([rows[at], np.tile(members, (len(at), 1))])
                own = owners == skip[at, None]
                found[own], owners[own] = lowest(queries.dtype), NONE
                best = np.lexsort((owners, -found), axis=1)[:, :k]
                scores[at], rows[at] = (np.take_along_axis(x, best, axis=1) for x in (found, owners))
        return rows, scores


#: No row; it comes after all others.
NONE = np.int64(1 << 62)


def lowest(kind: np.dtype) -> float | int:
    """A score below all others, which can be negated."""
    return -np.inf if kind == np.float64 else -np.iinfo(np.int64).max


def exact_kind(width: int, *vectors: pd.Series) -> type:
    """A number type in which inner products of whole-number vectors are exact: floating point, which is faster, if it can be."""
    largest = [max((int(np.abs(v).max()) for v in x if len(v)), default=0) for x in vectors]
    if (most := width * largest[0] * largest[1]) >= 1 << 63:
        raise ArithmeticError("inner products of these vectors may exceed 64 bits")
    return np.float64 if most < 1 << 53 else np.int64


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query row its ``k`` highest inner products with all other rows.

    Components become ``floor(scale * x)`` first. Vectors that are null or hold null or non-finite
    components take no part; shorter ones, empty ones too, count as filled up with zeros. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Ids are expected
    to be unique: rows with a query's own id are never its results. Vectors so long that a score could
    exceed 64 bits raise an error.

    Data and queries are cut into blocks by hash and every block of queries meets every shard in
    a task of its own. The first shard is searched first; the k-th scores found there are passed on,
    so the other shards skip all boxes that can't do better.
    """
    valid = F.col("v").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v"), is_query.alias("is_query")).where(valid)
    rows = rows.select("id", "is_query", F.transform("v", lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))).alias("v"))
    total, asked = vectors.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    shards, blocks = max(1, round(total / SHARD_ROWS)), max(1, round(asked / SHARD_ROWS))
    # New names for the columns, because queries and data are grouped together below.
    queries = rows.where("is_query").select(F.col("id").alias("id"), F.col("v").alias("v"), F.pmod(F.xxhash64("id"), F.lit(blocks)).alias("block"))
    data = rows.select("id", "v", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(shards)).alias("shard"))
    data = data.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        held = held.sort_values("id", ignore_index=True)
        width = max(asked["v"].map(len).max(), held["v"].map(len).max(), 1)
        ids = held["id"].to_numpy()
        at = np.minimum(np.searchsorted(ids, asked["id"]), len(ids) - 1)
        own = np.where(ids[at] == asked["id"], at, -1)
        kind = exact_kind(width, asked["v"], held["v"])
        floor = np.array([lowest(kind) if pd.isna(f) else kind(int(f)) for f in asked["floor"]], kind)
        rows, scores = KdTree(_matrix(held["v"], width, kind)).search(_matrix(asked["v"], width, kind), k, floor, own)
        query, place = np.nonzero(rows != NONE)
        return pd.DataFrame({"query_id": asked["id"].to_numpy()[query], "vec_id": ids[rows[query, place]], "score": scores[query, place].astype(np.int64)})

    result = "query_id long, vec_id long, score long"
    # A floor is whole, but text: as a number, pandas would round it where some are missing.
    uninformed = queries.withColumn("floor", F.lit(None).cast("string"))
    first = uninformed.groupBy("block").cogroup(data.where("shard = 0").groupBy("block")).applyInPandas(search, result)
    if shards > 1:
        first = first.checkpoint()
        floors = first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n")).where(F.col("n") == k)
        informed = queries.join(floors.select(F.col("query_id").alias("id"), F.col("floor").cast("string")), "id", "left")
        informed = informed.withColumn("shard", F.explode(F.sequence(F.lit(1), F.lit(shards - 1))))
        rest = informed.groupBy("block", "shard").cogroup(data.where("shard > 0").groupBy("block", "shard")).applyInPandas(search, result)
        first = first.unionByName(rest)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def _matrix(vectors: pd.Series, width: int, kind: type) -> np.ndarray:
    out = np.zeros((len(vectors), width), kind)
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out
