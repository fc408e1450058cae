"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat.session import shared_dir


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """The smallest node of its component for every node that has an edge: ``node``, ``component``.

    Nodes are numbers; edges have no direction, and null ends, loops and repeats don't matter. Each
    round links every node's larger neighbours, then its smaller ones, to its smallest neighbour,
    until all edges are stars around the smallest nodes; the number of rounds grows with the
    logarithm of the component size. Neighbours are only aggregated and joined, never gathered, so a
    node may have any number of them. Every round is written to the shared folder.
    """
    shared_dir(edges.sparkSession)
    stars = edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
    stars = stars.where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct().checkpoint()
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        stars = smaller.select("e.*").where("u != v").distinct().checkpoint()
        state = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
    found = stars.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
