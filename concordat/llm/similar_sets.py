"""Find sets that may be similar: shared keys, clusters of rows that share them, and bounded tiles."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from concordat.llm.texts import mix
from concordat.operators.components import connected_components

# Set elements of one tile; a task compares two tiles at most.
TILE_ELEMENTS = 2_000_000
# Nodes of a key up to which all its pairs are counted; longer keys are chained.
PAIRED_NODES = 256
# One more shared key is asked of similar sets for every so many of their elements.
ELEMENTS_A_KEY = 16


def part_keys(elements: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a sorted hash set such that two sets with a Jaccard similarity of ``percent`` share one.

    The hash range is cut into more parts than two similar sets can have different elements, so at
    least one part is equal in both. Sets are banded by size, because the number of parts must be the
    same for both: a set takes part in its own band and in that of its smallest possible partner.
    There are half as many parts more, so similar sets have several equal ones, and a set's emptiest
    parts get no key as long as they are too few to be all of these: what unrelated texts have in
    common are parts of one or two frequent elements.
    """
    n, keys = len(elements), []
    for band in {_band(n), _band(max(1, -(-n * percent // 100)))}:
        most = _edge(band + 1) - 1  # elements of the smaller set at most
        different = most * (100 - percent) // percent
        parts = different * 3 // 2 + 1
        part = ((elements >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
        edges = np.searchsorted(part, np.arange(parts + 1))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(mix(elements), out=sums[1:])
        own = mix(sums[edges[1:]] - sums[edges[:-1]] + mix(np.arange(parts, dtype=np.uint64) + np.uint64(band << 32)))
        filled = np.diff(edges)
        keys.append(own[filled >= np.sort(filled)[parts - different - 1]])
    return np.concatenate(keys)


def prefix_length(size: int, percent: int) -> int:
    """So many of its first elements, in an order common to all sets, that a similar set must have
    one of them among its own first elements."""
    return size - -(-size * percent // 100) + 1


def key_length(size: int, percent: int) -> int:
    """So many of its first elements that a similar set shares ``1 + size // ELEMENTS_A_KEY`` of them, ``size`` being the smaller one's."""
    return prefix_length(size, percent) + size // ELEMENTS_A_KEY


def _edge(band: int) -> int:
    """The smallest set size of a band; bands grow by half."""
    return math.ceil(1.5**band)


def _band(n: int) -> int:
    band = int(math.log(n, 1.5))
    while _edge(band) > n:
        band -= 1
    while _edge(band + 1) <= n:
        band += 1
    return band


def first_of_each(nodes: np.ndarray) -> np.ndarray:
    """Which places of an array hold a value for the first time."""
    found = np.zeros(len(nodes), bool)
    found[np.unique(nodes, return_index=True)[1]] = True
    return found


def clusters(keyed: DataFrame, nodes: DataFrame, percent: int, counted: bool = False) -> DataFrame:
    """Groups of nodes joined by shared keys: ``node``, ``cluster``, and ``part`` of ``parts`` of its cluster.

    ``keyed`` has ``node`` (a number), ``size`` and ``keys``, and may repeat a node or hold it without keys beside a
    row that has them; ``nodes`` has each node once, with its ``size``. Nodes without a partner are left out. The nodes
    of a key are chained by size, and the chain is cut where sizes differ too much for a similarity of
    ``percent``: nothing on one side can then be similar to anything on the other. Spark sorts and
    streams the three numbers of each entry, so a key may have any number of nodes.

    With ``counted``, keys are a set's first ``key_length`` elements, and sets that share fewer of them than similar sets
    must are not joined by keys of few nodes. Otherwise chance keys join ever more of a growing corpus to one cluster.
    """
    postings = keyed.select("node", "size", F.explode("keys").alias("key"))
    by_size = Window.partitionBy("key").orderBy("size", "node")
    if counted and percent * ELEMENTS_A_KEY > 100:  # below, similar sets may share fewer elements than that
        edges = _counted_pairs(postings, by_size, percent)
    else:
        chained = postings.select("node", "size", F.lag("node").over(by_size).alias("before"), F.lag("size").over(by_size).alias("less"))
        edges = chained.where((F.col("node") != F.col("before")) & (F.col("less") * 100 >= F.col("size") * percent))
    found = connected_components(edges, "node", "before")
    members = found.withColumnRenamed("component", "cluster").join(nodes.select("node", "size"), "node")
    parts = members.groupBy("cluster").agg(F.ceil(F.sum("size") / TILE_ELEMENTS).cast("int").alias("parts"))
    return members.join(parts, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).checkpoint()


def _counted_pairs(postings: DataFrame, by_size: WindowSpec, percent: int) -> DataFrame:
    """Pairs of nodes (``node``, ``before``) that share enough keys of few nodes, and the chains of all other keys."""
    beside = postings.select("*", F.lag("node").over(by_size).alias("last"), F.lead("node").over(by_size).alias("next"))
    held = beside.where("(last IS NULL AND next IS NOT NULL) OR last != node")  # each node once, and no key of one entry
    whole = by_size.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    others = F.collect_list(F.struct(F.col("node").alias("before"), F.col("size").alias("less"))).over(by_size.rowsBetween(1 - PAIRED_NODES, -1))
    held = held.select("node", "size", others.alias("others"), (F.count(F.lit(1)).over(whole) > PAIRED_NODES).alias("chained"))
    pairs = held.select("node", "size", "chained", F.inline(F.when(F.col("chained"), F.slice(F.reverse("others"), 1, 1)).otherwise(F.col("others"))))
    pairs = pairs.where(F.col("less") * 100 >= F.col("size") * percent).groupBy("node", "before")
    needed = 1 + F.floor(F.min("less") / ELEMENTS_A_KEY)
    return pairs.agg(F.max("chained").alias("chained"), F.count(F.lit(1)).alias("n"), needed.alias("needed")).where("chained OR n >= needed")


def in_tiles(members: DataFrame) -> DataFrame:
    """Deal a cluster's members (``part``, ``parts``) to tiles such that every two of them meet in one.

    A cluster of one part is one tile. In larger ones, each pair of parts is a tile.
    """
    pairs = F.expr("transform(filter(sequence(0, parts - 1), q -> parts = 1 or q != part), q -> cast(least(part, q) as long) * parts + greatest(part, q))")
    return members.withColumn("tile", F.explode(pairs))
