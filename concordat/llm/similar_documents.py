"""Link documents by the Jaccard similarity of their word n-grams, count the links and group what is linked."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField

from concordat.llm.line_dedup import rarest_first, shingle_rarity
from concordat.llm.similar_sets import clusters, first_of_each, in_tiles, key_length, part_keys
from concordat.llm.texts import NOT_SPACE, mix, shingle_set, text_bytes, with_columns, word_hashes
from concordat.operators.components import connected_components
from concordat.operators.shape import bounded_broadcast
from concordat.session import shared_dir

SIGNATURE_BITS = 1024


def group_similar(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document ``n_shingles``, ``component_id``, the smallest id reachable over links, and ``n_links``.

    Two documents are linked if their sets of ``words``-word shingles have a Jaccard similarity of
    ``percent`` or more. A text of fewer words is one shingle; one without words is linked with nothing.
    ``n_links`` is the number of other documents that a document is linked to. Ids are numbers and
    expected to be unique.

    Equal sets are merged first and counted as often as they occur. Sets that share a key form clusters, which are cut into tiles of
    bounded size and compared there. From a similarity of 0.9 on, keys are hashes of parts of a set
    (see ``part_keys``); below it such parts would be too small to tell texts apart, and a set's rarest
    shingles are its keys.
    """
    shared_dir(docs.sparkSession)
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs, text_col) if percent < 90 else None)

    def keys_of(s: np.ndarray) -> np.ndarray:
        return part_keys(s, percent) if rarity.value is None else rarest_first(s, rarity.value)[: key_length(len(s), percent)]

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def digest(column: pa.Array) -> list[pa.Array]:
        found = list(_sets(column, words))
        digests = [int(mix(np.array([mix(s).sum(dtype=np.uint64) + np.uint64(len(s))])).view(np.int64)[0]) if len(s) else None for s in found]
        # Of equal sets in this slice, only the first one needs keys.
        first = first_of_each(np.array([d or 0 for d in digests], np.int64))
        keys = [keys_of(s).view(np.int64) if len(s) and new else None for s, new in zip(found, first, strict=True)]
        return [pa.array(map(len, found), pa.int64()), pa.array(digests, pa.int64()), pa.array(keys, pa.list_(pa.int64()))]

    fields = [StructField("size", LongType()), StructField("digest", LongType()), StructField("keys", ArrayType(LongType()))]
    sets = with_columns(texts, "text", fields, digest).drop("text").checkpoint()
    distinct = sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("size").alias("size")).checkpoint()
    members = clusters(sets.withColumnRenamed("digest", "node"), distinct.select(F.col("digest").alias("node"), "size"), percent, counted=percent < 90)
    named = distinct.select(F.col("node").alias("id"), "copies", F.col("digest").alias("node"))
    wanted = bounded_broadcast(members.join(named, "node").select("id", "copies", "cluster", "part", "parts"), rows=members.count())
    elements = with_columns(texts.join(wanted, "id"), "text", [StructField("elements", BinaryType())], lambda t: [pa.array([s.tobytes() for s in _sets(t, words)], pa.binary())])
    tiles = in_tiles(elements.drop("text")).groupBy("cluster", "tile")
    links = tiles.applyInPandas(lambda rows: link_tile(rows, percent), "id long, other long, n long").checkpoint()
    groups = connected_components(links, "id", "other").join(links.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n")), "node")
    named = distinct.select("digest", "node", "copies").join(groups, "node", "left")
    named = named.select("digest", F.coalesce("component", "node").alias("component"), (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n"))
    return sets.join(named, "digest", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"), F.coalesce("n", F.lit(0)).cast("long").alias("n_links")
    )


def _sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    hashes, edges = word_hashes(*text_bytes(texts), NOT_SPACE)
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        yield shingle_set(hashes[a:b], words)


def link_tile(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each linked set of a tile, another one of its group and ``n``, the documents it is linked to here.

    Every pair is compared in one tile only: two sets of the same part in the tile that joins their
    part with the next one. Sets are ordered by size, so possible partners lie side by side. Each has
    a signature of 1,024 bits for the elements that it shares with any other set of the tile; every
    bit that differs is an element that only one of two sets has, which bounds their overlap from
    above. With no more such elements than bits the bound is exact, otherwise what passes is counted.
    """
    order = np.argsort([len(e) for e in rows["elements"]], kind="stable")
    rows = rows.iloc[order]
    sizes = np.array([len(e) // 8 for e in rows["elements"]])
    ids, copies, part, parts = (rows[c].to_numpy() for c in ("id", "copies", "part", "parts"))
    paired = rows["tile"].to_numpy() // parts + rows["tile"].to_numpy() % parts - part
    whole = paired == (part + 1) % parts
    sets, n_shared = _shared_elements(np.frombuffer(b"".join(rows["elements"]), np.uint64), sizes)
    known = np.array([len(s) for s in sets])
    signatures = np.zeros((len(sets), SIGNATURE_BITS // 8), np.uint8)
    for i, s in enumerate(sets):
        bits = np.zeros(SIGNATURE_BITS, bool)
        bits[s % SIGNATURE_BITS] = True
        signatures[i] = np.packbits(bits)
    signatures = np.ascontiguousarray(signatures.view(np.uint64).T)
    group, n, own = np.arange(len(sets)), np.zeros(len(sets), np.int64), np.zeros(n_shared, bool)
    for i, size in enumerate(sizes):
        after = slice(i + 1, np.searchsorted(sizes, size * 100 // percent, side="right"))
        differ = np.bitwise_count(signatures[:, after] ^ signatures[:, i : i + 1]).sum(axis=0, dtype=np.int32)
        needed = -(-percent * (size + sizes[after]) // (100 + percent))
        found = i + 1 + np.flatnonzero(((known[i] + known[after] - differ) // 2 >= needed) & (whole[i] | (part[after] != part[i])))
        if len(found) and n_shared > SIGNATURE_BITS:
            own[sets[i]] = True
            starts = np.cumsum(known[found]) - known[found]
            both = np.add.reduceat(own[np.concatenate([sets[j] for j in found])], starts, dtype=np.int64)
            own[sets[i]] = False
            found = found[both >= needed[found - i - 1]]
        n[i] += copies[found].sum()
        n[found] += copies[i]
        apart = np.unique(group[found][group[found] != group[i]])
        if len(apart):
            group[np.isin(group, apart)] = group[i]
    linked = n > 0
    return pd.DataFrame({"id": ids[linked], "other": ids[group[linked]], "n": n[linked]})


def _shared_elements(elements: np.ndarray, sizes: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Of each set, the elements that other sets have too, numbered from 0, and how many there are in all."""
    _, codes, counts = np.unique(elements, return_inverse=True, return_counts=True)
    shared = counts > 1
    numbers = np.cumsum(shared) - 1
    keep = shared[codes]
    ends = np.cumsum(np.add.reduceat(keep, np.cumsum(sizes) - sizes, dtype=np.int64))
    return np.split(numbers[codes[keep]], ends[:-1]), int(shared.sum())
