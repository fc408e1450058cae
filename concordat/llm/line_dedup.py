"""Remove lines that repeat earlier lines of the corpus exactly or nearly."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from concordat.llm.similar_sets import clusters, first_of_each, in_tiles, prefix_length
from concordat.llm.texts import NOT_SPACE, mix, shingle_hashes, slices, text_bytes, word_hashes
from concordat.operators.shape import bounded_broadcast, measured
from concordat.session import shared_dir

SHINGLE_WORDS = 5
PERCENT = 80
RARITY_BITS = 17
# Bits of the hash by which lines are looked up in a bitmap (16 MB).
PLACE_BITS = 27
# Shingles of small clusters that are compared in one call, on average.
CALL_ELEMENTS = 250_000


def line_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of all lines, each line's first word (and the end), its text's index and its number."""
    data, offsets = text_bytes(texts)
    breaks = np.flatnonzero(data == 10)
    starts = np.concatenate([offsets[:-1], breaks + 1])
    owner = np.concatenate([np.arange(len(texts)), np.searchsorted(offsets, breaks, side="right") - 1])
    order = np.lexsort((starts, owner))
    starts, owner = starts[order], owner[order]
    number = np.arange(len(owner)) - np.searchsorted(owner, owner)
    hashes, edges = word_hashes(data, np.append(starts, len(data)), NOT_SPACE)
    return hashes, edges, owner, number


def shingle_rarity(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How often the shingles of each of 2**17 hash ranges occur in all lines of all documents.

    A shingle's count is at most that of its range, so common passages stand out at any corpus size.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << RARITY_BITS, np.int64)
        for batch in batches:
            for part in slices(batch, 0):
                hashes, edges, _, _ = line_words(part.column(0))
                line = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
                whole = line[: -SHINGLE_WORDS + 1] == line[SHINGLE_WORDS - 1 :]
                total += np.bincount(_range(shingle_hashes(hashes, SHINGLE_WORDS)[whole]), minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["range", "n"])

    counts = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "range long, n long").groupBy("range").agg(F.sum("n").alias("n")).toPandas()
    rarity = np.zeros(1 << RARITY_BITS, np.int64)
    rarity[counts["range"]] = counts["n"]
    return rarity


def _range(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - RARITY_BITS)).astype(np.int64)


def rarest_first(shingles: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Order distinct shingles by rarity, the same way in every set."""
    return shingles[np.lexsort((shingles, rarity[_range(shingles)]))]


def line_sets(hashes: np.ndarray, edges: np.ndarray, rarity: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of all lines, line by line and the rarest first; the lines that have any, and how many."""
    line = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    whole = line[: -SHINGLE_WORDS + 1] == line[SHINGLE_WORDS - 1 :]
    shingles, line = shingle_hashes(hashes, SHINGLE_WORDS)[whole], line[: -SHINGLE_WORDS + 1][whole]
    order = np.lexsort((shingles, rarity[_range(shingles)], line))
    shingles, line = shingles[order], line[order]
    fresh = np.ones(len(line), bool)
    fresh[1:] = (shingles[1:] != shingles[:-1]) | (line[1:] != line[:-1])
    return shingles[fresh], *np.unique(line[fresh], return_counts=True)


def by_rarity(words: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """A line's distinct shingles, the rarest first."""
    return rarest_first(np.unique(shingle_hashes(words, SHINGLE_WORDS)), rarity)


def short_lines(hashes: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lines that have words, but too few for a shingle, and for each the hash of all its words."""
    lengths = np.diff(edges)
    short = np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for n in range(1, SHINGLE_WORDS):
        own = lengths[short] == n
        whole[own] = shingle_hashes(hashes, n)[edges[short[own]]]
    return short, whole


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove from each text the lines that an earlier line equals or resembles; add ``n_removed``.

    Lines resemble each other if their sets of five-word shingles have a Jaccard similarity of 0.8 or
    more; "earlier" goes by document id, then by line number. A line of fewer words is one shingle, so
    it only goes if an earlier line has the same words; lines without words always stay. Null and
    empty texts don't change, nor do documents without an id; ids are expected to be unique. A text
    whose lines all go is empty.
    """
    shared_dir(docs.sparkSession)
    rarity = docs.sparkSession.sparkContext.broadcast(shingle_rarity(docs, text_col))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id IS NOT NULL AND text IS NOT NULL")
    schema = StructType([texts.schema["id"], *(StructField(c, LongType()) for c in ("line", "node", "size")), StructField("keys", ArrayType(LongType()))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                hashes, edges, owner, number = line_words(part.column(1))
                shingles, long, sizes = line_sets(hashes, edges, rarity.value)
                short, whole = short_lines(hashes, edges)
                starts = np.cumsum(sizes) - sizes
                sums = np.add.reduceat(mix(shingles), starts) if len(long) else np.zeros(0, np.uint64)
                nodes = mix(np.concatenate([sums, mix(whole)])).view(np.int64)
                # Only an equal line resembles a short one, and equal lines are one node, so neither it nor a repeated line needs keys.
                n_keys = np.where(first_of_each(nodes[: len(long)]), prefix_length(sizes, PERCENT), 0)
                is_key = np.arange(len(shingles)) - np.repeat(starts, sizes) < np.repeat(n_keys, sizes)
                ends = np.cumsum(np.concatenate([[0], n_keys, np.zeros(len(short), np.int64)]))
                keys = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles[is_key].view(np.int64)))
                at = np.concatenate([long, short])
                sizes = np.concatenate([sizes, np.ones(len(short), np.int64)])
                columns = [part.column(0).take(pa.array(owner[at])), pa.array(number[at]), pa.array(nodes), pa.array(sizes)]
                yield pa.RecordBatch.from_arrays([*columns, keys], schema.names)

    lines = texts.mapInArrow(describe, schema).checkpoint()
    distinct = lines.groupBy("node").agg(F.min(F.struct("id", "line")).alias("first"), F.count(F.lit(1)).alias("n"), F.first("size").alias("size")).checkpoint()
    members = clusters(lines, distinct, PERCENT).join(distinct.select("node", "first.id", "first.line"), "node")
    matched = _later_matches(texts, members, rarity)
    verdicts = distinct.select("node", "first", "n").join(matched.withColumn("goes", F.lit(True)), "node", "left").where("goes OR n > 1")
    removed = lines.select("id", "line", "node").join(verdicts, "node").where(F.col("goes").isNotNull() | (F.struct("id", "line") != F.col("first")))
    removed = removed.groupBy("id").agg(F.collect_set("line").alias("__removed"))
    base = docs.drop("n_removed", "__removed")
    joined = base.join(bounded_broadcast(removed.withColumnRenamed("id", id_col)), id_col, "left").select(*base.columns, "__removed")
    return _without_lines(joined, text_col)


def _places(ids: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """The bit of each line in a bitmap of lines, from its document id's hash and its number."""
    return (mix(ids.view(np.uint64) + mix(numbers)) >> np.uint64(64 - PLACE_BITS)).astype(np.int64)


def _line_bitmap(lines: DataFrame) -> np.ndarray:
    """A bitmap of lines (``id``, ``line``), in words of 64 bits. Its size is fixed; other lines may share a bit with one of these."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_places(*(c.to_numpy() for c in batch.columns)))], ["place"])

    places = lines.select(F.xxhash64("id"), "line").mapInArrow(place, "place long")
    words = places.groupBy(F.shiftright("place", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits")).toPandas()
    bitmap = np.zeros(1 << (PLACE_BITS - 6), np.int64)
    bitmap[words["word"]] = words["bits"]
    return bitmap


def _later_matches(texts: DataFrame, members: DataFrame, rarity) -> DataFrame:
    """The nodes among ``members`` that resemble a node whose first line is earlier.

    The members' shingles are made again from their first lines. A bitmap tells where these are, so no text is moved.
    """
    members, n_members = measured(members)
    bitmap = texts.sparkSession.sparkContext.broadcast(_line_bitmap(members))
    schema = StructType([texts.schema["id"], StructField("line", LongType()), StructField("elements", BinaryType())])

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                hashes, edges, owner, number = line_words(part.column(1))
                places = _places(part.column(2).to_numpy()[owner], number)
                wanted = (bitmap.value[places >> 6] >> (places & 63)) & 1 == 1
                at = np.flatnonzero(wanted & (np.diff(edges) >= SHINGLE_WORDS))
                elements = [by_rarity(hashes[edges[i] : edges[i + 1]], rarity.value).tobytes() for i in at]
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(owner[at])), pa.array(number[at]), pa.array(elements, pa.binary())], schema.names)

    found = texts.select("id", "text", F.xxhash64("id")).mapInArrow(fetch, schema)
    rows = found.join(bounded_broadcast(members.select("id", "line", "node", "cluster", "part", "parts"), rows=n_members), ["id", "line"])
    # Most clusters are a few lines, so many of them share a task's call; each of the larger ones has its own tiles.
    calls = 1 + (members.agg(F.sum("size")).first()[0] or 0) // CALL_ELEMENTS
    small = F.col("parts") == 1
    call = F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(calls))).otherwise(F.col("cluster"))
    tiles = in_tiles(rows)
    tiles = tiles.select("id", "line", "node", "elements", call.alias("call"), F.when(~small, F.col("tile")).alias("tile"))
    return tiles.groupBy("call", "tile").applyInPandas(resembling_earlier, "node long").distinct()


def resembling_earlier(rows: pd.DataFrame) -> pd.DataFrame:
    """Lines of a tile that resemble an earlier one, by an index of their rarest shingles.

    A pair is counted only if its lengths allow enough similarity and if enough shingles follow
    the first one that both share, given its place in either line.
    """
    rows = rows.sort_values(["id", "line"])
    sizes = (rows["elements"].map(len) // 8).tolist()
    shingles = np.frombuffer(b"".join(rows["elements"]), np.uint64)
    _, codes, counts = np.unique(shingles, return_inverse=True, return_counts=True)
    lines = np.split(codes, np.cumsum(sizes)[:-1])
    index: dict[int, list[tuple[int, int]]] = defaultdict(list)
    own, matched = np.zeros(len(counts), bool), []
    for y, (node, line, size) in enumerate(zip(rows["node"], lines, sizes, strict=True)):
        prefix = line[: prefix_length(size, PERCENT)]
        places = np.flatnonzero(counts[prefix] > 1)  # other shingles are in no other line
        keys = list(zip(places.tolist(), prefix[places].tolist(), strict=True))
        tried = set()
        own[line] = True
        for at, shingle in keys:
            for x, place in index[shingle]:
                if x not in tried:
                    tried.add(x)
                    other = sizes[x]
                    needed = -(-PERCENT * (size + other) // (100 + PERCENT))
                    if min(size, other) * 100 >= PERCENT * max(size, other) and min(size - at, other - place) >= needed <= np.count_nonzero(own[lines[x]]):
                        matched.append(node)
                        break
            else:
                continue
            break
        own[line] = False
        for at, shingle in keys:
            index[shingle].append((y, at))
    return pd.DataFrame({"node": np.array(matched, np.int64)})


def _without_lines(docs: DataFrame, text_col: str) -> DataFrame:
    """Drop the lines numbered in ``__removed`` from each text."""
    at, gone = docs.columns.index(text_col), docs.columns.index("__removed")
    fields = [f for f in docs.schema.fields if f.name != "__removed"]
    schema = StructType([StructField(f.name, StringType() if f.name == text_col else f.dataType) for f in fields] + [StructField("n_removed", LongType())])

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                texts, removed = part.column(at).to_pylist(), [set(r or ()) for r in part.column(gone).to_pylist()]
                kept = [t if not r else "\n".join(x for i, x in enumerate(t.split("\n")) if i not in r) for t, r in zip(texts, removed, strict=True)]
                columns = [c for i, c in enumerate(part.columns) if i != gone]
                columns[at] = pa.array(kept, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(map(len, removed), pa.int64())], schema.names)

    return docs.mapInArrow(rebuild, schema)
