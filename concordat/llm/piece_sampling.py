"""Sample segmentations of texts into SentencePiece pieces, and restore the texts exactly."""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, StringType

from concordat.llm.texts import mix, slices

BLANK = "▁"
NORMAL, BYTE = 1, 6
# A unit is a run of blanks and what follows it up to the next blank: no piece reaches across.
UNIT = re.compile(r" *[^ ]+| +")
# Below this length a unit's lattice starts with that of its longest known beginning, or is built together with others.
LONG = 20
# From this many different units on, their lattices are built together.
MANY = 100
# Units that are drawn for at once.
WINDOW = 100_000
# Bits of a character's number.
CHARACTER_BITS = 21
# Marks of characters where no piece starts, and of those spelled in several bytes.
INSIDE, SPELLED = -2, -1


class PieceSampler:
    """Draws segmentations of texts from the lattice of all pieces of a SentencePiece model.

    A piece's weight falls with its rank in the vocabulary (Zipf's law), to the power of ``alpha``:
    small values give even choices, large ones nearly always the likeliest segmentation.
    Characters without a piece, and the blank's own stand-in, are spelled in bytes.
    """

    MOST_BEGINNINGS = 20_000

    def __init__(self, path: str, alpha: float):
        from sentencepiece import sentencepiece_model_pb2

        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as f:
            model.ParseFromString(f.read())
        self.pieces = {p.piece.replace(BLANK, " "): (i, (1 / (i + 1)) ** alpha) for i, p in enumerate(model.pieces) if p.type == NORMAL}
        self.beginnings = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.endings: dict[str, tuple[tuple[int, ...], float] | None] = {p[n:]: None for p in self.pieces for n in range(len(p))}
        self.endings |= {p: ((number,), weight) for p, (number, weight) in self.pieces.items()}
        # In a lattice that shares its beginning no weight can be scaled, so none may leave a float's range.
        self.most_shared = LONG if min(1e-6, *(weight for _, weight in self.pieces.values())) ** LONG > 1e-200 else 0
        self.first_byte = next(i for i, p in enumerate(model.pieces) if p.type == BYTE)
        self.texts = [p.piece.replace(BLANK, " ") if p.type == NORMAL else None for p in model.pieces]
        self.longest = max(map(len, self.pieces))
        self.sizes = np.array([*[len(t or " ") for t in self.texts], 1])  # the last one is that of a spelled character
        spelled = [t.encode() if t else bytes([i - self.first_byte]) if 0 <= i - self.first_byte < 256 else b"" for i, t in enumerate(self.texts)]
        self.spellings = pa.array(spelled, pa.binary())
        # A tree of all beginnings: a node is found by its parent's number and its last character.
        nodes = {b: i for i, b in enumerate(["", *sorted(self.beginnings, key=len)])}
        self.tree = pd.Index(np.array([nodes[b[:-1]] << CHARACTER_BITS | ord(b[-1]) for b in nodes if b], np.int64))
        numbers, weights = zip(*[self.pieces.get(b, (SPELLED, 1e-6)) for b in nodes], strict=True)
        self.node_pieces, self.node_weights = np.array(numbers, np.int32), np.array(weights)
        self.lattices: dict[str, list] = {}

    def lattice(self, unit: str) -> list[tuple[list[float], list[tuple[int, tuple[int, ...]]]]]:
        """For each end in a unit, the running sums of the weights of all ways to get there by their
        last piece, and those pieces with their starts (forward filtering)."""
        n, pieces, beginnings = len(unit), self.pieces, self.beginnings
        if n < self.most_shared:
            return self.lattices.get(unit) or self._extended(unit)
        reach = [1.0] + [0.0] * n
        ends: list = [([], []) for _ in range(n + 1)]
        for start in range(n):
            here = reach[start]
            if not 1e-200 < here < 1e200:  # only ratios among the next ends count
                for i in range(start, min(n, start + self.longest) + 1):
                    reach[i] /= here
                    ends[i] = [x / here for x in ends[i][0]], ends[i][1]
                here = 1.0
            for end in range(start + 1, n + 1):
                text = unit[start:end]
                if text not in beginnings:
                    break
                if text in pieces:
                    number, weight = pieces[text]
                    reach[end] += here * weight
                    ends[end][0].append(reach[end])
                    ends[end][1].append((start, (number,)))
            if unit[start] not in pieces:
                reach[start + 1] += here * 1e-6
                ends[start + 1][0].append(reach[start + 1])
                ends[start + 1][1].append((start, tuple(self.first_byte + b for b in unit[start].encode())))
        return ends

    def _extended(self, unit: str) -> list:
        """The lattice of a unit from that of its longest known beginning: what leads to an end depends on nothing after it."""
        lattices, endings, known = self.lattices, self.endings, len(unit) - 1
        while known and unit[:known] not in lattices:
            known -= 1
        ends = lattices[unit[:known]][:] if known else [([1.0], [])]
        for end in range(known + 1, len(unit) + 1):
            last = []
            for start in range(end - 1, -1, -1):
                piece = endings.get(unit[start:end], False)
                if piece is False:
                    break
                if piece:
                    last.append((start, piece))
            if unit[end - 1] not in self.pieces:
                last.insert(0, (end - 1, (tuple(self.first_byte + b for b in unit[end - 1].encode()), 1e-6)))
            last.reverse()
            sums = list(accumulate([ends[start][0][-1] * weight for start, (_, weight) in last]))
            ends.append((sums, [(start, numbers) for start, (numbers, _) in last]))
            if len(lattices) < self.MOST_BEGINNINGS:
                lattices[unit[:end]] = ends[:]
        return ends

    def lattices_of(self, units: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The lattices of many different units, the longest first, as ``lattice`` gives them but in flat arrays.

        Returns each unit's place in the second array, which tells for each end where its ways begin, and for each way
        the running sum of weights and the last piece.
        """
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        longest = lengths.max(initial=0)
        letters = np.zeros((len(units), longest), np.int64)
        has = np.arange(longest) < lengths[:, None]
        letters[has] = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)
        letters, reaching = np.ascontiguousarray(letters.T), has.sum(axis=0)
        places = np.cumsum(lengths + 1) - lengths - 1
        reach, n_ways = np.zeros((longest + 1, len(units))), np.zeros((longest + 1, len(units)), np.int32)
        reach[0] = 1.0
        ways = [(np.zeros(0, np.int64), np.zeros(0, np.int32), np.zeros(0), np.zeros(0, np.int32))]
        for start in range(longest):
            at, nodes = np.arange(reaching[start]), np.zeros(reaching[start], np.int64)
            for end in range(start + 1, min(longest, start + self.longest) + 1):
                inside = np.searchsorted(at, reaching[end - 1])
                at = at[:inside]
                nodes = self.tree.get_indexer(nodes[:inside] << CHARACTER_BITS | letters[end - 1][at]) + 1
                pieces = self.node_pieces[nodes]
                step = slice(None) if end == start + 1 else np.flatnonzero(pieces >= 0)
                unit = at[step]
                sums = reach[end][unit] + reach[start][unit] * self.node_weights[nodes[step]]
                ways.append((places[unit] + end, n_ways[end][unit], sums, pieces[step]))
                reach[end][unit] = sums
                n_ways[end][unit] += 1
                known = np.flatnonzero(nodes)
                at, nodes = at[known], nodes[known]
        ends, rank, sums, pieces = map(np.concatenate, zip(*ways, strict=True))
        first = np.append(0, np.cumsum(np.bincount(ends, minlength=1)))
        order = first[ends] + rank
        all_sums, last = np.empty(len(order)), np.empty(len(order), np.int32)
        all_sums[order], last[order] = sums, pieces
        return places, first, all_sums, last

    def _draw(self, units: list[str], keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces drawn for units with their texts' keys and their places in them, and where each unit's pieces begin."""
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        begins = np.cumsum(lengths) - lengths
        spots = (np.arange(lengths.sum()) + np.repeat(places - begins, lengths)).astype(np.uint64)
        chances = (mix(np.repeat(keys, lengths) + spots * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(11)) * 2.0**-53
        pieces = np.full(len(spots), INSIDE, np.int32)
        several = sorted({u for u in units if len(u) < self.most_shared}, key=len, reverse=True)
        several = several if len(several) >= MANY else []
        lattice_places, first, sums, last = self.lattices_of(several)
        known = dict(zip(several, lattice_places.tolist(), strict=True))
        lattices = np.fromiter((known.get(u, -1) for u in units), np.int64, len(units))
        for i in np.flatnonzero(lattices < 0).tolist():
            ends, end, own = self.lattice(units[i]), len(units[i]), chances[begins[i] : begins[i] + lengths[i]].tolist()
            while end:
                weights, ways = ends[end]
                end, piece = ways[bisect(weights, own[end - 1] * weights[-1], 0, len(ways) - 1)]
                pieces[begins[i] + end] = piece[0] if len(piece) == 1 else SPELLED
        rest = np.flatnonzero(lattices >= 0)
        begin, lattice, end = begins[rest], lattices[rest], lengths[rest]
        while len(end):
            way, top = first[lattice + end], first[lattice + end + 1] - 1
            wanted = chances[begin + end - 1] * sums[top]
            later = np.flatnonzero((sums[way] <= wanted) & (way < top))
            while len(later):
                way[later] += 1
                later = later[(sums[way[later]] <= wanted[later]) & (way[later] < top[later])]
            end = end - self.sizes[last[way]]
            pieces[begin + end] = last[way]
            left = np.flatnonzero(end)
            begin, lattice, end = begin[left], lattice[left], end[left]
        starts = np.flatnonzero(pieces != INSIDE)
        pieces, widths = pieces[starts], np.ones(len(starts), np.int64)
        spelled = np.flatnonzero(pieces == SPELLED)
        if len(spelled):
            letters = np.frombuffer("".join(units).encode("utf-32-le"), np.uint32)[starts[spelled]]
            widths[spelled] += (letters > 0x7F).astype(np.int64) + (letters > 0x7FF) + (letters > 0xFFFF)
            pieces = np.repeat(pieces, widths)
            pieces[pieces == SPELLED] = np.frombuffer(letters.tobytes().decode("utf-32-le").encode(), np.uint8).astype(np.int32) + self.first_byte
        return pieces, np.append(0, np.cumsum(widths))[np.searchsorted(starts, begins)]

    def encode_all(self, texts: list[str], seeds: list[int]) -> pa.ListArray:
        """One segmentation of each text, drawn backwards through the lattices of its units.

        A draw depends on the text's seed and on the place in the text only, so the same seed draws the same segmentation
        whatever other texts there are.
        """
        split = [UNIT.findall(" " + t) for t in texts]
        units, counts = list(chain.from_iterable(split)), np.fromiter(map(len, split), np.int64, len(split))
        firsts = np.cumsum(counts) - counts
        lengths = np.fromiter(map(len, units), np.int64, len(units))
        begins = np.cumsum(lengths) - lengths
        places = begins - np.repeat(begins[firsts], counts)
        keys = np.repeat(mix(np.array(seeds, np.int64).view(np.uint64)), counts)
        found, offsets, total = [np.zeros(0, np.int32)], [], 0
        for low in range(0, len(units), WINDOW):
            window = slice(low, low + WINDOW)
            pieces, starts = self._draw(units[window], keys[window], places[window])
            found.append(pieces), offsets.append(starts + total)
            total += len(pieces)
        ends = np.append(np.concatenate(offsets)[firsts], total) if units else np.zeros(1, np.int64)
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(found)))

    def encode(self, text: str, seed: int) -> list[int]:
        """One segmentation of one text; see ``encode_all``."""
        return self.encode_all([text], [seed])[0].as_py()

    def decode_all(self, pieces: pa.ListArray) -> pa.Array:
        """The text of each segmentation, exactly as it was; null for null."""
        ends = np.cumsum([0, *pc.fill_null(pieces.value_lengths(), 0).to_pylist()])
        spelled = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), self.spellings.take(pieces.flatten()))
        texts = pc.utf8_slice_codeunits(pc.binary_join(spelled, b"").cast(pa.string()), 1)
        return pc.if_else(pieces.is_valid(), texts, None)

    def decode(self, pieces: list[int]) -> str:
        """The text of one segmentation."""
        return self.decode_all(pa.array([pieces], pa.list_(pa.int32())))[0].as_py()


_SAMPLERS: dict[tuple[str, float], PieceSampler] = {}


def _sampler(path: str, alpha: float) -> PieceSampler:
    if (path, alpha) not in _SAMPLERS:
        _SAMPLERS[path, alpha] = PieceSampler(path, alpha)
    return _SAMPLERS[path, alpha]


def encode_pieces(docs: DataFrame, model: str, alpha: float = 0.2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Add ``pieces``: a segmentation of each text, drawn at random but always the same for a row key,
    and ``lossless``: whether decoding them restores the text.

    ``model`` is the path of a SentencePiece model with byte pieces, readable on every node. The key
    is ``id_col`` with ``seed``; rows with equal keys and texts get equal pieces. Null and empty texts
    get the piece or pieces of the one blank that stands before every text.
    """
    keyed = docs.withColumn("__key", F.xxhash64(F.col(id_col), F.lit(seed)))
    at = keyed.columns.index("__key")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model, alpha)
        for batch in batches:
            for part in slices(batch, text):
                texts = part.column(text).fill_null("")
                pieces = sampler.encode_all(texts.to_pylist(), part.column(at).to_pylist())
                kept = [c for i, c in enumerate(part.columns) if i not in (at, *replaced)]
                yield pa.RecordBatch.from_arrays([*kept, pieces, pc.equal(sampler.decode_all(pieces), texts)], names)

    text = keyed.columns.index(text_col)
    replaced = [i for i, c in enumerate(keyed.columns) if c.lower() in ("pieces", "lossless")]
    schema = docs.drop("pieces", "lossless").schema.add("pieces", ArrayType(IntegerType())).add("lossless", BooleanType())
    names = schema.names
    return keyed.mapInArrow(encode, schema)


def decode_pieces(rows: DataFrame, model: str, pieces_col: str = "pieces", name: str = "decoded") -> DataFrame:
    """Add the text that each row's pieces spell; null for null pieces."""
    schema = rows.drop(name).schema.add(name, StringType())
    base, at = rows.drop(name), rows.drop(name).columns.index(pieces_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = _sampler(model, 1.0)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays([*part.columns, sampler.decode_all(part.column(at))], schema.names)

    return base.mapInArrow(decode, schema)
