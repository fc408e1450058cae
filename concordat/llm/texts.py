"""Arrow and numpy helpers for text columns: bounded slices, word hashes, byte n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

# Bytes of text handled at once in numpy; one longer text is handled alone, in windows of this size.
SLICE_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit affects every output bit (one-to-one)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def byte_table(separators: str) -> np.ndarray:
    """Which byte values belong to words, given the ASCII characters that separate them.

    Bytes of 0x80 and above belong to words, so UTF-8 characters beyond ASCII stay whole.
    """
    table = np.ones(256, dtype=bool)
    table[[ord(c) for c in separators]] = False
    return table


#: Words are runs of anything but white space.
NOT_SPACE = byte_table(" \t\n\x0b\x0c\r")
#: Words are runs of ASCII letters, ASCII digits and characters beyond ASCII.
LETTERS_DIGITS = byte_table("".join(chr(c) for c in range(128) if not chr(c).isalnum()))

#: Byte values with A-Z in lower case.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_BYTE_VALUES = mix(LOWER.astype(np.uint64) + np.uint64(1))


def slices(batch: pa.RecordBatch, column: int, most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``most`` bytes of a text column, or one text."""
    _, offsets = text_bytes(batch.column(column))
    total = np.diff(offsets).cumsum()
    start = 0
    while start < batch.num_rows:
        before = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, before + most, side="right")))
        yield batch.slice(start, end - start)
        start = end


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text array and the offset of each text in them; null counts as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(data: np.ndarray, offsets: np.ndarray, in_word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of every text, A-Z in lower case.

    Returns the hashes in text order and, for each text and the end, the index of its first word.
    The hash of a word is the sum of its bytes' values times powers of a multiplier, taken from
    running sums, so the cost is a few array passes whatever the words are.
    """
    hashes, starts, low = [], [], 0
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    while low < len(data):
        high = min(low + 2 * SLICE_BYTES, len(data))
        while high < len(data) and in_word[data[high]] and in_word[data[high - 1]]:  # end between words
            rest = np.flatnonzero(~in_word[data[high : high + SLICE_BYTES]])
            high = high + int(rest[0]) if len(rest) else min(high + SLICE_BYTES, len(data))
        part = data[low:high]
        inside = in_word[part]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1] | edges[low + 1 : high]
        last[:-1] &= ~inside[1:] | edges[low + 1 : high]
        first, last = np.flatnonzero(first), np.flatnonzero(last) + 1
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[part] * up[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last] - sums[first]) * down[first]))
        starts.append(first + low)
        low = high
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


_POWERS: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse; kept for later calls."""
    if len(_POWERS[0]) < n:
        for i, base in enumerate((_MULTIPLIER, _INVERSE)):
            row = np.full(n, base, np.uint64)
            row[0] = 1
            _POWERS[i] = np.cumprod(row, dtype=np.uint64)
    return _POWERS


def shingle_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hashes of all runs of ``n`` consecutive words of one array of word hashes."""
    if len(words) < n:
        return np.zeros(0, np.uint64)
    out = words[: len(words) - n + 1].copy()
    for k in range(1, n):
        out = out * _MULTIPLIER + words[k : len(words) - n + 1 + k]
    return mix(out + np.uint64(n))


def shingle_set(words: np.ndarray, n: int) -> np.ndarray:
    """The sorted distinct ``n``-word shingles of a text; fewer words count as one shingle."""
    return np.unique(shingle_hashes(words, min(n, len(words)))) if len(words) else np.zeros(0, np.uint64)


def five_grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All runs of five bytes of the texts as numbers, and the index of the text of each.

    A-Z are in lower case and every run of characters outside words is one blank, so a run shows
    where words begin and end. Each text starts and ends with a blank.
    """
    inside = LETTERS_DIGITS[data]
    edges = np.zeros(len(data) + 1, dtype=bool)
    edges[offsets] = True
    keep = inside.copy()
    keep[1:] |= inside[:-1] | edges[1:-1]
    keep[:1] = True
    values = np.where(inside, LOWER[data], np.uint8(32))[keep].astype(np.uint64)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))[keep]
    if len(values) < 5:
        return np.zeros(0, np.uint64), np.zeros(0, np.int32)
    grams = values[:-4].copy()
    for k in range(1, 5):
        grams = (grams << np.uint64(8)) | values[k : len(values) - 4 + k]
    whole = owner[:-4] == owner[4:]
    return grams[whole], owner[:-4][whole]


def with_columns(df: DataFrame, text: str, fields: list[StructField], compute: Callable, most: int = SLICE_BYTES) -> DataFrame:
    """Add columns that ``compute`` derives from a text column, a bounded slice of rows at a time.

    ``compute`` takes an Arrow array of texts and returns one Arrow array for each field. A column
    that has a new column's name already is replaced.
    """
    base = df.drop(*[f.name for f in fields if f.name.lower() != text.lower()])
    at = [c.lower() for c in base.columns].index(text.lower())
    schema = StructType([*base.schema.fields, *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at, most):
                yield pa.RecordBatch.from_arrays([*part.columns, *compute(part.column(at))], schema.names)

    return base.mapInArrow(run, schema)
