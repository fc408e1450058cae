"""Count tokens with a byte-pair vocabulary compiled into a counting transducer."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from concordat.llm.texts import with_columns

CHUNK_CHARS = 1 << 16
# The splitter's letter and number classes are the same in all Unicode versions below this code point.
STABLE_BELOW = 0x558


class CountingTransducer:
    """A deterministic transducer over bytes whose transitions say how the token count changes.

    A state is what the rest of a word can still depend on: for each place where a token that is
    still unfinished may begin, the vocabulary prefix read since, the token that ends there, and
    how many tokens lie before it. Of all tokens that end at a byte, exactly one is the last token
    of the byte-pair encoding so far: the one that the merge rules leave apart from its
    predecessor. States and transitions are compiled when a text first needs them and kept.
    """

    MOST_TRANSITIONS = 2_000_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            vocabulary = json.load(f)["model"]["vocab"]
        self.merge = tokenizer.model.tokenize
        self.pieces = {i: piece for piece, i in vocabulary.items()}
        to_byte = {c: b for b, c in enumerate(_byte_characters())}
        self.children: dict[int, int] = {}
        self.token_at: dict[int, int] = {}
        self.inner: set[int] = set()
        nodes = 1
        for piece, i in vocabulary.items():
            node = 0
            for c in piece:
                self.inner.add(node)
                key = node << 8 | to_byte[c]
                if key not in self.children:
                    self.children[key] = nodes
                    nodes += 1
                node = self.children[key]
            self.token_at[node] = i
        self.apart: dict[tuple[int, int], bool] = {}
        self._forget()

    def _forget(self) -> None:
        start = ((0, -1, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def _stays_apart(self, left: int, right: int) -> bool:
        known = self.apart.get((left, right))
        if known is None:
            text = (self.pieces[left] if left >= 0 else "") + self.pieces[right]
            known = [t.id for t in self.merge(text)] == ([left, right] if left >= 0 else [right])
            if len(self.apart) > self.MOST_TRANSITIONS:
                self.apart.clear()
            self.apart[left, right] = known
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        open_, last, change = [], -1, 0
        for node, before, count in self.states[state]:
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            token = self.token_at.get(child)
            if last < 0 and token is not None and self._stays_apart(before, token):
                last, change = token, count + 1
            if child in self.inner:
                open_.append((child, before, count))
        entry = tuple([(n, b, c - change) for n, b, c in open_] + [(0, last, 0)])
        number = self.numbers.get(entry)
        if number is None:
            number = self.numbers[entry] = len(self.states)
            self.states.append(entry)
        self.steps[state << 8 | byte] = number, change
        return number, change

    def count(self, word: bytes) -> int:
        """The number of tokens of one word as the splitter cuts them."""
        if len(self.steps) > self.MOST_TRANSITIONS:
            self._forget()
        state = total = 0
        known = self.steps.get
        for byte in word:
            state, change = known(state << 8 | byte) or self._compile(state, byte)
            total += change
        return total


def _byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: itself if it is visible
    in Latin-1, else the next free one from U+0100 on."""
    free = iter(range(256, 512))
    return [chr(b) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174 else chr(next(free)) for b in range(256)]


class TokenCounter(dict):
    """Token counts of texts; as a dict, it keeps those of the pieces between blanks met first."""

    MOST_PIECES = 600_000

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.transducer = CountingTransducer(path)
        tokenizer = Tokenizer.from_file(path)
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str
        added = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        stable = [chr(c) for c in range(STABLE_BELOW)]
        letter, number = ("".join(re.escape(c) for c in stable if unicodedata.category(c)[0] == kind) for kind in "LN")
        space = "\t-\r \x85\xa0"
        self.words = re.compile(
            f"'(?:[stmd]|re|ve|ll)| ?[{letter}]+| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
        )
        self.newer = re.compile(f"[^\x00-{chr(STABLE_BELOW - 1)}]")

    def __missing__(self, piece: str) -> int:
        n = self.count_plainly(" " + piece)
        if len(self) < self.MOST_PIECES and len(piece) < 64:
            self[piece] = n
        return n

    def count_plainly(self, text: str) -> int:
        """Count word by word; the vocabulary's own special strings count as one token each."""
        total = -1
        for part in self.added.split(text):
            words = [part[a:b] for _, (a, b) in self.split(part)] if self.newer.search(part) else self.words.findall(part)
            total += 1 + sum(self.transducer.count(w.encode()) for w in words)
        return total

    def count(self, text: str) -> int:
        """Tokens of a text. A blank after a character that isn't white space always begins a word."""
        if SPACE_BLANK.search(text):
            return self.count_plainly(text)
        first, *rest = text.split(" ")
        return self.count_plainly(first) + sum(map(self.__getitem__, rest))


SPACE_BLANK = re.compile(r"\s ")
_COUNTERS: dict[str, TokenCounter] = {}


def _counter(path: str) -> TokenCounter:
    if path not in _COUNTERS:
        _COUNTERS[path] = TokenCounter(path)
    return _COUNTERS[path]


# Between a character that isn't white space and a blank or line end, a word always ends.
BOUNDARY = re.compile(r"(?<=\S)(?=[ \n])")


def count_tokens(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """Count each text's tokens: ``id_col``, ``n_bytes`` and ``n_tokens``.

    ``vocabulary`` is the path of a byte-level BPE file for the ``tokenizers`` library, readable on
    every node. Texts are cut into chunks. What a chunk does to the count is a map from the word
    that is open where it begins to the word open where it ends: the text before its first certain
    word boundary, the tokens between, and the text after its last one. Such maps are composed in
    order, so no chunk waits for another. Null and empty texts have no tokens; repeated rows each
    give a row.
    """

    def chunk_maps(texts: pa.Array) -> list[pa.Array]:
        counter, heads, counts, tails = _counter(vocabulary), [], [], []
        for text in texts.to_pylist():
            text = text or ""
            first = BOUNDARY.search(text)
            if first is None:
                heads.append(text), counts.append(0), tails.append(None)
                continue
            last = max(text.rfind(" "), text.rfind("\n"))
            while text[last - 1].isspace():
                last = max(text.rfind(" ", 0, last), text.rfind("\n", 0, last))
            heads.append(text[: first.start()]), counts.append(counter.count(text[first.start() : last])), tails.append(text[last:])
        return [pa.array(heads, pa.string()), pa.array(counts, pa.int64()), pa.array(tails, pa.string())]

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(vocabulary)
        for batch in batches:
            ids, n_bytes, copies, inner, words = batch.columns
            counts = [n + sum(map(counter.count, w)) for n, w in zip(inner.to_pylist(), words.to_pylist(), strict=True)]
            rows = pa.array(np.repeat(np.arange(batch.num_rows), copies.to_numpy()))
            yield pa.RecordBatch.from_arrays([ids.take(rows), n_bytes.take(rows), pa.array(counts, pa.int64()).take(rows)], names)

    text = F.coalesce(F.col(text_col), F.lit(""))
    chunks = F.when(F.length("text") <= chunk_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{chunk_chars}}}"), F.lit(0))
    )
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id", F.xxhash64("text").alias("version"), F.octet_length("text").cast("long").alias("n_bytes"), F.posexplode(chunks).alias("part", "chunk")
    )
    fields = [StructField("head", StringType()), StructField("n", LongType()), StructField("tail", StringType())]
    maps = with_columns(rows, "chunk", fields, chunk_maps).drop("chunk")
    # (id, version) holds one text; equal rows repeat its chunks, which the set drops and "copies" counts.
    texts = maps.groupBy("id", "version", "n_bytes").agg(
        F.array_sort(F.collect_set(F.struct("part", "head", "n", "tail"))).alias("maps"),
        F.sum((F.col("part") == 0).cast("int")).alias("copies"),
    )
    none = F.lit("")
    composed = F.aggregate(
        "maps",
        F.struct(F.array().cast("array<string>").alias("words"), F.lit(0).cast("long").alias("n"), none.alias("open")),
        lambda done, m: F.when(
            m["tail"].isNull(), F.struct(done["words"].alias("words"), done["n"].alias("n"), F.concat(done["open"], m["head"]).alias("open"))
        ).otherwise(
            F.struct(
                F.concat(done["words"], F.array(F.concat(done["open"], m["head"]))).alias("words"), (done["n"] + m["n"]).alias("n"), m["tail"].alias("open")
            )
        ),
    )
    texts = texts.select("id", "n_bytes", "copies", composed.alias("all"))
    texts = texts.select("id", "n_bytes", "copies", "all.n", F.concat("all.words", F.array("all.open")).alias("words"))
    schema = StructType([StructField(id_col, docs.schema[id_col].dataType), StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])
    names = schema.names
    return texts.mapInArrow(join_up, schema)
