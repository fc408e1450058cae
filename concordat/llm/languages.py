"""Predict the language of texts with bit-sliced Bloom filters of byte five-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from concordat.llm.texts import five_grams, mix, text_bytes, with_columns

UNDETERMINED = "und"
# Distinct texts per language from which the filters are filled.
TEXTS_PER_LANGUAGE = 400
# Each filter has 2 ** SLOT_BITS slots, whatever it is filled with.
SLOT_BITS = 21
A_LETTER = re.compile(r"[^\W\d_]")


class LanguageFilters:
    """One Bloom filter per language, stored as slices: a slot holds one bit for each of 64 languages.

    Two slots are read for a five-gram and joined with AND, which gives the set of all languages
    that may contain it. Every further 64 languages have slots of their own. ``errors`` is each filter's measured share of wrongly contained grams.
    """

    def __init__(self, languages: list[str], filled: pd.DataFrame):
        """``filled``: for each slot in use its ``part`` (which 64 languages), ``slot`` and ``mask``."""
        self.languages = languages
        kind = next(t for t in (np.uint8, np.uint16, np.uint32, np.uint64) if min(len(languages), 64) <= np.iinfo(t).bits)
        self.slots = [np.zeros(1 << SLOT_BITS, dtype=kind) for _ in range(0, len(languages), 64)]
        for part, rows in filled.groupby("part"):
            self.slots[part][rows["slot"].to_numpy()] = rows["mask"].to_numpy().astype(np.int64).view(np.uint64).astype(kind)
        self.errors = np.array([np.mean(self.slots[i // 64] >> kind(i % 64) & kind(1)) ** 2 for i in range(len(languages))])

    def shares(self, texts: pa.Array) -> np.ndarray:
        """For each text and language, the share of the text's five-grams that the language contains."""
        grams, owner = five_grams(*text_bytes(texts))
        first, second = slots_of(grams)
        masks = [slots[first] & slots[second] for slots in self.slots]
        kind = self.slots[0].dtype.type
        n = np.maximum(np.bincount(owner, minlength=len(texts)), 1)
        found = np.stack(
            [np.bincount(owner[(masks[i // 64] >> kind(i % 64) & kind(1)).astype(bool)], minlength=len(texts)) for i in range(len(self.languages))], axis=1
        )
        return np.clip((found / n[:, None] - self.errors) / (1 - self.errors), 0, 1)


def slots_of(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two slots of each five-gram."""
    h = mix(grams)
    return (h >> np.uint64(64 - SLOT_BITS)).astype(np.int64), (h & np.uint64((1 << SLOT_BITS) - 1)).astype(np.int64)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageFilters | None:
    """Fill the filters from labelled texts; None if no row has both a language and a text.

    About ``per_language`` distinct texts of each language are used, picked by hash, or all if there are
    fewer; copies of a text count once. A five-gram belongs to every language in which it is at least a
    quarter as frequent as in the language that has it most.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("key")).where("lang IS NOT NULL AND text <> ''")
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("key").alias("texts")).orderBy(F.desc("n"), "lang").collect()
    if not counts:
        return None
    languages = [r["lang"] for r in counts]
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], per_language / r["texts"])])
    picked = rows.where(F.pmod("key", F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20))
    texts = picked.groupBy("lang", "key").agg(F.first("text").alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                grams, n = np.unique(five_grams(*text_bytes(pa.array(own, pa.string())))[0], return_counts=True)
                yield pd.DataFrame({"lang": lang, "gram": grams.astype(np.int64), "n": n})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = {lang: i for i, lang in enumerate(languages)}
        for batch in batches:
            i = batch["lang"].map(number).to_numpy(np.int64)
            masks = (np.uint64(1) << (i % 64).astype(np.uint64)).view(np.int64)
            for slot in slots_of(batch["gram"].to_numpy().astype(np.uint64)):
                yield pd.DataFrame({"part": i // 64, "slot": slot, "mask": masks})

    grams = texts.select("lang", "text").mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
    rated = grams.join(F.broadcast(grams.groupBy("lang").agg(F.sum("n").alias("all"))), "lang").withColumn("rate", F.col("n") / F.col("all"))
    kept = rated.withColumn("most", F.max("rate").over(Window.partitionBy("gram"))).where(F.col("rate") * 4 >= F.col("most"))
    # The filters have a fixed size, so what comes to the driver has one too, however many five-grams there are.
    filled = kept.select("lang", "gram").mapInPandas(fill, "part long, slot long, mask long").groupBy("part", "slot").agg(F.bit_or("mask").alias("mask"))
    return LanguageFilters(languages, filled.toPandas())


def predict_language(docs: DataFrame, filters: LanguageFilters | None, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``: the language that contains most of a text's five-grams, and
    its part of all languages' shares.

    A null text or one without a letter gives ``und`` and 0, as does every text if nothing was
    learned. A text with letters but no five-gram of any language gets the most frequent language and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(texts: pa.Array) -> list[pa.Array]:
        known = shared.value
        if known is None:
            return [pa.array([UNDETERMINED] * len(texts)), pa.array([0.0] * len(texts))]
        shares = known.shares(texts)
        best = shares.argmax(axis=1)
        scores = shares[np.arange(len(best)), best] / np.maximum(shares.sum(axis=1), 1e-9)
        lettered = np.array([bool(t and A_LETTER.search(t)) for t in texts.to_pylist()], dtype=bool)
        names = np.where(lettered, np.array(known.languages, dtype=object)[best], UNDETERMINED)
        return [pa.array(names, pa.string()), pa.array(np.where(lettered, scores, 0.0))]

    return with_columns(docs, text_col, [StructField("lang_pred", StringType()), StructField("score", DoubleType())], predict)
