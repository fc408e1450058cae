"""Score toxicity by the nearest labelled texts under TF-IDF cosine."""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField

from concordat.llm.texts import five_grams, text_bytes, with_columns

# Labelled texts of each label that the model is learned from; its size is bounded by this.
EXAMPLES_PER_LABEL = 3000
NEIGHBOURS = 15
BLOCK = 64
REJECT_AT = 0.7
# Terms mark toxic texts if chance would give any of them such counts less often than this.
CHANCE = 0.01


class NearestExamples:
    """An inverted index of labelled examples: for each term, its weight in every example.

    Examples are cut into blocks of 64. The largest weight of each term in a block gives an upper
    bound of the cosine of all its examples, so blocks are read from the highest bound down until
    no bound reaches the k-th best cosine found. The neighbours are exact. A term takes space only in
    blocks that hold it.
    """

    def __init__(self, terms: np.ndarray, idf: np.ndarray, counts: np.ndarray, labels: np.ndarray, ids: np.ndarray, base_rate: float):
        self.terms, self.idf, self.base_rate = terms, idf, base_rate
        weights = np.log1p(counts) * idf.astype(np.float32)
        norms = np.linalg.norm(weights, axis=1)
        # One more term that all texts share: texts with little evidence are then near those with none.
        self.common = float(np.median(norms[norms > 0]) / 4) if norms.any() else 1.0
        bare = np.flatnonzero((norms == 0) & (labels == (base_rate > 0.5)))[:NEIGHBOURS]  # alike, so a few stand for all
        keep = np.sort(np.concatenate([np.flatnonzero(norms), bare]))
        weights = np.column_stack([weights[keep], np.full(len(keep), self.common, np.float32)])
        labels, ids, norms = labels[keep], ids[keep], np.linalg.norm(weights, axis=1)
        order = np.lexsort((ids, weights.argmax(axis=1)))  # alike examples share blocks, which tightens bounds
        self.labels, self.ids = labels[order], ids[order]
        blocks = [np.ascontiguousarray((weights[at] / norms[at, None]).T, np.float32) for at in np.split(order, range(BLOCK, len(order), BLOCK))]
        self.highest = np.stack([b.max(axis=1, initial=0) for b in blocks], axis=1)
        # The weights of a term in a block are one row; row 0 stands for all blocks without the term.
        held = self.highest.T > 0
        self.row_of = np.where(held, held.cumsum().reshape(held.shape), 0).T.astype(np.int32)
        self.rows = np.zeros((held.sum() + 1, BLOCK), np.float32)
        for i, block in enumerate(blocks):
            self.rows[self.row_of[held[i], i], : block.shape[1]] = block[held[i]]
        self.slots = np.zeros(1 << 20, dtype=bool)
        self.slots[_slot(terms)] = True

    def nearest(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k examples of highest cosine above 0 (ties: index order) and their cosines."""
        bounds = weights @ self.highest[terms]
        found, cosines = np.zeros(0, np.int64), np.zeros(0, np.float32)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(found) == k and bounds[block] < cosines[-1] - 1e-6:
                break
            new = weights @ self.rows[self.row_of[terms, block]]
            found = np.concatenate([found, np.arange(block * BLOCK, block * BLOCK + BLOCK)])
            cosines = np.concatenate([cosines, new])
            best = np.lexsort((found, -cosines))[:k]
            found, cosines = found[best], cosines[best]
        return found[cosines > 0], cosines[cosines > 0]

    def vectors(self, texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The texts that hold indexed terms, with their terms and normalised weights."""
        for i, terms, counts in term_counts(texts, self.terms, self.slots):
            weights = np.append(np.log1p(counts) * self.idf[terms], self.common)
            yield i, np.append(terms, len(self.terms)), (weights / np.linalg.norm(weights)).astype(np.float32)

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[int]]]:
        """Distance-weighted votes of each text's neighbours, and their ids as evidence.

        One more vote of weight 1 for the base rate keeps scores of few or far neighbours moderate.
        """
        scores = np.full(len(texts), self.base_rate)
        evidence: list[list[int]] = [[] for _ in range(len(texts))]
        for i, terms, weights in self.vectors(texts):
            near, cosines = self.nearest(terms, weights, NEIGHBOURS)
            votes = 1 / (1.02 - np.minimum(cosines.astype(float), 1))
            scores[i] = (votes @ self.labels[near] + self.base_rate) / (votes.sum() + 1)
            evidence[i] = self.ids[near].tolist()
        return scores, evidence


def _surprise(hits: np.ndarray, n: np.ndarray, rate: float) -> np.ndarray:
    """How unlikely it is, as a negative logarithm, that ``hits`` of ``n`` texts are toxic by chance."""
    share, other = hits / n, 1 - hits / n
    return n * (share * np.log(np.maximum(share, 1e-12) / rate) + other * np.log(np.maximum(other, 1e-12) / (1 - rate)))


def _slot(grams: np.ndarray) -> np.ndarray:
    return (grams * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(44)).astype(np.int64)


def term_counts(texts: pa.Array, terms: np.ndarray, slots: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text with any of the sorted ``terms``: its index, its terms' indexes and counts."""
    grams, owner = five_grams(*text_bytes(texts))
    maybe = np.flatnonzero(slots[_slot(grams)])
    grams, owner = grams[maybe], owner[maybe]
    at = np.minimum(np.searchsorted(terms, grams), len(terms) - 1)
    real = terms[at] == grams if len(terms) else np.zeros(0, bool)
    keys, counts = np.unique(owner[real].astype(np.int64) * len(terms) + at[real], return_counts=True)
    owners = keys // max(len(terms), 1)
    for rows in np.split(np.arange(len(keys)), np.flatnonzero(np.diff(owners)) + 1):
        if len(rows):
            yield int(owners[rows[0]]), keys[rows] % len(terms), counts[rows]


def learn_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", per_label: int = EXAMPLES_PER_LABEL) -> NearestExamples | None:
    """Index labelled texts; None if there are no two different labels to learn from.

    ``labels`` has ``id_col`` and ``label_col`` (0 or 1; null: not labelled). At most ``per_label``
    texts of each label are learned from, those whose ids have the smallest hashes. Terms are all byte
    five-grams of words that are in toxic texts more often than chance explains.
    """
    known = labels.where(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    picked = [known.where(F.col("label") == y).orderBy(F.xxhash64("id"), "id").limit(per_label) for y in (0, 1)]
    # At most 2 * per_label rows of two numbers, so the texts need no shuffle.
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(picked[0].unionByName(picked[1])), "id")

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        examples = pd.concat(batches, ignore_index=True)
        yield pd.DataFrame({"model": [pickle.dumps(index_examples(examples.sort_values("id", ignore_index=True)))]})

    # The bounded set of examples is learned from in one task; only the model comes to the driver.
    found = rows.repartition(1).mapInPandas(fit, "model binary").collect()
    return pickle.loads(found[0]["model"]) if found else None


def index_examples(examples: pd.DataFrame) -> NearestExamples | None:
    """Choose the terms and build the index from labelled texts (``id``, ``label``, ``text``)."""
    labels, grams, counts = examples["label"].to_numpy(), [], []
    if len(set(labels)) < 2:
        return None
    for text in examples["text"]:
        own, n = np.unique(five_grams(*text_bytes(pa.array([text], pa.string())))[0], return_counts=True)
        grams.append(own), counts.append(n.astype(np.int32))
    # Copies of a text say nothing new about its words, so each text counts once.
    distinct = [(grams[i], labels[i]) for i in examples.drop_duplicates(["text", "label"]).index]
    n_toxic, n_all = sum(y for _, y in distinct), len(distinct)
    terms, in_toxic = np.unique(np.concatenate([g for g, y in distinct if y]), return_counts=True)
    in_clean = np.zeros(len(terms), np.int64)
    for g, y in distinct:
        if not y:
            in_clean += np.isin(terms, g, assume_unique=True)
    gain = _surprise(in_toxic, in_toxic + in_clean, n_toxic / n_all)
    marks = np.flatnonzero((gain > np.log(max(len(terms), 1) / CHANCE)) & (in_toxic * (n_all - n_toxic) > 4 * in_clean * n_toxic))
    terms, seen = terms[marks], (in_toxic + in_clean)[marks]
    matrix = np.zeros((len(labels), len(terms)), np.float32)
    for i, (g, n) in enumerate(zip(grams, counts, strict=True)):
        _, left, right = np.intersect1d(terms, g, assume_unique=True, return_indices=True)
        matrix[i, left] = n[right]
    bare = ~matrix.any(axis=1)
    base_rate = float((labels[bare].sum() + 0.01) / (bare.sum() + 1))
    return NearestExamples(terms, np.log1p(n_all / seen), matrix, labels, examples["id"].to_numpy(), base_rate)


def score_toxicity(docs: DataFrame, model: NearestExamples | None, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``evidence`` (ids of the neighbours).

    Texts without any indexed term, null and empty ones included, get the base rate of such
    texts and no evidence; without a model every score is 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array([0.0] * len(texts)), pa.array([[] for _ in texts], pa.list_(pa.int64()))]
        scores, evidence = shared.value.score(texts)
        return [pa.array(scores), pa.array(evidence, pa.list_(pa.int64()))]

    return with_columns(docs, text_col, [StructField("score", DoubleType()), StructField("evidence", ArrayType(LongType()))], score)
