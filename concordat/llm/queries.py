"""The corpus operations as jobs over a data folder, one function ``(spark, data_dir)`` each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat.llm.bit_clusters import cluster_vectors, with_inertia
from concordat.llm.chat import format_conversations, read_back
from concordat.llm.contamination import contamination_report
from concordat.llm.filter_audit import audit_orders, failure_combinations
from concordat.llm.languages import learn_languages, predict_language
from concordat.llm.line_dedup import drop_repeated_lines
from concordat.llm.main_text import extract_main_text
from concordat.llm.piece_sampling import encode_pieces
from concordat.llm.sharding import assign_shards
from concordat.llm.similar_documents import group_similar
from concordat.llm.token_counts import count_tokens
from concordat.llm.toxicity import REJECT_AT, learn_toxicity, score_toxicity
from concordat.llm.vector_search import top_k
from concordat.session import shared_dir, ship_package


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    ship_package(spark)
    shared_dir(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(key: str) -> Column:
    """True for the third of all rows, picked by the key's checksum, that no model may learn from."""
    return F.crc32(F.col(key).cast("string")) % 3 == 1


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 512 tokens."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    counts = count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from labelled documents that aren't held out."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").where(~held_out("doc_id"))
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= REJECT_AT).cast("int").alias("predicted"), "evidence")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from documents that aren't held out."""
    docs = _table(spark, data_dir, "documents")
    filters = learn_languages(docs.where(~held_out("doc_id")))
    found = predict_language(docs.select("doc_id", "text"), filters)
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return top_k(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document are passages of benchmark items, and of which."""
    report = contamination_report(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256)
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract_main_text(_table(spark, data_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Format conversations, read them back and return digests of their turns and of the text under the loss mask."""
    read = read_back(format_conversations(events))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sampled segmentation of every document, and whether decoding it restores the text."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_losslessly(docs).select("doc_id", "pieces", F.size("pieces").alias("n_pieces"), "lossless")


def encode_losslessly(docs: DataFrame) -> DataFrame:
    """Add sampled ``pieces`` to documents, and ``lossless``: whether they spell the text."""
    return encode_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine in ten of their three-word shingles."""
    return group_similar(_table(spark, data_dir, "documents").select("doc_id", "text"), words=3, percent=90)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """A shuffled place for every document in one of 24 shards of equal length."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, data_dir, "documents").select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, 24, ["doc_id", "size", "text_crc32"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five document filters remove in each of their 120 orders, per language."""
    combinations = failure_combinations(_table(spark, data_dir, "documents"))
    return audit_orders(combinations, _table(spark, data_dir, "labels"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding after ten rounds around eight centroids."""
    return with_inertia(*cluster_vectors(_table(spark, data_dir, "embeddings")))
