"""Find passages of benchmark items in training documents, with DataFrame expressions only."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 13
# Benchmark windows up to this number go to every task as a hash set; beyond it they are joined.
BROADCAST_WINDOWS = 100_000


def words_of(text: Column) -> Column:
    """Words: runs of ASCII letters and digits and characters beyond ASCII, A-Z in lower case."""
    lower = F.translate(F.coalesce(text, F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW_WORDS, item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The distinct windows of all items: ``words`` (joined by blanks), ``length``, ``hash`` and ``items``.

    A window is ``window`` consecutive words, or all words of a shorter item. Items without words have none.
    """
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words_of(F.col(text_col)).alias("all")).where(F.size("all") > 0)
    items = items.withColumn("length", F.least(F.size("all"), F.lit(window)))
    starts = items.select("item", "all", "length", F.explode(F.sequence(F.lit(1), F.size("all") - F.col("length") + 1)).alias("start"))
    windows = starts.select("item", "length", F.slice("all", F.col("start"), F.col("length")).alias("own"))
    windows = windows.groupBy("own", "length").agg(F.collect_set("item").alias("items"))
    return windows.select(F.array_join("own", " ").alias("words"), "length", F.xxhash64(F.transform("own", lambda w: F.xxhash64(w))).alias("hash"), "items")


def mark_benchmark_passages(docs: DataFrame, windows: DataFrame, text_col: str = "text", most: int = BROADCAST_WINDOWS) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside an occurring window) and ``windows`` (those that occur).

    Hashes of all word runs of a document are looked up in the set of window hashes, and what is found
    is compared word for word. The set travels in the plan if there are at most ``most`` windows;
    otherwise it is joined in blocks of that size. Null and empty texts have no words; columns
    of ``docs`` named like a new one are replaced.
    """
    found = [(r["length"], r["hash"], r["words"]) for r in windows.select("length", "hash", "words").limit(most + 1).collect()]
    if len(found) > most:
        return _mark_by_join(docs, windows, text_col)
    base = docs.drop("n_words", "n_hit", "windows")
    rows = base.withColumn("__words", words_of(F.col(text_col)))
    rows = rows.withColumn("__hashes", F.transform("__words", lambda w: F.xxhash64(w)))
    hits = [_occurrences(n, [x for x in found if x[0] == n]) for n in sorted({x[0] for x in found})]
    none = F.expr("cast(array() as array<struct<start:int,length:int>>)")
    rows = rows.withColumn("__hits", F.concat(*hits) if hits else none)
    return rows.select(*base.columns, *_summary())


def _occurrences(length: int, windows: list[tuple[int, int, str]]) -> Column:
    """Where windows of one length occur: by hash first, then word for word."""
    hashes = ",".join(f"{h}L" if h != -(1 << 63) else "cast('-9223372036854775808' as bigint)" for h in {x[1] for x in windows})
    texts = ",".join(f"'{t}'" for t in {x[2] for x in windows})  # words hold no quote and no backslash
    starts = f"if(size(__hashes) >= {length}, sequence(1, size(__hashes) - {length - 1}), cast(array() as array<int>))"
    by_hash = f"filter({starts}, i -> xxhash64(slice(__hashes, i, {length})) in ({hashes}))"
    return F.expr(f"transform(filter({by_hash}, i -> array_join(slice(__words, i, {length}), ' ') in ({texts})), i -> struct(i as start, {length} as length))")


def _summary() -> list[Column]:
    covered = F.array_distinct(F.flatten(F.transform("__hits", lambda h: F.sequence(h["start"], h["start"] + h["length"] - 1))))
    texts = F.array_distinct(F.transform("__hits", lambda h: F.array_join(F.slice("__words", h["start"], h["length"]), " ")))
    found = F.struct(F.size("__words").cast("long").alias("n_words"), F.size(covered).cast("long").alias("n_hit"), texts.alias("windows"))
    # A generator, because filters on its columns are not pushed below it, where they would repeat the search.
    return [F.inline_outer(F.array(found))]


def _mark_by_join(docs: DataFrame, windows: DataFrame, text_col: str) -> DataFrame:
    """The same for any number of windows: word runs are joined by their hash, then compared word for word."""
    base = docs.drop("n_words", "n_hit", "windows")
    lengths = [r["length"] for r in windows.select("length").distinct().collect()]  # at most one for each window length
    hashes = base.select(F.xxhash64(text_col).alias("__key"), F.transform(words_of(F.col(text_col)), lambda w: F.xxhash64(w)).alias("__hashes"))
    run = "struct(i as start, {n} as length, xxhash64(slice(__hashes, i, {n})) as hash)"
    runs = [F.expr(f"if(size(__hashes) >= {n}, transform(sequence(1, size(__hashes) - {n - 1}), i -> {run.format(n=n)}), array())") for n in lengths]
    placed = hashes.select("__key", F.explode(F.concat(*runs)).alias("run")).select("__key", "run.*")
    # Texts with the same key or hash share candidates; the comparison with each row's own words sorts them out.
    hits = placed.join(windows.select("hash", "length", "words"), ["hash", "length"]).groupBy("__key").agg(F.collect_set(F.struct("start", "length", "words")).alias("__hits"))
    rows = base.withColumn("__words", words_of(F.col(text_col))).withColumn("__key", F.xxhash64(text_col)).join(hits, "__key", "left")
    real = F.filter("__hits", lambda h: F.array_join(F.slice("__words", h["start"], h["length"]), " ") == h["words"])
    none = F.expr("cast(array() as array<struct<start:int,length:int,words:string>>)")
    return rows.withColumn("__hits", F.coalesce(real, none)).select(*base.columns, *_summary())


def is_contaminated() -> Column:
    """A document is contaminated if at least one word in twenty lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def contamination_report(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: ``n_words``, ``n_hit``, ``items`` (sorted ids of the items found) and ``contaminated``.

    Ids are expected to be unique; rows that are equal in id and text give one row.
    """
    windows = benchmark_windows(benchmark).checkpoint()
    marked = mark_benchmark_passages(docs.select(id_col, "text"), windows).drop("text")
    found = marked.withColumn("words", F.explode_outer("windows")).drop("windows")
    found = found.join(windows.select("words", F.explode("items").alias("item")), "words", "left")
    report = found.groupBy(id_col, "n_words", "n_hit").agg(F.array_sort(F.collect_set("item")).alias("items"))
    return report.withColumn("contaminated", is_contaminated())
