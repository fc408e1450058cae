"""Show how the filters of a corpus overlap, in every order in which they could run."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from concordat.operators.shape import bounded_broadcast
from concordat.session import shared_dir


#: Rows of one text that a task compares, on average.
PART_ROWS = 256


def text_failures(text: Column) -> dict[str, Column]:
    """Four conditions under which a text fails, by the letter of their filter.

    A: under 100 words; B: under four in five words distinct; C: over a tenth of all characters are capitals A-Z;
    D: holds one of ``#$%&*|``. Words are runs of anything but white space.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def repeated_texts(docs: DataFrame, part_rows: int = PART_ROWS) -> DataFrame:
    """The rows of ``docs`` (``id``, ``hash``, ``text``) whose text a smaller id has too.

    Only texts whose hash occurs more than once are shuffled. They are compared with the first holder of each such text. A hash
    with many rows is dealt to several tasks of about ``part_rows`` rows, each of which gets a copy of that holder.
    """
    counts = docs.groupBy("hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("hash", F.ceil(F.col("n") / part_rows).alias("parts"))
    suspects = docs.join(bounded_broadcast(counts), "hash")
    first = suspects.groupBy("hash", "text", "parts").agg(F.min("id").alias("id"))
    first = first.withColumn("part_no", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).alias("first")
    own = suspects.withColumn("part_no", F.pmod(F.xxhash64("id"), F.col("parts"))).alias("own")
    same = [F.col(f"own.{c}") == F.col(f"first.{c}") for c in ("hash", "text", "part_no")]
    return own.join(first, [*same, F.col("first.id") < F.col("own.id")], "left_semi").drop("parts", "part_no")


def failure_combinations(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """Per document ``id``, ``part`` and ``fails``, the letters of the filters that it fails, in order.

    Filters A to D look at the text (see ``text_failures``); E fails a text that a smaller id has too. Null texts are
    empty, and so are null parts. Ids are expected to be unique: rows equal in id, text and part make
    one row, whose ``n`` says how many they are; a row without an id repeats nothing.
    """
    shared_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col), F.lit("")).alias("part"), text.alias("text"), F.xxhash64(text).alias("hash"))
    own = rows.select("id", "part", "hash", F.lit(1).alias("n"), *[c.cast("int").alias(name) for name, c in text_failures(F.col("text")).items()])
    copies = repeated_texts(rows).select("id", "part", "hash", F.lit(0).alias("n"), F.lit(1).alias("E"))
    names = "ABCDE"
    found = own.unionByName(copies, allowMissingColumns=True).groupBy("id", "part", "hash").agg(F.sum("n").alias("n"), *[F.max(c).alias(c) for c in names])
    return found.select("id", "part", "n", F.concat(*[F.when(F.col(c) == 1, c).otherwise("") for c in names]).alias("fails"))


def audit_orders(combinations: DataFrame, labels: DataFrame, id_col: str = "doc_id", names: str = "ABCDE") -> DataFrame:
    """What each filter does at each step of every order of the filters, per part of the corpus.

    ``combinations`` is as from ``failure_combinations``; ``labels`` has ``quality`` and ``toxic`` (1, 0 or null) for some ids. Returns
    ``part``, ``filter_order``, ``step`` (from 1) and numbers of documents: ``kept`` after the step, ``removed`` in it,
    ``redundant`` (fail its filter, but went earlier), ``unique_fails`` (fail its filter alone), ``good_lost`` and ``toxic_lost``
    (removed here and labelled so), and ``shapley``, what its filter removes over all orders together. Steps at which
    nothing happens have rows too; parts without documents have none.

    Documents are counted by combination first, so the orders only meet those counts.
    """
    marks = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max("quality").alias("quality"), F.max("toxic").alias("toxic"))
    good, toxic = (F.sum(F.when(F.col(c) == 1, F.col("n")).otherwise(0)) for c in ("quality", "toxic"))
    counts = combinations.join(marks, "id", "left").groupBy("part", "fails").agg(F.sum("n").alias("n"), good.alias("good"), toxic.alias("toxic"))
    orders = F.array(*[F.lit("".join(o)) for o in permutations(names)])
    steps = counts.withColumn("filter_order", F.explode(orders)).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
    # The filter that removes a combination is the first one of the order among those that it fails.
    places = F.transform(F.split("fails", ""), lambda c: F.when(c != "", F.instr(F.col("filter_order"), c)))
    steps = steps.withColumn("goes", F.coalesce(F.array_min(places), F.lit(len(names) + 1)))
    steps = steps.withColumn("filter", F.substring("filter_order", F.col("step"), F.lit(1)))
    here, fails = F.col("goes") == F.col("step"), F.contains("fails", "filter")

    def total(condition: Column, number: str = "n") -> Column:
        return F.sum(F.when(condition, F.col(number)).otherwise(0))

    report = steps.groupBy("part", "filter_order", "step", "filter").agg(
        total(F.col("goes") > F.col("step")).alias("kept"),
        total(here).alias("removed"),
        total(fails & (F.col("goes") < F.col("step"))).alias("redundant"),
        total(F.col("fails") == F.col("filter")).alias("unique_fails"),
        total(here, "good").alias("good_lost"),
        total(here, "toxic").alias("toxic_lost"),
    )
    overall = report.groupBy("part", "filter").agg(F.sum("removed").alias("shapley"))
    return report.join(overall, ["part", "filter"]).drop("filter")
