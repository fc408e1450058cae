"""A phrase table learned from the graph's own German–English label pairs, used to translate labels.

Training: for each label pair the common tail of words (names, places: copied unchanged) is cut
off; what remains is a German head and its English head, e.g. 'Erzbistum' → 'Diocese of' from
('Erzbistum Mühldorf', 'Diocese of Mühldorf'), or 'Domkleriker' → 'Cathedral cleric'. Heads are
counted over all pairs and the most frequent English head (then the lowest) wins.

Some classes label English items by a fixed prefix and a copy of the German label (for instance
'office: ' + German role name). Such a copy prefix is learned per class when it explains at least
half of the class's pairs, and it is applied to new items of that class.

Translation: a class with a copy prefix uses it; otherwise a label found whole in the table is
translated whole, and else each word is looked up as a one-word head. Names are copied: words that
stand unchanged at the end of both labels of some item. A label with any other word stays
untranslated (null) rather than keep German text. Everything is joins and
aggregations; the tables are broadcast only after measuring them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat.operators.shape import bounded_broadcast


def _words(c):
    return F.split(F.trim(c), " +")


def label_pairs(triples: DataFrame) -> DataFrame:
    """Items' (de, en) label pairs with the item's direct class (null if none) → item, de, en, cls."""
    de = triples.filter((F.col("predicate") == "label") & (F.col("lang") == "de")).select(
        F.col("subject").alias("item"), F.col("object").alias("de"))
    en = triples.filter((F.col("predicate") == "label") & (F.col("lang") == "en")).select(
        F.col("subject").alias("item"), F.col("object").alias("en"))
    cls = triples.filter(F.col("predicate") == "P2").select(F.col("subject").alias("item"), F.col("object").alias("cls"))
    return de.join(en, "item").join(cls, "item", "left")


def learn_copy_prefixes(pairs: DataFrame, min_share: float = 0.5) -> DataFrame:
    """Per class the English prefix put before a copied German label, when it explains at least
    ``min_share`` of the class's pairs → cls, prefix."""
    de, en = F.col("de"), F.col("en")
    prefix = F.when(en.endswith(de) & (F.length(en) > F.length(de)),
                    F.substring(en, F.lit(1), F.length(en) - F.length(de)))
    per_class = pairs.filter(F.col("cls").isNotNull()).select("cls", prefix.alias("prefix"))
    totals = per_class.groupBy("cls").agg(F.count(F.lit(1)).alias("total"))
    counted = per_class.filter(F.col("prefix").isNotNull()).groupBy("cls", "prefix").agg(F.count(F.lit(1)).alias("n"))
    return (
        counted.join(totals, "cls")
        .filter(F.col("n") >= F.col("total") * min_share)
        .groupBy("cls").agg(F.min(F.struct(-F.col("n"), F.col("prefix")))["prefix"].alias("prefix"))
    )


def _split_pairs(pairs: DataFrame) -> DataFrame:
    """Label pairs as lists of words (d, e) with the number of words that end both (tail)."""
    w = pairs.select(_words(F.col("de")).alias("d"), _words(F.col("en")).alias("e"))
    same = F.transform(F.sequence(F.lit(1), F.least(F.size("d"), F.size("e"))), lambda i: F.element_at("d", -i) == F.element_at("e", -i))
    differs = F.array_position(same, F.lit(False))
    return w.withColumn("tail", F.when(differs == 0, F.size(same)).otherwise(differs - 1).cast("int"))


def learn_names(pairs: DataFrame) -> DataFrame:
    """Words that are the same in both languages → word. Labels that are a prefix and a copy of the German one say nothing."""
    whole = F.col("en").endswith(F.col("de")) & (F.length("en") > F.length("de"))
    tails = _split_pairs(pairs.filter(~whole)).filter(F.col("tail") > 0)
    return tails.select(F.explode(F.slice("d", F.size("d") - F.col("tail") + 1, F.col("tail"))).alias("word")).distinct()


def learn_phrases(pairs: DataFrame) -> DataFrame:
    """Label pairs (de, en) → phrase table (de_head, en_head, n)."""
    w, tail = _split_pairs(pairs), F.col("tail")
    heads = w.select(
        F.array_join(F.slice("d", 1, F.size("d") - tail), " ").alias("de_head"),
        F.array_join(F.slice("e", 1, F.size("e") - tail), " ").alias("en_head"),
    ).filter((F.col("de_head") != "") & (F.col("en_head") != ""))
    counted = heads.groupBy("de_head", "en_head").agg(F.count(F.lit(1)).alias("n"))
    # The most frequent English head; among equally frequent ones the lowest text.
    best = F.min(F.struct((-F.col("n")).alias("rank"), "en_head", "n"))
    return counted.groupBy("de_head").agg(best.alias("best")).select("de_head", "best.en_head", "best.n")


def translate(labels: DataFrame, phrases: DataFrame, names: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Labels (``lde``, ``cls``) → the same rows with ``len``: the class's copy prefix and the label, else the label's own entry,
    else word by word; null if a word has no entry and is no name."""
    entries = phrases.select(F.col("de_head").alias("word"), F.col("en_head").alias("english"))
    known = entries.unionByName(names.join(entries, "word", "left_anti").select("word", F.col("word").alias("english")))
    words = labels.select("lde").distinct().select("lde", F.posexplode(_words(F.col("lde"))).alias("pos", "word"))
    looked = words.join(bounded_broadcast(known), "word", "left").groupBy("lde").agg(
        F.array_sort(F.collect_list(F.struct("pos", "english"))).alias("found"), F.count_if(F.col("english").isNull()).alias("unknown"))
    by_word = looked.select("lde", F.when(F.col("unknown") == 0, F.array_join("found.english", " ")).alias("by_word"))
    whole = entries.select(F.col("word").alias("lde"), F.col("english").alias("whole"))
    joined = labels.join(by_word, "lde", "left").join(bounded_broadcast(whole), "lde", "left").join(bounded_broadcast(prefixes), "cls", "left")
    return joined.select(*labels.columns, F.coalesce(F.concat("prefix", "lde"), "whole", "by_word").alias("len"))


def held_out_accuracy(pairs: DataFrame, test_share: float = 0.2, seed: str = "split") -> DataFrame:
    """Train on most informative pairs, translate the rest → n, model_correct, copy_correct.

    Pairs are split by a hash of the German label (repeatable), and only pairs whose two labels
    differ are used, so copying is not rewarded for names.
    """
    informative = pairs.filter(F.col("de") != F.col("en")).select("de", "en", "cls").distinct()
    bucket = (F.abs(F.xxhash64(F.lit(seed), F.col("de"))) % 1000) < int(test_share * 1000)
    test = informative.filter(bucket)
    train = informative.filter(~bucket)
    guessed = translate(test.withColumnRenamed("de", "lde"), learn_phrases(train), learn_names(train), learn_copy_prefixes(train))
    return guessed.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("len") == F.col("en")).cast("long")).alias("model_correct"),
        F.sum((F.col("lde") == F.col("en")).cast("long")).alias("copy_correct"),
    )
