"""Extracts from the knowledge graph held as a triples table (subject, predicate, object, lang)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concordat import profile
from concordat.operators.shape import bounded_broadcast, measured, with_group_size


def instances_of(triples: DataFrame, cls: str) -> DataFrame:
    """Subjects with a direct 'instance of' triple to ``cls`` (distinct) → item."""
    return (
        triples.filter((F.col("predicate") == profile.P_INSTANCE_OF) & (F.col("object") == cls))
        .select(F.col("subject").alias("item"))
        .distinct()
    )


def property_values(triples: DataFrame, prop: str, instance_of: str | None = None) -> DataFrame:
    """Distinct (item, value) of one property, optionally only on direct instances of a class."""
    values = triples.filter(F.col("predicate") == prop).select(
        F.col("subject").alias("item"), F.col("object").alias("value")
    )
    if instance_of is not None:
        values = values.join(instances_of(triples, instance_of), "item", "left_semi")
    return values.distinct()


def person_links(triples: DataFrame) -> DataFrame:
    """The graph's person-to-WIAG links: distinct (qid, value) of P601 on instances of 'human'."""
    return property_values(triples, profile.P_WIAG_ID, profile.Q_HUMAN).select(
        F.col("item").alias("qid"), "value"
    )


def class_members(triples: DataFrame, root: str) -> DataFrame:
    """Items that are instances of ``root`` or of any class below it → item, hops.

    The classes below the root are found breadth-first over 'subclass of' edges, one join per
    level of the hierarchy (not per row); each level keeps only classes not seen before, so
    cycles end the loop. ``hops`` is the least number of subclass links from one of the item's
    classes to the root. Each level is persisted, and every fourth checkpointed to keep the plan short.
    """
    spark = triples.sparkSession
    edges = (
        triples.filter(F.col("predicate") == profile.P_SUBCLASS_OF)
        .select(F.col("subject").alias("child"), F.col("object").alias("parent"))
        .distinct()
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    seen = spark.createDataFrame([(root, 0)], "cls string, hops int")
    frontier, kept = seen, [edges]
    level = 0
    while True:
        level += 1
        found = (
            edges.join(frontier.select(F.col("cls").alias("parent")), "parent")
            .select(F.col("child").alias("cls"))
            .distinct()
            .join(seen.select("cls"), "cls", "left_anti")
            .withColumn("hops", F.lit(level))
        )
        # Every few levels the lineage is cut by a reliable checkpoint; in between the level is
        # only persisted. One job per level either way.
        found = found.checkpoint(eager=True) if level % 4 == 0 else found.persist(StorageLevel.MEMORY_AND_DISK)
        kept.append(found)
        if found.isEmpty():
            break
        seen = seen.unionByName(found)
        if level % 4 == 0:
            seen = seen.checkpoint(eager=True)
        frontier = found
    # The class set is measured; when small it is broadcast, so the instance-of triples (one or more
    # per item of the graph) stream through the join without a shuffle.
    seen, size = measured(seen)
    for table in kept:
        table.unpersist()
    classes = bounded_broadcast(seen, rows=size)
    instances = triples.filter(F.col("predicate") == profile.P_INSTANCE_OF).select(
        F.col("subject").alias("item"), F.col("object").alias("cls")
    )
    return instances.join(classes, "cls").groupBy("item").agg(F.min("hops").cast("int").alias("hops"))


def diocese_catalogue(triples: DataFrame, root: str = profile.Q_DIOCESE) -> DataFrame:
    """Each diocese with its de/en labels × aliases (any language) × WIAG IDs, distinct.

    → fg_diocese_id, dioc_label, dioc_alt, dioc_wiag_id. Dioceses without a de or en label are
    left out; a missing alias or WIAG ID gives null; aliases from the ignored catalogues become ''.
    """
    dioceses = class_members(triples, root).select(F.col("item").alias("fg_diocese_id"))
    labels = triples.filter((F.col("predicate") == "label") & F.col("lang").isin("de", "en")).select(
        F.col("subject").alias("fg_diocese_id"), F.col("object").alias("dioc_label")
    )
    ignored = None
    for p in profile.IGNORED_ALIAS_PREFIXES:
        t = F.col("object").startswith(p)
        ignored = t if ignored is None else ignored | t
    aliases = triples.filter(F.col("predicate") == "alias").select(
        F.col("subject").alias("fg_diocese_id"),
        F.when(ignored, F.lit("")).otherwise(F.col("object")).alias("dioc_alt"),
    )
    wiag_ids = triples.filter(F.col("predicate") == profile.P_WIAG_ID).select(
        F.col("subject").alias("fg_diocese_id"), F.col("object").alias("dioc_wiag_id")
    )
    return (
        dioceses.join(labels, "fg_diocese_id")
        .join(aliases, "fg_diocese_id", "left")
        .join(wiag_ids, "fg_diocese_id", "left")
        .select("fg_diocese_id", "dioc_label", "dioc_alt", "dioc_wiag_id")
        .distinct()
    )


def institution_role_catalogue(triples: DataFrame) -> DataFrame:
    """Direct instances of 'institution role' with their German labels → fg_inst_role_id, inst_role."""
    roles = instances_of(triples, profile.Q_INSTITUTION_ROLE).select(F.col("item").alias("fg_inst_role_id"))
    labels = triples.filter((F.col("predicate") == "label") & (F.col("lang") == "de")).select(
        F.col("subject").alias("fg_inst_role_id"), F.col("object").alias("inst_role")
    )
    return roles.join(labels, "fg_inst_role_id").distinct()


def institutions(triples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Institution numbers held by exactly one graph item, and a review set of the rest.

    → (fg_institution_id, fg_gsn_id) one row per number; review: every pair whose number is held by
    several items (sorted by number) or whose text is not a whole non-negative integer.
    """
    pairs = (
        triples.filter(F.col("predicate") == profile.P_INSTITUTION_NUMBER)
        .select(F.col("subject").alias("fg_institution_id"), F.col("object").alias("number_text"))
        .distinct()
        .withColumn(
            "fg_gsn_id",
            F.when(F.col("number_text").rlike("^[0-9]+\\z"), F.col("number_text").try_cast("long")),
        )
    )
    numeric = pairs.filter(F.col("fg_gsn_id").isNotNull()).select("fg_institution_id", "fg_gsn_id").distinct()
    sized = with_group_size(numeric, ["fg_gsn_id"], "holders")
    kept = sized.filter(F.col("holders") == 1).select("fg_institution_id", "fg_gsn_id")
    review = (
        sized.filter(F.col("holders") > 1)
        .select("fg_institution_id", "fg_gsn_id", F.lit("repeated_number").alias("reason"))
        .unionByName(
            pairs.filter(F.col("fg_gsn_id").isNull()).select(
                "fg_institution_id", "fg_gsn_id", F.lit("not_a_number").alias("reason")
            )
        )
        .orderBy(F.col("fg_gsn_id").asc_nulls_last(), "fg_institution_id")
    )
    return kept, review


def glossary(triples: DataFrame) -> DataFrame:
    """German→English label pairs of graph items; per German label the lowest English label.

    → de, en.
    """
    de = triples.filter((F.col("predicate") == "label") & (F.col("lang") == "de")).select(
        F.col("subject").alias("item"), F.col("object").alias("de")
    )
    en = triples.filter((F.col("predicate") == "label") & (F.col("lang") == "en")).select(
        F.col("subject").alias("item"), F.col("object").alias("en")
    )
    return de.join(en, "item").groupBy("de").agg(F.min("en").alias("en"))


def lowest_item_key(c):
    """Order key for choosing among graph items: the numeric part of the ID (IDs without one
    last), then the text, so ``min`` over it picks the lowest item number. Numbers of any length
    compare by their count of digits, then digit by digit."""
    digits = F.regexp_extract(c, "^Q0*([0-9]+)$", 1)
    return F.struct((F.coalesce(digits, F.lit("")) == "").alias("no_num"), F.length(digits).alias("size"), digits.alias("num"), c.alias("item"))
