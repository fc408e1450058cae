"""Records of the three systems that belong to the same person."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.operators import graph
from concordat.operators.components import connected_components
from concordat.operators.shape import deny
from concordat.plans import persons
from concordat.session import shared_dir
from concordat.sources.snapshot import Snapshot


def record_identifiers(s: Snapshot) -> DataFrame:
    """Every identifier of every person record → system, ref, sort ('wiag', 'graph' or 'gsn'), value.

    Each record has a row for its own ID at least; for a register person, which has none of the three sorts, its value is null.
    Empty values and placeholder GSNs, which many persons share, are null too.
    """
    def rows(table: DataFrame, system: str, ref: Column, **values: Column) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(sort).alias("sort"), value.alias("value")) for sort, value in values.items()])
        return table.select(F.lit(system).alias("system"), ref.cast("string").alias("ref"), F.inline(pairs))

    gsns = s.dpr_gsn.filter(F.col("deleted") == 0).select("item_id", "nummer")
    register = s.dpr_persons.filter(F.col("deleted") == 0).join(gsns, "item_id", "left")
    humans = graph.instances_of(s.fg_triples, profile.Q_HUMAN).select(F.col("item").alias("subject"))
    keys = s.fg_triples.filter(F.col("predicate").isin(profile.P_WIAG_ID, profile.P_GSN)).join(humans, "subject", "left_semi")
    sort = F.when(F.col("predicate") == profile.P_GSN, "gsn").otherwise("wiag")
    found = reduce(DataFrame.unionByName, [
        rows(register, "register", F.col("id"), wiag=F.col("wiag"), graph=F.col("factgrid"), gsn=F.col("nummer")),
        rows(s.wiag_persons, "wiag", F.col("id"), wiag=F.col("id"), graph=F.col("factgrid_id"), gsn=F.col("gsn")),
        rows(humans, "graph", F.col("subject"), graph=F.col("subject")),
        keys.select(F.lit("graph").alias("system"), F.col("subject").alias("ref"), sort.alias("sort"), F.col("object").alias("value")),
    ])
    usable = (F.col("value") != "") & ((F.col("sort") != "gsn") | deny(F.col("value"), profile.IGNORED_GSNS))
    return found.withColumn("value", F.when(usable, F.col("value"))).distinct()


def cluster_records(identifiers: DataFrame) -> DataFrame:
    """Groups of records joined by shared identifiers of the same sort, through chains of any length.

    → system, ref, cluster (the smallest ``system:ref`` of the group), registers, wiags, graphs (the group's records per
    system), status: 'conflict' if a system has several, 'complete' if each has one, else 'partial'.

    Records get numbers of their own, not hashes, so no two can be taken for each other. All holders of an identifier are
    linked to one of them, found by aggregation: an identifier may have any number of holders.
    """
    shared_dir(identifiers.sparkSession)
    identifiers = identifiers.checkpoint()
    nodes = identifiers.select("system", "ref").distinct().withColumn("node", F.monotonically_increasing_id()).checkpoint()
    held = identifiers.filter(F.col("value").isNotNull()).join(nodes, ["system", "ref"]).select("sort", "value", "node")
    first = held.groupBy("sort", "value").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    found = connected_components(held.join(first, ["sort", "value"]).select("node", "first"), "node", "first")
    named = nodes.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = {name: F.count_if(F.col("system") == system) for name, system in (("registers", "register"), ("wiags", "wiag"), ("graphs", "graph"))}
    groups = named.groupBy("component").agg(F.min(F.concat("system", F.lit(":"), "ref")).alias("cluster"), *[c.alias(n) for n, c in counts.items()])
    status = F.when(F.greatest(*counts) > 1, "conflict").when(F.least(*counts) == 1, "complete").otherwise("partial")
    return named.join(groups, "component").select("system", "ref", "cluster", *counts, status.alias("status"))


def identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """All person records of the three systems, grouped by person, with groups that contradict themselves marked."""
    return cluster_records(record_identifiers(Snapshot(spark, data_dir)))


# ---------------------------------------------------------------- persons that exist already

def plain_name(name: Column) -> Column:
    """A name in lower case with single blanks inside and none around; null if nothing is left."""
    plain = F.trim(F.regexp_replace(F.lower(name), " +", " "))
    return F.when(plain != "", plain)


def known_persons(new: DataFrame, triples: DataFrame) -> DataFrame:
    """Persons about to be created (person_id, label, gsn) who may have a graph item already.

    → person_id; by_wiag_id and by_gsn, the graph persons that hold their WIAG ID or GSN; same_name, how many graph persons
    without either key have their name in some language. Persons without any match are left out.
    """
    humans = graph.instances_of(triples, profile.Q_HUMAN).select(F.col("item").alias("subject"))
    facts = triples.filter(F.col("predicate").isin(profile.P_WIAG_ID, profile.P_GSN, "label")).join(humans, "subject", "left_semi")
    keys = facts.filter(F.col("predicate") != "label").select("subject", "predicate", F.col("object").alias("value"))
    wanted = new.select("person_id", F.inline(F.array(
        F.struct(F.lit(profile.P_WIAG_ID).alias("predicate"), F.col("person_id").alias("value")),
        F.struct(F.lit(profile.P_GSN).alias("predicate"), F.when(deny(F.col("gsn"), profile.IGNORED_GSNS), F.col("gsn")).alias("value")),
    ))).filter(F.trim("value") != "").distinct()
    by_key = wanted.join(keys, ["predicate", "value"]).select("person_id", "predicate", "subject", F.lit(0).alias("n"))

    # Items with the same set of names are counted together first, so a frequent name is one row here, not one for each item.
    unkeyed = facts.filter(F.col("predicate") == "label").join(keys.select("subject"), "subject", "left_anti")
    names = unkeyed.groupBy("subject").agg(F.array_sort(F.collect_set(plain_name(F.col("object")))).alias("names"))
    names = names.groupBy("names").agg(F.count(F.lit(1)).alias("n")).select("names", "n", F.explode("names").alias("name"))
    labels = new.select("person_id", plain_name(F.col("label")).alias("name")).distinct()
    by_name = labels.join(names, "name").select("person_id", "names", "n").distinct().select("person_id", "n")

    def items(prop: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("predicate") == prop, F.col("subject"))))

    found = by_key.unionByName(by_name, allowMissingColumns=True)
    return found.groupBy("person_id").agg(items(profile.P_WIAG_ID).alias("by_wiag_id"), items(profile.P_GSN).alias("by_gsn"), F.sum("n").alias("same_name"))


def persons_already_in_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons about to be created in the graph who probably exist there already."""
    s = Snapshot(spark, data_dir)
    return known_persons(persons.persons_to_create(s).select("person_id", F.col("displayname").alias("label"), "gsn"), s.fg_triples)
