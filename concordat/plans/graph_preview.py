"""The knowledge graph as it will be after a run's files are uploaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from concordat import profile
from concordat.operators.shape import bounded_broadcast
from concordat.plans import graph_links, offices, persons, register
from concordat.sources.snapshot import Snapshot

TRIPLE = ["subject", "predicate", "object", "lang"]
# Items that don't exist yet are named by what they are created from.
NEW = "new:"


def column_triples(rows: DataFrame) -> DataFrame:
    """The triples that columns of creation records become → subject, predicate, object, lang.

    ``rows`` has ``subject``, ``column`` and ``value``. Columns named ``L`` and a language are labels, ``D`` and a language are
    descriptions, ``P`` and a number are properties; case doesn't matter and all other columns say nothing about the graph. One
    pair of double quotes around a value is removed.
    """
    name = F.upper("column")
    text = F.when(name.rlike("^L[A-Z]{2}$"), "label").when(name.rlike("^D[A-Z]{2}$"), "description")
    predicate = F.coalesce(text, F.when(name.rlike("^P[0-9]+$"), name))
    value = F.regexp_replace("value", r'(?s)\A"(.*)"\z', "$1")
    triples = rows.select("subject", predicate.alias("predicate"), value.alias("object"), F.when(text.isNotNull(), F.lower(F.right("column", F.lit(2)))).alias("lang"))
    return triples.dropna(subset=TRIPLE[:3])


def _record_triples(records: DataFrame, subject: Column) -> DataFrame:
    columns = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in records.columns])
    return column_triples(records.select(subject.alias("subject"), F.inline(columns)))


def _person_triples(new_persons: DataFrame) -> DataFrame:
    line = persons.block_lines(new_persons).select(F.concat(F.lit(NEW), "person_id").alias("subject"), F.explode("lines").alias("line"))
    parts = {name: F.regexp_extract("line", r"(?s)^LAST\t([^\t]*)\t(.*)$", n) for n, name in enumerate(("column", "value"), 1)}
    return column_triples(line.select("subject", *[c.alias(n) for n, c in parts.items()]))


def with_created_holders(table: DataFrame, new_persons: DataFrame) -> DataFrame:
    """Offices in which holders without a graph item have the one that the run creates for them."""
    created = new_persons.select(F.col("person_id").alias("__person")).distinct()
    joined = table.join(bounded_broadcast(created), F.col("person_id") == F.col("__person"), "left")
    item = F.coalesce("factgrid", F.concat(F.lit(NEW), "__person")).alias("factgrid")
    return joined.select(*[item if c == "factgrid" else c for c in table.columns])


def created_triples(s: Snapshot) -> DataFrame:
    """What a run's new persons, roles, institution roles and office statements add to the graph."""
    new_persons = s.derived("new_persons", lambda: persons.new_person_rows(s))
    s = s.with_tables(wiag_offices=with_created_holders(s.wiag_offices, new_persons))
    cat = offices.Catalogues(s)
    held = offices.annotated_offices(s, cat).filter(F.col("blocked_by").isNull())
    return reduce(DataFrame.unionByName, [
        _person_triples(new_persons),
        _record_triples(offices.role_records(s, cat), F.concat(F.lit(f"{NEW}role"), "item_id")),
        _record_triples(offices.institution_role_records(s, cat), F.concat(F.lit(NEW), "lde")),
        held.select(F.col("factgrid").alias("subject"), F.lit(profile.P_OFFICE).alias("predicate"), F.col("match_id").alias("object"), F.lit(None).cast("string").alias("lang")),
    ])


def value_edits(s: Snapshot) -> DataFrame:
    """Replaced WIAG IDs and GSNs that need no review → subject, predicate, old, new."""
    links = graph_links._replacements(s).filter(~F.col("ambiguous"))
    gsns = register.graph_gsn_sync(s)["edit_rows"]
    return reduce(DataFrame.unionByName, [
        rows.select(F.col("qid").alias("subject"), F.lit(prop).alias("predicate"), "old", "new") for rows, prop in ((links, profile.P_WIAG_ID), (gsns, profile.P_GSN))])


def edited_graph(triples: DataFrame, edits: DataFrame, created: DataFrame) -> DataFrame:
    """Every triple of the graph before or after the edits, with ``change``: 'kept', 'removed' or 'added'.

    All old values leave before any new one comes, so a value that one edit removes and another adds is kept. One aggregation
    over the triples and the edits decides all this.
    """
    def side(column: str) -> DataFrame:
        return edits.select("subject", "predicate", F.col(column).alias("object"), F.lit(None).cast("string").alias("lang"))

    sources = {"is_held": triples.select(*TRIPLE), "goes": side("old"), "comes": side("new").unionByName(created)}
    flags = [rows.filter(F.col("object").isNotNull()).select(*TRIPLE, *[F.lit(name == n).alias(n) for n in sources]) for name, rows in sources.items()]
    found = reduce(DataFrame.unionByName, flags).groupBy(*TRIPLE).agg(*[F.bool_or(n).alias(n) for n in sources])
    change = F.when(F.col("is_held") & (F.col("comes") | ~F.col("goes")), "kept").when(F.col("is_held"), "removed").when(F.col("comes"), "added")
    return found.select(*TRIPLE, change.alias("change")).filter(F.col("change").isNotNull())


def graph_after_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole graph as a run's uploads will leave it, with what they remove and add."""
    s = Snapshot(spark, data_dir)
    return edited_graph(s.fg_triples, value_edits(s), created_triples(s))
