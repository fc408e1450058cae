"""Offices of a made-up snapshot through the gates, over repeated runs, and into the previewed graph."""

import pytest
from small_snapshot import TRIPLES, small_snapshot, table

from concordat.plans import graph_preview, offices


@pytest.fixture(scope="module")
def s(spark):
    return small_snapshot(spark)


def test_statement_lines(s):
    lines = {tuple(r) for r in offices.statement_line(offices.annotate_offices(s)).collect()}
    clauses = 'P49\t+1300-00-00T00:00:00Z/9/J\tP50\t+1310-00-00T00:00:00Z/9/J\tP788\t"um 1310?"'
    assert lines == {(1, f'Q1\tP165\tQ300\tS601\t"W1"\t{clauses}')}


def test_institution_roles_are_created_only_for_offices_that_lack_nothing_else(s):
    # Offices 3, 4, 5 and 6 lack a place, a role item, a real role and a person item.
    found = offices.institution_role_records(s, offices.Catalogues(s)).collect()
    assert [tuple(r) for r in found] == [(None, "Propst Domstift A", None, None, None, "Q257052", "Q153178", "Q502", "Q100", '"off2_gsn10"')]


def test_creation_rows_of_institutions_and_roles(s):
    cat = offices.Catalogues(s)
    assert sorted(tuple(r) for r in offices.new_institution_rows(s, cat).select("lde", "p471").collect()) == [("Domstift B", 11), ("Domstift C", 12)]
    assert sorted(tuple(r) for r in offices.role_records(s, cat).select("lde", "item_id", "p3").collect()) == [("Küster", 3, "Q648226"), ("Küster", 3, "Q648227")]


def test_preview_holds_created_persons_and_their_offices(s):
    added = {tuple(r) for r in graph_preview.created_triples(s).collect()}
    assert {("new:W6", "P165", "Q300", None), ("new:W6", "label", "Hans W6", "fr"), ("new:W6", "P601", "W6", None), ("Q1", "P165", "Q300", None)} <= added
    # The office of a created person needs an institution role too.
    assert ("new:Domdekan Domstift A", "P1100", "off5_gsn10", None) in added and ("new:role3", "P2", "Q37073", None) in added
    assert {p for _, p, _, _ in added} == {"label", "P2", "P131", "P154", "P601", "P165", "P3", "P267", "P1100"}


def test_old_values_leave_before_new_ones_come(spark):
    triples = table(spark, "fg_triples", [dict(zip(("subject", "predicate", "object", "lang"), t, strict=True)) for t in [*TRIPLES, ("Q2", "P601", "b", None)]])
    edits = spark.createDataFrame([("Q1", "P601", "W1", "W2"), ("Q1", "P601", "W2", "W3"), ("Q2", "P601", "a", "b"), ("Q2", "P601", "b", "c")], "subject string, predicate string, old string, new string")
    created = spark.createDataFrame([("Q1", "P165", "Q300", None), ("Q1", "P165", None, None)], "subject string, predicate string, object string, lang string")
    found = [tuple(r) for r in graph_preview.edited_graph(triples, edits, created).collect()]
    changed = {t: t[4] for t in found}
    assert sorted(t[:4] for t in found if t[4] != "added" ) == sorted([*TRIPLES, ("Q2", "P601", "b", None)], key=lambda t: t[:3])
    assert {t[:3] for t in changed if t[4] == "removed"} == {("Q1", "P601", "W1")}
    assert {t[:3] for t in changed if t[4] == "added"} == {("Q1", "P601", "W2"), ("Q1", "P601", "W3"), ("Q2", "P601", "c"), ("Q1", "P165", "Q300")}


def test_columns_of_creation_records_as_triples(spark):
    rows = [("x", "Lde", '"a"b"'), ("x", "den", None), ("x", "p1100", '"'), ("x", "Sdewiki", "y"), ("x", "qid", "y"), ("x", "item_id", "3"), ("x", "Des", "line\nbreak")]
    found = graph_preview.column_triples(spark.createDataFrame(rows, "subject string, column string, value string"))
    assert {tuple(r) for r in found.collect()} == {("x", "label", 'a"b', "de"), ("x", "P1100", '"', None), ("x", "description", "line\nbreak", "es")}
