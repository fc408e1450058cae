"""Extracts, audits and exports on a few made-up rows, against rows written out by hand."""

import os

from small_snapshot import office, small_snapshot

from concordat.operators import extracts, graph, quality, reconcile, translation
from concordat.plans import dates, offices, persons


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=str)


def test_register_links_by_deletion(spark):
    s = small_snapshot(
        spark,
        dpr_items=[{"id": 1, "status": "online", "deleted": 0}, {"id": 2, "status": "offline", "deleted": 0}, {"id": 3, "status": "online", "deleted": 1}],
        dpr_persons=[{"id": 10 + i, "item_id": i, "factgrid": f"Q{i}", "deleted": 0} for i in (1, 2, 3)],
        dpr_gsn=[{"id": 1, "item_id": 1, "nummer": "a", "deleted": 0}, {"id": 2, "item_id": 1, "nummer": "b", "deleted": 1},
                 {"id": 3, "item_id": 2, "nummer": "c", "deleted": 0}, {"id": 4, "item_id": 3, "nummer": "d", "deleted": 0}],
    )
    tables = s.dpr_items, s.dpr_persons, s.dpr_gsn
    assert rows(extracts.active_links(*tables), "fg_id", "gsn") == [("Q1", "a")]
    assert rows(extracts.links_with_deleted(*tables), "fg_id", "gsn", "is_deleted") == [("Q1", "a", 0), ("Q1", "b", 1), ("Q3", "d", 0)]


def test_property_values_of_a_class(spark):
    triples = small_snapshot(spark, fg_triples=[{"subject": q, "predicate": p, "object": o} for q, p, o in
                                                [("Q1", "P2", "Q7"), ("Q1", "P601", "a"), ("Q1", "P601", "b"), ("Q2", "P601", "c"), ("Q1", "P472", "g")]]).fg_triples
    assert rows(graph.property_values(triples, "P601")) == [("Q1", "a"), ("Q1", "b"), ("Q2", "c")]
    assert rows(graph.property_values(triples, "P601", "Q7")) == [("Q1", "a"), ("Q1", "b")]


def test_missing_places_and_unknown_roles(spark):
    diocesan = {"institution": None, "institution_id": None, "diocese": "Nirgendwo"}
    group = {"role_group": "Leitungsamt Diözese"}
    s = small_snapshot(spark, wiag_offices=[
        office(1, "W1", "Q1", "Domherr", 10), office(2, "W1", "Q1", "Propst", 11), office(3, "W1", "Q1", "Bischof", 10) | group | diocesan,
        office(4, "W1", "Q1", "Erzbischöflicher Prokurator", 10) | group | diocesan, office(5, "W1", "Q1", "Legat", 11) | {"role_group": "Kurienamt"},
        office(6, "W1", "Q1", "Propst", 11) | {"role_group": None},
    ])
    assert rows(offices.missing_parent_rows(s, offices.Catalogues(s)), "id", "reason") == [(2, "institution_missing"), (3, "diocese_missing")]
    assert rows(quality.unknown_references(s.wiag_offices, s.wiag_roles, "name"), "id") == [(3,), (4,), (5,)]


def test_backlinks_that_differ(spark):
    links = spark.createDataFrame([("Q1", "W1"), ("Q1", "W2"), ("Q2", "W3"), ("Q9", "W9")], "qid string, value string")
    wiag = spark.createDataFrame([("W1", "Q1"), ("W4", "Q2"), ("W5", None)], "id string, factgrid_id string")
    assert rows(reconcile.backlink_mismatch(links, wiag), "qid", "old", "new") == [("Q1", "W2", "W1"), ("Q2", "W3", "W4")]


def test_both_sides_of_a_comparison(spark):
    left = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4)], "k string, l int")
    right = spark.createDataFrame([("a", None), ("c", 6), (None, 7)], "k string, r int")
    assert rows(reconcile.compare_sources(left, right, "k"), "k", "l", "r", "side") == sorted([
        ("a", 1, None, "both"), ("a", 2, None, "both"), ("b", 3, None, "left_only"), (None, 4, None, "left_only"),
        ("c", None, 6, "right_only"), (None, None, 7, "right_only")], key=str)


def test_translation_keeps_no_german_word(spark):
    pairs = [("Bistum Ulm", "Diocese of Ulm", "D"), ("Bistum Trier", "Diocese of Trier", "D"), ("Abt", "office: Abt", "R"), ("Koch", "office: Koch", "R"), ("Domkleriker", "Cathedral cleric", None)]
    pairs = spark.createDataFrame(pairs, "de string, en string, cls string")
    labels = spark.createDataFrame([("Propst", "R"), ("Bistum Trier Ulm", "D"), ("Domkleriker", None), ("Abt Trier", None), ("Domkleriker Trier", "D")], "lde string, cls string")
    found = translation.translate(labels, translation.learn_phrases(pairs), translation.learn_names(pairs), translation.learn_copy_prefixes(pairs))
    assert dict(rows(found, "lde", "len")) == {
        "Propst": "office: Propst", "Bistum Trier Ulm": "Diocese of Trier Ulm", "Domkleriker": "Cathedral cleric", "Abt Trier": None, "Domkleriker Trier": "Cathedral cleric Trier"}


def test_new_person_records(spark):
    people = [{"id": "W3", "displayname": "Hans  A", "biographical_dates": "† 1400", "gsn": "g"}, {"id": "W1", "factgrid_id": "Q1"}, {"id": "W9", "displayname": "no office"}]
    found = rows(persons.new_person_rows(small_snapshot(spark, wiag_persons=people + people[:1])))
    assert found == [("W3", "Hans  A", "† 1400, Propst Domstift B", "† 1400, Chapter", "g", None, None, None, ["Q648226"])]


def test_offices_outside_a_life(spark):
    years = {1: ("1400", "1390"), 2: ("1300", None), 3: ("um 1300", "1500"), 4: ("vor 1300", "1301/1302"), 5: ("1350", "1450"), 6: (None, "1200"), 7: ("1390", "1390")}
    held = [office(i, "W2" if i == 6 else "W1", "Q1", "Propst", 10, date_begin=b, date_end=e) for i, (b, e) in years.items()]
    people = [{"id": "W1", "date_of_birth": "1350", "date_of_death": "1450"}, {"id": "W1", "date_of_birth": "1360", "date_of_death": "nach 1460"}, {"id": "W2", "date_of_birth": "um 1300"}]
    s = small_snapshot(spark, wiag_offices=held * 2, wiag_persons=people)
    assert rows(dates.offices_outside_life(s.wiag_offices, s.wiag_persons), "id", "birth", "death", "reason") == [
        (1, 1350, 1450, "end_before_begin"), (2, 1350, 1450, "before_birth"), (3, 1350, 1450, "after_death")]


def test_bound_of_a_text_with_another_error(spark):
    texts = spark.createDataFrame([("(vor 1395) 1397",), ("vor nach 1300",), ("ab 1300",)], "text string")
    found = dates.with_parsed_date(texts, "text", "p")
    assert dict(rows(found, "text", "p.bound")) == {"(vor 1395) 1397": "ante", "vor nach 1300": None, "ab 1300": "post"}
