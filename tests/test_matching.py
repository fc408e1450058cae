"""Graph extracts and entity resolution on small made-up graphs and offices."""

from pyspark.sql import functions as F

from concordat.operators import graph, matching
from concordat.operators.graph import lowest_item_key


def srt(items):
    return sorted(items, key=lambda t: tuple((x is not None, str(x)) for x in t))


def rows(df, *cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


def triples(spark, data):
    return spark.createDataFrame([t if len(t) == 4 else t + (None,) for t in data],
                                 "subject string, predicate string, object string, lang string")


def test_class_members_hops_and_cycle(spark):
    t = triples(spark, [
        ("D1", "P2", "ROOT"),                       # a direct instance
        ("C1", "P3", "ROOT"), ("C2", "P3", "C1"),   # two subclass hops
        ("D2", "P2", "C2"),
        ("C3", "P3", "C4"), ("C4", "P3", "C3"), ("C3", "P3", "C1"),  # a cycle below the root
        ("D3", "P2", "C4"), ("D3", "P2", "C1"),     # least hops over several classes
        ("X1", "P2", "OTHER"),
    ])
    assert rows(graph.class_members(t, "ROOT"), "item", "hops") == [("D1", 0), ("D2", 2), ("D3", 1)]


def test_institutions_drop_shared_numbers(spark):
    t = triples(spark, [
        ("I1", "P471", "10"), ("I2", "P471", "11"), ("I3", "P471", "11"),  # 11 held by two items
        ("I4", "P471", "007"), ("I5", "P471", "7"),                        # 007 and 7 are one number
        ("I6", "P471", "12a"), ("I7", "P471", "-3"),                       # not whole non-negative numbers
        ("I8", "P471", "13"), ("I8", "P471", "13"),
    ])
    kept, review = graph.institutions(t.distinct())
    assert rows(kept, "fg_gsn_id", "fg_institution_id") == [(10, "I1"), (13, "I8")]
    assert rows(review, "fg_institution_id", "reason") == srt([
        ("I2", "repeated_number"), ("I3", "repeated_number"), ("I4", "repeated_number"),
        ("I5", "repeated_number"), ("I6", "not_a_number"), ("I7", "not_a_number")])


def test_diocese_catalogue_combinations(spark):
    t = triples(spark, [
        ("D1", "P2", "Q164535"), ("D1", "label", "Bistum A", "de"), ("D1", "label", "Diocese of A", "en"),
        ("D1", "label", "Dioecesis A", "la"), ("D1", "alias", "A-Stadt", "fr"), ("D1", "alias", "BITECA 12", "de"),
        ("D1", "P601", "WIAG-Inst-1"),
        ("D2", "P2", "Q164535"), ("D2", "label", "Bistum B", "de"),
        ("D3", "P2", "Q164535"), ("D3", "label", "Bistum C", "la"),  # no de/en label: left out
    ])
    got = rows(graph.diocese_catalogue(t), "fg_diocese_id", "dioc_label", "dioc_alt", "dioc_wiag_id")
    assert got == srt([
        ("D1", "Bistum A", "A-Stadt", "WIAG-Inst-1"), ("D1", "Bistum A", "", "WIAG-Inst-1"),
        ("D1", "Diocese of A", "A-Stadt", "WIAG-Inst-1"), ("D1", "Diocese of A", "", "WIAG-Inst-1"),
        ("D2", "Bistum B", None, None)])


def test_cascade_first_tier_wins_lowest_item(spark):
    catalogue = spark.createDataFrame([
        ("Q20", "Bistum A", "A", "W-A"), ("Q3", "Bistum A", None, None),  # two items share a label
        ("Q7", "Bistum B", "Bee", "W-B"),
    ], "fg_diocese_id string, dioc_label string, dioc_alt string, dioc_wiag_id string")
    offices = spark.createDataFrame([
        (1, "Bistum B", "W-A"),   # ID and label disagree: the ID tier wins
        (2, "Bistum A", None),    # label shared by two items: lowest item number
        (3, "Bee", None),         # alias only
        (4, "Nowhere", None),     # no match stays
        (5, "", ""),              # '' never matches
        (5, "", ""),              # repeated rows repeat
    ], "id long, diocese string, diocese_id string")
    tiers = [("wiag_id", "diocese_id", "dioc_wiag_id"), ("label", "diocese", "dioc_label"), ("alias", "diocese", "dioc_alt")]
    out = matching.cascade_match(offices, catalogue, tiers, "fg_diocese_id", out="fg_diocese_id")
    assert rows(out, "id", "fg_diocese_id", "tier") == srt([
        (1, "Q20", "wiag_id"), (2, "Q3", "label"), (3, "Q7", "alias"), (4, None, None), (5, None, None),
        (5, None, None)])


CATALOGUE = [
    ("Q1", "Domherr Domstift St. Peter"),
    ("Q2", "Bischof von Passau"),
    ("Q3", "Archidiakon im Bistum Bamberg"),
    ("Q4", "Propst (residierend) in der Diözese Bamberg"),
    ("Q5", "Abt in der Diözese Mberg"),
    ("Q6", "Bischof von Bamberg"), ("Q7", "Bischof in der Diözese Bamberg"),
    ("Q172567", "Erzbischof von Salzburg (Erzstift)"),
]


def catalogue(spark):
    return spark.createDataFrame(CATALOGUE, "fg_inst_role_id string, inst_role string")


def test_label_match_domkanoniker(spark):
    keys = spark.createDataFrame([("Domkanoniker", "Domstift St. Peter"), ("Domherr", "Domstift St. Paul"),
                                  (None, "Domstift St. Peter")], "name string, institution string")
    out = matching.label_candidates(keys, catalogue(spark))
    assert rows(out, "name", "search_label", "candidate") == [
        ("Domkanoniker", "Domherr Domstift St. Peter", "Q1")]


def test_pattern_match_rules(spark):
    keys = spark.createDataFrame([
        ("Fürstbischof", "Bistum Passau"),      # searched as Bischof
        ("Archidiakon", "Bistum Bamberg"),      # keeps its prefix
        ("Propst (residierend)", "Bamberg"),    # regex characters in the name are literal
        ("Abt", "Bamberg"),                     # a bare place name is not cut to 'mberg'
        ("Bischof", "Bistum Bamberg"),          # two candidates
        ("Erzbischof", "Erzbistum Salzburg"),   # the one fixed item
        ("Domherr", None),
    ], "name string, diocese string")
    out = matching.pattern_candidates(keys, catalogue(spark))
    assert rows(out, "name", "place", "candidate") == srt([
        ("Fürstbischof", "Passau", "Q2"), ("Archidiakon", "Bistum Bamberg", "Q3"),
        ("Propst (residierend)", "Bamberg", "Q4"), ("Bischof", "Bamberg", "Q6"), ("Bischof", "Bamberg", "Q7"),
        ("Erzbischof", "Salzburg", "Q172567")])


def test_resolve_statuses(spark):
    keys = spark.createDataFrame([
        ("Kardinal", None, None), ("Domherr", "Domstift St. Peter", None), ("Bischof", None, "Bistum Bamberg"),
        ("Abt", None, "Bamberg"), ("Vikar", None, None),
    ], "name string, institution string, diocese string")
    cat = catalogue(spark)
    label = matching.label_candidates(keys.select("name", "institution"), cat)
    pattern = matching.pattern_candidates(keys.filter("institution is null").select("name", "diocese"), cat)
    out = matching.resolve_matches(keys, label, pattern)
    assert rows(out, "name", "status", "match_id", "candidates") == srt([
        ("Kardinal", "matched", "Q254893", 0), ("Domherr", "matched", "Q1", 1),
        ("Bischof", "ambiguous", None, 2), ("Abt", "not_found", None, 0), ("Vikar", "not_found", None, 0)])


def test_lookup_never_multiplies(spark):
    facts = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 99)], "id long, institution_id long")
    dim = spark.createDataFrame([("I10", 10)], "fg_institution_id string, fg_gsn_id long")
    out = matching.lookup(facts, dim, "institution_id", "fg_gsn_id")
    assert out.count() == 4
    assert rows(out, "id", "fg_institution_id") == srt([(1, "I10"), (2, "I10"), (3, None), (4, None)])


def test_lowest_item_of_any_length(spark):
    items = ["Q99", "Q100", "Q0098", "Q20000000000000000000", "Q3000000000000000000", "x1", None]
    df = spark.createDataFrame([(i,) for i in items], "item string").orderBy(lowest_item_key(F.col("item")))
    assert [r.item for r in df.collect()] == ["Q0098", "Q99", "Q100", "Q3000000000000000000", "Q20000000000000000000", None, "x1"]
