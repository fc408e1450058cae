"""Reconciliation joins and audits on small hand-made tables, one case per decision-table row."""

from pyspark.sql import functions as F

from concordat.operators import extracts, quality, reconcile
from concordat.sources.registry import flatten_registry


def srt(items):
    """Sorted rows; nulls first, values compared as text."""
    return sorted(items, key=lambda t: tuple((x is not None, str(x)) for x in t))


def rows(df, *cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


def test_classify_links_decision_table(spark):
    # Made-up lookup answers for the test: each row of the decision table once.
    body = '{{"persons": [{{"wiagId": "{cur}", "identifier": {ident}}}]}}'
    link = '{{"Factgrid": "https://graph.example.org/entity/{q}"}}'
    responses = spark.createDataFrame([
        ("W1", body.format(cur="W1", ident=link.format(q="Q1")), "2026-11-01 00:00:00"),   # ok
        ("W2", body.format(cur="W2b", ident=link.format(q="Q2")), "2026-11-01 00:00:00"),  # ok, redirected
        ("W3", body.format(cur="W3", ident=link.format(q="Q99")), "2026-11-01 00:00:00"),  # conflict
        ("W4", body.format(cur="W4new", ident="{}"), "2026-11-01 00:00:00"),               # outdated
        ("W5", body.format(cur="W5", ident="{}"), "2026-11-01 00:00:00"),                  # missing backlink
        ("W6", "<html>502</html>", "2026-11-01 00:00:00"),                                 # unresolved
        # a newer failed fetch replaces an older good one; a later row counts, not a later arrival
        ("W8", body.format(cur="W8", ident=link.format(q="Q8")), "2026-10-01 00:00:00"),
        ("W8", None, "2026-12-01 00:00:00"),
        ("W9", body.format(cur="W9", ident=link.format(q="Q9")), "2026-12-01 00:00:00"),
        ("W9", "", "2026-10-01 00:00:00"),
    ], "requested_id string, body string, fetched_at string").withColumn("fetched_at", F.col("fetched_at").cast("timestamp"))
    links = spark.createDataFrame(
        [("Q1", "W1"), ("Q2", "W2"), ("Q3", "W3"), ("Q4", "W4"), ("Q5", "W5"), ("Q6", "W6"), ("Q7", "W7"),
         ("Q8", "W8"), ("Q9", "W9")], "qid string, value string")
    out = reconcile.classify_links(links, flatten_registry(responses))
    got = {r.qid: (r.outcome, r.redirected) for r in out.collect()}
    assert got == {
        "Q1": ("ok", False), "Q2": ("ok", True), "Q3": ("conflict", False), "Q4": ("outdated", True),
        "Q5": ("missing_backlink", False), "Q6": ("unresolved", None), "Q7": ("unresolved", None),
        "Q8": ("unresolved", None), "Q9": ("ok", False),
    }


def test_replacement_set_distinct_and_ambiguous(spark):
    a = spark.createDataFrame([("Q1", "W1", "W1b"), ("Q2", "W2", "X")], "qid string, old string, new string")
    # the same replacement found by both routes, and a second new value for one old value
    b = spark.createDataFrame([("Q1", "W1", "W1b"), ("Q2", "W2", "Y")], "qid string, old string, new string")
    got = rows(reconcile.replacement_set(a, b), "qid", "old", "new", "ambiguous")
    assert got == srt([("Q1", "W1", "W1b", False), ("Q2", "W2", "X", True), ("Q2", "W2", "Y", True)])


def test_stale_values_null_semantics(spark):
    truth = spark.createDataFrame(
        [(1, "A", "g1"), (2, None, "g2"), (3, "C", None), (4, "D", "g4"), (5, "E", "g5")],
        "id long, wiag_id string, gsn string")
    target = spark.createDataFrame(
        [("A", 10, "g1"), ("B", 20, "g2"), ("C", 30, None), ("X", 40, "g4"), (None, 50, "g5")],
        "wiag_id string, person_id long, gsn string")
    out = reconcile.stale_values(truth, target, "gsn", "wiag_id")
    # null keys never match, a null new value is never proposed, a null old value is a difference
    assert rows(out, "r_person_id", "t_wiag_id") == [(40, "D"), (50, "E")]


def test_compare_and_triage(spark):
    left = spark.createDataFrame(
        [("g1", 1, None), ("g2", 2, "Q2"), ("g3", 3, "Q3"), ("g4", 4, "Q4"), (None, 5, "Q5")],
        "gsn string, person_id long, register_fg string")
    right = spark.createDataFrame([("g1", "Q1"), ("g2", "Q2"), ("g3", "Q30"), ("g9", "Q9")],
                                  "gsn string, graph_fg string")
    compared = reconcile.compare_sources(left, right, "gsn")
    assert rows(compared, "gsn", "person_id", "side") == srt([
        ("g1", 1, "both"), ("g2", 2, "both"), ("g3", 3, "both"), ("g4", 4, "left_only"),
        (None, 5, "left_only"), ("g9", None, "right_only")])
    triaged = {r.gsn: r for r in reconcile.triage_links(compared).collect()}
    assert set(triaged) == {"g1", "g3", "g9"}
    assert triaged["g1"].outcome == "fill" and triaged["g9"].outcome == "orphan"
    assert triaged["g3"].outcome == "conflict"
    assert triaged["g3"].register_url.endswith("Item:Q3") and triaged["g3"].graph_url.endswith("Item:Q30")
    assert triaged["g1"].register_url is None


def test_live_value_changes_two_live_gsns(spark):
    register = spark.createDataFrame([
        ("Q1", 1, "A", 0), ("Q1", 1, "B", 0),  # two live GSNs, both on the graph
        ("Q2", 2, "C", 1), ("Q2", 2, "D", 0),  # a deleted GSN is never proposed
        ("Q3", 3, None, 0),                    # a null register GSN is never proposed
    ], "fg_id string, person_id long, gsn string, is_deleted int")
    graph = spark.createDataFrame([("Q1", "A"), ("Q1", "B"), ("Q2", "C"), ("Q3", "Z")], "item string, gsn string")
    got = rows(reconcile.live_value_changes(register, graph), "qid", "new", "old", "old_is_live")
    assert got == srt([("Q1", "A", "B", True), ("Q1", "B", "A", True), ("Q2", "D", "C", False)])


def test_one_way_and_backfill(spark):
    wiag = spark.createDataFrame([
        ("W1", "Q1"), ("W2", "Q2"), ("W3", None), ("WIAG-Pers-EPISCGatz-1", None), ("W5", None), ("W5", None),
    ], "id string, factgrid_id string")
    links = spark.createDataFrame([("Q1", "W1"), ("Q3", "W3"), ("Q4", "WIAG-Pers-EPISCGatz-1"), ("Q5", "W5"),
                                   ("Q6", "W5")], "qid string, value string")
    assert rows(reconcile.one_way_links(wiag, links), "wiag_id", "wiag_fg_id") == [("W2", "Q2")]
    # protected bishops are spared; a WIAG ID held by two graph items gives two rows
    assert rows(reconcile.backfill_links(links, wiag), "fg_id", "wiag_id") == [
        ("Q3", "W3"), ("Q5", "W5"), ("Q6", "W5")]


def test_duplicate_keys_and_drop_ambiguous(spark):
    df = spark.createDataFrame([
        (1, "g1"), (2, "g1"), (3, "g1"),  # a key used three times: every row is reported
        (4, None), (5, None),             # two null keys form one group
        (6, "046-02872-001"), (7, "046-02872-001"),  # an ignored placeholder GSN
        (8, "g8"),
    ], "id long, gsn string")
    dups = quality.duplicate_keys(df, "gsn", ignore=("046-02872-001",))
    assert rows(dups, "id", "n") == srt([(1, 3), (2, 3), (3, 3), (4, 2), (5, 2)])
    kept, removed = quality.drop_ambiguous(df, "gsn")
    assert rows(kept, "id") == [(8,)]
    assert removed.count() == 7


def test_scope_keeps_null_for_deny_lists(spark):
    df = spark.createDataFrame([
        (1, "Domherr", "Q648226", "W1"), (2, None, "Q648226", "W2"), (3, "Kanonikatsbewerber", "Q648226", "W3"),
        (4, "Domherr", None, "W4"), (5, "Domherr", "Q648226", "WIAG-Pers-EPISCGatz-9"), (6, "Domherr", "Q648226", None),
    ], "id long, name string, role_group_fq_id string, person_id string")
    out = quality.apply_scope(df, include={"role_group_fq_id": ["Q648226"]}, exclude={"name": ["Kanonikatsbewerber"]},
                              exclude_prefix={"person_id": "WIAG-Pers-EPISCGatz"})
    assert rows(out, "id") == [(1,), (2,), (6,)]


def test_null_keys_one_per(spark):
    df = spark.createDataFrame([("P1", 5, None), ("P1", 3, None), ("P2", 7, "G"), ("P3", 9, None)],
                               "person_id string, id long, role_group string")
    out = quality.null_keys(df, "role_group", one_per="person_id", order="id")
    assert rows(out, "person_id", "id") == [("P1", 3), ("P3", 9)]


def test_review_sample_below_n_and_repeatable(spark):
    df = spark.createDataFrame([("P1", "a"), ("P2", "b")], "person_id string, summary_roles string")
    a = quality.review_sample(df, "person_id", n=3, seed="s")
    b = quality.review_sample(df.repartition(2), "person_id", n=3, seed="s")
    assert a.count() == 2
    assert rows(a, "rank", "person_id") == rows(b, "rank", "person_id")


def test_earliest_link_lowest_gsn_row_stored_last(spark):
    items = spark.createDataFrame([(1, "online", 0), (2, "online", 0), (3, "offline", 0)],
                                  "id long, status string, deleted int")
    persons = spark.createDataFrame([(10, 1, "W1", None, 0), (20, 2, "W1", None, 0), (30, 3, "W3", None, 0),
                                     (40, 1, "", None, 0)],
                                    "id long, item_id long, wiag string, factgrid string, deleted int")
    gsn = spark.createDataFrame([(900, 1, "g-a", 0), (100, 2, "g-b", 0), (50, 1, "g-old", 1), (200, 3, "g-c", 0)],
                                "id long, item_id long, nummer string, deleted int")
    out = extracts.earliest_link(items, persons, gsn)
    assert rows(out, "wiag_id", "person_id", "gsn_table_id", "gsn") == [("W1", 20, 100, "g-b")]


def test_preferred_id_corpus_priority(spark):
    item = spark.createDataFrame([(i, 1) for i in range(1, 6)] + [(6, 0)], "id long, is_online int")
    corpus = spark.createDataFrame([
        (1, "epc", "E1"), (1, "can", "C1"), (1, "dreg-can", "D1"),  # all three corpora: epc wins
        (2, "can", "C2a"), (2, "can", "C2b"),                         # two IDs in the winning corpus
        (3, "epc", None), (3, "can", "C3"),                           # a null epc ID falls through
        (4, "dreg", "X4"),                                            # no priority corpus: nothing
        (5, "dreg-can", "D5"),
        (6, "epc", "E6"),                                             # offline
    ], "item_id long, corpus_id string, id_public string")
    url = spark.createDataFrame([(i, 200, f"g{i}") for i in range(1, 7)] + [(5, 200, None)],
                                "item_id long, authority_id int, value string")
    roles = spark.createDataFrame([(i,) for i in range(1, 7)], "item_id_name long")
    out = extracts.preferred_id(item, corpus, url, roles)
    assert rows(out, "id", "wiag_id", "gsn") == srt([
        (1, "E1", "g1"), (2, "C2a", "g2"), (2, "C2b", "g2"), (3, "C3", "g3"), (5, "D5", "g5"), (5, "D5", None),
    ])
