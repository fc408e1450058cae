"""Records grouped by person, and persons who have a graph item already, against plain Python."""

import os
from collections import Counter, defaultdict

from small_snapshot import small_snapshot

from concordat.plans.identities import cluster_records, identity_clusters, known_persons, record_identifiers
from concordat.sources.snapshot import Snapshot

IGNORED = {None, "", "046-02872-001", "007-00413-001"}


def plain_clusters(s):
    """The same groups by merging sets of records."""
    rows = {t: [r.asDict() for r in s.table(t).collect()] for t in ("dpr_persons", "dpr_gsn", "wiag_persons", "fg_triples")}
    held = defaultdict(set)
    for p in rows["dpr_persons"]:
        if p["deleted"] == 0:
            gsns = {("gsn", g["nummer"]) for g in rows["dpr_gsn"] if g["item_id"] == p["item_id"] is not None and g["deleted"] == 0}
            held["register", str(p["id"])] |= {("wiag", p["wiag"]), ("graph", p["factgrid"])} | gsns
    for p in rows["wiag_persons"]:
        held["wiag", p["id"]] |= {("wiag", p["id"]), ("graph", p["factgrid_id"]), ("gsn", p["gsn"])}
    for q in {t["subject"] for t in rows["fg_triples"] if (t["predicate"], t["object"]) == ("P2", "Q7")}:
        held["graph", q] |= {("graph", q)}
    for t in rows["fg_triples"]:
        if ("graph", t["subject"]) in held and t["predicate"] in ("P601", "P472"):
            held["graph", t["subject"]].add(("wiag" if t["predicate"] == "P601" else "gsn", t["object"]))
    group = {r: {r} for r in held}
    first = {}
    for record, keys in held.items():
        for key in keys:
            if key[1] in IGNORED:
                continue
            a, b = group[record], group[first.setdefault(key, record)]
            if a is not b:
                a |= b
                for r in b:
                    group[r] = a
    found = {}
    for record, members in group.items():
        n = [Counter(system for system, _ in members)[x] for x in ("register", "wiag", "graph")]
        status = "conflict" if max(n) > 1 else "complete" if min(n) == 1 else "partial"
        found[record] = (min((":".join(m) for m in members), key=str.encode), *n, status)
    return found


def by_record(df):
    rows = df.collect()
    found = {(r["system"], r["ref"]): tuple(r)[2:] for r in rows}
    assert len(found) == len(rows)
    return found


def test_chain_through_all_systems(spark):
    # 30 graph persons, each with the WIAG ID of the next one too: one chain.
    triples = [{"subject": f"Q{i}", "predicate": p, "object": o} for i in range(30) for p, o in (("P2", "Q7"), ("P601", f"W{i}"), ("P601", f"W{i + 1}"))]
    s = small_snapshot(
        spark, fg_triples=triples,
        dpr_persons=[{"id": 7, "item_id": 1, "deleted": 0}, {"id": 8, "item_id": 2, "deleted": 0, "wiag": ""}, {"id": 9, "item_id": 1, "deleted": 1}],
        dpr_gsn=[{"id": 1, "item_id": 1, "nummer": "g", "deleted": 0}, {"id": 2, "item_id": 2, "nummer": "046-02872-001", "deleted": 0}],
        wiag_persons=[{"id": "W30", "gsn": "g"}, {"id": "W30", "gsn": None}, {"id": "Q3", "gsn": "046-02872-001"}],
    )
    found = by_record(identity := cluster_records(record_identifiers(s)))
    assert found == plain_clusters(s)
    assert found["register", "7"] == ("graph:Q0", 1, 1, 30, "conflict") and found["register", "8"][1:] == (1, 0, 0, "partial")
    assert found["wiag", "Q3"] == ("wiag:Q3", 0, 1, 0, "partial")  # not the graph item of that name
    assert identity.columns[:3] == ["system", "ref", "cluster"]


def test_clusters_of_odd_tables(spark, data_root):
    folder = os.path.join(data_root, "odd")
    assert by_record(identity_clusters(spark, folder)) == plain_clusters(Snapshot(spark, folder))


def test_persons_known_by_key_or_name(spark):
    human = [(q, "P2", "Q7") for q in ("Q1", "Q2", "Q3", "Q4")]
    facts = [("Q1", "P601", "W1"), ("Q9", "P601", "W1"), ("Q2", "P472", "g"), ("Q2", "P472", "046-02872-001"), ("Q1", "label", "Hans"),
             ("Q3", "label", " HANS   von Ulm "), ("Q3", "label", "Hans of Ulm"), ("Q4", "label", "hans von ulm"), ("Q4", "label", " ")]
    triples = spark.createDataFrame([(*t, None) for t in human + facts], "subject string, predicate string, object string, lang string")
    new = [("W1", "Hans", None), ("W2", "Hans  von Ulm", "g"), ("W2", "hans of ulm", "g"), ("W2", "hans of ulm", "g"), ("W3", "Hans", "046-02872-001"), ("W4", " ", ""), ("W5", None, None)]
    found = known_persons(spark.createDataFrame(new, "person_id string, label string, gsn string"), triples)
    assert {r["person_id"]: tuple(r)[1:] for r in found.collect()} == {"W1": (["Q1"], [], 0), "W2": ([], ["Q2"], 2)}
