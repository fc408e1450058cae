"""File sources and the streaming jobs, on files the tests write themselves."""

import datetime as dt
import json
import os
import tempfile

from concordat.operators import reconcile
from concordat.sources import bindings, exports, freshness
from concordat.sources.registry import flatten_registry
from concordat.streaming import office_stream, registry_stream


def test_export_round_trip_and_rejects(spark):
    # Made-up export rows for the test: quotes, separators, umlauts, blanks and an empty string.
    data = [(1, 'Domherr "zu" St. Peter; Köln', None), (2, "  Propst ", "Q5"), (3, "", "Q6"), (3, "", "Q6")]
    df = spark.createDataFrame(data, "id long, name string, factgrid_id string")
    folder = tempfile.mkdtemp(prefix="export-test-")
    exports.write_export(df, f"{folder}/roles", sep=";", header=True, null_token="NULL")
    rows, rejected = exports.read_export(spark, f"{folder}/roles", exports.ROLE_EXPORT_SCHEMA, sep=";", header=True,
                                         null_token="NULL")
    back = sorted((r.id, r.name, r.factgrid_id) for r in rows.filter("ok").collect())
    assert back == sorted(data)
    assert rejected.count() == 0
    # a cell that does not parse as its declared type is kept apart with a reason
    bad = f"{folder}/bad.csv"
    with open(bad, "w", encoding="utf-8") as f:
        f.write("id;name;factgrid_id\nabc;Vikar;Q1\n4;Abt;NULL\n")
    rows, rejected = exports.read_export(spark, bad, exports.ROLE_EXPORT_SCHEMA, sep=";", header=True, null_token="NULL")
    assert sorted((r.name, r.id, r.ok) for r in rows.collect()) == [("Abt", 4, True), ("Vikar", None, False)]
    assert [(r.reason, r.raw) for r in rejected.collect()] == [("typing: id", "abc;Vikar;Q1")]


def test_export_of_one_large_part_is_cut_into_files(spark, monkeypatch):
    monkeypatch.setattr(exports, "FILE_ROWS", 2)
    data = [(i, "Abt\nund Propst", None) for i in range(5)]
    path = f"{tempfile.mkdtemp(prefix='export-test-')}/roles"
    exports.write_export(spark.createDataFrame(data, "id long, name string, factgrid_id string").coalesce(1), path)
    rows, rejected = exports.read_export(spark, path, exports.ROLE_EXPORT_SCHEMA)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 3
    assert sorted((r.id, r.name, r.factgrid_id) for r in rows.collect()) == data and rejected.isEmpty()


def test_flatten_bindings(spark):
    doc = json.dumps({"results": {"bindings": [
        {"person": {"type": "uri", "value": "https://graph.example.org/entity/Q12"},
         "wiag": {"type": "literal", "value": "W1", "xml:lang": "de"}},
        {"person": {"type": "uri", "value": "https://graph.example.org/entity/Q13"}},  # unbound variable
        {"person": {"type": "uri", "value": "https://graph.example.org/entity/Q12"},
         "wiag": {"type": "literal", "value": "W1"}},  # a repeated binding
    ]}})
    docs = spark.createDataFrame([(doc,)], "doc string")
    out = bindings.flatten_bindings(docs, {"person": "fg_id", "wiag": "fg_wiag_id"},
                                    entity_prefix="https://graph.example.org/entity/")
    assert sorted((r.fg_id, r.fg_wiag_id or "") for r in out.collect()) == [("Q12", "W1"), ("Q12", "W1"), ("Q13", "")]


def test_stale_inputs_compare_whole_date(spark):
    folder = tempfile.mkdtemp(prefix="fresh-test-")
    paths = []
    for name, day in [("a", "2026-12-15"), ("b", "2025-12-15")]:
        p = f"{folder}/{name}"
        spark.createDataFrame([(1,)], "x int").coalesce(1).write.parquet(p)
        ts = dt.datetime.fromisoformat(day + "T10:00:00+00:00").timestamp()
        for f in os.listdir(p):
            os.utime(os.path.join(p, f), (ts, ts))
        paths.append(p)
    stale = freshness.stale_inputs(freshness.file_times(spark, paths), "2026-12-15").collect()
    assert len(stale) == 1 and "/b/" in stale[0].path


def _write_parts(spark, rows, schema, folder, parts, tag="a"):
    """Write rows as several Parquet files (one folder per part) in the given order."""
    for i, part in enumerate(parts):
        spark.createDataFrame([rows[j] for j in part], schema).coalesce(1).write.parquet(f"{folder}/{tag}{i:02d}")


def _files(folder):
    return f"{folder}/*/*.parquet"


def test_registry_stream_any_order_and_restart(spark):
    body = '{{"persons": [{{"wiagId": "{cur}", "identifier": {{"Factgrid": "https://g/entity/{q}"}}}}]}}'
    t = dt.datetime
    rows = [
        ("W1", body.format(cur="W1", q="Q1"), t(2026, 10, 1)),
        ("W1", None, t(2026, 12, 1)),                                # newer, failed: counts
        ("W2", body.format(cur="W2", q="Q2"), t(2026, 12, 1)),
        ("W2", body.format(cur="W2", q="Q9"), t(2026, 10, 1)),       # older, arrives late: ignored
        ("W3", body.format(cur="W3new", q="Q7"), t(2026, 11, 1)),
        ("W3", body.format(cur="W3new", q="Q7"), t(2026, 11, 1)),    # a repeat changes nothing
    ]
    schema = registry_stream.RESPONSE_SCHEMA
    links = spark.createDataFrame([("Q1", "W1"), ("Q2", "W2"), ("Q3", "W3")], "qid string, value string")
    expected = sorted(map(tuple, reconcile.classify_links(
        links, flatten_registry(spark.createDataFrame(rows, schema))).collect()))
    base = tempfile.mkdtemp(prefix="registry-stream-")
    src = f"{base}/in"
    # newest rows first, split into three files; the stream takes one file per batch
    _write_parts(spark, rows, schema, src, [[1, 2], [5]])

    def run(log, ck):
        q = registry_stream.start_latest_responses(
            registry_stream.response_stream(spark, _files(src), files_per_batch=1), f"{base}/{log}", f"{base}/{ck}")
        q.awaitTermination()

    run("log", "ck")
    # more files arrive, among them older fetches; the restarted stream continues from its checkpoint
    _write_parts(spark, rows, schema, src, [[3, 0], [4]], tag="late")
    run("log", "ck")
    # a fresh stream over all files at once ends in the same state
    run("log2", "ck2")
    for log in ("log", "log2"):
        got = sorted(map(tuple, reconcile.classify_links(
            links, flatten_registry(registry_stream.current_responses(spark, f"{base}/{log}"))).collect()))
        assert got == expected


def test_office_stream_keeps_its_state_in_spark(spark):
    stream = office_stream.best_offices(office_stream.office_stream(spark, tempfile.mkdtemp(prefix="office-stream-")))
    plan = stream._jdf.queryExecution().logical().toString()
    assert "Aggregate" in plan and "Pandas" not in plan and "Python" not in plan


def test_export_rows_with_a_wrong_number_of_cells_are_rejected(spark):
    # Made-up rows for the test: one short, one long, two with a line break inside a value.
    path = f"{tempfile.mkdtemp(prefix='cells-test-')}/roles.csv"
    with open(path, "w", encoding="utf-8") as f:
        f.write('id;name;factgrid_id\n1;Abt;Q1\n2;Vikar\n3;Propst;Q3;x\n4;"Dom\nherr";Q4\n5;Prior;"Q\n5"\n')
    rows, rejected = exports.read_export(spark, path, exports.ROLE_EXPORT_SCHEMA, sep=";")
    assert sorted((r.id, r.name, r.factgrid_id) for r in rows.filter("ok").collect()) == [
        (1, "Abt", "Q1"), (4, "Dom\nherr", "Q4"), (5, "Prior", "Q\n5")]
    assert sorted((r.reason, r.raw.strip()) for r in rejected.collect()) == [
        ("number of cells", "2;Vikar"), ("number of cells", "3;Propst;Q3;x")]
    assert (rows.count(), rows.filter("ok").count(), rejected.count()) == (5, 3, 2)


def test_unreadable_result_documents_are_returned_with_a_reason(spark):
    docs = spark.createDataFrame([('{"results": {"bindings": []}}',), ('{"results": {"bind',), ("<html>",), (None,)], "doc string")
    found = {r.doc: r.reason for r in bindings.unreadable_documents(docs).collect()}
    assert found == {'{"results": {"bind': "no list of bindings", "<html>": "no list of bindings", None: "no document"}


def test_a_stale_file_without_rows_is_listed(spark):
    folder = tempfile.mkdtemp(prefix="empty-test-")
    spark.createDataFrame([], "x int").coalesce(1).write.parquet(f"{folder}/empty")
    assert freshness.stale_inputs(freshness.file_times(spark, [f"{folder}/empty"]), "2001-01-01").count() == 1
