"""Shards, filter orders and vector clusters against plain Python versions on small rows with odd cases."""

import hashlib
import re
import zlib
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from concordat.llm import queries
from concordat.llm.bit_clusters import cluster_vectors, dot, from_planes, to_planes, with_inertia
from concordat.llm.filter_audit import audit_orders, failure_combinations, repeated_texts
from concordat.llm.sharding import assign_shards, longest_walk, permuted, write_shards

VECTOR_SCHEMA = "vec_id long, embedding array<float>, cluster string"


def save(spark, folder, **tables):
    for name, rows in tables.items():
        rows.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("rows", [0, 1, 2, 25, 1000])
def test_shuffle_reaches_every_place_once(spark, rows):
    table = spark.range(rows).repartition(3)
    found = assign_shards(table, 7, ["id"], seed=rows).collect()
    assert sorted(r["position"] for r in found) == list(range(rows))
    assert all((r["shard"], r["slot"]) == (r["position"] % 7, r["position"] // 7) for r in found)
    assert {tuple(r) for r in assign_shards(table.repartition(5), 7, ["id"], seed=rows).collect()} == {tuple(r) for r in found}
    if rows == 1000:
        assert {tuple(r) for r in assign_shards(table, 7, ["id"], seed=1).collect()} != {tuple(r) for r in found}
        moved = np.corrcoef([r["id"] for r in found], [r["position"] for r in found])[0, 1]
        assert abs(moved) < 0.1


def test_permutation_of_every_small_square(spark):
    spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
    for side in (1, 2, 3, 7):
        image = [r[0] for r in spark.range(side * side).select(permuted(F.col("id"), side, 9)).collect()]
        assert sorted(image) == list(range(side * side))
        for rows in {max(1, (side - 1) ** 2 + 1)}:
            walks = []
            for start in range(rows):
                at, steps = image[start], 0
                while at >= rows:
                    at, steps = image[at], steps + 1
                walks.append(steps)
            assert longest_walk(spark, rows, side, 9) == max(walks)


def test_document_shards_with_odd_rows(spark, tmp_path):
    texts = [None, "", "ä🎉", "copy", "copy", "copy", "x" * 3_000_000]
    docs = spark.createDataFrame([(i, t, "clashes") for i, t in enumerate(texts)] + [(None, "no id", None)] * 2, "doc_id long, text string, shard string")
    found = queries.document_shards(spark, save(spark, tmp_path, documents=docs)).collect()
    raw = {i: (t or "").encode() for i, t in enumerate(texts)} | {None: b"no id"}
    assert len(found) == 9 and all((r["size"], r["text_crc32"]) == (len(raw[r["doc_id"]]) + 8, zlib.crc32(raw[r["doc_id"]])) for r in found)
    assert sorted((r["shard"], r["slot"]) for r in found) == [(i, 0) for i in range(9)] and {r["law"] for r in found} == {"rows"}


def test_written_shards_keep_their_order(spark, tmp_path):
    placed = assign_shards(spark.range(100), 3, ["id"])
    write_shards(placed, str(tmp_path / "shards"))
    for shard in range(3):
        expected = [r["id"] for r in placed.where(F.col("shard") == shard).orderBy("slot").collect()]
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        assert [r["id"] for f in files for r in spark.read.parquet(str(f)).collect()] == expected


def plain_audit(docs, labels):
    """The same report by running every order over every document."""
    fails = {}
    for i, text, _ in docs:
        text = text or ""
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", text) if x]
        tests = {
            "A": len(w) < 100,
            "B": 100 * len(set(w)) < 80 * len(w),
            "C": 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text),
            "D": any(c in "#$%&*|" for c in text),
            "E": any((t or "") == text and j < i for j, t, _ in docs),
        }
        fails[i] = {k for k, v in tests.items() if v}
    rows, removed_by = {}, {}
    for part in {p or "" for _, _, p in docs}:
        own = [i for i, _, p in docs if (p or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = set(own)
            for step, f in enumerate(order, 1):
                gone = {i for i in left if f in fails[i]}
                redundant = sum(f in fails[i] for i in own if i not in left)
                left -= gone
                marks = [sum(labels.get(i, (0, 0))[k] == 1 for i in gone) for k in (0, 1)]
                rows[part, order, step] = [len(left), len(gone), redundant, sum(fails[i] == {f} for i in own), *marks]
                removed_by[part, f] = removed_by.get((part, f), 0) + len(gone)
    return {key: (*values, removed_by[key[0], key[1][key[2] - 1]]) for key, values in rows.items()}


def test_filter_orders_equal_a_run_of_every_order(spark, tmp_path):
    many = " ".join(f"word{i}" for i in range(120))
    texts = [None, "", "", many, many, many + " #", "SHOUT " * 100, "A" + "b" * 9, "AB" + "b" * 8, many.upper(), "a b " * 60, "many\x0b\x85words " * 100_000, "ä" * 20 + "ABC"]
    docs = [(i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)] + [(100 + i, many, "en") for i in range(50)]
    labels = {i: (i % 2, i % 3 == 0 and 1 or 0) for i in range(0, 110, 2)} | {3: (1, 1), 5: (None, 1)}
    folder = save(
        spark, tmp_path,
        documents=spark.createDataFrame([(*d, "clashes") for d in docs], "doc_id long, text string, lang string, part string"),
        labels=spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int"),
    )
    report = queries.filter_interactions(spark, folder)
    columns = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    found = {(r["part"], r["filter_order"], r["step"]): tuple(r[c] for c in columns) for r in report.collect()}
    assert found == plain_audit(docs, labels)


def test_filter_audit_of_rows_without_ids_and_of_no_rows(spark):
    docs = spark.createDataFrame([(None, "a", "en"), (None, "a", "en"), (1, "a", "en"), (1, "a", "en"), (2, "a", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(None, 1, 1)], "doc_id long, quality int, toxic int")
    found = failure_combinations(docs)
    assert sorted(map(tuple, found.collect()), key=str) == [(1, "en", 2, "A"), (2, "en", 1, "AE"), (None, "en", 2, "A")]
    assert audit_orders(found, labels).where("good_lost > 0").isEmpty()
    assert audit_orders(failure_combinations(docs.limit(0)), labels).isEmpty()


@pytest.mark.parametrize("part_rows", [2, 1000])
def test_many_copies_are_compared_in_parts(spark, part_rows):
    rows = [(i, i % 3 and "same" or f"own {i % 5}", i % 2) for i in range(60)]  # the hash takes two values only
    found = repeated_texts(spark.createDataFrame(rows, "id long, text string, hash int"), part_rows)
    assert sorted(r["id"] for r in found.collect()) == [i for i, t, h in rows if any((t, h) == r[1:] for r in rows[:i])]


def plain_clusters(vectors, k, rounds):
    rows = {i: [int(np.floor(1024 * float(np.float32(x)))) for x in v] for i, v in vectors.items()}
    centroids = [rows[i] for i in sorted(rows, key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:k]]

    def assign():
        return {i: min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centroids)) for i, v in rows.items()}

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            own = [rows[i] for i in rows if found[i][1] == n]
            centroids[n] = [sum(x) // len(own) for x in zip(*own, strict=True)] if own else centroids[n]
    return {i: (n, d, hashlib.sha256(",".join(map(str, centroids[n])).encode()).hexdigest()) for i, (d, n) in assign().items()}


@pytest.mark.parametrize(("scale", "count"), [(1, 300), (10_000, 40), (0, 12), (1, 3)])
def test_clusters_equal_plain_arithmetic(spark, tmp_path, scale, count):
    random = np.random.default_rng(count)
    vectors = {i: (random.normal(size=64).clip(-1.4, 1.4) * scale).astype(np.float32).tolist() for i in range(count)}
    odd = [(900, None), (901, [1.0] * 63), (902, [1.0] * 63 + [None]), (903, [float("nan")] * 64), (904, [float("-inf")] * 64), (905, [])]
    table = spark.createDataFrame([(i, v, "clashes") for i, v in [*vectors.items(), *odd]], VECTOR_SCHEMA).repartition(3)
    found = queries.embedding_clusters(spark, save(spark, tmp_path, embeddings=table)).collect()
    expected = plain_clusters(vectors, 8, 10)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid_sha256"]) for r in found} == expected
    assert all(r["inertia"] == sum(e[1] for e in expected.values()) for r in found)
    assert all(r["cluster_inertia"] == sum(e[1] for e in expected.values() if e[0] == r["cluster"]) for r in found)


def test_clusters_of_no_vectors_repeated_rows_and_missing_ids(spark):
    rows = [(None, [1.0] * 64, None)] * 3 + [(1, [0.5] * 64, None)] * 2
    table = spark.createDataFrame(rows, VECTOR_SCHEMA)
    assert with_inertia(*cluster_vectors(table.limit(0))).isEmpty()
    found = with_inertia(*cluster_vectors(table, k=2)).collect()
    # Both centroids start at the vector of id 1. The first takes all rows and moves away, so the second gets its own back.
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in found) == [(0, 0, 0)] * 3 + [(1, 1, 0)] * 2


def test_planes_hold_vectors_exactly():
    vectors = np.array([[0] * 64, [-1] * 64, [(-1) ** i * ((1 << 27) - 1 - i) for i in range(64)], list(range(64))])
    planes = to_planes(vectors)
    assert (from_planes(planes) == vectors).all()
    assert (dot(planes, planes) == (vectors * vectors).sum(axis=1)).all() and (dot(planes, planes[2]) == vectors @ vectors[2]).all()
    with pytest.raises(ArithmeticError):
        to_planes(vectors * 2)
