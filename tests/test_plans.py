"""Invariants of the jobs and the shape of their physical plans."""

import os

import pytest
from pyspark.sql import functions as F

from concordat.plans import dates, graph_links, offices, persons, register, reports
from concordat.sources.snapshot import Snapshot


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def test_quarantine_kept_plus_rejected_is_input(spark, odd):
    q = offices.office_quarantine(spark, odd)
    n = spark.read.parquet(f"{odd}/wiag_offices.parquet").count()
    assert q.count() == n
    assert q.filter("kept").count() + q.filter("not kept").count() == n
    assert q.filter("kept and size(reasons) > 0").count() == 0


def test_lookups_never_multiply_rows(spark, odd):
    n = spark.read.parquet(f"{odd}/wiag_offices.parquet").count()
    assert offices.institution_lookup(spark, odd).count() == n
    assert offices.diocese_cascade_match(spark, odd).count() == n
    assert offices.office_blocked_by(spark, odd).count() == n


def test_each_office_is_emitted_or_has_one_blocker(spark, odd):
    s = Snapshot(spark, odd)
    annotated = offices.annotate_offices(s)
    emitted = annotated.filter(F.col("blocked_by").isNull()).select("id")
    statements = offices.statement_line(annotated).select("id")
    assert sorted(r.id for r in emitted.collect()) == sorted(r.id for r in statements.collect())
    # an office with only one date side is not blocked for its dates
    one_side = annotated.filter(F.col("date_begin").isNotNull() & F.col("date_end").isNull()
                                & (F.col("date_begin") == "1450"))
    assert one_side.filter(F.col("blocked_by") == "date").count() == 0


def test_results_do_not_depend_on_partitioning(spark, odd):
    def run(parts):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        try:
            return sorted(map(tuple, persons.person_office_summary(spark, odd).collect()))
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "4")
    assert run(1) == run(7)


def test_duplicate_audit_sequence_is_dense(spark, odd):
    seqs = sorted(r.seq for r in graph_links.duplicate_key_audit(spark, odd).collect())
    assert seqs == list(range(1, len(seqs) + 1))


PLAN_JOBS = [
    register.sync_register_wiag_ids, register.backfill_register_fg_links, register.sync_graph_gsns,
    graph_links.sync_graph_wiag_links, graph_links.duplicate_key_audit, persons.import_new_persons,
    persons.person_create_blocks, dates.normalize_office_periods, dates.date_rule_coverage,
    offices.office_statements, offices.new_institution_roles, offices.institution_role_pattern_match,
    reports.cross_system_crosswalk, reports.approx_shared_gsns,
]


@pytest.mark.parametrize("job", PLAN_JOBS, ids=[j.__name__ for j in PLAN_JOBS])
def test_plans_stay_on_the_jvm_without_cartesian_products(spark, odd, job):
    plan = job(spark, odd)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_filters_and_columns_reach_the_scan(spark, odd):
    plan = register.active_register_links(spark, odd)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,online)" in plan or "EqualTo(status,online)" in plan
    assert "ReadSchema: struct<id:bigint,item_id:bigint,factgrid:string,deleted:int>" in plan
