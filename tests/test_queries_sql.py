"""Each job that has a SQL statement of its result is compared with it, on the smallest scale and on
the odd tables (nulls, repeated rows, repeated keys)."""

import os

import pytest

import oracle
from concordat.plans import dates


def test_date_reports_agree_with_periods(spark, data_root):
    """The per-text report and the per-office periods classify every text the same way."""
    data_dir = os.path.join(data_root, "odd")
    texts = {r.text: r.error for r in dates.normalize_date_text(spark, data_dir).collect()}
    coverage = dates.date_rule_coverage(spark, data_dir).collect()
    assert sum(r.n for r in coverage) == sum(
        1 for r in spark.read.parquet(f"{data_dir}/wiag_offices.parquet").select("date_begin", "date_end").collect()
        for v in r if v is not None)
    for r in coverage:
        assert len(r.examples) <= 3 and r.examples == sorted(r.examples, key=lambda s: s.encode())
        assert all(texts[e] == r.error for e in r.examples)
