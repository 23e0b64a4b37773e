"""Approximate jobs stay within their stated error bounds of the exact results."""

from __future__ import annotations

import os

import pytest

from conftest import data_root
from fraudscope.operators import profile
from fraudscope.plans import approx, events, postings
from fraudscope.plans.common import cleaned_postings
from fraudscope.sources.schemas import CATEGORY_COLUMNS


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_cardinality_within_five_percent(spark, base):
    exact = {r[0]: r[1] for r in postings.category_cardinality(spark, base).collect()}
    estimated = {r[0]: r[1] for r in approx.approx_category_cardinality(spark, base).collect()}
    assert exact.keys() == estimated.keys()
    for col, n in exact.items():
        assert abs(estimated[col] - n) <= 0.05 * n, col


def test_top_values_within_bounds(spark, base):
    raw = spark.read.parquet(os.path.join(base, "job_postings.parquet"))
    total = raw.count()
    counts = {}
    for r in profile.value_counts(raw, CATEGORY_COLUMNS).collect():
        counts.setdefault(r["column_name"], {})[r["value"]] = r["rows"]
    got = {}
    for r in approx.approx_top_category_values(spark, base).collect():
        got.setdefault(r["column_name"], []).append((r["rank"], r["value"], r["rows"]))
    for col, values in counts.items():
        ranked = sorted(values.values(), reverse=True)
        fifth = ranked[min(4, len(ranked) - 1)]
        returned = {v for _, v, _ in got[col]}
        for _, value, rows in got[col]:
            assert abs(rows - values[value]) <= 0.001 * total
        for value, rows in values.items():
            if rows > fifth + 0.002 * total:
                assert value in returned, (col, value)


def test_quantiles_rank_within_one_percent(spark, base):
    clean = cleaned_postings(spark, base).where("max_salary IS NOT NULL")
    groups = {}
    for r in clean.select("label", "max_salary").collect():
        groups.setdefault(r["label"], []).append(r["max_salary"])
    for r in approx.approx_salary_quantiles(spark, base).collect():
        values = sorted(groups[r["label"]])
        n = len(values)
        assert r["value"] in values
        below = sum(v < r["value"] for v in values)
        at_most = sum(v <= r["value"] for v in values)
        target = r["quantile"] * n
        assert below - 0.01 * n - 1 <= target <= at_most + 0.01 * n + 1


def test_seekers_within_five_percent(spark, base):
    rows = spark.read.parquet(os.path.join(base, "board_events.parquet")).where("job_id IS NOT NULL")
    exact = {r[0]: r[1] for r in rows.select("job_id", "seeker_id").distinct().groupBy("job_id").count().collect()}
    for r in events.approx_seekers_per_posting(spark, base).collect():
        assert abs(r["seekers"] - exact[r["job_id"]]) <= 0.05 * exact[r["job_id"]]
