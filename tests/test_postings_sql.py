"""Posting jobs against their reference SQL, on the small tables and the odd copy."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root, duck, rows_of_duck, rows_of_spark
from fraudscope.plans import postings, postings_sql

CASES = [
    ("posting_ingest", "POSTING_INGEST_SQL"),
    ("posting_clean", "POSTING_CLEAN_SQL"),
    ("posting_preview", "POSTING_PREVIEW_SQL"),
    ("posting_summary_stats", "POSTING_SUMMARY_STATS_SQL"),
    ("label_distribution", "LABEL_DISTRIBUTION_SQL"),
    ("null_counts_by_column", "NULL_COUNTS_BY_COLUMN_SQL"),
    ("top_category_values", "TOP_CATEGORY_VALUES_SQL"),
    ("category_cardinality", "CATEGORY_CARDINALITY_SQL"),
    ("rare_category_values", "RARE_CATEGORY_VALUES_SQL"),
    ("class_balance_ratio", "CLASS_BALANCE_RATIO_SQL"),
    ("fraud_rate_by_category", "FRAUD_RATE_BY_CATEGORY_SQL"),
    ("salary_stats_by_class", "SALARY_STATS_BY_CLASS_SQL"),
    ("salary_standardize", "SALARY_STANDARDIZE_SQL"),
    ("employer_fraud_summary", "EMPLOYER_FRAUD_SUMMARY_SQL"),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, folder, job, sql):
    base = os.path.join(data_root(), folder)
    actual = rows_of_spark(getattr(postings, job)(spark, base))
    expected = rows_of_duck(duck(base), getattr(postings_sql, sql))
    assert_same_rows(actual, expected)


def test_profile_shows_whole_sample_rows(spark, sf_small):
    shown = postings.posting_profile(spark, sf_small)
    assert {r.section for r in shown.select("section").distinct().collect()} == {"summary", "class_counts", "nulls", "top_values", "sample"}
    sample = {(int(r.value), r.column_name): r.item for r in shown.where("section = 'sample'").collect()}
    rows = postings.posting_preview(spark, sf_small).collect()
    assert len(rows) == 10 and len(sample) == 200
    assert all(sample[r.job_id, c] == r[c] for r in rows for c in ("title", "description", "fraudulent"))
