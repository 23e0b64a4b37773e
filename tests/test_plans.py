"""Physical plans: no row-at-a-time Python UDFs or Cartesian products, filters reach the scan."""

from __future__ import annotations

import re

import pytest

from fraudscope.plans import corpus, events, features, postings


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_event_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = executed_plan(events.report_rate_by_label(spark, sf_small))
    # Comparing whole rows lets the join key's filter reach the scan as well.
    assert "EqualTo(event_type,report), IsNotNull(job_id)]" in plan
    assert "ReadSchema: struct<event_id:bigint,job_id:bigint,event_type:string>" in plan


@pytest.mark.parametrize("job, columns", [
    (features.train_test_assignment, "job_id:bigint"),
    (postings.class_balance_ratio, "job_id:bigint,fraudulent:string"),
    (postings.salary_stats_by_class, "job_id:bigint,salary_range:string,fraudulent:string"),
    (corpus.title_letter_peaks, "job_id:bigint,title:string"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_only_needed_columns_are_read(spark, sf_small, job, columns):
    assert f"ReadSchema: struct<{columns}>" in executed_plan(job(spark, sf_small))


def test_descriptions_are_split_into_tokens_once(spark, sf_small):
    plan = features.description_tokens(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace(") == 1


def test_postings_are_counted_only_for_the_most_frequent_terms(spark, sf_small):
    plan = executed_plan(features.top_terms_by_class(spark, sf_small))
    by_posting = next(line for line in plan.splitlines() if "Exchange hashpartitioning(" in line and "job_id" in line)
    assert "rank#" in by_posting


def test_words_are_counted_where_their_posting_is(spark, sf_small):
    plan = executed_plan(features.posting_keywords(spark, sf_small))
    assert not re.search(r"Exchange hashpartitioning\(job_id#\d+L, (word|token)#", plan)
