"""Approximate profiles of the raw export and the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import approx
from fraudscope.plans.common import cleaned_postings, load
from fraudscope.sources.schemas import CATEGORY_COLUMNS

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct raw values per category column (HyperLogLog, about 0.8% error)."""
    return approx.approx_distinct_counts(load(spark, base_dir, "job_postings"), CATEGORY_COLUMNS)


def approx_top_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate five most frequent raw values per category column, NULL a value."""
    return approx.approx_top_values(load(spark, base_dir, "job_postings"), CATEGORY_COLUMNS, 5)


def approx_salary_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate 1%, 25%, 50%, 75% and 99% points of the upper salary per cleaned label."""
    stated = cleaned_postings(spark, base_dir, "label", "max_salary").where(F.col("max_salary").isNotNull())
    out = approx.approx_quantiles(stated, ["label"], "max_salary", QUANTILES)
    return out.select("label", F.col("quantile").cast("double"), F.col("value").cast("int"))
