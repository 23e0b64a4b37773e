"""Posting ingest, cleaning and profiling jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import profile
from fraudscope.operators.clean import distinct_by_key
from fraudscope.plans.common import cleaned_postings, distinct_postings, load
from fraudscope.session import job_dir
from fraudscope.sources.readers import read_table, table_path
from fraudscope.sources.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS, POSTING_COLUMNS, POSTINGS
from fraudscope.sources.writers import write_table

SUMMARY_COLUMNS = ["job_id", *FLAG_COLUMNS, "fraudulent"]


def ingest_postings(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Load a postings export with the declared schema, drop repeated deliveries
    and write the postings table as a new version below ``target``.

    Fails before writing anything if a declared column is missing. A rerun over
    the same export gives the same table.
    """
    raw = read_table(spark, source, POSTINGS)
    return write_table(distinct_by_key(raw, "job_id").select(*POSTING_COLUMNS), target)


def posting_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The postings table: one row per distinct ``job_id``, all 20 columns as delivered."""
    source = table_path(base_dir, "job_postings")
    return ingest_postings(spark, source, job_dir(spark, "postings", source))


def posting_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned distinct postings (see ``operators.clean.clean_postings``)."""
    return cleaned_postings(spark, base_dir)


def posting_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten distinct postings with the smallest ids, every column untouched."""
    return profile.preview(load(spark, base_dir, "job_postings"), "job_id", 10)


def posting_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample stddev, min and max of the raw id, flag and label columns."""
    return profile.summary_stats(load(spark, base_dir, "job_postings"), SUMMARY_COLUMNS)


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per raw fraud label string, NULL included, every delivered row counted."""
    return profile.class_distribution(load(spark, base_dir, "job_postings"), "fraudulent")


def null_counts_by_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """NULLs in each of the 20 raw posting columns."""
    return profile.null_counts(load(spark, base_dir, "job_postings"), POSTING_COLUMNS)


def top_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five most frequent raw values of each category column, NULL a value."""
    return profile.top_values(load(spark, base_dir, "job_postings"), CATEGORY_COLUMNS, 5)


def category_cardinality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct raw values per category column, NULL counting as one."""
    return profile.distinct_counts(load(spark, base_dir, "job_postings"), CATEGORY_COLUMNS)


def rare_category_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Industry and function values held by fewer than 100 distinct postings."""
    return profile.rare_values(cleaned_postings(spark, base_dir, "industry", "function"), ["industry", "function"], 100)


def class_balance_ratio(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class sizes of the cleaned label, the majority and the oversampling ratio."""
    return profile.class_ratio(cleaned_postings(spark, base_dir, "label"), "label")


def fraud_rate_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings, fraudulent postings and fraud rate per value of each category column."""
    clean = cleaned_postings(spark, base_dir, "label", *CATEGORY_COLUMNS)
    long = clean.drop("job_id").unpivot(["label"], CATEGORY_COLUMNS, "column_name", "value")
    return long.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("fraudulent"),
        (F.count_if(F.col("label") == 1) / F.count(F.lit(1))).alias("fraud_rate"),
    )


def salary_stats_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned label: postings, how many state each salary bound, and their means."""
    return cleaned_postings(spark, base_dir, "label", "min_salary", "max_salary").groupBy("label").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        F.count("min_salary").cast("bigint").alias("with_min"),
        F.count("max_salary").cast("bigint").alias("with_max"),
        F.avg("min_salary").alias("avg_min_salary"),
        F.avg("max_salary").alias("avg_max_salary"),
    )


def standardize(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Replace each input column by ``(x - mean) / sample stddev`` under its new name.

    NULL becomes 0 first; a constant column scales to 0. Mean and deviation are
    one scalar subquery each, computed in a single pass.
    """
    filled = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in columns})
    stats = filled.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("sd")).alias(c) for c in columns])
    out = filled
    for c, name in columns.items():
        moments = stats.select(c).scalar()
        mean, sd = moments["mean"], moments["sd"]
        out = out.withColumn(
            name, F.when(sd.isNull() | (sd == 0), F.lit(0.0)).otherwise((F.col(c) - mean) / sd)
        )
    return out


def salary_standardize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Salary bounds of every distinct posting, NULL as 0, standardised over all postings."""
    clean = cleaned_postings(spark, base_dir, "min_salary", "max_salary")
    scaled = standardize(clean, {"min_salary": "scaled_min_salary", "max_salary": "scaled_max_salary"})
    return scaled.select("job_id", "scaled_min_salary", "scaled_max_salary")


def employer_fraud_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings, fraudulent postings and fraud rate per employer, with its name.

    Postings are aggregated per employer before the join, so one employer that
    posts a large share of all postings never becomes a hot join key.
    """
    per_employer = cleaned_postings(spark, base_dir, "employer_id", "label").groupBy("employer_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("postings"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("fraudulent"),
    )
    names = distinct_by_key(load(spark, base_dir, "employers").select("employer_id", "employer_name"), "employer_id")
    return per_employer.join(names, "employer_id", "left").select(
        "employer_id",
        "employer_name",
        "postings",
        "fraudulent",
        (F.col("fraudulent") / F.col("postings")).alias("fraud_rate"),
    )


def posting_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw-export profile as one long table.

    Sections: ``summary`` (count, mean, stddev, min, max of the id, flag and
    label columns), ``class_counts`` (rows per raw label), ``nulls`` (NULLs per
    column), ``top_values`` (five most frequent values per category) and
    ``sample`` (every column of the ten postings with the smallest ids; ``value`` is the
    posting's id). Columns: section, column_name, item, value.
    """
    raw = load(spark, base_dir, "job_postings")
    stats = profile.summary_stats(raw, SUMMARY_COLUMNS)
    summary = stats.unpivot(["column_name"], ["count", "mean", "stddev", "min", "max"], "item", "value").select(
        F.lit("summary").alias("section"), "column_name", "item", F.col("value").cast("double")
    )
    classes = profile.class_distribution(raw, "fraudulent").select(
        F.lit("class_counts").alias("section"), F.lit("fraudulent").alias("column_name"),
        F.col("label_value").alias("item"), F.col("rows").cast("double").alias("value"),
    )
    nulls = profile.null_counts(raw, POSTING_COLUMNS).select(
        F.lit("nulls").alias("section"), "column_name", F.lit("null_rows").alias("item"),
        F.col("null_rows").cast("double").alias("value"),
    )
    tops = profile.top_values(raw, CATEGORY_COLUMNS, 5).select(
        F.lit("top_values").alias("section"), "column_name",
        F.concat(F.col("rank").cast("string"), F.lit(": "), F.coalesce("value", F.lit("NULL"))).alias("item"),
        F.col("rows").cast("double").alias("value"),
    )
    rows = profile.preview(raw, "job_id", 10).select(F.col("job_id").cast("double").alias("value"), *[F.col(c).cast("string") for c in POSTING_COLUMNS])
    sample = rows.unpivot("value", POSTING_COLUMNS, "column_name", "item").select(F.lit("sample").alias("section"), "column_name", "item", "value")
    return summary.unionByName(classes).unionByName(nulls).unionByName(tops).unionByName(sample)


def print_profile(spark: SparkSession, base_dir: str, n: int = 10) -> None:
    """Print the profile to the console: sample rows untruncated, then each section."""
    raw = load(spark, base_dir, "job_postings")
    profile.preview(raw, "job_id", n).show(n, truncate=False)
    for section in (
        profile.summary_stats(raw, SUMMARY_COLUMNS),
        profile.class_distribution(raw, "fraudulent"),
        profile.null_counts(raw, POSTING_COLUMNS),
        profile.top_values(raw, CATEGORY_COLUMNS, 5),
    ):
        section.show(100, truncate=False)

