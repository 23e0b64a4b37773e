"""Employer-level jobs: salary leaders, logos and salary ranks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.functions.parsing import lenient_int
from fraudscope.operators import sequences
from fraudscope.operators.clean import filter_class
from fraudscope.plans.common import cleaned_postings, load

SALARY_MARGIN = 5000
#: Width of the value buckets of the salary rank scan.
SALARY_BUCKET = 1000


def near_top_salary_postings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings whose upper salary is within 5,000 of their employer's highest."""
    stated = cleaned_postings(spark, base_dir, "employer_id", "max_salary").where(
        F.col("employer_id").isNotNull() & F.col("max_salary").isNotNull()
    )
    flagged = sequences.near_group_max(stated, "employer_id", "max_salary", SALARY_MARGIN, "near_top")
    return flagged.select("job_id", "employer_id", "max_salary", "near_top")


def employer_largest_logo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per employer, the area of the logo with the longest diagonal (larger area on ties)."""
    logos = load(spark, base_dir, "logo_images").where(F.col("width").isNotNull() & F.col("height").isNotNull())
    w, h = F.col("width").cast("bigint"), F.col("height").cast("bigint")
    shaped = logos.select("employer_id", (w * w + h * h).alias("diagonal2"), (w * h).alias("area"))
    return sequences.group_argmax(shaped, "employer_id", "diagonal2", "area", "area")


def salary_rank_vs_legit(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each fraudulent posting, how many legitimate upper salaries lie strictly below its own."""
    clean = cleaned_postings(spark, base_dir, "label", "max_salary").where(F.col("max_salary").isNotNull())
    population = filter_class(clean, "label", 0).select("max_salary")
    probes = filter_class(clean, "label", 1).select("job_id", "max_salary")
    return sequences.count_below(population, probes, "max_salary", SALARY_BUCKET, "below").select(
        "job_id", "max_salary", "below"
    )


def employer_fraud_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud rate by employer country and verified flag (level 2), per country (1) and over all postings (0).

    Postings are counted per employer first, so an employer with many of them is one row of the join.
    """
    counts = cleaned_postings(spark, base_dir, "employer_id", "label").groupBy("employer_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("label").alias("bad"))
    employers = load(spark, base_dir, "employers").select("employer_id", "country", lenient_int("verified").alias("verified"))
    placed = counts.join(employers, "employer_id", "left").withColumn("country", F.coalesce("country", F.lit("Unknown")))
    sums = placed.rollup("country", "verified").agg(
        (F.lit(2) - F.grouping("country") - F.grouping("verified")).cast("int").alias("level"),
        F.sum("n").cast("bigint").alias("postings"), F.sum("bad").cast("bigint").alias("fraudulent"))
    return sums.select("level", "country", "verified", "postings", "fraudulent", (F.col("fraudulent") / F.col("postings")).alias("fraud_rate"))
