"""Postings as partner feeds deliver them: conflicts between repeats, and ingest of CSV exports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.plans.common import load
from fraudscope.session import job_dir, stored
from fraudscope.sources.readers import read_csv
from fraudscope.sources.schemas import POSTING_COLUMNS, POSTINGS
from fraudscope.sources.writers import write_table


def conflicting_columns(postings: DataFrame) -> DataFrame:
    """Per ``job_id`` and column in which its rows differ: the job's rows and the distinct values.

    Values compare exactly, and NULL is a value of its own. Copies are counted before
    anything else, so a posting repeated very often is one row from then on.
    """
    compared = [c for c in POSTING_COLUMNS if c != "job_id"]
    records = postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    repeated = records.groupBy("job_id").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("records")
    ).where("records > 1").drop("records")
    values = [
        (F.unix_micros(c) if POSTINGS[c].dataType.typeName() == "timestamp" else F.col(c)).cast("string").alias(c)
        for c in compared
    ]
    long = records.join(repeated, "job_id").select("job_id", "deliveries", *values).unpivot(
        ["job_id", "deliveries"], compared, "column_name", "value")
    versions = F.count_distinct("value") + F.max(F.col("value").isNull().cast("int"))
    return (
        long.groupBy("job_id", "column_name", "deliveries").agg(versions.cast("bigint").alias("versions"))
        .where("versions > 1").select("job_id", "column_name", "deliveries", "versions")
    )


def posting_dedup_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings whose repeated deliveries differ, and in which columns."""
    return conflicting_columns(load(spark, base_dir, "posting_deliveries").select(*POSTING_COLUMNS))


def ingest_postings_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Load a CSV export and write the postings table and the quarantine table; return both.

    A posting whose records all agree is written once. All distinct records of a posting
    whose records differ go to quarantine, as do records without a ``job_id``. A missing
    column fails the job before anything is written.
    """
    records = stored(read_csv(spark, path, POSTINGS).distinct(), "csv-records")
    suspect = records.groupBy("job_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1 or job_id is null").select("job_id")
    same = records["job_id"].eqNullSafe(suspect["job_id"])
    out = job_dir(spark, "posting_csv_ingest", path)
    quarantine = write_table(records.join(suspect, same, "left_semi"), os.path.join(out, "quarantine"))
    return write_table(records.join(suspect, same, "left_anti"), os.path.join(out, "postings")), quarantine
