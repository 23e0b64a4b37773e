"""Applying the revision feed to the postings table, and keeping every version of a posting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators import revisions
from fraudscope.plans.common import distinct_postings, load
from fraudscope.session import job_dir
from fraudscope.sources.readers import table_path
from fraudscope.sources.schemas import POSTING_COLUMNS
from fraudscope.sources.writers import write_table


def apply_posting_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the revision feed into the postings table and return the live postings.

    The result is the newest version of the table that ``posting_ingest`` writes. Every run
    starts from the export and applies the whole feed, so reruns give the same table.
    """
    state = revisions.initial_state(distinct_postings(spark, base_dir).select(*POSTING_COLUMNS))
    merged = revisions.merge_revisions(state, load(spark, base_dir, "posting_revisions"), POSTING_COLUMNS)
    return write_table(revisions.live_rows(merged, POSTING_COLUMNS), job_dir(spark, "postings", table_path(base_dir, "job_postings")))


def posting_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return all versions of every posting with the time each was valid."""
    history = revisions.revision_history(distinct_postings(spark, base_dir, *revisions.REVISED), load(spark, base_dir, "posting_revisions"))
    inputs = [table_path(base_dir, t) for t in ("job_postings", "posting_revisions")]
    return write_table(history, job_dir(spark, "posting_history", *inputs))
