"""Streaming jobs over a folder of tables, each drained to completion.

Each job keeps its output table and checkpoint under the shared folder, keyed
by its input, so running it again resumes from the checkpoint and adds
nothing for input it has already processed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudscope.plans.common import cleaned_postings, distinct_postings, load
from fraudscope.plans.models import fit_scoring_model, saved_scoring_model
from fraudscope.session import job_dir
from fraudscope.sources.readers import table_path
from fraudscope.streaming import events, postings, revisions, scores


def _paths(spark: SparkSession, name: str, *sources: str) -> tuple[str, str]:
    root = job_dir(spark, name, *sources)
    return os.path.join(root, "table"), os.path.join(root, "checkpoint")


def stream_posting_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the postings export into the postings table, each job_id once."""
    source = table_path(base_dir, "job_postings")
    target, checkpoint = _paths(spark, "stream_postings", source)
    return postings.run_posting_ingest(spark, source, target, checkpoint)


def stream_label_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running postings per cleaned label over the posting stream."""
    source = table_path(base_dir, "job_postings")
    target, checkpoint = _paths(spark, "stream_label_counts", source)
    return postings.run_label_counts(spark, source, target, checkpoint)


def stream_event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Land the event stream exactly once, partitioned by UTC event day."""
    source = table_path(base_dir, "board_events")
    target, checkpoint = _paths(spark, "stream_events", source)
    return events.run_event_dedup(spark, source, target, checkpoint)


def stream_hourly_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly event counts and seekers per event type; the end of the table closes the last hours."""
    source = table_path(base_dir, "board_events")
    target, checkpoint = _paths(spark, "stream_hourly", source)
    return events.run_hourly_engagement(spark, source, target, checkpoint, at_end=True)


def stream_score_postings(spark: SparkSession, base_dir: str, model_name: str = "random_forest") -> DataFrame:
    """Score arriving postings with the model saved by batch scoring (fitted first if absent)."""
    source = table_path(base_dir, "job_postings")
    model_dir = saved_scoring_model(spark, base_dir, model_name) or fit_scoring_model(spark, base_dir, model_name)
    target, checkpoint = _paths(spark, f"stream_scores_{model_name}", source)
    return postings.run_posting_scoring(spark, source, model_dir, model_name, target, checkpoint)


def stream_apply_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the revision stream into a postings table started from the distinct postings."""
    source = table_path(base_dir, "posting_revisions")
    table, checkpoint = _paths(spark, "stream_revisions", table_path(base_dir, "job_postings"), source)
    return revisions.run_revision_merge(spark, distinct_postings(spark, base_dir), source, table, checkpoint)


def stream_watch_term_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for arriving postings whose description words contain watch terms."""
    source = table_path(base_dir, "job_postings")
    target, checkpoint = _paths(spark, "stream_alerts", source, table_path(base_dir, "watch_terms"))
    terms = load(spark, base_dir, "watch_terms")
    return postings.run_watch_term_alerts(spark, source, terms, target, checkpoint)


def stream_score_log_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every production model's metrics, kept current over the score-log stream."""
    source = table_path(base_dir, "score_log")
    target, checkpoint = _paths(spark, "stream_score_metrics", source, table_path(base_dir, "job_postings"))
    labels = cleaned_postings(spark, base_dir, "label")
    return scores.run_score_log_metrics(spark, source, labels, target, checkpoint)
