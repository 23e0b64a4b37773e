"""Table loading and the posting views most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fraudscope.operators.clean import CLEAN_COLUMNS, CLEANED_FROM, clean_postings, distinct_by_key, project
from fraudscope.sources.readers import read_table, table_path
from fraudscope.sources.schemas import SCHEMAS


def load(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Read one of the board's tables from ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, table), SCHEMAS[table])


def distinct_postings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Raw postings, one row per ``job_id`` (repeated deliveries are exact copies), with ``job_id`` and ``columns``, or all.

    Copies are compared in the chosen columns only, so no other is read or shuffled.
    """
    postings = load(spark, base_dir, "job_postings")
    if columns:
        postings = project(postings, list(dict.fromkeys(["job_id", *columns])))
    return distinct_by_key(postings, "job_id")


def cleaned_postings(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    """Distinct postings with lenient flags, 0/1 label, salary bounds and imputed categories.

    ``columns`` names the wanted ones besides ``job_id``; without any, all are returned.
    """
    wanted = list(dict.fromkeys(["job_id", *columns])) if columns else CLEAN_COLUMNS
    return clean_postings(distinct_postings(spark, base_dir, *(CLEANED_FROM.get(c, c) for c in wanted)), wanted)


def distinct_events(spark: SparkSession, base_dir: str, where=None, columns=None) -> DataFrame:
    """Board events, one row per ``event_id``.

    ``where`` and ``columns`` are applied before deduplication: copies of an
    event are identical, so filtering first is exact and shuffles less.
    """
    events = load(spark, base_dir, "board_events")
    if where is not None:
        events = events.where(where)
    if columns is not None:
        events = events.select(*sorted(set(columns) | {"event_id"}))
    return distinct_by_key(events, "event_id")
