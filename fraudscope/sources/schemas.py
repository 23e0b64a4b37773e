"""Declared schemas of the job board's tables.

Every job reads with one of these schemas, so nothing is inferred and a file
that lacks a declared column is rejected before any work starts.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


POSTINGS = _schema(
    ("job_id", LongType()),
    ("employer_id", LongType()),
    ("posted_at", TimestampType()),
    ("title", StringType()),
    ("location", StringType()),
    ("department", StringType()),
    ("salary_range", StringType()),
    ("company_profile", StringType()),
    ("description", StringType()),
    ("requirements", StringType()),
    ("benefits", StringType()),
    ("telecommuting", StringType()),
    ("has_company_logo", StringType()),
    ("has_questions", StringType()),
    ("employment_type", StringType()),
    ("required_experience", StringType()),
    ("required_education", StringType()),
    ("industry", StringType()),
    ("function", StringType()),
    ("fraudulent", StringType()),
)

EMPLOYERS = _schema(
    ("employer_id", LongType()),
    ("employer_name", StringType()),
    ("country", StringType()),
    ("web_domain", StringType()),
    ("created_at", TimestampType()),
    ("verified", StringType()),
)

BOARD_EVENTS = _schema(
    ("event_id", LongType()),
    ("ts", TimestampType()),
    ("received_at", TimestampType()),
    ("job_id", LongType()),
    ("seeker_id", LongType()),
    ("session_id", LongType()),
    ("event_type", StringType()),
    ("dwell_seconds", DoubleType()),
    ("device", StringType()),
)

POSTING_REVISIONS = _schema(
    ("revision_id", LongType()),
    ("job_id", LongType()),
    ("changed_at", TimestampType()),
    ("op", StringType()),
    ("title", StringType()),
    ("salary_range", StringType()),
    ("employment_type", StringType()),
    ("fraudulent", StringType()),
)

SCORE_LOG = _schema(
    ("score_id", LongType()),
    ("job_id", LongType()),
    ("model_name", StringType()),
    ("scored_at", TimestampType()),
    ("score", DoubleType()),
    ("prediction", IntegerType()),
)

LOGO_IMAGES = _schema(
    ("image_id", LongType()),
    ("employer_id", LongType()),
    ("width", IntegerType()),
    ("height", IntegerType()),
    ("format", StringType()),
    ("uploaded_at", TimestampType()),
)

GEO_TILES = _schema(
    ("metro_id", LongType()),
    ("r", IntegerType()),
    ("c", IntegerType()),
    ("status", StringType()),
)

WATCH_TERMS = _schema(
    ("term_id", LongType()),
    ("term", StringType()),
    ("category", StringType()),
    ("added_at", TimestampType()),
)

#: The ingested event table adds the UTC calendar day it is partitioned by.
LANDED_EVENTS = StructType(BOARD_EVENTS.fields + [StructField("event_day", DateType(), True)])

#: Postings as feeds deliver them, with repeats that may differ.
POSTING_DELIVERIES = StructType(
    [StructField("delivery_id", LongType(), True), StructField("delivered_at", TimestampType(), True), *POSTINGS.fields])

SCHEMAS: dict[str, StructType] = {
    "job_postings": POSTINGS,
    "employers": EMPLOYERS,
    "board_events": BOARD_EVENTS,
    "posting_revisions": POSTING_REVISIONS,
    "score_log": SCORE_LOG,
    "logo_images": LOGO_IMAGES,
    "geo_tiles": GEO_TILES,
    "watch_terms": WATCH_TERMS,
    "posting_deliveries": POSTING_DELIVERIES,
}

POSTING_COLUMNS: list[str] = POSTINGS.fieldNames()
CATEGORY_COLUMNS: list[str] = [
    "employment_type",
    "required_experience",
    "required_education",
    "industry",
    "function",
]
FLAG_COLUMNS: list[str] = ["telecommuting", "has_company_logo", "has_questions"]
