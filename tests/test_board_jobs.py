"""Applications, thresholds, histories and risk profiles on small tables made up for each test."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import revisions, sequences
from fraudscope.plans import events, risk
from fraudscope.plans import revisions as revision_jobs
from fraudscope.sources import schemas


def moment(minute: int) -> dt.datetime:
    return dt.datetime(2026, 2, 3, 4) + dt.timedelta(minutes=minute)


def save(spark, folder, table: str, schema, rows: list[dict]) -> None:
    full = [tuple(r.get(c) for c in schema.fieldNames()) for r in rows]
    spark.createDataFrame(full, schema).write.parquet(f"{folder}/{table}.parquet")


def save_events(spark, folder, rows: list[tuple]) -> None:
    """Events from (session, posting, type)."""
    save(spark, folder, "board_events", schemas.BOARD_EVENTS, [
        {"event_id": i, "ts": moment(i), "received_at": moment(i), "session_id": s, "job_id": j, "event_type": kind, "seeker_id": s} for i, (s, j, kind) in enumerate(rows)])


def test_visits_without_markers_are_empty(spark, tmp_path):
    save(spark, tmp_path, "job_postings", schemas.POSTINGS, [{"job_id": 1}, {"job_id": 2}, {"job_id": 1}])
    save_events(spark, tmp_path, [
        (10, 1, "view"), (11, 1, "apply_open"), (11, 1, "apply_close"), (12, 1, "apply_open"),
        (12, 3, "apply_close"), (12, None, "search"), (11, 3, "view")])
    got = {tuple(r) for r in events.posting_application_outcomes(spark, str(tmp_path)).collect()}
    assert got == {(1, 3, 1, 1, 1, 1 / 3), (2, 0, 0, 0, 0, None)}


def test_listed_keys_without_markers_are_not_valid(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("b",)], "k string")
    markers = spark.createDataFrame([("a", 1, "x", True), ("a", 2, "x", False)], "k string, i int, kind string, is_open boolean")
    judged = sequences.nesting_validate(markers, "k", ["i"], "kind", "is_open", keys=keys)
    assert sorted(tuple(r) for r in judged.collect()) == [("a", 2, True), ("b", 0, False)]


def test_versions_of_a_posting_follow_each_other(spark, sf_mid):
    history = revision_jobs.posting_history(spark, sf_mid).collect()
    by_posting = {}
    for r in sorted(history, key=lambda r: (r.job_id, r.valid_from is not None, r.valid_from or moment(0))):
        by_posting.setdefault(r.job_id, []).append(r)
    assert any(len(v) > 1 for v in by_posting.values())
    for versions in by_posting.values():
        assert all(a.valid_to is not None and a.valid_to <= b.valid_from for a, b in zip(versions, versions[1:]))
    current = {tuple(r[c] for c in ("job_id", *revisions.REVISED)) for r in history if r.valid_to is None}
    live = revision_jobs.apply_posting_revisions(spark, sf_mid).select("job_id", *revisions.REVISED)
    assert current == {tuple(r) for r in live.collect()}


def test_a_delete_ends_a_version(spark):
    postings = spark.createDataFrame([(1, "old", None, None, "0")], "job_id long, title string, salary_range string, employment_type string, fraudulent string")
    feed = [(1, 1, moment(5), " Delete", None), (2, 1, moment(9), "upsert", "new"), (3, 1, moment(9), "UPSERT", "newer"), (4, 1, moment(12), None, "ignored"), (5, 2, moment(1), "upsert", "other"), (5, 2, moment(1), "upsert", "other")]
    revised = spark.createDataFrame([(*r, None, None, "1") for r in feed], schemas.POSTING_REVISIONS)
    got = {tuple(r)[:4] for r in revisions.revision_history(postings, revised).collect()}
    assert got == {(1, None, moment(5), "old"), (1, moment(9), None, "newer"), (2, moment(1), None, "other")}


def test_evidence_from_one_table_never_changes_another_count(spark, tmp_path):
    for part, extra in (("few", 0), ("many", 40)):
        folder = tmp_path / part
        save(spark, folder, "job_postings", schemas.POSTINGS, [{"job_id": 1, "employer_id": 5, "fraudulent": "1", "description": "wire the fee now"}, {"job_id": 2}])
        save(spark, folder, "employers", schemas.EMPLOYERS, [{"employer_id": 5, "verified": "yes"}])
        save(spark, folder, "watch_terms", schemas.WATCH_TERMS, [{"term_id": i, "term": t} for i, t in enumerate(("fee", "wire", "wire", "gift"))])
        save(spark, folder, "score_log", schemas.SCORE_LOG, [
            {"score_id": i, "job_id": 1, "model_name": m, "scored_at": moment(at), "score": s, "prediction": p}
            for i, (m, at, s, p) in enumerate([("a", 1, 0.9, 1), ("a", 2, 0.4, 0), ("a", 2, float("nan"), 1), ("b", 1, 0.3, 0)])])
        save_events(spark, folder, [(1, 1, "view"), (1, 1, "view"), (2, 1, "report"), (1, 2, "view")] + [(9 + i, 1, "view") for i in range(extra)])
        got = {r.job_id: tuple(r)[1:] for r in risk.posting_risk_profile(spark, str(folder)).collect()}
        assert got == {1: (1, "yes", 2, 1, 0.3, 1 + extra, 1, 2), 2: (0, None, 0, 0, None, 1, 0, 0)}
