"""Calibration, patterns, feature importance and the label audit on small tables made up for each test."""

from __future__ import annotations

import random

from fraudscope.operators.calibration import calibrated_scores
from fraudscope.plans import explain
from fraudscope.sources import schemas
from test_board_jobs import save


def test_calibration_pools_scores_that_fall(spark):
    rows = [("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1), ("b", -2.0, 1), ("b", 7.0, 1)]
    df = spark.createDataFrame(rows, "m string, s double, y int")
    for buckets in (1, 3, 1024):
        got = sorted(tuple(r) for r in calibrated_scores(df, "y", "s", "m", buckets).collect())
        assert got == [("a", 0.1, 1, 0, 0.0), ("a", 0.2, 1, 1, 0.5), ("a", 0.3, 1, 0, 0.5), ("a", 0.4, 1, 1, 1.0), ("b", -2.0, 1, 1, 1.0), ("b", 7.0, 1, 1, 1.0)]
    assert calibrated_scores(df.where("false"), "y", "s", "m").count() == 0


def test_shuffling_keeps_a_slots_values(spark):
    df = spark.createDataFrame([(i, i * 10, i % 3) for i in range(60)], "job_id long, a int, b int")
    rows = explain.shuffled_slots(df, ["a", "b"], 2).collect()
    groups = {}
    for r in rows:
        groups.setdefault((r.feature, r.shuffle), []).append(r)
    assert set(groups) == {(None, 0), ("a", 1), ("a", 2), ("b", 1), ("b", 2)}
    for (feature, _), some in groups.items():
        assert sorted(r.a for r in some) == [i * 10 for i in range(60)] and sorted(r.b for r in some) == sorted(i % 3 for i in range(60))
        assert all(r.a == r.job_id * 10 for r in some) == (feature != "a")


def test_the_deciding_feature_matters_most(spark, tmp_path):
    r = random.Random(2)
    save(spark, tmp_path, "job_postings", schemas.POSTINGS, [
        {"job_id": i, "telecommuting": (flag := str(r.randrange(2))), "has_company_logo": "1", "has_questions": str(r.randrange(2)), "fraudulent": flag} for i in range(300)])
    rows = explain.feature_importance(spark, str(tmp_path)).collect()
    assert len(rows) == 5 * 8
    for model in {q.model for q in rows}:
        own = {q.feature: q for q in rows if q.model == model}
        assert len({q.auc for q in own.values()}) == 1 and own["has_company_logo"].importance == 0
        assert max(own, key=lambda f: own[f].importance) == "telecommuting" and own["telecommuting"].importance > 0.2


def test_flipped_labels_become_suspect(spark, tmp_path):
    r = random.Random(3)
    legal, scam = [f"work{c}" for c in "abcdefghij"], [f"wire{c}" for c in "abcdefghij"]
    flipped, postings = set(range(0, 400, 40)), []
    for i in range(400):
        fraud = i % 4 == 0
        postings.append({"job_id": i, "description": " ".join(r.choices(scam if fraud else legal, k=20)), "fraudulent": str(int(fraud != (i in flipped)))})
    save(spark, tmp_path, "job_postings", schemas.POSTINGS, postings)
    got = {q.job_id: q for q in explain.label_audit(spark, str(tmp_path)).collect()}
    assert set(got) == set(range(400))
    assert sum(got[i].suspect for i in flipped) >= 8
    assert sum(q.suspect for i, q in got.items() if i not in flipped) < 40


def test_postings_with_one_label_have_no_suspects(spark, tmp_path):
    save(spark, tmp_path, "job_postings", schemas.POSTINGS, [{"job_id": i, "description": "some work", "fraudulent": "0"} for i in range(30)])
    assert {tuple(r)[1:] for r in explain.label_audit(spark, str(tmp_path)).collect()} == {(0, 0.0, False)}
    assert {tuple(r)[2:] for r in explain.feature_importance(spark, str(tmp_path)).collect()} == {(None, None, None)}
