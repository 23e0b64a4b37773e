"""Registered model jobs: who is predicted, how metrics relate, and what tuning may look at."""

from __future__ import annotations

import os

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from fraudscope.operators import models
from fraudscope.plans import features, tuning
from fraudscope.plans import models as model_jobs
from fraudscope.plans.common import load

HELD_OUT = [
    model_jobs.logistic_regression_model, model_jobs.decision_tree_model, model_jobs.random_forest_model,
    model_jobs.naive_bayes_model, model_jobs.gradient_boosting_model,
]


@pytest.mark.parametrize("folder", ["sf_small", "sf_mid"])
def test_comparisons_cover_every_model(spark, request, folder):
    base = request.getfixturevalue(folder)
    compared = model_jobs.fraud_model_comparison(spark, base).collect()
    assert {(r.regime, r.model) for r in compared} == {(g, m) for g in ("unbalanced", "balanced", "text") for m in models.MODEL_NAMES}
    sizes = {r.split: r["count"] for r in features.train_test_assignment(spark, base).groupBy("split").count().collect()}
    assert {r.test_rows for r in compared} == {sizes["test"]} and {r.train_rows for r in compared if r.regime == "unbalanced"} == {sizes["train"]}
    assert all(r.weighted_recall == pytest.approx(r.accuracy) for r in compared)
    held_out = model_jobs.temporal_holdout_evaluation(spark, base).collect()
    assert sorted(r.model for r in held_out) == sorted(models.MODEL_NAMES) and len({r.test_rows for r in held_out}) == 1


def _fits_to_compare(spark, base, monkeypatch):
    """The (estimator, rows) pairs that the comparison would fit."""
    class Fitting(Exception):
        pass

    def look(jobs, _parallelism):
        raise Fitting(jobs)

    monkeypatch.setattr(models, "fit_many", look)
    with pytest.raises(Fitting) as stopped:
        model_jobs.fraud_model_comparison(spark, base)
    return stopped.value.args[0]


def test_rows_that_were_not_drawn_are_not_trained_on(spark, sf_small, tmp_path, monkeypatch):
    # Labels made up for the test: with classes of nearly equal size, many rows of the smaller one are never drawn.
    halves = load(spark, sf_small, "job_postings").withColumn("fraudulent", (F.col("job_id") % 2).cast("string"))
    halves.write.parquet(str(tmp_path / "job_postings.parquet"))
    jobs = _fits_to_compare(spark, str(tmp_path), monkeypatch)
    assert len(jobs) == 15 and all(rows.where("copies = 0").isEmpty() for _, rows in jobs)


def test_oversampled_rows_are_weighed_not_repeated(spark, sf_mid, monkeypatch):
    jobs = _fits_to_compare(spark, sf_mid, monkeypatch)
    train = features.train_test_assignment(spark, sf_mid).where("split = 'train'").count()
    forests = [isinstance(estimator, RandomForestClassifier) for estimator, _ in jobs]
    assert sum(forests) == 3 and len(jobs) == 15
    sizes = [rows.count() for _, rows in jobs]
    assert {n for n, forest in zip(sizes, forests) if not forest} == {train}
    # The forests' copies are as many as the others' weights say.
    weights = [rows.agg(F.sum("copies")).first()[0] for (_, rows), forest in zip(jobs, forests) if not forest]
    assert sorted({n for n, forest in zip(sizes, forests) if forest}) == sorted(set(weights))


def test_tuning_never_looks_at_test_labels(spark, sf_mid, tmp_path, monkeypatch):
    monkeypatch.setattr(tuning, "CANDIDATES", [tuning.CANDIDATES[0], tuning.CANDIDATES[2], tuning.CANDIDATES[3]])
    split = features.train_test_assignment(spark, sf_mid)
    flipped = F.when(F.col("split") == "test", F.when(F.col("fraudulent") == "1", "0").otherwise("1")).otherwise(F.col("fraudulent"))
    raw = spark.read.parquet(os.path.join(sf_mid, "job_postings.parquet"))
    raw.join(split, "job_id").withColumn("fraudulent", flipped).drop("split").write.parquet(str(tmp_path / "job_postings.parquet"))
    before, after = ({(r.model, r.value): r for r in tuning.fraud_model_tuning(spark, base).collect()} for base in (sf_mid, str(tmp_path)))
    assert [k for k, r in before.items() if r.chosen] == [k for k, r in after.items() if r.chosen]
    best = [r for r in before.values() if r.chosen]
    assert len(best) == 1 and best[0].mean_auc == max(r.mean_auc for r in before.values())
    for key, r in before.items():
        assert r.mean_auc == pytest.approx(after[key].mean_auc, abs=1e-6) and (r.test_auc is not None) == r.chosen
    saved = tuning.tuned_model(spark, sf_mid)
    assert models.load_model(best[0].model, f"{saved}/model").numFeatures == 8
