"""Classifiers learn a planted perfect predictor; naive Bayes matches its closed form."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from fraudscope.operators import models
from fraudscope.plans.models import naive_bayes_closed_form


@pytest.fixture(scope="module")
def planted(spark):
    rng = random.Random(17)
    rows = []
    for i in range(400):
        label = int(rng.random() < 0.3)
        # The flag equals the label; the other slots are noise.
        rows.append((i, label, label, rng.randint(0, 1), float(rng.randint(0, 3)), float(rng.randint(0, 5))))
    df = spark.createDataFrame(rows, "job_id long, label int, flag int, noise int, code_a double, code_b double")
    return models.assemble(df.withColumn("label_d", F.col("label").cast("double")), ["flag", "noise"],
                           {"code_a": 5, "code_b": 7})


def test_every_model_learns_the_planted_signal(planted):
    estimators = [models.make_estimator(name, max_bins=32) for name in models.MODEL_NAMES]
    fitted = models.fit_many([(e, planted) for e in estimators], 5)
    for name, (model, seconds) in zip(models.MODEL_NAMES, fitted):
        scored = models.class_one_probability(model.transform(planted))
        accuracy = scored.select(F.avg((F.col("decision") == F.col("label")).cast("double"))).collect()[0][0]
        assert accuracy >= 0.95, name
        assert seconds > 0
        bad = scored.where((F.col("decision") == 1) != (F.col("probability_1") > 0.5)).count()
        assert bad == 0


def test_naive_bayes_closed_form_matches_mllib(spark, planted):
    slots = ["flag", "noise", "code_a", "code_b"]
    closed = {(r["label"], r["slot"]): (r["log_prior"], r["log_theta"])
              for r in naive_bayes_closed_form(planted, slots).collect()}
    model = models.make_estimator("naive_bayes").fit(planted)
    for c in (0, 1):
        assert closed[(c, 0)][0] == pytest.approx(model.pi[c], abs=1e-9)
        for j in range(len(slots)):
            assert closed[(c, j)][1] == pytest.approx(model.theta[c, j], abs=1e-9)
    assert all(math.isfinite(v[1]) for v in closed.values())


def test_naive_bayes_parameters_job_matches_mllib(spark, sf_mid):
    from fraudscope.plans import models as model_jobs
    from fraudscope.plans.features import CODE_COLUMNS, fit_category_codes, structured_features
    from fraudscope.plans.common import cleaned_postings
    from fraudscope.sources.schemas import FLAG_COLUMNS
    from pyspark.ml.feature import VectorAssembler

    params = {(r["label"], r["slot"]): (r["log_prior"], r["log_theta"])
              for r in model_jobs.naive_bayes_parameters(spark, sf_mid).collect()}
    feats = structured_features(cleaned_postings(spark, sf_mid), fit_category_codes(spark, sf_mid))
    vectors = VectorAssembler(inputCols=FLAG_COLUMNS + CODE_COLUMNS, outputCol="features").transform(
        feats.withColumn("label_d", F.col("label").cast("double")))
    model = models.make_estimator("naive_bayes").fit(vectors)
    for c in (0, 1):
        for j in range(8):
            assert params[(c, j)][0] == pytest.approx(model.pi[c], abs=1e-9)
            assert params[(c, j)][1] == pytest.approx(model.theta[c, j], abs=1e-9)
