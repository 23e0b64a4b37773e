"""Choosing a fraud classifier's settings by cross-validation."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import metrics, models, sampling
from fraudscope.plans.common import cleaned_postings
from fraudscope.plans.features import FEATURE_SOURCES, fit_category_codes, structured_features
from fraudscope.plans.models import FIT_PARALLELISM, MODEL_DATA, predictions_of, slot_levels, structured_vectors
from fraudscope.session import job_dir, stored
from fraudscope.sources.readers import table_path
from fraudscope.sources.schemas import CATEGORY_COLUMNS
from fraudscope.sources.writers import new_version, newest_version, write_table

#: Model, name of the setting, MLlib's parameter and the value to try.
CANDIDATES = [("logistic_regression", "regularisation", "regParam", value) for value in (0.0, 0.01, 0.1)] + [
    ("random_forest", "depth", "maxDepth", value) for value in (3, 5, 8)]
FOLDS = 3


def cross_validated(train: DataFrame, estimators: list, folds: int = FOLDS, key: str = "job_id") -> list[float | None]:
    """Each estimator's mean ROC area over the folds of ``train``, scored by models that never saw the fold.

    A row's key decides its fold, so all estimators share them. A fold that lacks a class
    has no area and is left out; without any fold the mean is None.
    """
    dealt = train.withColumn("fold", F.floor(sampling.keyed_uniform(key, salt="fold") * folds)).persist()
    sizes = dealt.groupBy("fold").agg(F.count("*").alias("n"), F.count_distinct("label").alias("classes")).orderBy("fold").collect()
    usable = [r.fold for r in sizes if r.classes == 2 and len(sizes) > 1]
    jobs = [(i, fold) for fold in usable for i in range(len(estimators))]
    fitted = models.fit_many([(estimators[i], dealt.where(F.col("fold") != fold)) for i, fold in jobs], FIT_PARALLELISM)
    scores = None
    for (i, fold), (model, _) in zip(jobs, fitted):
        scored = predictions_of(model, dealt.where(F.col("fold") == fold)).groupBy("label", "probability").agg(F.count("*").alias("n"))
        scored = scored.select(F.lit(i).alias("candidate"), F.lit(fold).alias("fold"), "*")
        scores = scored if scores is None else scores.unionByName(scored)
    means = {}
    if scores is not None:
        areas = metrics.roc_auc(stored(scores, "fold-scores"), "label", "probability", ["candidate", "fold"], weight="n")
        means = {r.candidate: r.auc for r in areas.groupBy("candidate").agg(F.avg("auc").alias("auc")).collect()}
    dealt.unpersist()
    return [means.get(i) for i in range(len(estimators))]


def fraud_model_tuning(spark: SparkSession, base_dir: str) -> DataFrame:
    """Try six settings by cross-validation on the training postings, then test and save the best one.

    The test postings are looked at once, after the choice. The chosen model, refitted on
    all training postings, is saved with its encodings (:func:`tuned_model` finds it).
    """
    path = new_version(_tuned_models(spark, base_dir))
    maps = fit_category_codes(spark, base_dir, os.path.join(path, "encoding"))
    features = structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps)
    rows = sampling.train_test_split(structured_vectors(features, maps), "job_id").persist()
    train, test = rows.where("split = 'train'"), rows.where("split = 'test'")
    bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
    estimators = [(e := models.make_estimator(model, max_bins=bins)).copy({e.getParam(param): value}) for model, _, param, value in CANDIDATES]

    means = cross_validated(train, estimators)
    best = max(range(len(means)), key=lambda i: (means[i] is not None, means[i] or 0.0, -i))
    chosen = estimators[best].fit(train)
    chosen.save(os.path.join(path, "model"))
    test_auc = metrics.roc_auc(predictions_of(chosen, test), "label", "probability").first()
    rows.unpersist()
    table = spark.createDataFrame(
        [(model, name, float(value), means[i], i == best, test_auc.auc if i == best and test_auc else None) for i, (model, name, _, value) in enumerate(CANDIDATES)],
        "model string, parameter string, value double, mean_auc double, chosen boolean, test_auc double")
    return write_table(table, job_dir(spark, "model_tuning", table_path(base_dir, "job_postings")))


def _tuned_models(spark: SparkSession, base_dir: str) -> str:
    return job_dir(spark, "tuned_model", table_path(base_dir, "job_postings"))


def tuned_model(spark: SparkSession, base_dir: str) -> str | None:
    """Folder of the newest tuned model (``model``) and its encodings (``encoding``), or None."""
    return newest_version(spark, _tuned_models(spark, base_dir), MODEL_DATA)
