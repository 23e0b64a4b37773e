"""The five fraud classifiers and a uniform way to fit, score and compare them."""

from __future__ import annotations

import time
from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.encode import nominal
from fraudscope.operators.sampling import DEFAULT_SEED

MODEL_NAMES = [
    "logistic_regression",
    "decision_tree",
    "random_forest",
    "naive_bayes",
    "gradient_boosting",
]

_MODEL_CLASSES = {
    "logistic_regression": LogisticRegression,
    "decision_tree": DecisionTreeClassifier,
    "random_forest": RandomForestClassifier,
    "naive_bayes": NaiveBayes,
    "gradient_boosting": GBTClassifier,
}


def make_estimator(name: str, max_bins: int = 400, seed: int = DEFAULT_SEED,
                   features: str = "features", label: str = "label_d", weight: str | None = None):
    """An unfitted classifier; ``weight`` names a column that says how often a row counts.

    logistic_regression: no regularisation, at most 100 iterations.
    decision_tree: depth 5, Gini impurity, ``max_bins`` bins.
    random_forest: 50 bootstrapped trees of depth 5, seeded.
    naive_bayes: multinomial, additive smoothing 1.
    gradient_boosting: 20 rounds, step 0.1, depth 5, seeded.
    Trees checkpoint their node cache every 10 iterations into the shared folder.
    """
    common = {"featuresCol": features, "labelCol": label} | ({"weightCol": weight} if weight else {})
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.0, **common)
    if name == "decision_tree":
        return DecisionTreeClassifier(maxDepth=5, impurity="gini", maxBins=max_bins, seed=seed, **common)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=50, maxDepth=5, bootstrap=True, maxBins=max_bins, seed=seed, **common)
    if name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0, **common)
    if name == "gradient_boosting":
        return GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, maxBins=max_bins, seed=seed, **common)
    raise ValueError(f"unknown model {name!r}; expected one of {MODEL_NAMES}")


def load_model(name: str, path: str) -> Model:
    """Load a fitted classifier saved by ``save_model``."""
    cls = _MODEL_CLASSES[name]
    model_cls = {
        LogisticRegression: "LogisticRegressionModel",
        DecisionTreeClassifier: "DecisionTreeClassificationModel",
        RandomForestClassifier: "RandomForestClassificationModel",
        NaiveBayes: "NaiveBayesModel",
        GBTClassifier: "GBTClassificationModel",
    }[cls]
    import pyspark.ml.classification as mc

    return getattr(mc, model_cls).load(path)


def assemble(
    df: DataFrame,
    numeric: Sequence[str],
    categorical: dict[str, int] | None = None,
    vectors: Sequence[str] = (),
    out: str = "features",
) -> DataFrame:
    """Assemble numeric columns, nominal code columns and vector columns, in that order.

    ``categorical`` maps a code column to its number of levels; the level count
    travels as column metadata, so tree learners split on categories.
    """
    categorical = categorical or {}
    tagged = df.select(
        *[c for c in df.columns if c not in categorical],
        *[nominal(c, k) for c, k in categorical.items()],
    )
    inputs = list(numeric) + list(categorical) + list(vectors)
    return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="error").transform(tagged)


def class_one_probability(predictions: DataFrame, out: str = "probability_1") -> DataFrame:
    """Add the class-1 probability and a decision that is 1 exactly when it exceeds 0.5.

    A model fitted on rows of class 0 alone knows no other class; its probability is 0.
    """
    p = F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
    return predictions.withColumn(out, p).withColumn("decision", (F.col(out) > 0.5).cast("int"))


def fit_timed(estimator, train: DataFrame) -> tuple[Model, float]:
    """Fit and return the model with the wall-clock seconds the fit took."""
    start = time.perf_counter()
    model = estimator.fit(train)
    return model, time.perf_counter() - start


def fit_many(jobs: list[tuple[object, DataFrame]], parallelism: int = 4) -> list[tuple[Model, float]]:
    """Fit several (estimator, rows) pairs from parallel threads, in input order.

    Each small fit leaves most executors idle between its many short jobs;
    running fits side by side keeps the cluster busy, as MLlib's tuning
    estimators do with their ``parallelism`` parameter. Seconds are each fit's
    own wall-clock time.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(fit_timed, estimator, rows) for estimator, rows in jobs]
        return [f.result() for f in futures]


def max_bins_for(categorical: dict[str, int], floor: int) -> int:
    """Bins for tree learners: at least ``floor`` and at least every category's level count."""
    return max([floor] + [int(k) for k in categorical.values()])
