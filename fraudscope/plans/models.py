"""Fraud classifiers: held-out predictions, the three-regime comparison,
temporal holdout, naive Bayes parameters and batch scoring."""

from __future__ import annotations

import os

from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import encode, metrics, models, sampling, text
from fraudscope.operators.ranking import positions_within
from fraudscope.plans.common import cleaned_postings
from fraudscope.plans.features import (
    CODE_COLUMNS,
    FEATURE_SOURCES,
    TEXT_BUCKETS,
    fit_category_codes,
    structured_features,
)
from fraudscope.session import job_dir, stored
from fraudscope.sources.readers import table_path
from fraudscope.sources.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS
from fraudscope.sources.writers import new_version, newest_version, write_table

TEXT_CODES = ["employment_type_code", "required_experience_code", "required_education_code"]
PREDICTION_COLUMNS = ["job_id", "label", "probability", "prediction"]
#: The part of a saved model that is written last.
MODEL_DATA = "model/data"
#: Classifier fits run side by side.
FIT_PARALLELISM = 5


def slot_levels(maps: encode.CodeMaps, columns) -> dict[str, int]:
    """Levels of each code column: those fitted, and one more for unseen values."""
    return {f"{c}_code": maps.sizes.get(c, 0) + 1 for c in columns}


def structured_vectors(features: DataFrame, maps: encode.CodeMaps) -> DataFrame:
    """Assemble the eight slots into ``features`` with nominal code metadata."""
    prepared = features.withColumn("label_d", F.col("label").cast("double"))
    return models.assemble(prepared, FLAG_COLUMNS, slot_levels(maps, CATEGORY_COLUMNS))


def predictions_of(model, rows: DataFrame) -> DataFrame:
    """``(job_id, label, probability, prediction)`` of a fitted classifier."""
    scored = models.class_one_probability(model.transform(rows))
    return scored.select("job_id", "label", F.col("probability_1").alias("probability"),
                         F.col("decision").alias("prediction"))


def _split(spark: SparkSession, base_dir: str):
    maps = fit_category_codes(spark, base_dir)
    features = structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps)
    vectors = sampling.train_test_split(structured_vectors(features, maps), "job_id")
    train = vectors.where(F.col("split") == "train").persist()
    test = vectors.where(F.col("split") == "test").persist()
    return maps, train, test


def predict_held_out(spark: SparkSession, base_dir: str, model_name: str) -> DataFrame:
    """Fit ``model_name`` on the training postings' eight slots and predict the test postings."""
    maps, train, test = _split(spark, base_dir)
    bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
    model = models.make_estimator(model_name, max_bins=bins).fit(train)
    out = job_dir(spark, f"held_out_{model_name}", table_path(base_dir, "job_postings"))
    result = write_table(predictions_of(model, test), out)
    train.unpersist()
    test.unpersist()
    return result


def logistic_regression_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of an unregularised logistic regression (100 iterations)."""
    return predict_held_out(spark, base_dir, "logistic_regression")


def decision_tree_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a depth-5 Gini decision tree over category codes."""
    return predict_held_out(spark, base_dir, "decision_tree")


def random_forest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a seeded 50-tree random forest of depth 5."""
    return predict_held_out(spark, base_dir, "random_forest")


def naive_bayes_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of a multinomial naive Bayes with smoothing 1."""
    return predict_held_out(spark, base_dir, "naive_bayes")


def gradient_boosting_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Held-out predictions of 20 seeded boosting rounds (step 0.1, depth 5)."""
    return predict_held_out(spark, base_dir, "gradient_boosting")


def _evaluate(predictions: DataFrame, group: list[str]) -> DataFrame:
    # Predictions repeat much, so their counts are small; every metric then comes from these.
    counts = stored(predictions.groupBy(*group, "label", "probability", "prediction").agg(F.count("*").alias("n")), "prediction-counts")
    auc = metrics.roc_auc(counts, "label", "probability", group, weight="n")
    labels = metrics.confusion_metrics(counts, "label", "prediction", group, weight="n")
    return labels.join(auc, group)


def _compare(fits: list[tuple[dict, DataFrame, float, int]], group: list[str]) -> DataFrame:
    """Metrics of many fitted models: one job over the union of their predictions."""
    spark = fits[0][1].sparkSession
    predictions = None
    for tags, scored, _, _ in fits:
        tagged = scored.select(*[F.lit(v).alias(k) for k, v in tags.items()], *PREDICTION_COLUMNS)
        predictions = tagged if predictions is None else predictions.unionByName(tagged)
    runs = spark.createDataFrame(
        [(*tags.values(), train_rows, seconds) for tags, _, seconds, train_rows in fits],
        [*group, "train_rows", "fit_seconds"],
    )
    return _evaluate(predictions, group).join(runs, group)


def text_weights(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(job_id, tfidf)``: the 1,000 TF-IDF buckets of each distinct posting's description.

    Descriptions are read and split into words once, for the fit and for every use of its weights.
    """
    tokens = text.token_arrays(cleaned_postings(spark, base_dir, "description"))
    hashed = HashingTF(inputCol="tokens", outputCol="tf", numFeatures=TEXT_BUCKETS).transform(tokens)
    counts = stored(hashed.select("job_id", "tf"), "term-counts")
    return IDF(inputCol="tf", outputCol="tfidf").fit(counts).transform(counts).select("job_id", "tfidf")


def text_vectors(rows: DataFrame, weights: DataFrame, maps: encode.CodeMaps) -> DataFrame:
    """Three flags, three codes and the TF-IDF buckets of ``weights``; the vector stays sparse."""
    joined = rows.drop("features").join(weights, "job_id")
    return models.assemble(joined, FLAG_COLUMNS, slot_levels(maps, CATEGORY_COLUMNS[:3]), ["tfidf"])


def fraud_model_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five classifiers under three regimes, scored on one held-out test set.

    Regimes: 'unbalanced' (training rows as they are), 'balanced' (minority
    oversampled to the majority's size) and 'text' (balanced rows with three
    flags, three codes and TF-IDF buckets). Encodings are fitted once on all
    distinct postings and shared by every model. A row drawn several times is
    kept once and weighs as much as its copies; only the random forest, which
    draws from the rows again, gets the copies. Writes and returns one row per
    regime and model.
    """
    maps, train, test = _split(spark, base_dir)
    balanced = sampling.oversample_copies(train, "label", "job_id").where(F.col("copies") > 0).persist()
    structured_bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
    weights = text_weights(spark, base_dir)
    text_train = text_vectors(balanced, weights, maps).persist()
    text_test = text_vectors(test, weights, maps).persist()
    text_bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS[:3]), 500)
    regimes = [
        ("unbalanced", train.withColumn("copies", F.lit(1)), test, structured_bins),
        ("balanced", balanced, test, structured_bins),
        ("text", text_train, text_test, text_bins),
    ]
    plan = []
    for regime, rows, held_out, bins in regimes:
        n = rows.agg(F.sum("copies")).first()[0]
        for name in models.MODEL_NAMES:
            repeated = name == "random_forest"
            estimator = models.make_estimator(name, max_bins=bins, weight=None if repeated else "copies")
            plan.append(({"regime": regime, "model": name}, estimator, sampling.expand_copies(rows) if repeated else rows, held_out, n))
    fitted = models.fit_many([(estimator, rows) for _, estimator, rows, _, _ in plan], FIT_PARALLELISM)
    fits = [
        (tags, predictions_of(model, held_out), seconds, n)
        for (tags, _, _, held_out, n), (model, seconds) in zip(plan, fitted)
    ]
    table = _compare(fits, ["regime", "model"]).select(
        "regime", "model", F.col("train_rows").cast("bigint"), F.col("rows").alias("test_rows"),
        "auc", "f1", "weighted_precision", "weighted_recall", "accuracy", "fit_seconds",
    )
    out = write_table(table, job_dir(spark, "model_comparison", table_path(base_dir, "job_postings")))
    for frame in (train, test, balanced, text_train, text_test):
        frame.unpersist()
    return out


def employer_holdout(clean: DataFrame) -> DataFrame:
    """Per employer, postings ordered by time; the later half is held out."""
    dated = clean.where(F.col("employer_id").isNotNull() & F.col("posted_at").isNotNull())
    ranked = positions_within(dated.select("job_id", "employer_id", "posted_at"), "employer_id",
                              ["posted_at", "job_id"], "pos", size="n")
    return ranked.select("job_id", "employer_id", "pos", (F.col("pos") >= F.floor(F.col("n") / 2)).alias("holdout"))


def employer_temporal_holdout(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position of each posting within its employer by posting time, and the holdout flag."""
    return employer_holdout(cleaned_postings(spark, base_dir, "employer_id", "posted_at"))


def temporal_holdout_evaluation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the five classifiers on employers' earlier postings, test on their later ones."""
    maps = fit_category_codes(spark, base_dir)
    clean = cleaned_postings(spark, base_dir, "employer_id", "posted_at", *FEATURE_SOURCES)
    flags = employer_holdout(clean).select("job_id", "holdout")
    vectors = structured_vectors(structured_features(clean, maps), maps).join(flags, "job_id")
    train = vectors.where(~F.col("holdout")).persist()
    test = vectors.where(F.col("holdout")).persist()
    bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
    n = train.count()
    estimators = [models.make_estimator(name, max_bins=bins) for name in models.MODEL_NAMES]
    fitted = models.fit_many([(e, train) for e in estimators], FIT_PARALLELISM)
    fits = [
        ({"model": name}, predictions_of(model, test), seconds, n)
        for name, (model, seconds) in zip(models.MODEL_NAMES, fitted)
    ]
    table = _compare(fits, ["model"]).select(
        "model", F.col("train_rows").cast("bigint"), F.col("rows").alias("test_rows"), "auc", "f1", "accuracy"
    )
    out = write_table(table, job_dir(spark, "temporal_holdout", table_path(base_dir, "job_postings")))
    train.unpersist()
    test.unpersist()
    return out


def naive_bayes_closed_form(features: DataFrame, slots: list[str], label: str = "label") -> DataFrame:
    """Multinomial naive Bayes parameters with additive smoothing 1, in closed form.

    ``log_prior = ln((n_c + 1) / (n + 2))`` and
    ``log_theta = ln((S_cj + 1) / (S_c + F))`` with S the per-class slot sums
    and F the slot count. A negative slot value fails the job.
    """
    checked = features.select(
        label,
        *[
            F.when(F.col(s) < 0, F.raise_error(F.lit(f"negative value in {s}"))).otherwise(F.col(s).cast("double")).alias(s)
            for s in slots
        ],
    )
    per_class = checked.groupBy(label).agg(
        F.count(F.lit(1)).cast("double").alias("n_c"), *[F.sum(s).alias(f"s{j}") for j, s in enumerate(slots)]
    )
    n_all = checked.agg(F.count(F.lit(1)).cast("double")).scalar()
    total = sum((F.col(f"s{j}") for j in range(len(slots))), F.lit(0.0))
    long = per_class.select(
        F.col(label).cast("int").alias("label"),
        F.log((F.col("n_c") + 1.0) / (n_all + 2.0)).alias("log_prior"),
        total.alias("s_c"),
        F.explode(F.array(*[F.struct(F.lit(j).alias("slot"), F.col(f"s{j}").alias("s")) for j in range(len(slots))])).alias("t"),
    )
    return long.select(
        "label", F.col("t.slot").cast("int").alias("slot"), "log_prior",
        F.log((F.col("t.s") + 1.0) / (F.col("s_c") + float(len(slots)))).alias("log_theta"),
    )


def naive_bayes_parameters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fitted naive Bayes log priors and log feature weights on all postings' eight slots."""
    maps = fit_category_codes(spark, base_dir)
    features = structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps)
    return naive_bayes_closed_form(features, FLAG_COLUMNS + CODE_COLUMNS)


def _scoring_models(spark: SparkSession, base_dir: str, model_name: str) -> str:
    return job_dir(spark, f"scoring_model_{model_name}", table_path(base_dir, "job_postings"))


def saved_scoring_model(spark: SparkSession, base_dir: str, model_name: str = "random_forest") -> str | None:
    """Folder of the newest completely saved model and its encodings, or None."""
    return newest_version(spark, _scoring_models(spark, base_dir, model_name), MODEL_DATA)


def fit_scoring_model(spark: SparkSession, base_dir: str, model_name: str = "random_forest") -> str:
    """Fit ``model_name`` on all labelled distinct postings; save it with its encodings in a folder of its own."""
    path = new_version(_scoring_models(spark, base_dir, model_name))
    maps = encode.fit_and_store(
        cleaned_postings(spark, base_dir, *CATEGORY_COLUMNS), CATEGORY_COLUMNS, os.path.join(path, "encoding"),
        collapse=["industry", "function"], min_count=100,
    )
    vectors = structured_vectors(structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps), maps)
    bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
    model = models.make_estimator(model_name, max_bins=bins).fit(vectors)
    model.save(os.path.join(path, "model"))
    return path


def score_with_saved(clean: DataFrame, path: str, model_name: str) -> DataFrame:
    """Score cleaned postings with a model and encodings saved by ``fit_scoring_model``."""
    spark = clean.sparkSession
    maps = encode.CodeMaps.read(spark, os.path.join(path, "encoding"))
    model = models.load_model(model_name, os.path.join(path, "model"))
    vectors = structured_vectors(structured_features(clean, maps), maps)
    scored = models.class_one_probability(model.transform(vectors))
    return scored.select(
        "job_id", F.lit(model_name).alias("model"), F.col("probability_1").alias("probability"),
        F.col("decision").alias("prediction"),
    )


def score_postings(spark: SparkSession, base_dir: str, model_name: str = "random_forest") -> DataFrame:
    """Fit the chosen model on all postings, save it, and write a score for every posting."""
    path = fit_scoring_model(spark, base_dir, model_name)
    scored = score_with_saved(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), path, model_name)
    return write_table(scored, os.path.join(path, "scores"))
