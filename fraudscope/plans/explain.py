"""Looking into the fraud classifiers and their training labels."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import metrics, models, sampling
from fraudscope.operators.ranking import positions_within
from fraudscope.plans.common import cleaned_postings
from fraudscope.plans.features import CODE_COLUMNS, FEATURE_SOURCES, fit_category_codes, structured_features
from fraudscope.plans.models import FIT_PARALLELISM, predictions_of, slot_levels, structured_vectors, text_vectors, text_weights
from fraudscope.session import stored
from fraudscope.sources.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS

SLOTS = [*FLAG_COLUMNS, *CODE_COLUMNS]
SHUFFLES = 5
#: Models that score the postings which they did not learn from.
AUDIT_FOLDS = 5


def _settled(rows: DataFrame) -> DataFrame:
    """``rows`` in an order that a rerun repeats, as trees draw their samples by place."""
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(n, "job_id").sortWithinPartitions("job_id").persist()


def shuffled_slots(rows: DataFrame, slots: list[str] = SLOTS, shuffles: int = SHUFFLES) -> DataFrame:
    """``rows`` as they are (``feature`` NULL, ``shuffle`` 0), and once per slot and shuffle with that slot's values permuted.

    The row at a place of one random order gives its value to the row at the same place of another.
    """
    lots = rows.select("job_id", F.explode(F.sequence(F.lit(0), F.lit(shuffles))).alias("shuffle"), *slots)
    drawn = lots.withColumn("lot", sampling.keyed_uniform(F.concat_ws(":", "shuffle", "job_id"), salt="shuffle"))
    placed = stored(positions_within(drawn, "shuffle", ["lot", "job_id"], "place"), "shuffled-slots")
    takers = placed.where("shuffle = 0").select("place", "job_id")
    givers = placed.where("shuffle > 0").select("place", "shuffle", F.struct(*slots).alias("given"))
    pairs = givers.join(takers, "place").select("job_id", "shuffle", "given")
    changed = rows.join(pairs, "job_id").withColumn("feature", F.explode(F.array(*map(F.lit, slots))))
    changed = changed.withColumns({c: F.when(F.col("feature") == c, F.col(f"given.{c}")).otherwise(F.col(c)) for c in slots}).drop("given")
    return changed.unionByName(rows.withColumns({"feature": F.lit(None).cast("string"), "shuffle": F.lit(0)}))


def feature_importance(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much worse each fraud classifier ranks the test postings once one feature is shuffled among them.

    ``importance`` is the loss of ROC area, a mean over five shuffles. Without both classes
    among the test postings there are no areas; without both among the training postings
    a model can't tell any postings apart, so all areas are 0.5.
    """
    maps = fit_category_codes(spark, base_dir)
    features = sampling.train_test_split(structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps), "job_id")
    train = _settled(structured_vectors(features.where("split = 'train'"), maps))
    test = structured_vectors(shuffled_slots(features.where("split = 'test'")), maps).persist()
    if train.select("label").distinct().count() == 2:
        bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS), 400)
        fitted = models.fit_many([(models.make_estimator(name, max_bins=bins), train) for name in models.MODEL_NAMES], FIT_PARALLELISM)
        scored = [models.class_one_probability(model.transform(test)) for model, _ in fitted]
    else:
        scored = [test.withColumn("probability_1", F.lit(0.5)) for _ in models.MODEL_NAMES]
    group = ["model", "feature", "shuffle"]
    counts = [
        rows.groupBy(F.lit(name).alias("model"), F.coalesce("feature", F.lit("")).alias("feature"), "shuffle", "label", F.round("probability_1", 9).alias("score"))
        .agg(F.count("*").alias("n")) for name, rows in zip(models.MODEL_NAMES, scored)]
    areas = stored(metrics.roc_auc(stored(reduce(DataFrame.unionByName, counts), "shuffled-scores"), "label", "score", group, weight="n"), "shuffled-areas")
    train.unpersist()
    test.unpersist()
    whole = areas.where("shuffle = 0").select("model", F.col("auc").alias("whole"))
    losses = areas.where("shuffle > 0").join(whole, "model").groupBy("model", "feature").agg(
        F.max("whole").alias("auc"), F.avg(F.col("whole") - F.col("auc")).alias("importance"))
    every = spark.createDataFrame([(m, f) for m in models.MODEL_NAMES for f in SLOTS], "model string, feature string")
    return every.join(losses, ["model", "feature"], "left").select(
        "model", "feature", "auc", (F.col("auc") - F.col("importance")).alias("shuffled_auc"), "importance")


def cross_scored(rows: DataFrame, estimator, folds: int = AUDIT_FOLDS) -> DataFrame:
    """``(job_id, label, probability)``, each row scored by a model fitted on the other folds only.

    If all rows of the other folds have one label, that is the probability; without such rows it is NULL.
    """
    dealt = _settled(rows.withColumn("fold", F.floor(sampling.keyed_uniform("job_id", salt="fold") * folds)))
    sizes = {r.fold: (r.n, r.positives) for r in dealt.groupBy("fold").agg(F.count("*").alias("n"), F.sum("label").alias("positives")).collect()}
    others = {fold: (sum(n for n, _ in sizes.values()) - n, sum(p for _, p in sizes.values()) - p) for fold, (n, p) in sizes.items()}
    mixed = sorted(fold for fold, (n, p) in others.items() if 0 < p < n)
    fitted = models.fit_many([(estimator, dealt.where(F.col("fold") != fold)) for fold in mixed], FIT_PARALLELISM)
    parts = [predictions_of(model, dealt.where(F.col("fold") == fold)).drop("prediction") for fold, (model, _) in zip(mixed, fitted)]
    for fold in others.keys() - set(mixed):
        n, p = others[fold]
        only = F.lit(p / n if n else None).cast("double").alias("probability")
        parts.append(dealt.where(F.col("fold") == fold).select("job_id", "label", only))
    scored = stored(reduce(DataFrame.unionByName, parts, dealt.where("false").select("job_id", "label", F.lit(0.0).alias("probability"))), "cross-scores")
    dealt.unpersist()
    return scored


def with_suspects(scored: DataFrame) -> DataFrame:
    """Add ``suspect``: whether a row's probability is as far on the other side as the mean of the other label's rows."""
    exact = F.col("probability").cast("decimal(18,12)")  # sums don't depend on the order of rows
    means = scored.agg(*[F.avg(F.when(F.col("label") == y, exact)).alias(f"mean_{y}") for y in (0, 1)])
    far = F.when(F.col("label") == 0, exact >= means.select("mean_1").scalar()).otherwise(exact <= means.select("mean_0").scalar())
    return scored.withColumn("suspect", F.coalesce(far, F.lit(False)))


def label_audit(spark: SparkSession, base_dir: str, model_name: str = "random_forest") -> DataFrame:
    """Postings whose fraud label is probably wrong, judged by models that never saw them.

    Models learn from flags, categories and the words of the description.
    """
    maps = fit_category_codes(spark, base_dir)
    features = structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps)
    rows = text_vectors(features.withColumn("label_d", F.col("label").cast("double")), text_weights(spark, base_dir), maps)
    bins = models.max_bins_for(slot_levels(maps, CATEGORY_COLUMNS[:3]), 500)
    return with_suspects(cross_scored(rows, models.make_estimator(model_name, max_bins=bins)))
