"""Streaming evaluation of the production models' score log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import metrics
from fraudscope.sources.readers import stream_table
from fraudscope.sources.schemas import SCORE_LOG
from fraudscope.streaming.common import start


def run_score_log_metrics(spark: SparkSession, source: str, labels: DataFrame, target: str, checkpoint: str,
                          until_done: bool = True, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every model's metrics current as score-log rows arrive.

    Each ``score_id`` counts once. The stream keeps counts per (model, score,
    label, prediction), a table bounded by the distinct scores, and after every
    batch the metrics are recomputed from it and the metrics table is
    overwritten.
    """
    scores = stream_table(spark, source, SCORE_LOG, max_files_per_trigger).dropDuplicates(["score_id"])
    labelled = scores.where(F.col("score").isNotNull()).join(labels.select("job_id", "label"), "job_id")
    counts = labelled.groupBy("model_name", "score", "label", "prediction").agg(F.count(F.lit(1)).alias("n"))

    def overwrite(batch: DataFrame, _batch_id: int) -> None:
        group = ["model_name"]
        auc = metrics.roc_auc(batch, "label", "score", group, weight="n")
        rest = metrics.confusion_metrics(batch, "label", "prediction", group, weight="n")
        rest.join(auc, group).select(
            "model_name", "rows", "positives", "auc", "f1", "weighted_precision", "weighted_recall", "accuracy",
            "tp", "fp", "tn", "fn",
        ).write.mode("overwrite").parquet(target)

    start(counts.writeStream.outputMode("complete").foreachBatch(overwrite), checkpoint, until_done)
    return spark.read.parquet(target)
