"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.llm.memory import give_back


def fold(id_col: str, folds: int):
    """Fold of a row: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, folds: int, held_out: int, rows: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """At most ``rows`` labelled texts ``(text, label)`` outside the held-out fold, in one partition.

    The ids are chosen among the labels by a hash, so texts are not shuffled; the
    chosen ids are few by definition and are sent to every task.
    """
    chosen = (
        labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull() & (fold(id_col, folds) != held_out))
        .select(F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label")).dropDuplicates(["__id"])
        .orderBy(F.xxhash64("__id"), "__id").limit(rows)
    )
    return (
        docs.select(F.col(id_col).alias("__id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "__id")
        .repartition(1).sortWithinPartitions(F.xxhash64("__id"), "__id").select("text", "label")
    )


def fitted(sample: DataFrame, fit) -> bytes | None:
    """Run ``fit(texts, labels) -> bytes`` in one task over the sample and return the model; None without labelled rows."""

    def run(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            model = fit(table["text"].combine_chunks(), table["label"].to_numpy())
            give_back()
            yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])

    rows = sample.mapInArrow(run, "model binary").collect()
    return bytes(rows[0].model) if rows else None


def scored(docs: DataFrame, score, folds: int, held_out: int, threshold: float, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, held_out, score, predicted)`` per row, with ``score(texts) -> probabilities`` run per batch."""

    def run(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score(batch.column(1)), pa.float64())], [id_col, "score"])
        give_back()

    kind = docs.schema[id_col].dataType.simpleString()
    out = docs.select(id_col, text_col).mapInArrow(run, f"`{id_col}` {kind}, score double")
    return out.select(
        id_col, F.coalesce(fold(id_col, folds) == held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
