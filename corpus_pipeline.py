"""From raw documents to coded training texts, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents that go on,
with the columns of ``docs``; the last returns their SentencePiece ids. :func:`run`
applies all stages to a folder's documents and writes each result to the shared
folder, so that a later failure costs one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudscope.llm.decontaminate import benchmark_passages
from fraudscope.llm.jaccard_join import jaccard_components
from fraudscope.llm.pieces import piece_codes
from fraudscope.llm.quality import quality_scores
from fraudscope.llm.toxicity import toxicity_scores
from fraudscope.session import stored


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier predicts to be bad."""
    scores = quality_scores(docs, _table(spark, base_dir, "labels"))
    return docs.join(scores.where("predicted = 0").select("doc_id"), "doc_id", "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the toxicity classifier predicts to be toxic."""
    scores = toxicity_scores(docs, _table(spark, base_dir, "labels"))
    return docs.join(scores.where("predicted = 1").select("doc_id"), "doc_id", "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies."""
    groups = jaccard_components(docs)
    return docs.join(groups.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, _table(spark, base_dir, "benchmark"))
    return docs.join(leaks.select("doc_id"), "doc_id", "left_anti")


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents' SentencePiece ids and the text that these decode to."""
    return piece_codes(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near copies", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``base_dir``."""
    docs = _table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
