"""Jobs ``(spark, base_dir) -> DataFrame`` that apply the operators to whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from fraudscope.llm.decontaminate import benchmark_passages
from fraudscope.llm.domain_score import domain_scores
from fraudscope.llm.host_reputation import judged_urls
from fraudscope.llm.jaccard_join import jaccard_components
from fraudscope.llm.main_text import page_texts
from fraudscope.llm.near_vectors import near_vector_groups
from fraudscope.llm.pieces import piece_codes, piece_digests
from fraudscope.llm.quality import quality_scores
from fraudscope.llm.shards import byte_balanced_shards
from fraudscope.llm.toxicity import toxicity_scores
from fraudscope.llm.warc import archived_pages

#: An editor's decisions about addresses: verdict, host and its subdomains, start of the path.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents connected by a word 5-gram similarity of 0.75 or more."""
    return jaccard_components(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labelled ones."""
    return quality_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def page_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back by index."""
    return archived_pages(_table(spark, base_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return near_vector_groups(_table(spark, base_dir, "embeddings"))


def page_main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page."""
    return page_texts(_table(spark, base_dir, "pages"))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in 24 contiguous shards of nearly equal size."""
    return byte_balanced_shards(_table(spark, base_dir, "documents"), shards=24)


def leaked_benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return benchmark_passages(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity_scores(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def good_text_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much more likely every document is under a model of good documents than under one of all documents."""
    good = _table(spark, base_dir, "labels").where("quality = 1")
    return domain_scores(_table(spark, base_dir, "documents"), good)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """SentencePiece ids of every document and the text that they decode to, as digests."""
    return piece_digests(piece_codes(_table(spark, base_dir, "documents")))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to take or leave out each web page, by the editor's rules and its host's reputation."""
    return judged_urls(_table(spark, base_dir, "pages"), URL_RULES)
