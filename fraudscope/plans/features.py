"""Feature tables: category codes, tokens, hashed TF-IDF, splits and balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudscope.operators import encode, sampling, text
from fraudscope.plans.common import cleaned_postings, distinct_postings
from fraudscope.session import job_dir, run_dir
from fraudscope.sources.readers import table_path
from fraudscope.sources.schemas import CATEGORY_COLUMNS, FLAG_COLUMNS
from fraudscope.sources.writers import write_table

#: Category columns whose rare values are merged into 'Other' before coding.
COLLAPSED = ["industry", "function"]
RARE_BELOW = 100
CODE_COLUMNS = [f"{c}_code" for c in CATEGORY_COLUMNS]
TEXT_BUCKETS = 1000
#: Cleaned columns that the eight slots and the label are made from.
FEATURE_SOURCES = [*FLAG_COLUMNS, *CATEGORY_COLUMNS, "label"]


def fit_category_codes(spark: SparkSession, base_dir: str, path: str | None = None) -> encode.CodeMaps:
    """Fit the category encoding on all distinct cleaned postings and store it, at ``path`` if given."""
    return encode.fit_and_store(
        cleaned_postings(spark, base_dir, *CATEGORY_COLUMNS), CATEGORY_COLUMNS, path or run_dir(spark, "code-maps"), collapse=COLLAPSED, min_count=RARE_BELOW
    )


def structured_features(clean: DataFrame, maps: encode.CodeMaps) -> DataFrame:
    """Eight model slots per posting: three flags, five category codes, and the label."""
    coded = encode.apply_code_maps(clean, maps, CATEGORY_COLUMNS)
    return coded.select("job_id", *FLAG_COLUMNS, *CODE_COLUMNS, "label")


def structured_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write and return the eight-slot feature table; the encoding is kept beside it."""
    maps = fit_category_codes(spark, base_dir)
    features = structured_features(cleaned_postings(spark, base_dir, *FEATURE_SOURCES), maps)
    return write_table(features, job_dir(spark, "structured_features", table_path(base_dir, "job_postings")))


def category_code_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """The value-to-code maps behind the feature table, one row per column and value."""
    return fit_category_codes(spark, base_dir).codes


def posting_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct postings with their label and token array."""
    clean = cleaned_postings(spark, base_dir, "label", "description")
    return text.token_arrays(clean, "description", "tokens").drop("description")


def description_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned, lower-cased, stop-word-free tokens of every description, with positions."""
    return text.token_rows(posting_tokens(spark, base_dir), "job_id", "tokens")


def text_feature_rows(tokens: DataFrame, num_buckets: int = TEXT_BUCKETS) -> DataFrame:
    """``(job_id, bucket, tf, tfidf)`` rows for a table of ``(job_id, tokens)``."""
    counts = text.hashed_term_counts(tokens, "job_id", "tokens", num_buckets)
    return text.tf_idf(counts, tokens.select("job_id"), "job_id")


def text_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Term counts in 1,000 hashed buckets and their TF-IDF weights, per posting."""
    return text_feature_rows(posting_tokens(spark, base_dir))


def top_terms_by_class(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` most frequent non-empty tokens among fraudulent and among legitimate postings.

    Occurrences need no posting ids, so each task sums them up before the shuffle. The postings
    that hold a token are counted only for the ``k`` tokens of each label that are returned.
    """
    tokens = text.token_rows(posting_tokens(spark, base_dir), "job_id", "tokens", "label").where(F.col("token") != "")
    occurrences = tokens.groupBy("label", "token").agg(F.count(F.lit(1)).alias("occurrences"))
    w = Window.partitionBy("label").orderBy(F.desc("occurrences"), F.asc("token"))
    top = occurrences.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    columns = ["label", "rank", "token", "occurrences"]
    holding = tokens.join(F.broadcast(top), ["label", "token"]).select(*columns, "job_id").distinct()
    return holding.groupBy(*columns).agg(F.count(F.lit(1)).alias("postings"))


def description_words(spark: SparkSession, base_dir: str, by_posting: bool = False) -> DataFrame:
    """The words of every distinct posting's description, in order and in any script, without stop words.

    ``by_posting`` partitions them by ``job_id``, for counts per posting; texts are smaller to move than words. As a text's
    words need more memory than the text, there are twice as many partitions as in other shuffles.
    """
    postings = distinct_postings(spark, base_dir, "description")
    if by_posting:
        postings = postings.repartition(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), "job_id")
    return text.token_arrays(postings, unicode=True, drop_empty=True).select("job_id", "tokens")


def posting_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most telling words of every description: frequent there, rare elsewhere."""
    return text.top_keywords(description_words(spark, base_dir, by_posting=True), distinct_postings(spark, base_dir, "job_id"))


def train_test_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reproducible 80/20 train/test assignment of distinct postings, seed 6944."""
    ids = distinct_postings(spark, base_dir, "job_id")
    return sampling.train_test_split(ids, "job_id", 0.8, sampling.DEFAULT_SEED, "split")


def balanced_training_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Copies of each training posting in the class-balanced training set (copies > 0)."""
    clean = cleaned_postings(spark, base_dir, "label")
    train = sampling.train_test_split(clean, "job_id").where(F.col("split") == "train").drop("split")
    copies = sampling.oversample_copies(train, "label", "job_id")
    return copies.where(F.col("copies") > 0).select("job_id", "label", "copies")
