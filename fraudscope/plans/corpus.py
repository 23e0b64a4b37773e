"""Jobs over posting text and the watch list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import corpus, neighbours, text
from fraudscope.operators.clean import binarize_label
from fraudscope.plans.common import cleaned_postings, distinct_postings, load
from fraudscope.plans.features import description_words


def watch_term_fraud_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct watch term: postings whose description words contain it, and their fraud share."""
    terms_table = load(spark, base_dir, "watch_terms")
    terms = corpus.term_array(terms_table)
    postings = distinct_postings(spark, base_dir, "description", "fraudulent").select(
        "job_id", "description", binarize_label("fraudulent").alias("label"), terms.alias("__terms"))
    hits = postings.select(
        "job_id", "label", F.explode(corpus.matched_terms("description", F.col("__terms"))).alias("term")
    )
    per_term = hits.groupBy("term").agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(F.col("label") == 1).alias("fraudulent")
    )
    all_terms = terms_table.select("term").distinct()
    joined = all_terms.join(per_term, "term", "left")
    return joined.select(
        "term",
        F.coalesce("postings", F.lit(0)).cast("bigint").alias("postings"),
        F.coalesce("fraudulent", F.lit(0)).cast("bigint").alias("fraudulent"),
        F.when(F.col("postings") > 0, F.col("fraudulent") / F.col("postings")).alias("fraud_rate"),
    )


def watch_term_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word positions of watch terms inside each distinct posting's description."""
    terms = corpus.term_array(load(spark, base_dir, "watch_terms"))
    return corpus.term_hits(distinct_postings(spark, base_dir, "description"), "job_id", "description", terms)


def plain_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per cleaned industry: description words, and words free of < > & $."""
    words, plain = corpus.plain_word_counts("description", "<>&$")
    per_posting = cleaned_postings(spark, base_dir, "industry", "description").select("industry", words.alias("w"), plain.alias("p"))
    return per_posting.groupBy("industry").agg(
        F.sum("w").cast("bigint").alias("words"), F.sum("p").cast("bigint").alias("plain_words")
    )


def title_letter_peaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per posting title: the top single-vowel count, top single-consonant count and their sum."""
    titled = distinct_postings(spark, base_dir, "title").where(F.col("title").isNotNull())
    vowel, consonant = corpus.letter_peaks("title")
    return titled.select(
        "job_id", vowel.cast("int").alias("top_vowel"), consonant.cast("int").alias("top_consonant"),
        (vowel + consonant).cast("int").alias("peak_sum"),
    )


def watch_term_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each watch term the ten description words that are used most like it, as candidates for the list."""
    cleaned = text.token_arrays(load(spark, base_dir, "watch_terms"), "term", unicode=True, drop_empty=True)
    terms = cleaned.where(F.size("tokens") == 1).select(F.col("tokens")[0].alias("term")).distinct()
    return neighbours.nearest_words(neighbours.word_vectors(description_words(spark, base_dir)), terms)
