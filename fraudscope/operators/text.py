"""Description text: cleaning, tokens, hashed term counts and TF-IDF.

Tokenising uses MLlib's ``Tokenizer`` (lower-case, split at each white-space
character, trailing empty tokens dropped) and ``StopWordsRemover`` with its
default English list, case-insensitive. Term buckets come from MLlib's
``HashingTF`` (MurmurHash3 x86 32-bit of the UTF-8 bytes, seed 42, modulo the
bucket count), which SQL ``hash`` does not reproduce. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: What cleaning deletes: all but ASCII letters and white space ...
NON_LETTERS = r"[^a-zA-Z\s]"
#: ... or all but letters of any script, their combining marks and white space.
NON_UNICODE_LETTERS = r"[^\p{L}\p{M}\s]"
#: Words in at least this share of the documents are common: at most 200 times as many as a document has on average, however many documents there are.
COMMON_SHARE = 1 / 200


def clean_letters(df: DataFrame, col: str, out: str | None = None, unicode: bool = False) -> DataFrame:
    """Delete every character that is not a letter or white space, so ``'e-mail'`` becomes ``'email'``; case is kept.

    With ``unicode`` letters of all scripts stay, accents included; else only A-Z and a-z do.
    """
    pattern = NON_UNICODE_LETTERS if unicode else NON_LETTERS
    return df.withColumn(out or col, F.regexp_replace(F.coalesce(F.col(col), F.lit("")), pattern, ""))


def token_arrays(
    df: DataFrame, text_col: str = "description", out: str = "tokens", unicode: bool = False, drop_empty: bool = False, words: Sequence[str] | None = None,
) -> DataFrame:
    """Add ``out``: the cleaned, lower-cased tokens of ``text_col`` without stop words.

    ``words`` are the stop words, MLlib's English ones by default. A NULL text counts as
    ``''``. Neighbouring white space, and an empty text, give empty tokens, unless ``drop_empty``.
    """
    cleaned = clean_letters(df, text_col, "__clean", unicode)
    split = Tokenizer(inputCol="__clean", outputCol="__words").transform(cleaned)
    options = {} if words is None else {"stopWords": list(words)}
    kept = StopWordsRemover(inputCol="__words", outputCol=out, **options).transform(split)
    if drop_empty:
        kept = kept.withColumn(out, F.array_remove(out, ""))
    return kept.drop("__clean", "__words")


def top_keywords(tokens: DataFrame, documents: DataFrame, key: str = "job_id", k: int = 10) -> DataFrame:
    """``(key, rank, word, tf, postings, weight)``: the ``k`` words of each document that weigh most.

    ``weight = tf * ln((N + 1) / (postings + 1))`` with N the rows of ``documents`` and ``postings``
    those that hold the word. Weights are compared to nine decimals; ties go by the word.

    Common words make up most rows, but their list is short and known to every task. So
    each document first drops the common words that ``k`` others outweigh, and only the rest
    is shuffled. ``tokens`` should be partitioned by ``key``; else its words are shuffled before.
    """
    words = token_rows(tokens, key).where(F.col("token").isNotNull())
    counts = words.groupBy(key, F.col("token").alias("word")).agg(F.count("*").alias("tf"))
    frequencies = counts.groupBy("word").agg(F.count("*").alias("postings"))
    total = documents.agg(F.count("*").cast("double")).scalar()
    weight = F.col("tf") * F.log((total + 1) / (F.col("postings") + 1))
    order = Window.partitionBy(key).orderBy(F.desc_nulls_last(F.round("weight", 9)), "word")

    common = frequencies.where(F.col("postings") >= total * COMMON_SHARE)
    known = counts.join(F.broadcast(common), "word", "left").select(key, "word", "tf", weight.alias("weight")).withColumn("rank", F.row_number().over(order))
    rest = known.where((F.col("rank") <= k) | F.col("weight").isNull()).select(key, "word", "tf")
    weighed = rest.join(frequencies, "word").withColumn("weight", weight)
    return weighed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(key, "rank", "word", "tf", "postings", "weight")


def token_rows(df: DataFrame, key: str = "job_id", tokens: str = "tokens", *others: str) -> DataFrame:
    """One row per kept token: ``key``, ``others``, ``pos`` (0-based among kept tokens), ``token``.

    An inner explode makes Spark look for empty arrays in a filter of its own, for which it
    splits every text once more. The outer form has no such filter, only a row to drop.
    """
    return df.select(key, *others, F.posexplode_outer(tokens).alias("pos", "token")).where(F.col("pos").isNotNull())


_SPARSE = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse_entries(vector_col: str, out_index: str = "bucket", out_value: str = "value"):
    """Generator expression over the non-zero entries of an MLlib vector column.

    The vector is read through its JSON form, which keeps it sparse; no dense
    array of all buckets is ever built.
    """
    parsed = F.from_json(F.to_json(F.struct(F.col(vector_col).alias("v"))), f"struct<v:{_SPARSE}>")["v"]
    return F.explode(F.arrays_zip(parsed["indices"].alias(out_index), parsed["values"].alias(out_value)))


def hashed_term_counts(
    df: DataFrame, key: str = "job_id", tokens: str = "tokens", num_buckets: int = 1000
) -> DataFrame:
    """Rows ``(key, bucket, tf)`` for each bucket holding at least one token."""
    hashed = HashingTF(inputCol=tokens, outputCol="__tf", numFeatures=num_buckets).transform(df.select(key, tokens))
    entry = hashed.select(key, sparse_entries("__tf").alias("e"))
    return entry.select(key, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.value").alias("tf"))


def tf_idf(term_counts: DataFrame, documents: DataFrame, key: str = "job_id") -> DataFrame:
    """Add ``tfidf = tf * ln((N + 1) / (df + 1))`` to ``(key, bucket, tf)`` rows.

    N is the number of rows of ``documents`` (one per document, including those
    without tokens); df is the number of documents having the bucket. The
    per-bucket table has at most one row per bucket, so it is broadcast; N is a
    scalar subquery.
    """
    n_docs = documents.agg(F.count(F.lit(1)).cast("double")).scalar()
    doc_freq = term_counts.groupBy("bucket").agg(F.count(F.lit(1)).cast("double").alias("__df"))
    return (
        term_counts.join(F.broadcast(doc_freq), "bucket")
        .withColumn("tfidf", F.col("tf") * F.log((n_docs + 1.0) / (F.col("__df") + 1.0)))
        .select(key, "bucket", "tf", "tfidf")
    )
