"""Words that are used alike, found by vectors learned from the words around them.

A word's vector has an entry for every word near which it occurs more often than
chance: the positive pointwise mutual information, with the context distribution
flattened by the power 0.75 (Levy, Goldberg and Dagan, "Improving Distributional
Similarity with Lessons Learned from Word Embeddings", TACL 2015). The vectors are
sparse rows of a table, so neither vocabulary nor vectors pass through one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import stored

#: Words on each side that count as context.
REACH = 5
FLATTENED = 0.75


def word_vectors(texts: DataFrame, tokens: str = "tokens", min_count: int = 5, reach: int = REACH) -> DataFrame:
    """``(word, context, weight)``: the entries of the unit vector of every word with ``min_count`` occurrences."""
    n = F.size(tokens)
    pairs = F.flatten(F.array(*[
        F.zip_with(F.slice(tokens, 1, F.greatest(n - d, F.lit(0))), F.slice(tokens, 1 + d, F.greatest(n - d, F.lit(0))), lambda a, b: F.struct(a.alias("word"), b.alias("context")))
        for d in range(1, reach + 1)]))
    one_way = texts.select(F.explode(pairs).alias("p")).select("p.*").groupBy("word", "context").agg(F.count("*").alias("n"))
    known = texts.select(F.explode(tokens).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).select("word")
    both = one_way.unionByName(one_way.select(F.col("context").alias("word"), F.col("word").alias("context"), "n"))
    counts = stored(both.groupBy("word", "context").agg(F.sum("n").alias("n")).join(known, "word").join(known.withColumnRenamed("word", "context"), "context"), "word-pairs")

    totals = counts.groupBy("word").agg(F.sum("n").alias("total"))
    flat = totals.select(F.col("word").alias("context"), (F.col("total") ** FLATTENED).alias("flat"))
    weight = F.log(F.col("n") * flat.agg(F.sum("flat")).scalar() / (F.col("total") * F.col("flat")))
    entries = counts.join(totals, "word").join(flat, "context").select("word", "context", weight.alias("weight")).where("weight > 0")
    lengths = entries.groupBy("word").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return stored(entries.join(lengths, "word").select("word", "context", (F.col("weight") / F.col("length")).alias("weight")), "word-vectors")


def nearest_words(vectors: DataFrame, terms: DataFrame, k: int = 10) -> DataFrame:
    """``(term, rank, word, similarity)``: for each term with a vector the ``k`` words of the most similar vector.

    ``terms`` (term) is a short list; none of them is returned as a word. Words without
    any context in common have similarity 0 and are taken last, in order of the alphabet.
    """
    words = vectors.select("word").distinct().join(terms, F.col("word") == F.col("term"), "left_anti")
    of_terms = vectors.join(terms, F.col("word") == F.col("term")).select("term", "context", F.col("weight").alias("__w"))
    near = vectors.join(terms, F.col("word") == F.col("term"), "left_anti").join(of_terms, "context").groupBy("term", "word").agg(
        F.least(F.lit(1.0), F.sum(F.col("weight") * F.col("__w"))).alias("similarity"))
    # Only these can follow once the similar words run out: a term's nearest may already hold k of them.
    first = words.orderBy("word").limit(2 * k).agg(F.collect_list("word")).scalar()
    rest = of_terms.select("term").distinct().select("term", F.explode(first).alias("word"), F.lit(0.0).alias("similarity"))
    found = near.unionByName(rest).groupBy("term", "word").agg(F.max("similarity").alias("similarity"))
    order = Window.partitionBy("term").orderBy(F.desc("similarity"), "word")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("term", "rank", "word", "similarity")
