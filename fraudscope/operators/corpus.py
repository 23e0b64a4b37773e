"""Word-level text analytics: term hits, plain-word counts and letter peaks.

Words are the pieces of a text split at every single space, so double spaces
give empty words with positions of their own. A watch list is small and does
not grow with the data: it enters each task as one array (a scalar subquery)
bound to a column, and every
text is matched against it in JVM array functions, with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWELS = "aeiou"
CONSONANTS = "bcdfghjklmnpqrstvwxyz"


def term_array(terms: DataFrame, column: str = "term") -> Column:
    """The distinct terms of ``terms`` as one sorted array value."""
    return terms.agg(F.array_sort(F.collect_set(column))).scalar()


def matched_terms(text: str | Column, terms: Column) -> Column:
    """Terms that some space-separated word of ``text`` contains (NULL text: none).

    A term without a space lies inside one word wherever it occurs, and a term
    with a space is in no word, so matching the whole text is exact.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.isNull(), F.array().cast("array<string>")).otherwise(
        F.filter(terms, lambda term: ~term.contains(" ") & (F.instr(t, term) > 0))
    )


def term_hits(df: DataFrame, key: str, text: str, terms: Column) -> DataFrame:
    """Rows ``(term, key, pos)`` for every word position whose word contains a term.

    Only texts that contain some term are split into words.
    """
    bound = df.select(key, text).withColumn("__terms", terms)
    candidates = bound.where(F.size(matched_terms(text, F.col("__terms"))) > 0)
    words = candidates.select(key, "__terms", F.posexplode(F.split(text, " ", -1)).alias("pos", "word"))
    hits = words.select(
        key, "pos", F.explode(F.filter("__terms", lambda term: F.instr(F.col("word"), term) > 0)).alias("term")
    )
    return hits.select("term", key, F.col("pos").cast("int"))


def plain_word_counts(text: str | Column, banned: str) -> tuple[Column, Column]:
    """(words, plain words) of a text split at single spaces; a plain word holds
    none of the ``banned`` characters. ``''`` is one word."""
    words = F.split(F.col(text) if isinstance(text, str) else text, " ", -1)
    pattern = "[" + "".join("\\" + ch for ch in banned) + "]"
    return F.size(words), F.size(F.filter(words, lambda w: ~w.rlike(pattern)))


def letter_count(text: Column, letter: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(letter), F.lit("")))


def letter_peaks(text: str | Column) -> tuple[Column, Column]:
    """(largest count of a single vowel, largest count of a single consonant),
    counting lower-case a-z only; ``y`` is a consonant."""
    t = F.col(text) if isinstance(text, str) else text
    return (
        F.greatest(*[letter_count(t, ch) for ch in VOWELS]),
        F.greatest(*[letter_count(t, ch) for ch in CONSONANTS]),
    )
