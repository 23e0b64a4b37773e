"""Reproducible splits and class rebalancing.

Randomness comes from a keyed uniform value: the first 8 hex digits of
``md5('<seed>:<salt>:<key>')`` divided by 2^32. It depends on seed and key
only, so the same row lands in the same split on every run, partitioning and
row order, and the filter is a plain deterministic predicate that Catalyst can
push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.ranking import positions_within

DEFAULT_SEED = 6944


def keyed_uniform(key: str | Column, seed: int = DEFAULT_SEED, salt: str = "split") -> Column:
    """A value in [0, 1) that is a fixed function of ``seed``, ``salt`` and ``key``."""
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:{salt}:"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / float(2**32)


def train_test_split(
    df: DataFrame, key: str, train: float = 0.8, seed: int = DEFAULT_SEED, out: str = "split"
) -> DataFrame:
    """Add ``out`` = 'train' with probability ``train``, else 'test', per key."""
    return df.withColumn(out, F.when(keyed_uniform(key, seed) < train, "train").otherwise("test"))


def oversample_copies(
    df: DataFrame, label: str, key: str, seed: int = DEFAULT_SEED, out: str = "copies"
) -> DataFrame:
    """Add ``out``: how many times each row appears in a class-balanced sample.

    Majority rows (the class with more rows, 0 on a tie) appear once. The minority
    is drawn with replacement, once per majority row, so its total equals the
    majority's and a row may appear never, once or several times. With one class
    only every row appears once.
    """
    sizes = df.agg(F.count_if(F.col(label) == 0).alias("n0"), F.count_if(F.col(label) == 1).alias("n1"))
    n0, n1 = sizes.select("n0").scalar(), sizes.select("n1").scalar()
    minority = F.when(n1 > n0, F.lit(0)).otherwise(F.lit(1))
    drawn_from = (n0 > 0) & (n1 > 0) & (F.col(label) == minority)
    place = F.floor(keyed_uniform(key, seed, "oversample") * F.least(n0, n1)).alias("__place")
    draws = df.where(F.col(label) != minority).select(place).groupBy("__place").agg(F.count(F.lit(1)).alias("__drawn"))
    rows = df.where(drawn_from).select(key, F.lit(0).alias("__all"))
    drawn = positions_within(rows, "__all", [key], "__place").join(draws, "__place").select(key, "__drawn")
    copies = F.when(drawn_from, F.coalesce("__drawn", F.lit(0))).otherwise(1).cast("int")
    return df.join(drawn, key, "left").withColumn(out, copies).drop("__drawn")


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """Repeat each row ``copies`` times (rows with 0 copies disappear)."""
    repeated = F.explode(F.array_repeat(F.lit(1), F.col(copies)))
    return df.where(F.col(copies) > 0).withColumn("__copy", repeated).drop("__copy")
