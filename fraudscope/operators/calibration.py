"""Turning a model's scores into real probabilities by isotonic regression."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudscope.operators.metrics import AUC_SCAN_BUCKETS, score_bucket


def rising_pools(rows: Iterable[int], positives: Iterable[int]) -> np.ndarray:
    """The pool of each entry, so that the pools' shares of positives rise strictly and fit best."""
    pools: list[tuple[int, int, int]] = []
    for n, p in zip(rows, positives):
        entries = 1
        while pools and pools[-1][1] * n >= p * pools[-1][0]:
            more, hits, joined = pools.pop()
            n, p, entries = n + more, p + hits, entries + joined
        pools.append((n, p, entries))
    return np.repeat(np.arange(len(pools)), [entries for _, _, entries in pools])


def calibrated_scores(df: DataFrame, label: str, score: str, group: str, buckets: int = AUC_SCAN_BUCKETS) -> DataFrame:
    """``(group, score, rows, positives, calibrated)`` for every distinct score of a group.

    ``calibrated`` never falls as the score rises and has the smallest squared error
    against the 0/1 labels. Scores are pooled within buckets first and the pools then
    once more, which gives the same as pooling all at once. Of n rows at most about
    n^(2/3) pools are left for a group's one task, as their shares all differ.
    """
    kind = df.schema[group].dataType.simpleString()
    counts = df.groupBy(group, F.col(score).cast("double").alias("score")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")).withColumn("bucket", score_bucket(F.col("score"), buckets))

    def within(part):
        part = part.sort_values("score")
        return part.assign(pool=rising_pools(part["rows"].tolist(), part["positives"].tolist()))

    def across(part):
        part = part.sort_values(["bucket", "pool"])
        pool = rising_pools(part["rows"].tolist(), part["positives"].tolist())
        share = np.bincount(pool, part["positives"]) / np.bincount(pool, part["rows"])
        return part[[group, "bucket", "pool"]].assign(calibrated=share[pool])

    pooled = counts.groupBy(group, "bucket").applyInPandas(within, f"`{group}` {kind}, score double, rows long, positives long, bucket int, pool long")
    sums = pooled.groupBy(group, "bucket", "pool").agg(F.sum("rows").alias("rows"), F.sum("positives").alias("positives"))
    shares = sums.groupBy(group).applyInPandas(across, f"`{group}` {kind}, bucket int, pool long, calibrated double")
    return pooled.join(shares, [group, "bucket", "pool"]).select(group, "score", "rows", "positives", "calibrated")
