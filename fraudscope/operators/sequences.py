"""Ordered-sequence analytics over rows ``(key, order..., value)``.

Sequences are rows, not arrays, so a long sequence can span partitions. Most
operators are window expressions partitioned by the key; the wait-time scan is
a grouped pandas function because "first later entry above this one" has no
linear-time built-in form. Callers pass per-key series that are already
aggregated (for example one entry per posting and day), which bounds a group
by the length of the calendar, not by the volume of events.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def wait_until_exceeded(
    df: DataFrame, key: str, order: str, value: str, strict: bool = True, out: str = "wait"
) -> DataFrame:
    """Add ``out``: entries until the first later entry with a greater value
    (``strict``) or a greater-or-equal value (not ``strict``); 0 if none.

    ``order`` must be unique within a key. Rows are clustered by key and sorted
    by (key, order) within partitions, and each partition is scanned in one
    pandas call with a monotonic stack per key, so there is no per-group call
    overhead and a key's rows never need to fit anywhere but in its partition.
    """
    fields = df.select(key, order, value).schema
    schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in fields)}, `{out}` int"

    def per_partition(batches):
        # Self-contained so that Python workers need only numpy and pandas.
        # Batches arrive sorted by (key, order); the last key of a batch may
        # continue in the next one, so its rows are carried over.
        carry = None
        for batch in batches:
            pdf = batch if carry is None else pd.concat([carry, batch], ignore_index=True)
            keys = pdf[key].to_numpy()
            last = keys[-1] if len(keys) else None
            done = pdf[keys != last] if last is not None else pdf
            carry = pdf[keys == last] if last is not None else None
            if len(done):
                yield scan(done)
        if carry is not None and len(carry):
            yield scan(carry)

    def scan(pdf: pd.DataFrame) -> pd.DataFrame:
        # A monotonic stack, scanned from the right, holds positions of the
        # candidate answers with values decreasing from bottom to top; it is
        # reset at every key boundary.
        keys = pdf[key].to_numpy()
        values = pdf[value].to_numpy()
        waits = np.zeros(len(values), dtype=np.int32)
        stack: list[int] = []
        for i in range(len(values) - 1, -1, -1):
            if i + 1 < len(values) and keys[i + 1] != keys[i]:
                stack = []
            v = values[i]
            while stack and (values[stack[-1]] <= v if strict else values[stack[-1]] < v):
                stack.pop()
            waits[i] = stack[-1] - i if stack else 0
            stack.append(i)
        pdf = pdf.copy()
        pdf[out] = waits
        return pdf

    clustered = df.select(key, order, value).repartition(key).sortWithinPartitions(key, order)
    return clustered.mapInPandas(per_partition, schema)


def max_sum_run(df: DataFrame, key: str, order: str, value: str, out: str = "best_run") -> DataFrame:
    """Largest sum of a non-empty run of consecutive entries per key.

    With running sums p, the best run ending at an entry is p minus the smallest
    earlier running sum (or 0). An all-negative series gives its largest entry.
    """
    running = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.withColumn("__p", F.sum(value).over(running))
    best = sums.withColumn("__m", F.least(F.lit(0), F.coalesce(F.min("__p").over(earlier), F.lit(0))))
    return best.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("days"), F.max(F.col("__p") - F.col("__m")).cast("bigint").alias(out)
    )


def longest_distinct_run(df: DataFrame, key: str, order: Sequence[str], symbol: str) -> DataFrame:
    """Per key: entry count and the longest run of consecutive entries with no symbol repeated.

    For entry i, the run ending at i starts after the latest earlier repeat of
    any symbol in it: ``start_i = max over j <= i of (previous position of
    symbol_j) + 1``.
    """
    order = list(order)
    numbered = df.withColumn("__pos", F.row_number().over(Window.partitionBy(key).orderBy(*order)) - 1)
    prev = numbered.withColumn(
        "__prev", F.coalesce(F.lag("__pos").over(Window.partitionBy(key, symbol).orderBy("__pos")), F.lit(-1))
    )
    upto = Window.partitionBy(key).orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    runs = prev.withColumn("__len", F.col("__pos") - F.max("__prev").over(upto))
    return runs.groupBy(key).agg(
        F.count(F.lit(1)).cast("int").alias("events"), F.max("__len").cast("int").alias("longest")
    )


def nesting_validate(
    df: DataFrame, key: str | Sequence[str], order: Sequence[str], kind: str, is_open: str, keys: DataFrame | None = None
) -> DataFrame:
    """Per key: marker count and whether open/close markers nest with matching kinds.

    Depth d is the running count of opens minus closes. A close sits at level
    d + 1 and an open at level d; with d never negative, the marker before a
    close on the same level is the open it closes. Valid when d never drops
    below 0, ends at 0 and every close's kind equals that open's kind. A NULL
    kind or flag is invalid.

    A key without markers gives no row, unless ``keys`` lists it: an empty sequence has 0
    markers and is not valid.
    """
    by = [key] if isinstance(key, str) else list(key)
    order = list(order)
    numbered = df.withColumn("__pos", F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
    step = F.when(F.col(is_open), 1).otherwise(-1)
    running = Window.partitionBy(*by).orderBy("__pos").rowsBetween(Window.unboundedPreceding, 0)
    depth = numbered.withColumn("__d", F.sum(step).over(running))
    level = depth.withColumn("__level", F.when(F.col(is_open), F.col("__d")).otherwise(F.col("__d") + 1))
    same_level = Window.partitionBy(*by, "__level").orderBy("__pos")
    matched = level.withColumn(
        "__ok",
        F.when(
            ~F.col(is_open),
            F.coalesce(F.lag(kind).over(same_level) == F.col(kind), F.lit(False))
            & F.coalesce(F.lag(is_open).over(same_level), F.lit(False)),
        ).otherwise(F.lit(True))
        & F.col(kind).isNotNull()
        & F.col(is_open).isNotNull(),
    )
    judged = matched.groupBy(*by).agg(
        F.count(F.lit(1)).cast("int").alias("markers"),
        (
            (F.min("__d") >= 0)
            & (F.max_by("__d", "__pos") == 0)
            & F.bool_and("__ok")
        ).alias("valid"),
    )
    if keys is None:
        return judged
    return keys.select(*by).distinct().join(judged, by, "left").fillna({"markers": 0, "valid": False})


def near_group_max(df: DataFrame, key: str, value: str, margin: float, out: str = "near_top") -> DataFrame:
    """Flag rows whose ``value + margin`` reaches their key's largest value.

    The maximum is a grouped aggregate (combined map-side) joined back, so a key
    holding many rows is never sorted or held in one task.
    """
    tops = df.groupBy(key).agg(F.max(value).alias("__top"))
    joined = df.join(tops, key)
    return joined.withColumn(out, (F.col(value).cast("bigint") + F.lit(margin)) >= F.col("__top")).drop("__top")


def group_argmax(df: DataFrame, key: str, score: str, payload: str, out: str | None = None) -> DataFrame:
    """Per key, the payload of the row with the largest score; the larger payload wins ties."""
    best = df.groupBy(key).agg(F.max(F.struct(F.col(score), F.col(payload))).alias("__best"))
    return best.select(key, F.col(f"__best.{payload}").alias(out or payload))


def cyclic_shift(df: DataFrame, key: str, order: str, k: int, out: str = "pos") -> DataFrame:
    """Rotate each key's series right by ``k`` entries (left for negative ``k``).

    The entry at 0-based position p moves to ``(p + k) mod n``.
    """
    w = Window.partitionBy(key).orderBy(order)
    numbered = df.withColumn("__p", F.row_number().over(w) - 1).withColumn(
        "__n", F.count(F.lit(1)).over(Window.partitionBy(key))
    )
    return numbered.withColumn(out, F.pmod(F.col("__p") + F.lit(k), F.col("__n")).cast("int")).drop("__p", "__n")


def count_below(
    population: DataFrame, probes: DataFrame, value: str, bucket_width: float, out: str = "below"
) -> DataFrame:
    """For each probe row, how many population values are strictly below its value.

    Population values are counted per distinct value first. The running count
    is a two-level scan: values fall into buckets of ``bucket_width``; a
    window within each bucket gives the count below inside the bucket, and a
    small per-bucket table gives the count in all lower buckets. No task ever
    holds more than one bucket.
    """
    bucket = F.floor(F.col(value) / F.lit(bucket_width)).cast("long")
    pop = (
        population.where(F.col(value).isNotNull())
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn("__b", bucket)
    )
    marks = probes.where(F.col(value).isNotNull()).select(value).distinct().withColumn("__b", bucket)
    # Offsets cover probe buckets too, including those holding no population value.
    per_bucket = (
        pop.select("__b", "__n")
        .unionByName(marks.select("__b", F.lit(0).cast("long").alias("__n")))
        .groupBy("__b")
        .agg(F.sum("__n").alias("__bn"))
    )
    lower = Window.orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("__offset", F.coalesce(F.sum("__bn").over(lower), F.lit(0))).drop("__bn")
    both = pop.select(value, "__b", "__n").unionByName(
        marks.select(value, "__b", F.lit(0).cast("long").alias("__n"))
    )
    # Within a bucket, order by value with probes (0 rows) first on ties, so
    # a probe counts only strictly smaller population values.
    w = Window.partitionBy("__b").orderBy(F.col(value), F.col("__n")).rowsBetween(Window.unboundedPreceding, -1)
    inner = both.withColumn("__in", F.coalesce(F.sum("__n").over(w), F.lit(0))).where(F.col("__n") == 0)
    ranks = inner.join(offsets, "__b", "left").select(
        value, (F.col("__in") + F.coalesce(F.col("__offset"), F.lit(0))).cast("bigint").alias(out)
    )
    return probes.join(ranks, value, "inner")
