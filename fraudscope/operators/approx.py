"""Approximate profiles for exports too large to count exactly.

Distinct counts use HyperLogLog sketches (Apache DataSketches, which stay
sparse and small for small groups), frequent values a frequent-items sketch,
and quantiles Greenwald-Khanna summaries: each keeps fixed-size state per
group that merges across partitions, so memory does not grow with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: log2 of the HyperLogLog register count: about 0.8% relative standard error.
HLL_LG_K = 14


def approx_distinct(col: str, lg_k: int = HLL_LG_K):
    """Estimated number of distinct non-NULL values of ``col`` (a HyperLogLog sketch).

    Hashes are sketched, as the sketch itself passes over empty strings.
    """
    value = f"if(`{col}` is null, null, xxhash64(`{col}`))"
    return F.expr(f"coalesce(hll_sketch_estimate(hll_sketch_agg({value}, {int(lg_k)})), 0)")


def approx_distinct_counts(df: DataFrame, columns: Sequence[str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct values per column, NULL counting as one value."""
    row = df.agg(
        *[
            (approx_distinct(c, lg_k) + F.coalesce(F.max(F.col(c).isNull().cast("int")), F.lit(0))).alias(f"d{i}")
            for i, c in enumerate(columns)
        ]
    )
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("n")) for i, c in enumerate(columns)])
    return row.select(F.explode(pairs).alias("t")).select(
        "t.column_name", F.col("t.n").cast("bigint").alias("distinct_values")
    )


def approx_top_values(
    df: DataFrame, columns: Sequence[str], k: int = 5, tracked: int = 10_000
) -> DataFrame:
    """Up to ``k`` frequent values per column with estimated counts; NULL is a value.

    Values go through ``approx_top_k`` with ``tracked`` counters per column;
    NULLs are counted exactly in the same pass and compete as one more
    candidate (the sketch's own NULL entry is dropped).
    """
    long = df.select(*columns).unpivot([], list(columns), "column_name", "value")
    sketches = long.groupBy("column_name").agg(
        F.expr(f"approx_top_k(value, {int(k)}, {int(tracked)})").alias("top"),
        F.count_if(F.col("value").isNull()).alias("nulls"),
    )
    items = sketches.select("column_name", F.explode("top").alias("t")).where(F.col("t.item").isNotNull()).select(
        "column_name", F.col("t.item").alias("value"), F.col("t.count").cast("bigint").alias("rows")
    )
    nulls = sketches.where(F.col("nulls") > 0).select(
        "column_name", F.lit(None).cast("string").alias("value"), F.col("nulls").cast("bigint").alias("rows")
    )
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return (
        items.unionByName(nulls)
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("column_name", "rank", "value", "rows")
    )


def approx_quantiles(
    df: DataFrame, group: Sequence[str], value: str, quantiles: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group; each result is a value of the group
    whose rank is within ``1 / accuracy`` of the target share."""
    q = [float(x) for x in quantiles]
    summary = df.groupBy(*group).agg(F.percentile_approx(value, q, accuracy).alias("__v"))
    return summary.select(
        *group, F.posexplode("__v").alias("__i", "value")
    ).select(*group, F.element_at(F.array(*[F.lit(x) for x in q]), F.col("__i") + 1).alias("quantile"), "value")
