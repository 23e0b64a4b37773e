"""Profiling aggregates over raw tables.

Each profile is one scan: several columns are summarised in a single
aggregate, and per-value counts share one ``unpivot`` and one grouped count,
which Spark combines map-side before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.functions.parsing import lenient_number
from fraudscope.operators.clean import require_columns


def _long_form(df: DataFrame, columns: Sequence[str], name: str = "column_name") -> DataFrame:
    return df.select(*columns).unpivot([], list(columns), name, "value")


def summary_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each column.

    String columns are read as decimal numbers leniently (see ``lenient_number``);
    anything that is not a number is missing. One row per column.
    """
    require_columns(df, columns)
    parsed = df.select(
        *[
            (lenient_number(c) if dict(df.dtypes)[c] == "string" else F.col(c).cast("double")).alias(f"v{i}")
            for i, c in enumerate(columns)
        ]
    )
    aggs = []
    for i, _ in enumerate(columns):
        v = F.col(f"v{i}")
        aggs.append(
            F.struct(
                F.count(v).alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("stddev"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).alias(f"s{i}")
        )
    row = parsed.agg(*aggs)
    stacked = row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"s{i}").alias("s")) for i, c in enumerate(columns)])
        ).alias("t")
    )
    return stacked.select(
        F.col("t.column_name").alias("column_name"),
        F.col("t.s.count").cast("bigint").alias("count"),
        F.col("t.s.mean").alias("mean"),
        F.when(F.col("t.s.count") >= 2, F.col("t.s.stddev")).alias("stddev"),
        F.col("t.s.min").alias("min"),
        F.col("t.s.max").alias("max"),
    )


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Rows per raw label value; NULL is a group of its own."""
    return df.groupBy(F.col(label).alias("label_value")).agg(F.count(F.lit(1)).alias("rows"))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """NULLs per column, one row per column; empty strings and NaN are not NULL."""
    columns = list(columns or df.columns)
    require_columns(df, columns)
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)])
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_rows")) for i, c in enumerate(columns)])
        ).alias("t")
    ).select("t.column_name", F.col("t.null_rows").cast("bigint").alias("null_rows"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per (column, value) for string columns, NULL counted as a value."""
    require_columns(df, columns)
    return _long_form(df, columns).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values per column, NULL included.

    Ties are broken by value ascending with NULL last. The ``row_number`` filter
    is planned as a window group limit, so each task keeps only its top ``k`` per
    column before the final shuffle.
    """
    counts = value_counts(df, columns)
    w = Window.partitionBy("column_name").orderBy(F.desc("rows"), F.asc_nulls_last("value"))
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast("int"), "value", F.col("rows").cast("bigint"))
    )


def distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exact number of distinct values per column, NULL counting as one value; 0 for an empty table."""
    counts = value_counts(df, columns).groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    listed = df.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("column_name"))
    return listed.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("distinct_values"))


def rare_values(df: DataFrame, columns: Sequence[str], min_count: int = 100) -> DataFrame:
    """Values held by fewer than ``min_count`` rows, per column."""
    return (
        value_counts(df, columns)
        .where(F.col("rows") < min_count)
        .select("column_name", "value", F.col("rows").cast("bigint").alias("postings"))
    )


def class_ratio(df: DataFrame, label: str = "label") -> DataFrame:
    """Both class sizes, the majority label (0 on a tie) and majority / minority."""
    counts = df.agg(
        F.count_if(F.col(label) == 0).cast("bigint").alias("negatives"),
        F.count_if(F.col(label) == 1).cast("bigint").alias("positives"),
    )
    return counts.select(
        "negatives",
        "positives",
        F.when(F.col("positives") > F.col("negatives"), 1).otherwise(0).cast("int").alias("majority_label"),
        F.when(
            (F.col("negatives") > 0) & (F.col("positives") > 0),
            F.greatest("negatives", "positives") / F.least("negatives", "positives"),
        ).alias("ratio"),
    )


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The ``n`` distinct rows with the smallest ``key``, every column untouched.

    Only the key column is shuffled to find the ``n`` smallest distinct keys;
    those ``n`` keys (a bounded set) are broadcast to pick the full rows.
    """
    keys = df.select(key).where(F.col(key).isNotNull()).distinct().orderBy(key).limit(n)
    return df.join(F.broadcast(keys), key, "left_semi").dropDuplicates([key]).orderBy(key)
