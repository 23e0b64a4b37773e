"""Category codes: rare-value merging and frequency-ordered indexing.

A fitted encoding is a lookup table ``(column_name, value, code)`` covering
every value seen at fit time, plus the merged-value table that explains it.
Codes run 0..k-1 by falling frequency, ties by value in ascending binary
order; values merged into ``'Other'`` share its code, and a value never seen at
fit time gets the extra code k. The tables are plain DataFrames, so they can
be written next to a model and applied to new rows with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.clean import require_columns


@dataclass
class CodeMaps:
    """A fitted category encoding.

    ``codes``: one row per column and merged value with ``postings`` and ``code``.
    ``lookup``: one row per column and raw value seen at fit time with its ``code``.
    ``sizes``: number of codes k per column (unseen values get code k).
    """

    codes: DataFrame
    lookup: DataFrame
    sizes: dict[str, int]

    def write(self, path: str) -> None:
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        self.lookup.write.mode("overwrite").parquet(f"{path}/lookup")

    @classmethod
    def read(cls, spark, path: str) -> "CodeMaps":
        codes = spark.read.parquet(f"{path}/codes")
        lookup = spark.read.parquet(f"{path}/lookup")
        return cls(codes, lookup, _sizes(codes))


def _sizes(codes: DataFrame) -> dict[str, int]:
    # One row per category column: a small, bounded result.
    rows = codes.groupBy("column_name").agg(F.count(F.lit(1)).alias("k")).collect()
    return {r["column_name"]: int(r["k"]) for r in rows}


def fit_code_maps(
    df: DataFrame,
    columns: Sequence[str],
    collapse: Sequence[str] = (),
    min_count: int = 100,
    other: str = "Other",
) -> tuple[DataFrame, DataFrame]:
    """Fit codes for ``columns``; values of ``collapse`` columns seen fewer than
    ``min_count`` times are merged into ``other`` first.

    Returns ``(codes, lookup)`` as lazy DataFrames.
    """
    require_columns(df, columns)
    counts = (
        df.select(*columns)
        .unpivot([], list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    merged = F.when(
        F.col("column_name").isin(list(collapse)) & (F.col("rows") < min_count), F.lit(other)
    ).otherwise(F.col("value"))
    raw = counts.withColumn("merged", merged)
    order = Window.partitionBy("column_name").orderBy(F.desc("postings"), F.asc("merged"))
    codes = (
        raw.groupBy("column_name", "merged")
        .agg(F.sum("rows").cast("bigint").alias("postings"))
        .withColumn("code", (F.row_number().over(order) - 1).cast("double"))
        .select("column_name", F.col("merged").alias("value"), "postings", "code")
    )
    lookup = raw.join(
        codes.select("column_name", F.col("value").alias("merged"), "code"), ["column_name", "merged"]
    ).select("column_name", "value", "code")
    return codes, lookup


def fit_and_store(df: DataFrame, columns: Sequence[str], path: str, **kwargs) -> CodeMaps:
    """Fit codes, write them under ``path`` and return the stored encoding."""
    codes, lookup = fit_code_maps(df, columns, **kwargs)
    codes.write.mode("overwrite").parquet(f"{path}/codes")
    lookup.write.mode("overwrite").parquet(f"{path}/lookup")
    return CodeMaps.read(df.sparkSession, path)


def apply_code_maps(df: DataFrame, maps: CodeMaps, columns: Sequence[str], suffix: str = "_code") -> DataFrame:
    """Add ``<column><suffix>`` codes to ``df``; unseen or NULL values get code k."""
    require_columns(df, columns)
    out = df
    for c in columns:
        table = maps.lookup.where(F.col("column_name") == c).select(
            F.col("value").alias(f"__v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(table, out[c].eqNullSafe(table[f"__v_{c}"]), "left")
        out = out.drop(f"__v_{c}").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(float(maps.sizes.get(c, 0))))
        )
    return out


def nominal(col: str, num_values: int):
    """``col`` tagged as a nominal feature with ``num_values`` levels, so tree
    learners treat its codes as categories rather than magnitudes."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": int(num_values), "name": col}}
    return F.col(col).alias(col, metadata=meta)
