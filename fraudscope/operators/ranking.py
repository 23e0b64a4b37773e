"""Positions within groups that stay balanced when one group is huge.

A window partitioned by the group key sorts each group in a single task; with
one key holding a third of all rows, that task does a third of the work. Here
rows are range-partitioned on (key, order), so a hot key spans many
partitions. Each partition numbers its share of a key locally, and a small
per-(key, partition) table of counts supplies the offsets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import cut_lineage


def positions_within(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    out: str = "pos",
    size: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``, the 0-based position of each row in its ``key`` by ``order``.

    ``order`` must be a total order within a key. With ``size``, also add the
    key's row count. The range-partitioned rows are checkpointed in the shared
    folder so that every later step sees the same partition of each row.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(
        df.repartitionByRange(n, key, *order).withColumn("__pid", F.spark_partition_id())
    )
    local = ranged.withColumn(
        "__local", F.row_number().over(Window.partitionBy(key, "__pid").orderBy(*order)) - 1
    )
    counts = ranged.groupBy(key, "__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(key).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__offset", F.coalesce(F.sum("__n").over(before), F.lit(0)))
    if size:
        offsets = offsets.withColumn(size, F.sum("__n").over(Window.partitionBy(key)).cast("int"))
    offsets = offsets.drop("__n")
    joined = local.join(offsets, [key, "__pid"])
    return joined.withColumn(out, (F.col("__offset") + F.col("__local")).cast("int")).drop(
        "__pid", "__local", "__offset"
    )
