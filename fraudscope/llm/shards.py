"""Contiguous shards of nearly equal byte size, cut from global prefix sums.

Rows are ordered by a digest of their text, so equal texts stand together, and dealt
into ranges. Each range's total gives the number of bytes and rows before it, so only
one small row per range passes through a single task. A row's place in the whole byte
sequence decides its shard. Equal texts share a shard unless they are so many
that the shards would become uneven.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.session import stored

#: Bytes that each row takes besides its text.
ROW_OVERHEAD = 8
#: Largest part of a shard that equal texts may take and still be kept together at a cut.
KEPT_TOGETHER = 0.05


def byte_balanced_shards(docs: DataFrame, shards: int = 24, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row ``(id_col, size, text_crc32, law, shard, slot, grown_shard)``.

    ``size`` is the text's UTF-8 length plus 8 (a null text: 8, like an empty one). A shard's
    bytes differ from an equal share by no more than the largest row, or the largest group of
    equal texts that is kept together. ``slot`` counts a shard's rows from 0. Rows of equal
    texts are ordered by id, a null id first. ``grown_shard`` is null, as a cut by size moves
    rows when shards are added.
    """
    content = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col(id_col).alias("id"), (F.octet_length(content) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"), F.crc32(content).alias("text_crc32"))
    text, order = ["text_crc32", "size"], ["text_crc32", "size", "id"]
    ranged = stored(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard-rows")

    parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = ranged.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part",
        F.coalesce(F.sum("bytes").over(parts), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(parts), F.lit(0)).alias("rows_before"))
    total = ranged.agg(F.sum("size")).first()[0] or 1

    within = Window.partitionBy("part").orderBy(*order)
    start = F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = stored(
        ranged.join(before, "part").select("id", *text, start.alias("start"), (F.col("rows_before") + F.row_number().over(within) - 1).alias("place")), "shard-places")
    # A table of its own, so that the join can deal the rows of one very common text to many tasks.
    together = stored(placed.groupBy(*text).agg(F.min("start").alias("first"), (F.count("*") * F.col("size")).alias("bytes")).where(
        (F.col("bytes") > F.col("size")) & (F.col("bytes") <= KEPT_TOGETHER * total / shards)), "shard-groups")
    middle = F.coalesce(F.col("first") + F.col("bytes") / 2, F.col("start") + F.col("size") / 2).cast("decimal(38,1)")
    dealt = placed.join(together, text, "left").withColumn("shard", F.least(F.floor(middle * shards / F.lit(total)), F.lit(shards - 1)).cast("int"))
    firsts = dealt.groupBy("shard").agg(F.min("place").alias("shard_start"))
    return dealt.join(F.broadcast(firsts), "shard").select(  # one row per shard
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("shard_start")).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
