"""Map-tile jobs: clusters of flagged tiles and flood fill around metro centres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudscope.operators import regions
from fraudscope.plans.common import load

#: The centre tile a metro's flood fill starts from.
CENTRE_ROW, CENTRE_COL = 12, 10


def flagged_tile_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per metro with tiles: the number of side-connected clusters of tiles flagged 'F'."""
    tiles = load(spark, base_dir, "geo_tiles")
    counts = regions.region_count(tiles, "metro_id", "r", "c", F.col("status") == "F")
    return counts.select("metro_id", F.col("regions").alias("clusters"))


def tile_region_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tile, with the same-status region around its metro's centre tile recoloured 'X'."""
    tiles = load(spark, base_dir, "geo_tiles")
    seeds = tiles.where((F.col("r") == CENTRE_ROW) & (F.col("c") == CENTRE_COL)).select("metro_id", "r", "c")
    return regions.region_fill(tiles, seeds, "metro_id", "r", "c", "status", "X")
