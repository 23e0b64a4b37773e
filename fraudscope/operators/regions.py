"""Connected regions of grid cells, on a distributed connected-components routine.

Each grid row is first collapsed into runs of consecutive cells (a window per
row), so only vertical edges between runs remain. Runs are identified within
their grid, so grid ids, rows and columns can have any value of their types.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudscope.operators.components import connected_components


def cell_id(r: str, c: str) -> Column:
    """A 64-bit id that orders a grid's cells by row and column, for any 32-bit values."""
    return F.col(r).cast("long") * F.lit(1 << 32) + (F.col(c).cast("long") + F.lit(1 << 31))


def grid_runs(cells: DataFrame, grid: str, r: str, c: str, same: str | None = None) -> DataFrame:
    """Cells with ``run``: the id of the first cell of their horizontal run.

    A run is a stretch of consecutive columns in one row (with equal ``same``
    values when given); its cells are connected already, so components only
    need the vertical edges between runs. The window holds one grid row, which
    is bounded by the raster's width.
    """
    row = Window.partitionBy(grid, r).orderBy(c)
    ided = cells.withColumn("__id", cell_id(r, c))
    breaks = (F.lag(c).over(row).isNull()) | (F.col(c) != F.lag(c).over(row) + 1)
    if same:
        breaks = breaks | (F.col(same) != F.lag(same).over(row))
    numbered = ided.withColumn("__start", F.when(breaks, F.col("__id")))
    upto = row.rowsBetween(Window.unboundedPreceding, 0)
    return numbered.withColumn("run", F.max("__start").over(upto)).drop("__start")


def run_edges(runs: DataFrame, grid: str, r: str, c: str, same: str | None = None) -> DataFrame:
    """Edges ``(src, dst)`` between runs holding vertically adjacent cells."""
    below = runs.select(
        F.col(grid).alias("__g"), (F.col(r) - 1).alias("__r"), F.col(c).alias("__c"),
        *([F.col(same).alias("__s")] if same else []), F.col("run").alias("dst"),
    )
    cond = [runs[grid] == below["__g"], runs[r] == below["__r"], runs[c] == below["__c"]]
    if same:
        cond.append(runs[same] == below["__s"])
    return runs.join(below, cond).select(grid, F.col("run").alias("src"), "dst").distinct()


def _cell_components(cells: DataFrame, grid: str, r: str, c: str, same: str | None = None) -> DataFrame:
    runs = grid_runs(cells, grid, r, c, same)
    components = connected_components(runs.select(grid, F.col("run").alias("id")).distinct(),
                                      run_edges(runs, grid, r, c, same), keys=[grid])
    return runs.join(components.withColumnRenamed("id", "run"), [grid, "run"]).drop("run")


def region_count(cells: DataFrame, grid: str, r: str, c: str, mask: Column) -> DataFrame:
    """Per grid with at least one cell: the number of 4-connected regions of cells where ``mask`` holds."""
    land = cells.where(mask).select(grid, r, c)
    labelled = _cell_components(land, grid, r, c)
    per_grid = labelled.groupBy(grid).agg(F.count_distinct("component").alias("regions"))
    grids = cells.select(grid).distinct()
    return grids.join(per_grid, grid, "left").select(grid, F.coalesce("regions", F.lit(0)).cast("bigint").alias("regions"))


def region_fill(
    cells: DataFrame, seeds: DataFrame, grid: str, r: str, c: str, color: str, fill: str
) -> DataFrame:
    """Recolour to ``fill`` the same-colour 4-connected region holding each grid's seed cell.

    ``seeds`` has columns ``grid, r, c``; a grid whose seed is not a cell is unchanged.
    """
    labelled = _cell_components(cells.select(grid, r, c, color), grid, r, c, same=color)
    seed_components = labelled.join(seeds.select(grid, r, c), [grid, r, c]).select(
        grid, "component", F.lit(True).alias("seeded")
    ).distinct()
    marked = labelled.join(seed_components, [grid, "component"], "left")
    return marked.select(
        grid, r, c, F.when(F.col("seeded"), F.lit(fill)).otherwise(F.col(color)).alias(color)
    )
