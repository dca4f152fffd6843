"""Capacity grids: connected regions of water cells (weight > 0, 4-neighbour adjacency) per grid, each
region's total volume, and the largest total per grid.

Grids are sparse cell tables, so a grid of any size is spread over many tasks. Horizontal runs of water
within a row are first collapsed into single nodes (a window per grid row, gaps-and-islands), which
removes most edges; vertical contacts between runs of adjacent rows are the graph's edges, and regions are
its connected components (``operators.components``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.components import connected_components
from fieldbook.sources.tables import read_table

# Node ids pack (row, first column of the run) so that their order is row-major order.
_SHIFT = 2**31


def _node(r, c):
    return r.cast("bigint") * F.lit(_SHIFT) + c.cast("bigint")


def water_runs(cells: DataFrame) -> DataFrame:
    """Water cells with the id of their horizontal run: (grid_id, r, c, weight, run)."""
    water = cells.where(F.col("weight") > 0).dropDuplicates(["grid_id", "r", "c"])
    w = Window.partitionBy("grid_id", "r").orderBy("c")
    starts = water.withColumn(
        "_start", F.when(F.lag("c").over(w) == F.col("c") - 1, F.lit(None)).otherwise(F.col("c"))
    )
    runs = starts.withColumn(
        "_run_c", F.last("_start", ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return runs.select("grid_id", "r", "c", "weight", _node(F.col("r"), F.col("_run_c")).alias("run"))


def grid_regions(cells: DataFrame) -> DataFrame:
    """One row per connected water region: grid_id, its first cell in row-major order, size and volume."""
    runs = water_runs(cells).persist()
    below = runs.select("grid_id", (F.col("r") - 1).alias("r"), "c", F.col("run").alias("v"))
    edges = runs.select("grid_id", "r", "c", F.col("run").alias("u")).join(below, ["grid_id", "r", "c"]).select(
        "grid_id", "u", "v"
    ).distinct()
    labels = connected_components(edges, ["grid_id"])
    labelled = runs.join(labels.withColumnRenamed("node", "run"), ["grid_id", "run"], "left").select(
        "grid_id", "weight", F.coalesce(F.col("component"), F.col("run")).alias("region")
    )
    regions = labelled.groupBy("grid_id", "region").agg(
        F.count(F.lit(1)).alias("n_cells"), F.sum("weight").alias("total")
    )
    return regions.select(
        "grid_id",
        (F.col("region") / F.lit(_SHIFT)).cast("int").alias("first_r"),
        (F.col("region") % F.lit(_SHIFT)).cast("int").alias("first_c"),
        "n_cells",
        F.col("total").cast("bigint").alias("total"),
    )


def grid_capacity(cells: DataFrame, regions: DataFrame | None = None) -> DataFrame:
    """The largest region total of every grid in the table, 0 for a grid without water."""
    regions = grid_regions(cells) if regions is None else regions
    best = regions.groupBy("grid_id").agg(F.max("total").alias("max_total"))
    grids = cells.select("grid_id").distinct()
    return grids.join(best, "grid_id", "left").select(
        "grid_id", F.coalesce(F.col("max_total"), F.lit(0)).cast("bigint").alias("max_total")
    )


def grid_regions_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_regions(read_table(spark, root, "grid_cells"))


def grid_capacity_job(spark: SparkSession, root: str) -> DataFrame:
    return grid_capacity(read_table(spark, root, "grid_cells"))
