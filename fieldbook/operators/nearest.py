"""Nearest site by great-circle distance.

Sites are cut into leaves of a few neighbours, halving the widest direction each time, so that leaves are small where
sites are dense. The points of a batch are grouped the same way. A group is compared only with leaves that can hold the
nearest site of one of its points, judged by the boxes around both. Points are never shuffled. Sites travel to them in
blocks of bounded size, one block for most tables.

Ties in distance go to the smallest site order. A point without coordinates is kept with NULL outputs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldbook.functions.geo import haversine_miles
from fieldbook.functions.numbers import nan_to_null

# Sites sent to the tasks at a time, sites of a leaf, and points of a group.
BLOCK_SITES, LEAF_SITES, GROUP_POINTS = 200_000, 32, 64
# Sites whose squared chord exceeds the least one by no more than this (about half a metre, for a site at the point)
# are all handed on, and the exact distance decides.
ROUNDING = 1e-14


def _unit_vectors(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    p, q = np.radians(lat), np.radians(lon)
    return np.column_stack([np.cos(p) * np.cos(q), np.cos(p) * np.sin(q), np.sin(p)])


def _halved(x: np.ndarray, rows: np.ndarray, most: int) -> list[np.ndarray]:
    """``rows`` in parts of at most ``most`` neighbours."""
    if len(rows) <= most:
        return [rows]
    half = len(rows) // 2
    rows = rows[np.argpartition(x[rows, np.ptp(x[rows], axis=0).argmax()], half)]
    return _halved(x, rows[:half], most) + _halved(x, rows[half:], most)


class SiteIndex:
    """The leaves of a block of sites, with a box around each."""

    def __init__(self, sites: pa.StructArray):
        self.sites = sites
        self.x = _unit_vectors(*(sites.field(c).to_numpy(zero_copy_only=False) for c in ("lat", "lon")))
        self.leaves = _halved(self.x, np.arange(len(sites)), LEAF_SITES)
        self.low, self.high = (np.array([f(self.x[leaf], axis=0) for leaf in self.leaves]) for f in (np.min, np.max))

    def near(self, lat: np.ndarray, lon: np.ndarray) -> pa.ListArray:
        """For each point, its nearest site and those about as near."""
        points, found, counts = _unit_vectors(lat, lon), [], np.zeros(len(lat), np.int64)
        groups = _halved(points, np.arange(len(points)), GROUP_POINTS) if len(points) else []
        for group in groups:
            x = points[group]
            low, high = x.min(axis=0), x.max(axis=0)
            least = (np.maximum(np.maximum(self.low - high, low - self.high), 0) ** 2).sum(axis=1)
            most = (np.maximum(np.abs(self.high - low), np.abs(high - self.low)) ** 2).sum(axis=1)
            some = np.concatenate([self.leaves[i] for i in np.flatnonzero(least <= most.min() + ROUNDING)])
            chord = sum((x[:, None, k] - self.x[some, k]) ** 2 for k in range(3))
            point, site = np.nonzero(chord <= chord.min(axis=1, keepdims=True) * (1 + 1e-9) + ROUNDING)
            counts[group] = np.bincount(point, minlength=len(group))
            found.append(some[site])
        order = np.concatenate([np.zeros(0, np.int64), *groups])
        starts = np.cumsum(counts[order]) - counts[order]
        at = np.repeat(starts[np.argsort(order)], counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        rows = np.concatenate([np.zeros(0, np.int64), *found])[at]
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)), pa.int32()), self.sites.take(pa.array(rows)))


def _near(index: Broadcast[SiteIndex], kind: str) -> Callable[[Column, Column], Column]:
    """A column function of latitude and longitude: the sites of a block that may be the nearest."""

    @F.arrow_udf(f"array<{kind}>")
    def near(lat: pa.Array, lon: pa.Array) -> pa.Array:
        return index.value.near(lat.to_numpy(zero_copy_only=False), lon.to_numpy(zero_copy_only=False))

    return near


def _best_of(near: Column, lat: Column, lon: Column) -> Column:
    """The (distance, order, name) of the nearest of a list of sites."""
    return F.array_min(F.transform(near, lambda s: F.struct(
        haversine_miles(lat, lon, s["lat"], s["lon"]).alias("d"), s["order"].alias("order"), s["name"].alias("name")
    )))


def nearest_site(
    points: DataFrame,
    sites: DataFrame,
    lat: str = "lat",
    lon: str = "lon",
    site_name: str = "site_name",
    site_order: str = "site_order",
    site_lat: str = "lat",
    site_lon: str = "lon",
    out_name: str = "closest_office",
    out_distance: str = "distance_miles",
) -> DataFrame:
    """``points`` with the name of and distance in miles to the closest site.

    Sites with a missing coordinate are ignored; without any site, all points have NULL outputs.
    """
    spark = points.sparkSession
    located = sites.select(
        nan_to_null(F.col(site_lat).cast("double")).alias("lat"), nan_to_null(F.col(site_lon).cast("double")).alias("lon"),
        F.struct(F.col(site_order).alias("order"), F.col(site_name).alias("name")).alias("s"),
    ).where("lat is not null and lon is not null")
    # One site for each location: the one with the smallest order wins every tie there.
    single = located.groupBy("lat", "lon").agg(F.min("s").alias("s")).select(F.struct("lat", "lon", "s.order", "s.name").alias("site"))
    kind = single.schema["site"].dataType.simpleString()
    blocks = -(-single.count() // BLOCK_SITES)
    px, py = nan_to_null(F.col(lat).cast("double")), nan_to_null(F.col(lon).cast("double"))
    best = [F.lit(None).cast(f"struct<d:double,order:{dict(sites.dtypes)[site_order]},name:{dict(sites.dtypes)[site_name]}>")]
    for block in range(blocks):
        mine = single.where(F.pmod(F.xxhash64("site"), F.lit(blocks)) == block).toArrow()["site"].combine_chunks()
        if not len(mine):
            continue
        index = spark.sparkContext.broadcast(SiteIndex(mine))
        near = _near(index, kind)(F.coalesce(px, F.lit(0.0)), F.coalesce(py, F.lit(0.0)))
        best.append(_best_of(near, px, py))
    found = F.when(px.isNotNull() & py.isNotNull(), F.array_min(F.array(*best)))
    return points.withColumn("_best", found).select(
        *points.columns, F.col("_best.name").alias(out_name), F.col("_best.d").alias(out_distance)
    )
