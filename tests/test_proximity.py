import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldbook.operators import nearest
from fieldbook.plans import proximity as p
from fieldbook.plans import proximity_sql as q
from tests.compare import assert_same, assert_same_multiset, duck


@pytest.mark.parametrize("root_name", ["sf001", "odd_root"])
def test_proximity_jobs_match_sql(spark, request, root_name):
    root = request.getfixturevalue(root_name)
    assert_same_multiset(p.roster_sites_job(spark, root), duck(q.ROSTER_SITES_SQL, root))
    assert_same(p.missing_coordinates_job(spark, root), duck(q.MISSING_COORDINATES_SQL, root), ["id"])
    assert_same(p.nearest_office_job(spark, root), duck(q.NEAREST_OFFICE_SQL, root), ["id"])
    assert_same_multiset(p.distance_by_office_job(spark, root), duck(q.DISTANCE_BY_OFFICE_SQL, root))
    assert_same_multiset(p.distance_by_dimension_job(spark, root), duck(q.DISTANCE_BY_DIMENSION_SQL, root))


def test_nearest_of_many_sites_matches_all_pairs(spark, monkeypatch):
    """Made-up sites, half of them crowded around one town, in several blocks; points lie all over the globe."""
    monkeypatch.setattr(nearest, "BLOCK_SITES", 700)
    rng = np.random.default_rng(3)
    lat = np.concatenate([rng.uniform(-90, 90, 1000), 40 + rng.normal(0, 0.01, 1000)])
    lon = np.concatenate([rng.uniform(-180, 180, 1000), -75 + rng.normal(0, 0.01, 1000)])
    sites = pd.DataFrame({"site_order": np.arange(2000), "site_name": [f"s{i}" for i in range(2000)], "lat": lat, "lon": lon})
    px = np.concatenate([rng.uniform(-90, 90, 500), 40 + rng.normal(0, 0.02, 500), lat[:50]])
    py = np.concatenate([rng.uniform(-180, 180, 500), -75 + rng.normal(0, 0.02, 500), lon[:50]])
    points = pd.DataFrame({"id": np.arange(len(px)), "lat": px, "lon": py})
    got = nearest.nearest_site(spark.createDataFrame(points), spark.createDataFrame(sites)).toPandas().sort_values("id")
    a, b = np.radians(px)[:, None], np.radians(lat)
    h = np.sin((b - a) / 2) ** 2 + np.cos(a) * np.cos(b) * np.sin(np.radians(lon - py[:, None]) / 2) ** 2
    assert got.closest_office.tolist() == [f"s{i}" for i in h.argmin(axis=1)]
    assert got.distance_miles.to_numpy() == pytest.approx(2 * 3958.8 * np.arcsin(np.sqrt(h.min(axis=1))), abs=1e-4)


def test_ties_missing_points_and_poles(spark, monkeypatch):
    sites = spark.createDataFrame(
        [(1, "B", 10.0, 20.0), (2, "A", 10.0, 20.0), (3, "C", 89.9, 0.0), (4, "D", -10.0, 179.9)],
        "site_order bigint, site_name string, lat double, lon double",
    )
    pts = spark.createDataFrame(
        [(1, 10.0, 20.0), (2, None, 5.0), (3, 89.95, 120.0), (4, -10.0, -179.95), (5, float("nan"), 1.0)],
        "id bigint, lat double, lon double",
    )
    assert {r["closest_office"] for r in nearest.nearest_site(pts, sites.limit(0)).collect()} == {None}
    for block in (100, 1):
        monkeypatch.setattr(nearest, "BLOCK_SITES", block)
        got = {r["id"]: r for r in nearest.nearest_site(pts, sites).collect()}
        assert got[1]["closest_office"] == "B" and got[1]["distance_miles"] == 0.0
        assert got[2]["closest_office"] is None and got[2]["distance_miles"] is None
        assert got[5]["closest_office"] is None
        assert got[3]["closest_office"] == "C"
        assert got[4]["closest_office"] == "D"


def test_proximity_report_writes_the_set(spark, sf001, tmp_out):
    assigned, manifest = p.proximity_report(p.read_table(spark, sf001, "roster"), tmp_out)
    assert_same(assigned, duck(q.PROXIMITY_REPORT_SQL, sf001), ["id"])
    names = {r["table"]: r["rows"] for r in manifest.collect()}
    assert set(names) == {"assignments", "missing_coordinates", "distance_by_office", "distance_by_manager",
                          "distance_by_cost_center"}
    assert names["assignments"] == p.read_table(spark, sf001, "roster").count()
    listed = assigned.where(F.col("market_office").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull())
    assert listed.where(F.col("distance_miles") != 0).count() == 0
