"""Nearest-office assignment: every employee gets the closest office site and the great-circle distance
to it, with summaries of distance by office, by manager and by cost center.

Sites come either from the office table or, as the original roster workflow did, from the distinct office
entries of the roster itself. The distance summaries are one-pass aggregations over the assignments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.geo import haversine_miles
from fieldbook.functions.numbers import nan_to_null, strip_space
from fieldbook.operators.nearest import nearest_site
from fieldbook.session import scratch_path
from fieldbook.sources.files import report_bundle
from fieldbook.sources.tables import read_table

ROSTER_COLUMNS = ["id", "employee_name", "market_office", "lat", "lon", "manager", "cost_center"]
# Dimensions of the per-dimension distance summary, in report order.
DISTANCE_DIMENSIONS = ("manager", "cost_center")


def roster_sites(roster: DataFrame) -> DataFrame:
    """Distinct complete (office name, lat, lon) entries of the roster, with the smallest id naming each."""
    lat, lon = nan_to_null("lat"), nan_to_null("lon")
    complete = roster.where(F.col("market_office").isNotNull() & lat.isNotNull() & lon.isNotNull())
    return complete.groupBy(
        F.col("market_office").alias("site_name"), F.col("lat"), F.col("lon")
    ).agg(F.min("id").alias("first_id"))


def missing_coordinates(roster: DataFrame) -> DataFrame:
    """Roster rows whose latitude or longitude is missing (NULL or NaN)."""
    return roster.where(nan_to_null("lat").isNull() | nan_to_null("lon").isNull()).select(*ROSTER_COLUMNS)


def nearest_office(roster: DataFrame, offices: DataFrame) -> DataFrame:
    """Every employee with the closest office site (ties to the smallest site_order) and its distance."""
    return nearest_site(roster.select(*ROSTER_COLUMNS), offices)


def distance_by_office(assigned: DataFrame) -> DataFrame:
    """Mean distance and number of employees with a distance, per assigned office name."""
    return assigned.where(F.col("closest_office").isNotNull()).groupBy("closest_office").agg(
        F.avg("distance_miles").alias("mean_distance"), F.count("distance_miles").alias("n")
    )


def distance_by_dimension(assigned: DataFrame, dims: tuple[str, ...] = DISTANCE_DIMENSIONS) -> DataFrame:
    """Mean distance per (dimension, value, office) for each listed dimension, from one aggregation.

    The dimensions are stacked (each row once per dimension) ahead of a single grouped aggregate, instead
    of one aggregation pass per dimension.
    """
    stacked = assigned.select(
        F.explode(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                            for d in dims])).alias("dv"),
        "closest_office", "distance_miles",
    ).select("dv.dimension", "dv.value", "closest_office", "distance_miles")
    kept = stacked.where(F.col("value").isNotNull() & F.col("closest_office").isNotNull())
    return kept.groupBy("dimension", "value", "closest_office").agg(F.avg("distance_miles").alias("mean_distance"))


def listed_office_audit(roster: DataFrame, offices: DataFrame) -> DataFrame:
    """Whether the office listed for an employee is the closest one, and how far both are.

    A listed name stands for all sites of that name, whatever its case and the blanks around it; the nearest of them
    counts. ``is_closest`` allows a thousandth of a mile, so that another site at the same point does no harm.
    """

    def plain(name: str) -> Column:
        return F.lower(strip_space(name))

    named = offices.where(nan_to_null("lat").isNotNull() & nan_to_null("lon").isNotNull()).groupBy(
        plain("site_name").alias("plain")
    ).agg(F.collect_set(F.struct("lat", "lon")).alias("places"))
    assigned = nearest_office(roster, offices).where("market_office is not null and distance_miles is not null")
    miles = F.array_min(F.transform("places", lambda s: haversine_miles(F.col("lat"), F.col("lon"), s["lat"], s["lon"])))
    joined = assigned.withColumn("plain", plain("market_office")).join(named, "plain", "left").withColumn("listed_miles", miles)
    return joined.select(
        "id", "market_office", "listed_miles", "closest_office", F.col("distance_miles").alias("closest_miles"),
        (F.col("listed_miles") <= F.col("distance_miles") + 0.001).alias("is_closest"),
    )


def proximity_report(roster: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Assign employees to the roster's own office entries and save the report set.

    Writes the missing-coordinate audit, the assignments and the three distance summaries under
    ``out_dir`` as one named set, with a manifest beside them. Returns (assignments read back from the set, manifest of the set).
    Site ties go to the entry first seen in the roster (smallest id).
    """
    spark = roster.sparkSession
    base = out_dir.rstrip("/")
    sites = roster_sites(roster)
    assigned_path = f"{base}/assignments"
    assigned = nearest_site(roster.select(*ROSTER_COLUMNS), sites, site_order="first_id")
    assigned.write.mode("overwrite").parquet(assigned_path)
    saved = spark.read.parquet(assigned_path)
    by_dim = distance_by_dimension(saved)
    manifest = report_bundle(
        spark,
        {
            "missing_coordinates": missing_coordinates(roster),
            "distance_by_office": distance_by_office(saved),
            "distance_by_manager": by_dim.where(F.col("dimension") == "manager").drop("dimension"),
            "distance_by_cost_center": by_dim.where(F.col("dimension") == "cost_center").drop("dimension"),
        },
        base,
    )
    entry = spark.createDataFrame(
        [("assignments", assigned_path, saved.count())], manifest.schema
    )
    manifest = entry.unionByName(manifest)
    manifest.write.mode("overwrite").parquet(f"{base}/manifest")
    return saved, manifest


# --------------------------------------------------------------------------------------------------
# Jobs over a data folder
# --------------------------------------------------------------------------------------------------


def roster_sites_job(spark: SparkSession, root: str) -> DataFrame:
    return roster_sites(read_table(spark, root, "roster"))


def missing_coordinates_job(spark: SparkSession, root: str) -> DataFrame:
    return missing_coordinates(read_table(spark, root, "roster"))


def nearest_office_job(spark: SparkSession, root: str) -> DataFrame:
    return nearest_office(read_table(spark, root, "roster"), read_table(spark, root, "offices"))


def distance_by_office_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_by_office(nearest_office_job(spark, root))


def distance_by_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    return distance_by_dimension(nearest_office_job(spark, root))


def proximity_report_job(spark: SparkSession, root: str) -> DataFrame:
    assigned, _ = proximity_report(read_table(spark, root, "roster"), scratch_path(spark, "proximity_report"))
    return assigned


def listed_office_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return listed_office_audit(read_table(spark, root, "roster"), read_table(spark, root, "offices"))
