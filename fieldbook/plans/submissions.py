"""A look at a written submission before it is handed in: its first rows, size, profile and a random sample."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.operators.summaries import column_profile
from fieldbook.plans.road_risk import risk_sample
from fieldbook.sources.files import csv_scan, report_bundle

SUBMISSION_SCHEMA = "id bigint, accident_risk double"
FIRST_ROWS = 30
SAMPLED = 20


def preview(df: DataFrame, by: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``by``, with their ``position`` from 1.

    Each task keeps its own first ``n`` rows, and only those are merged, so the table is never sorted.
    """
    first = df.orderBy(by).limit(n)
    return first.select(F.row_number().over(Window.orderBy(by)).alias("position"), *df.columns)


def submission_check(spark: SparkSession, submission: str, report: str, n: int = FIRST_ROWS) -> DataFrame:
    """The first ``n`` predictions of the CSV files at ``submission``, after reporting on all of them.

    The report is a set of tables below ``report``: ``shape`` (rows and columns), ``profile`` (count, mean,
    deviation, range, quartiles, distinct predictions and whether they vary) and ``sample`` (random rows). A
    record that is not an id and a number ends the check.
    """
    rows = csv_scan(spark, submission, SUBMISSION_SCHEMA)
    profile = column_profile(rows, "accident_risk")
    tables = {
        "shape": profile.select("n_rows", F.lit(len(rows.columns)).alias("n_columns")),
        "profile": profile,
        "sample": risk_sample(rows, SAMPLED),
    }
    report_bundle(spark, tables, report)
    return preview(rows, "id", n)
