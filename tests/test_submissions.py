"""The submission check on made-up predictions, spread over several files in no order."""

import pytest

from fieldbook.plans.submissions import submission_check
from fieldbook.sources.files import csv_sink


@pytest.mark.parametrize("files", [1, 5])
def test_submission_check(spark, tmp_out, files):
    rows = [(i * 37 % 101, (i % 10) / 10) for i in range(101)]
    path = csv_sink(spark.createDataFrame(rows, "id long, accident_risk double").repartition(files), f"{tmp_out}/csv")
    got = submission_check(spark, path, f"{tmp_out}/report", n=7)
    assert got.dtypes == [("position", "int"), ("id", "bigint"), ("accident_risk", "double")]
    assert [tuple(r) for r in got.collect()] == [(i + 1, *row) for i, row in enumerate(sorted(rows)[:7])]
    report = {name: spark.read.parquet(f"{tmp_out}/report/{name}").toPandas() for name in ("shape", "profile", "sample")}
    assert report["shape"].values.tolist() == [[101, 2]]
    profile = report["profile"].iloc[0]
    assert (profile["n_values"], profile["min"], profile["max"], profile["n_distinct"]) == (101, 0.0, 0.9, 10)
    assert profile["varies"] and profile["q50"] == pytest.approx(0.4)
    assert len(report["sample"]) == 20 and set(map(tuple, report["sample"].values.tolist())) <= set(rows)


def test_fewer_rows_than_asked_for(spark, tmp_out):
    path = csv_sink(spark.createDataFrame([(5, 0.5)], "id long, accident_risk double"), f"{tmp_out}/csv")
    assert submission_check(spark, path, f"{tmp_out}/report").count() == 1
