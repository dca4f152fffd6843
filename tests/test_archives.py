"""CSV members of zip archives: made-up archives with several batches of rows, odd fields and values that don't fit."""

import csv
import io
import zipfile

import pytest

from fieldbook.sources import archives
from fieldbook.sources.archives import zip_csv_scan

SCHEMA = "id bigint, note string, size double"


def _archive(path, rows, member="rows.csv"):
    with zipfile.ZipFile(path, "w") as archive, archive.open(member, "w") as raw:
        with io.TextIOWrapper(raw, encoding="utf-8", newline="") as text:
            csv.writer(text).writerows([("size", "id", "note"), *rows])


def test_long_members_and_odd_fields(spark, tmp_out):
    rows = [(i / 4, i, f"a, {i}\n\"b\"") for i in range(2 * archives.ROWS_AT_ONCE + 7)]
    _archive(f"{tmp_out}/a.zip", rows)
    _archive(f"{tmp_out}/b.zip", [("", -1, ""), ("1e3", -2, " é ")])
    _archive(f"{tmp_out}/c.zip", [(1, 1, "other member")], member="else.csv")
    got = zip_csv_scan(spark, f"{tmp_out}/*.zip", "rows.csv", SCHEMA).drop("source_file").collect()
    expected = [(i, note, size) for size, i, note in rows] + [(-1, None, None), (-2, " é ", 1000.0)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_values_that_do_not_fit(spark, tmp_out):
    _archive(f"{tmp_out}/a.zip", [(1.5, 1, "fine"), ("big", "x7", "both wrong")])
    with pytest.raises(Exception, match="value does not fit its column: id=x7"):
        zip_csv_scan(spark, f"{tmp_out}/*.zip", "rows.csv", SCHEMA).collect()
    got = zip_csv_scan(spark, f"{tmp_out}/*.zip", "rows.csv", SCHEMA, broken="unfit").drop("source_file").collect()
    expected = [(1, "fine", 1.5, []), (None, "both wrong", None, ["id=x7", "size=big"])]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
