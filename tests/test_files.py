import pytest

from fieldbook.sources.files import csv_scan, csv_sink, path_exists


def test_half_written_folder_counts_as_absent(spark, tmp_out):
    done, stopped = f"{tmp_out}/done", f"{tmp_out}/stopped"
    spark.range(3).write.parquet(done)
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert path_exists(spark, done)
    assert not path_exists(spark, stopped)
    assert not path_exists(spark, f"{tmp_out}/missing")


# Made-up texts with everything that CSV treats specially.
TEXTS = ["a, b", 'said "hi"', "two\nlines\r\nand\rmore", "back\\slash\\", "  blanks  ", "Zürich", '"', "\\\"", "NULL", "", None, "'x'", "#1"]


def test_csv_round_trip(spark, tmp_out):
    rows = [(i, t, i / 7, i % 2 == 0) for i, t in enumerate(TEXTS)] + [(99, "x", None, None)]
    schema = "id bigint, note string, share double, flag boolean"
    path = csv_sink(spark.createDataFrame(rows, schema).repartition(3), f"{tmp_out}/notes")
    got = csv_scan(spark, path, schema)
    assert got.dtypes == [("id", "bigint"), ("note", "string"), ("share", "double"), ("flag", "boolean")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([(i, t or None, s, f) for i, t, s, f in rows], key=str)


def test_csv_with_broken_records(spark, tmp_out):
    # Made up: a word where a number belongs, and a record without its last field.
    spark.createDataFrame([('id,size\n1,5\n2,big\n3\n4,"6"',)], "value string").coalesce(1).write.text(f"{tmp_out}/sizes")
    kept = csv_scan(spark, f"{tmp_out}/sizes", "id int, size int", broken="broken").collect()
    assert sorted(map(tuple, kept)) == [(1, 5, None), (2, None, "2,big"), (3, None, "3"), (4, 6, None)]
    with pytest.raises(Exception, match="MALFORMED"):
        csv_scan(spark, f"{tmp_out}/sizes", "id int, size int").collect()
    with pytest.raises(Exception, match="header"):
        csv_scan(spark, f"{tmp_out}/sizes", "id int, length int").collect()
