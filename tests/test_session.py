import time

from pyspark.sql import functions as F

from fieldbook.session import checkpoint_alone


def _shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {files.apply(i).getName() for i in range(files.size()) if files.apply(i).getName().startswith("shuffle_")}


def test_checkpoint_alone_leaves_no_shuffle_files(spark):
    rows = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    before = _shuffle_files(spark)
    kept = checkpoint_alone(rows)
    for _ in range(50):  # files are removed in the background
        if not (left := _shuffle_files(spark) - before):
            break
        time.sleep(0.1)
    assert not left
    assert {tuple(r) for r in kept.collect()} == {(k, 143 if k < 6 else 142) for k in range(7)}
    # The DataFrame itself can still be run, with the session's own setting.
    assert rows.count() == 7
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == "false"
