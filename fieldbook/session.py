"""Session helpers: a local session for development and the shared checkpoint folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "fieldbook") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, adaptive execution, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The cluster's shared checkpoint folder.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory). Only when neither is set
    and a ``fallback`` is given is the fallback installed, which is what local runs and tests do.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a folder every executor can reach")
    spark.conf.set("spark.checkpoint.dir", fallback)
    spark.sparkContext.setCheckpointDir(fallback)
    return fallback.rstrip("/")


def checkpoint_alone(df: DataFrame) -> DataFrame:
    """``df`` checkpointed, without the shuffle files that led to it.

    Spark keeps shuffle files as long as a DataFrame may be run again. Long jobs over texts would hold several copies
    of their input on disk that way.
    """
    spark, name = df.sparkSession, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    checkpoint_dir(spark)
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        return df.select("*").checkpoint()  # the setting holds for DataFrames made after it
    finally:
        spark.conf.set(name, before)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for tables a job writes to cut lineage."""
    return "/".join([checkpoint_dir(spark), *parts])


def job_table(spark: SparkSession, job: str, root: str) -> str:
    """Where a job keeps the table it makes from a data folder: one place for each job and folder."""
    return scratch_path(spark, job, hashlib.md5(root.encode()).hexdigest()[:12])
