"""File sources and sinks: CSV, Parquet tables, optional inputs and sets of report tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType


def _schema(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


# How CSV files are written and read: a header in each file, quotes doubled within quoted fields, which may hold
# line breaks, and blanks kept. So a text comes back as it was, but for an empty one, which comes back null.
CSV_FORMAT = {
    "header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
}


def csv_scan(
    spark: SparkSession, path: str, schema: StructType | str, broken: str | None = None, line_end: str = "\n"
) -> DataFrame:
    """Read CSV files with a header row each as one table of the declared schema.

    An empty field is null. A record with a value that does not fit its column, or with too many or too few
    fields, ends the job; if ``broken`` names a further text column, such a record stays, with its own text there
    and null for what could not be read. A file whose header names other columns always ends the job. Since a
    field may hold line breaks, one task reads a whole file.
    """
    st = _schema(schema)
    reader = spark.read.options(**CSV_FORMAT).options(multiLine=True, lineSep=line_end, enforceSchema=False)
    if broken is None:
        return reader.schema(st).option("mode", "FAILFAST").csv(path)
    with_text = StructType([*st.fields, StructField(broken, StringType())])
    return reader.schema(with_text).option("columnNameOfCorruptRecord", broken).csv(path)


def csv_sink(df: DataFrame, path: str, partition_by: Iterable[str] = (), single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header row and no index column, for ``csv_scan``; returns the path written.

    ``single_file`` collapses the output to one part file for small report tables (a pick sheet); large tables
    keep one file per partition.
    """
    out = df.coalesce(1) if single_file else df
    writer = out.write.mode("overwrite").options(**CSV_FORMAT)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.csv(path)
    return path


def write_table(df: DataFrame, path: str, partition_by: Iterable[str] = (), mode: str = "overwrite") -> str:
    """Write a Parquet table, optionally partitioned, and return its path."""
    writer = df.write.mode(mode)
    cols = list(partition_by)
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(path)
    return path


def _is_missing_path(err: AnalysisException) -> bool:
    cond = None
    for getter in ("getCondition", "getErrorClass"):
        fn = getattr(err, getter, None)
        if fn is not None:
            cond = fn()
            if cond:
                break
    if cond:
        return cond == "PATH_NOT_FOUND"
    return "Path does not exist" in str(err)


def optional_source(spark: SparkSession, path: str, schema: StructType | str, fmt: str = "parquet") -> DataFrame:
    """Read an optional input; a path that does not exist gives a typed empty table.

    Only a missing path is tolerated: an unreadable file or a column of the wrong type still fails the job.
    """
    st = _schema(schema)
    try:
        df = spark.read.schema(st).format(fmt).load(path)
        # Resolve the file listing now, so that a missing path is detected here and not later.
        df.inputFiles()
    except AnalysisException as err:
        if _is_missing_path(err):
            return spark.createDataFrame([], st)
        raise
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in st.fields])


def partition_scan(
    spark: SparkSession, path: str, schema: StructType | str, column: str, values: Iterable
) -> DataFrame:
    """Read only the rows whose ``column`` is in ``values``.

    The predicate is an ``IN`` filter on the scan, so a table partitioned by ``column`` is pruned to the
    listed folders and an unpartitioned Parquet table skips row groups by their statistics. An empty list
    reads nothing.
    """
    vals = list(values)
    df = spark.read.schema(_schema(schema)).parquet(path)
    return df.where(F.col(column).isin(vals) if vals else F.lit(False))


def report_bundle(spark: SparkSession, tables: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Save several report tables as one named set (one Parquet folder each) and return a manifest.

    The manifest has one row per table with its name, location and row count (read back from the written
    files, so the tables are not computed twice).
    """
    rows = []
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        df.write.mode("overwrite").parquet(target)
        rows.append((name, target, spark.read.parquet(target).count()))
    schema = StructType(
        [StructField("table", StringType()), StructField("path", StringType()), StructField("rows", LongType())]
    )
    return spark.createDataFrame(rows, schema)


def _versions(spark: SparkSession, path: str) -> dict[int, str]:
    """Folders of the versions of a published table by number, half-written ones included."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return {int(n[1:]): f"{path}/{n}" for n in names if n[0] == "v" and n[1:].isdecimal()}


def published(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table published at ``path``; None if there is none."""
    for _, folder in sorted(_versions(spark, path).items(), reverse=True):
        if path_exists(spark, folder):
            return spark.read.parquet(folder)
    return None


def publish(df: DataFrame, path: str, partition_by: Iterable[str] = ()) -> DataFrame:
    """Write ``df`` as the next version of the table at ``path`` and return it, read back.

    No version is ever overwritten: a stopped write leaves the version before it in force, a rerun writes a
    whole new one, and readers of an older one are not disturbed. Old versions are left for the table's
    owner to remove.
    """
    spark = df.sparkSession
    target = f"{path}/v{max(_versions(spark, path), default=0) + 1:06d}"
    write_table(df, target, partition_by, mode="errorifexists")
    return spark.read.schema(df.schema).parquet(target).select(*df.columns)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completely written table lies at ``path``.

    Spark puts the file ``_SUCCESS`` into a folder when the write is committed, so a folder that a stopped job
    left half-written counts as absent.
    """
    mark = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)
