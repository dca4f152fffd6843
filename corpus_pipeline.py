"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, folder), works on all that its predecessor kept, and returns a table that is
written before the next stage reads it, so that a stage can be run again by itself.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from fieldbook.llm.decontamination import without_benchmark_items
from fieldbook.llm.mixing import mixed
from fieldbook.llm.near_duplicates import drop_near_duplicates
from fieldbook.llm.quality import good_documents
from fieldbook.llm.repeated_passages import without_repeated_passages
from fieldbook.llm.rows import limit_batches, read_documents
from fieldbook.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    limit_batches(spark)
    return good_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    limit_batches(spark)
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur more than once; one that loses all its words goes."""
    limit_batches(spark)
    cut = without_repeated_passages(docs)
    n_words, n_removed = cut.columns[-2:]
    return cut.where((cut[n_removed] == 0) | (cut[n_removed] < cut[n_words])).select(*docs.columns)


def drop_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    limit_batches(spark)
    return without_benchmark_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The mixture: each document as often as its source's target asks for."""
    return mixed(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_copies),
    ("repeated_passages", cut_repeats),
    ("decontamination", drop_benchmarks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each result below the checkpoint folder."""
    out = scratch_path(spark, f"corpus-{uuid4().hex}")
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
