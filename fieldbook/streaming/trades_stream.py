"""Trade cleaning over prints read as a stream.

The stream remembers which trade ids it has seen, so a resend adds nothing, however late it comes, and no batch
reads what earlier ones wrote. There is no watermark: a print received hours or days late is still taken. Each batch
is checked by the batch rules and written to folders of its own, which a replay after a failure writes anew. The
large-trade flag depends on the median over all prints, so it is set when the table is read.

Ids are kept in the state store; for long histories, choose Spark's RocksDB store, which keeps them on disk.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fieldbook.plans.price_impact import CLEAN_COLUMNS, MEASURES, checked_prints, dropped_prints, kept_prints, with_treatment
from fieldbook.session import scratch_path
from fieldbook.sources.files import optional_source
from fieldbook.sources.tables import schema_of, stream_path

_MEASURES = ", ".join(f"{m} double" for m in MEASURES)
PRINTS = f"trade_id bigint, symbol string, venue string, ts timestamp, {_MEASURES}"
QUARANTINE = f"trade_id bigint, symbol string, venue string, ts_text string, {_MEASURES}, received_at timestamp, reason string"


def write_batch(batch: DataFrame, batch_id: int, base: str) -> None:
    """Write a batch of new prints: the valid ones, and the others with the reason they were dropped."""
    checked = checked_prints(batch).persist()
    for name, rows in (("prints", kept_prints(checked)), ("quarantine", dropped_prints(checked))):
        rows.write.mode("overwrite").parquet(f"{base}/{name}/batch={batch_id}")
    checked.unpersist()


def start_trades_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                        files_per_batch: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start the cleaning stream over print files in ``source_dir``.

    Under ``out_dir``: ``prints`` (valid prints), ``quarantine`` (rejected prints with a reason) and ``checkpoint``
    (progress and the ids seen).
    """
    base = out_dir.rstrip("/")
    reader = spark.readStream.schema(schema_of("trades")).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    new = reader.parquet(source_dir).dropDuplicates(["trade_id"])
    writer = new.writeStream.foreachBatch(lambda batch, batch_id: write_batch(batch, batch_id, base))
    writer = writer.option("checkpointLocation", f"{base}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def streamed_trades(spark: SparkSession, out_dir: str) -> DataFrame:
    """The cleaned table of all batches so far, with the large-trade flag from their median."""
    kept = optional_source(spark, f"{out_dir.rstrip('/')}/prints", PRINTS)
    return with_treatment(kept).select(*CLEAN_COLUMNS)


def streamed_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The dropped prints of all batches so far."""
    return optional_source(spark, f"{out_dir.rstrip('/')}/quarantine", QUARANTINE)


def trades_stream_ingest(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                         files_per_batch: int | None = None) -> DataFrame:
    """Consume all available print files, then return the cleaned table."""
    start_trades_stream(spark, source_dir, out_dir, file_glob, files_per_batch).awaitTermination()
    return streamed_trades(spark, out_dir)


def trades_stream_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned table streamed from the trades of a data folder, kept under the checkpoint folder."""
    out = scratch_path(spark, "trades_stream_ingest", hashlib.md5(root.encode()).hexdigest()[:12])
    return trades_stream_ingest(spark, stream_path(root, "trades"), out)
