"""Team form maintained from the play feed read as a stream.

The weekly metrics are means, so the stream keeps, per (side, season, team, week), the sums and counts
behind each mean in Spark's state store (a streaming aggregation in complete mode). Every micro-batch
emits the whole, small aggregate table; the rolling form is recomputed from it with the batch code and
the panel table is replaced. Because the state holds sums rather than finished rows, a play arriving
late (after later weeks) updates its own week and, through the recomputed window, the rolling values of
the following weeks. Nothing is dropped for lateness, and the result does not depend on arrival order
or batch size.

Progress (source offsets and aggregation state) lives in the checkpoint folder, so a restarted query
resumes where it stopped: no play is lost or counted twice. Republishing a batch overwrites the panel
with the same content.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldbook.functions.numbers import nan_to_null
from fieldbook.plans.matchups import _ROLE, team_form_from_metrics
from fieldbook.session import scratch_path
from fieldbook.sources.tables import schema_of, stream_path

# Metric name -> (value summed, condition under which a play counts toward it).
_SUMS = {
    "m_epa": lambda epa: epa,
    "m_pass_epa": lambda epa: F.when(F.col("pass") == 1, epa),
    "m_rush_epa": lambda epa: F.when(F.col("rush") == 1, epa),
    "m_success": lambda epa: F.col("success").cast("double"),
    "m_explosive": lambda epa: (epa > 0.5).cast("double"),
    "m_third": lambda epa: F.col("third_down_converted").cast("double"),
    "m_red_zone": lambda epa: F.when(F.col("yardline_100") <= 20, epa),
    "m_pressure": lambda epa: ((F.col("qb_hit") == 1) | (F.col("sack") == 1)).cast("double"),
}


def side_sums(plays: DataFrame) -> DataFrame:
    """Per (side, season, team, week): sum and count of every metric's values (a streaming aggregate)."""
    epa = nan_to_null("epa")
    roles = F.explode(F.array(*[F.struct(F.lit(s).alias("side"), F.col(c).alias("team")) for s, c in _ROLE.items()]))
    rows = plays.select(roles.alias("r"), "*").select("r.side", "r.team", "*").drop("r").withColumn("epa", epa)
    kept = rows.where(F.col("epa").isNotNull() & F.col("team").isNotNull())
    aggs = []
    for name, value in _SUMS.items():
        v = value(F.col("epa"))
        aggs += [F.sum(v).alias(f"{name}_sum"), F.count(v).alias(f"{name}_n")]
    return kept.groupBy("side", "season", "team", "week").agg(*aggs)


def metrics_from_sums(sums: DataFrame) -> DataFrame:
    """The per-side weekly means from their sums and counts (NULL where nothing was counted)."""
    return sums.select(
        "side", "season", "team", "week",
        *[F.when(F.col(f"{m}_n") > 0, F.col(f"{m}_sum") / F.col(f"{m}_n")).alias(m) for m in _SUMS],
    )


def start_team_form_stream(
    spark: SparkSession,
    source_dir: str,
    panel_path: str,
    checkpoint: str,
    file_glob: str = "*.parquet",
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the stream over play files in ``source_dir``; returns the ``StreamingQuery``.

    Each micro-batch replaces the panel table at ``panel_path``. With ``available_now`` the query
    processes what is there (in batches of ``files_per_batch`` files) and stops.
    """
    reader = spark.readStream.schema(schema_of("plays")).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    plays = reader.parquet(source_dir)

    def publish(batch: DataFrame, batch_id: int) -> None:
        panel = team_form_from_metrics(metrics_from_sums(batch))
        panel.write.mode("overwrite").parquet(panel_path)

    writer = (
        side_sums(plays).writeStream.outputMode("complete").foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def team_form_stream(spark: SparkSession, source_dir: str, out_dir: str, file_glob: str = "*.parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """Consume all available play files, then return the published panel."""
    base = out_dir.rstrip("/")
    query = start_team_form_stream(
        spark, source_dir, f"{base}/panel", f"{base}/checkpoint", file_glob, files_per_batch
    )
    query.awaitTermination()
    return spark.read.parquet(f"{base}/panel")


def team_form_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """The panel streamed from the plays of a data folder, kept under the checkpoint folder."""
    out = scratch_path(spark, "team_form_stream", hashlib.md5(root.encode()).hexdigest()[:12])
    return team_form_stream(spark, stream_path(root, "plays"), out)
