import os
import shutil

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldbook.plans import matchups, price_impact
from fieldbook.sources.tables import read_table
from fieldbook.streaming import team_form_stream as tfs
from fieldbook.streaming import trades_stream as ts
from tests.compare import assert_same


def _split_files(df, folder, parts, order=None):
    """Write ``df`` as ``parts`` files, each holding one slice (by ``order`` if given, else by a hash)."""
    key = F.col(order) if order else F.xxhash64(*df.columns)
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"part{i:02d}")
        )
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def _deliver(src_dirs, dst):
    """Copy staged part files into the watched folder, as a feed would deliver them."""
    os.makedirs(dst, exist_ok=True)
    for d in src_dirs:
        for name in os.listdir(d):
            if name.endswith(".parquet"):
                shutil.copy(os.path.join(d, name), os.path.join(dst, os.path.basename(d) + "-" + name))


def test_team_form_stream_equals_batch_across_batches_and_restart(spark, sf001, tmp_out):
    plays = read_table(spark, sf001, "plays")
    staged = _split_files(plays, os.path.join(tmp_out, "staged"), 6)
    feed = os.path.join(tmp_out, "feed")
    out = os.path.join(tmp_out, "out")
    _deliver(staged[:3], feed)
    tfs.team_form_stream(spark, feed, out, files_per_batch=1)
    _deliver(staged[3:], feed)
    got = tfs.team_form_stream(spark, feed, out, files_per_batch=2)
    want = matchups.team_form(plays).toPandas()
    assert_same(got.select(*matchups.PANEL_COLUMNS), want, ["team", "season", "week"], rel=1e-9)


def test_trades_stream_equals_batch(spark, sf001, tmp_out):
    trades = read_table(spark, sf001, "trades")
    staged = _split_files(trades, os.path.join(tmp_out, "staged"), 5, order="received_at")
    feed = os.path.join(tmp_out, "feed")
    out = os.path.join(tmp_out, "out")
    _deliver(staged[:2], feed)
    ts.trades_stream_ingest(spark, feed, out, files_per_batch=1)
    _deliver(staged[2:], feed)
    got = ts.trades_stream_ingest(spark, feed, out, files_per_batch=1)
    want, quarantine = price_impact.trades_ingest(trades)
    assert_same(got, want.toPandas(), ["trade_id"])
    q = ts.streamed_quarantine(spark, out)
    assert q.count() == quarantine.count() == q.select("trade_id").distinct().count()


def test_stopped_batch_is_neither_lost_nor_doubled(spark, sf0001, tmp_out, monkeypatch):
    """The first batch stops after its prints are written, in a folder that also lost its end mark; then it is run again."""
    trades = read_table(spark, sf0001, "trades")
    feed, out = os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "out")
    _deliver(_split_files(trades, os.path.join(tmp_out, "staged"), 3, order="received_at"), feed)
    write = ts.write_batch

    def stop_half_way(batch, batch_id, base):
        write(batch, batch_id, base)
        os.remove(os.path.join(base, "prints", f"batch={batch_id}", "_SUCCESS"))
        raise RuntimeError("stopped")

    monkeypatch.setattr(ts, "write_batch", stop_half_way)
    with pytest.raises(StreamingQueryException):
        ts.trades_stream_ingest(spark, feed, out, files_per_batch=1)
    monkeypatch.setattr(ts, "write_batch", write)
    got = ts.trades_stream_ingest(spark, feed, out, files_per_batch=1)
    assert_same(got, price_impact.trades_ingest(trades)[0].toPandas(), ["trade_id"])


def test_trades_stream_without_prints(spark, tmp_out):
    os.makedirs(os.path.join(tmp_out, "feed"))
    got = ts.trades_stream_ingest(spark, os.path.join(tmp_out, "feed"), os.path.join(tmp_out, "out"))
    assert got.columns == price_impact.CLEAN_COLUMNS and got.count() == 0


@pytest.mark.parametrize("files", [1, 3])
def test_streams_read_tables_of_one_file_and_folders_of_files(spark, sf0001, tmp_out, files):
    for name in ("plays", "trades"):
        table, staged = os.path.join(tmp_out, f"{name}.parquet"), os.path.join(tmp_out, "staged", name)
        read_table(spark, sf0001, name).repartition(files).write.parquet(table if files > 1 else staged)
        if files == 1:
            shutil.copy(next(os.path.join(staged, f) for f in os.listdir(staged) if f.endswith(".parquet")), table)
    panel = tfs.team_form_stream_job(spark, tmp_out).select(*matchups.PANEL_COLUMNS)
    assert_same(panel, matchups.team_form(read_table(spark, sf0001, "plays")).toPandas(), ["team", "season", "week"], rel=1e-9)
    trades = price_impact.trades_ingest(read_table(spark, sf0001, "trades"))[0].toPandas()
    assert len(trades)
    assert_same(ts.trades_stream_ingest_job(spark, tmp_out), trades, ["trade_id"])
