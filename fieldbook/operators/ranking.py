"""Row numbers over a whole table without funnelling it through one task.

``row_number()`` over an unpartitioned window moves every row into a single task. Here rows are range
partitioned on the sort key (Spark samples the key to choose the boundaries) and sorted within their range, where
their place is their number. It is offset by the counts of all earlier ranges: a small table of one row per range,
broadcast back. So the rows are shuffled once. The sort key must be unique (add a tie-breaking key), so that equal
values cannot pile into one range.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.session import checkpoint_dir

# ``monotonically_increasing_id`` counts a partition's rows in its lower bits.
_ROW_BITS = 33


def global_row_number(df: DataFrame, order: Sequence[Column | str], name: str = "i", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1..n in the order of ``order`` (ascending, NULLs first as in ``orderBy``).

    The sorted rows are checkpointed once, so that numbers and sizes of ranges agree. The result's partitions are
    the ranges, in order.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n_parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    sizes = ranged.groupBy(F.shiftright("_at", _ROW_BITS).alias("_range")).count()
    before = F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    offsets = F.broadcast(sizes.select("_range", F.coalesce(before, F.lit(0)).alias("_offset")))
    local = F.col("_at").bitwiseAND((1 << _ROW_BITS) - 1)
    joined = ranged.withColumn("_range", F.shiftright("_at", _ROW_BITS)).join(offsets, "_range")
    return joined.withColumn(name, F.col("_offset") + local + 1).drop("_range", "_offset", "_at")


def neighbour_correlation(ranked: DataFrame, group: str, value: str, number: str = "i") -> float | None:
    """Correlation of each row's ``value`` with the next row's, over neighbours of the same ``group`` (an integer).

    ``ranked`` comes from ``global_row_number``. Each task adds up the products of its own neighbours and hands on its
    first and last row, so that pairs across two ranges count too.
    """

    def moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.array([len(x), x.sum(), y.sum(), x @ x, y @ y, x @ y])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, first, last = np.zeros(6), None, None
        for batch in batches:
            if batch.num_rows:
                i, g, v = (batch[c].to_numpy() for c in (number, group, value))
                if last is not None:
                    i, g, v = (np.append(old, new) for old, new in zip(last, (i, g, v), strict=True))
                first = first or (i[0], g[0], v[0])
                same = g[1:] == g[:-1]
                total += moments(v[:-1][same], v[1:][same])
                last = i[-1], g[-1], v[-1]
        if first:
            row = [*total, *first, *last]
            yield pa.RecordBatch.from_arrays([pa.array([row], pa.list_(pa.float64()))], ["found"])

    rows = ranked.select(F.col(number).cast("double"), F.col(group).cast("double"), F.col(value).cast("double"))
    found = sorted((r["found"] for r in rows.mapInArrow(run, "found array<double>").collect()), key=lambda r: r[6])
    total = sum((np.array(r[:6]) for r in found), np.zeros(6))
    for one, other in zip(found, found[1:], strict=False):
        if one[10] == other[7]:
            total += moments(np.array(one[11:]), np.array(other[8:9]))
    n, x, y, xx, yy, xy = total
    spread = (n * xx - x * x) * (n * yy - y * y)
    return float((n * xy - x * y) / np.sqrt(spread)) if n > 1 and spread > 0 else None
