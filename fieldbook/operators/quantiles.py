"""Exact quantiles of groups of any size, without any group's values in one buffer.

A first pass takes two values on either side of each quantile from a bounded sketch. A second pass counts the rows
below them, and keeps only the distinct values between them, a thousandth of the group or less, with their counts.
A running sum over these finds the values at the exact ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.functions.numbers import nan_to_null
from fieldbook.session import checkpoint_dir

# The sketch errs by at most one rank in this many; groups of up to that size are searched whole.
ACCURACY = 10_000
# Groups whose borders are sent to every task; with more, the rows are joined to them by a shuffle.
BROADCAST_GROUPS = 100_000


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float], aggregates: Sequence[Column] = ()
) -> DataFrame:
    """keys, ``aggregates`` and ``quantiles`` (an array in the order of ``probs``) of each group.

    A quantile is interpolated between the values at ranks around p(n - 1). NULL and NaN values are ignored; a group
    without others has null quantiles. A NULL key is a group of its own. Without keys there is exactly one row.
    """
    checkpoint_dir(df.sparkSession)
    x, margin = nan_to_null(F.col(value).cast("double")), 4 / ACCURACY
    near = F.array(*[F.lit(min(max(p + side * margin, 0.0), 1.0)) for p in probs for side in (-1, 1)])
    stats = [F.count(x).alias("_n"), F.min(x).alias("_min"), F.max(x).alias("_max"), F.percentile_approx(x, near, ACCURACY).alias("_near")]
    group = F.struct(*keys) if keys else F.lit(0)
    summed = df.groupBy(group.alias("_group")).agg(*stats, *aggregates) if keys else df.agg(*stats, *aggregates).withColumn("_group", group)
    summed = summed.checkpoint()

    whole = F.col("_n") <= ACCURACY
    position = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    parts = [
        F.struct(
            F.lit(j).alias("j"),
            F.when(whole, F.col("_min")).otherwise(F.col("_near")[2 * j]).alias("low"),
            F.when(whole, F.col("_max")).otherwise(F.col("_near")[2 * j + 1]).alias("high"),
            (F.floor(at) + 1).alias("rank"),
            (at - F.floor(at)).alias("share"),
        )
        for j, at in enumerate(position)
    ]
    borders = summed.where("_n > 0").select("_group", F.array(*parts).alias("_parts"))
    if not keys or summed.count() <= BROADCAST_GROUPS:
        borders = F.broadcast(borders)
    rows = df.select(group.alias("_group"), x.alias("_x")).where(F.col("_x").isNotNull()).join(borders, "_group")
    placed = rows.select("_group", "_x", F.explode(F.filter("_parts", lambda p: F.col("_x") <= p["high"])).alias("p"))
    counted = placed.groupBy(
        "_group", "p.j", "p.rank", "p.share", F.when(F.col("_x") >= F.col("p.low"), F.col("_x")).alias("_x")
    ).count()
    upto = F.sum("count").over(Window.partitionBy("_group", "j").orderBy(F.asc_nulls_first("_x")))
    ranked = counted.withColumn("_upto", upto)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_upto") >= rank) & (F.col("_upto") - F.col("count") < rank), F.col("_x")))

    low, high = at(F.col("rank")), at(F.col("rank") + 1)
    found = ranked.groupBy("_group", "j", "share").agg(low.alias("low"), high.alias("high"))
    between = F.when(F.col("share") > 0, F.col("low") + (F.col("high") - F.col("low")) * F.col("share")).otherwise(F.col("low"))
    listed = found.groupBy("_group").agg(F.array_sort(F.collect_list(F.struct("j", between.alias("q")))).alias("_found"))
    names = [c for c in summed.columns if not c.startswith("_")]
    return summed.join(listed, "_group", "left").select(
        *[F.col("_group")[k].alias(k) for k in keys], *names, F.col("_found")["q"].alias("quantiles")
    )
