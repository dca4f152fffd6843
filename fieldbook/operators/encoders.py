"""Categorical encoders fitted with one aggregation pass over all encoded columns.

Each encoder stacks the encoded columns into (column name, value) pairs and aggregates once, giving a
small per-value table (one row per distinct category value, per fold for out-of-fold encodings). The table
is attached to the rows in one step: when its size, counted first, is within ``MAP_LOOKUP_LIMIT`` entries
it becomes one row of maps (one map per encoded column) broadcast to every task, so the rows are neither
shuffled nor regrouped; a larger table is joined column by column instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _stacked(df: DataFrame, cols: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in cols]))
    return df.select(*extra, pairs.alias("_p")).select(*extra, "_p.name", "_p.value")


# Largest per-value table attached as broadcast maps rather than by joins.
MAP_LOOKUP_LIMIT = 1_000_000


def _map_key(value: Column, extra: Sequence[Column]) -> Column:
    if not extra:
        return value
    return F.struct(value.alias("k0"), *[e.alias(f"k{i + 1}") for i, e in enumerate(extra)])


def attach_lookup(rows: DataFrame, table: DataFrame, cols: Sequence[str], value_col: str, suffix: str,
                  key_extra: Sequence[str] = (), limit: int = MAP_LOOKUP_LIMIT) -> DataFrame:
    """For each column c, look up ``table``'s rows named c by (value = c, *key_extra) and add
    ``<c><suffix>`` from ``value_col``; a missing or unmatched value gives NULL.

    ``table`` must hold one row per (name, value, *key_extra). It is cached and counted; within ``limit``
    rows it is attached as one broadcast row of maps, beyond it by one left join per column.
    """
    table = table.persist()
    if table.count() > limit:
        return _attach_by_join(rows, table, cols, value_col, suffix, key_extra)
    entry = F.struct(
        _map_key(F.col("value"), [F.col(k) for k in key_extra]).alias("k"), F.col(value_col).alias("v")
    )
    maps = table.where(F.col("value").isNotNull()).agg(
        *[F.map_from_entries(F.collect_list(F.when(F.col("name") == c, entry))).alias(f"_map_{c}") for c in cols]
    )
    out = rows.join(F.broadcast(maps), how="inner")
    looked = [
        F.try_element_at(F.col(f"_map_{c}"), _map_key(F.col(c), [F.col(k) for k in key_extra])).alias(f"{c}{suffix}")
        for c in cols
    ]
    return out.select(*rows.columns, *looked)


def _attach_by_join(rows: DataFrame, table: DataFrame, cols: Sequence[str], value_col: str, suffix: str,
                    key_extra: Sequence[str]) -> DataFrame:
    out = rows
    for c in cols:
        part = table.where(F.col("name") == c).select(
            F.col("value").alias(c), *key_extra, F.col(value_col).alias(f"{c}{suffix}")
        )
        out = out.join(part, [c, *key_extra], "left")
    return out


def frequency_table(train: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(name, value, freq): each value's share of the training rows where its column is not NULL."""
    stacked = _stacked(train, cols).where(F.col("value").isNotNull())
    counts = stacked.groupBy("name", "value").count()
    totals = counts.groupBy("name").agg(F.sum("count").alias("total"))
    return counts.join(totals, "name").select("name", "value", (F.col("count") / F.col("total")).alias("freq"))


def frequency_encode(train: DataFrame, df: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns of ``df`` plus ``<col>_freq`` for each encoded column (NULL if unseen or NULL)."""
    table = frequency_table(train, cols)
    rows = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols if c not in keep])
    out = attach_lookup(rows, table, cols, "freq", "_freq")
    return out.select(*keep, *[f"{c}_freq" for c in cols])


def target_oof_table(df: DataFrame, cols: Sequence[str], target: str, fold: str) -> DataFrame:
    """(name, value, fold, enc): the mean ``target`` over the other folds' rows with the value."""
    stacked = _stacked(df, cols, [fold, target]).where(F.col("value").isNotNull())
    per_fold = stacked.groupBy("name", "value", fold).agg(
        F.sum(target).alias("s"), F.count(target).alias("n")
    )
    w = Window.partitionBy("name", "value")
    return per_fold.select(
        "name", "value", fold,
        F.try_divide(F.sum("s").over(w) - F.col("s"), (F.sum("n").over(w) - F.col("n")).cast("double")).alias("enc"),
    )


def target_apply_table(train: DataFrame, cols: Sequence[str], target: str) -> DataFrame:
    """(name, value, enc): the mean ``target`` over all training rows with the value."""
    stacked = _stacked(train, cols, [target]).where(F.col("value").isNotNull())
    return stacked.groupBy("name", "value").agg(F.avg(target).alias("enc"))


def category_fold_stats(df: DataFrame, cols: Sequence[str], target: str, fold: str) -> DataFrame:
    """(name, value, fold, rows, s, n): per category value and fold, the rows holding the value and the
    sum and count of non-NULL ``target``. The frequency, out-of-fold and full-data target tables all
    follow from it (``encoding_tables``), so one aggregation fits all three."""
    stacked = _stacked(df, cols, [fold, target]).where(F.col("value").isNotNull())
    return stacked.groupBy("name", "value", fold).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(target).alias("s"), F.count(target).alias("n")
    )


def encoding_tables(stats: DataFrame, fold: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(frequency, out-of-fold target, full-data target) tables from ``category_fold_stats``, shaped as
    ``frequency_table``, ``target_oof_table`` and ``target_apply_table`` return them."""
    stats = stats.persist()
    per_value = stats.groupBy("name", "value").agg(
        F.sum("rows").alias("c"), F.sum("s").alias("S"), F.sum("n").alias("N")
    )
    w_name = Window.partitionBy("name")
    freq = per_value.select(
        "name", "value", (F.col("c") / F.sum("c").over(w_name)).alias("freq")
    )
    apply = per_value.select("name", "value", F.try_divide(F.col("S"), F.col("N").cast("double")).alias("enc"))
    w = Window.partitionBy("name", "value")
    oof = stats.select(
        "name", "value", fold,
        F.try_divide(F.sum("s").over(w) - F.col("s"), (F.sum("n").over(w) - F.col("n")).cast("double")).alias("enc"),
    )
    return freq, oof, apply


def target_encode_oof(df: DataFrame, cols: Sequence[str], target: str, fold: str, keep: Sequence[str]) -> DataFrame:
    """``<col>_target``: the mean ``target`` over rows of other folds with the same value.

    One (name, value, fold) aggregate gives every fold's sums; the other folds' mean is
    (S - S_fold) / (N - N_fold), NULL when no other fold has the value. A row's own target never enters
    its own encoding.
    """
    table = target_oof_table(df, cols, target, fold)
    rows = df.select(*keep, *([fold] if fold not in keep else []), *[F.col(c).cast("string").alias(c) for c in cols])
    out = attach_lookup(rows, table, cols, "enc", "_target", [fold])
    return out.select(*keep, *([fold] if fold not in keep else []), *[f"{c}_target" for c in cols])


def target_encode_apply(train: DataFrame, df: DataFrame, cols: Sequence[str], target: str, keep: Sequence[str]) -> DataFrame:
    """``<col>_target``: mean ``target`` over training rows with the value; the training mean otherwise."""
    table = target_apply_table(train, cols, target)
    overall = train.agg(F.avg(target).alias("_overall"))
    rows = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    out = attach_lookup(rows, table, cols, "enc", "_target").join(F.broadcast(overall), how="inner")
    return out.select(*keep, *[F.coalesce(F.col(f"{c}_target"), F.col("_overall")).alias(f"{c}_target") for c in cols])


def label_codes(tables: Sequence[DataFrame], cols: Sequence[str]) -> DataFrame:
    """(name, value, code): distinct values of each column over all ``tables``, numbered from 0 in
    ascending code-point order (Spark compares strings by UTF-8 bytes, which is code-point order)."""
    stacked = None
    for t in tables:
        s = _stacked(t, cols)
        stacked = s if stacked is None else stacked.unionByName(s)
    distinct = stacked.distinct()
    return distinct.select(
        "name", "value", (F.dense_rank().over(Window.partitionBy("name").orderBy("value")) - 1).cast("int").alias("code")
    )


def label_encode(df: DataFrame, codes: DataFrame, cols: Sequence[str], keep: Sequence[str]) -> DataFrame:
    """Replace each column's string by its code (columns keep their names)."""
    rows = df.select(*keep, *[F.col(c).cast("string").alias(c) for c in cols])
    out = attach_lookup(rows, codes, cols, "code", "_code")
    return out.select(*keep, *[F.col(f"{c}_code").alias(c) for c in cols])
