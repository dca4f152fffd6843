"""Mixing sources to target weights by capped water-filling, with DataFrame functions only.

Each source has a weight and may be repeated at most ``max_epochs`` times. The words wanted are shared by
weight; a source whose share would need more repetitions is held at its maximum and the excess goes to the
others by weight. Sorted by (maximum / weight), the held sources come first, so running sums over the one
row per source give the fixed point of that exchange without a loop.

A source is then taken as whole repetitions of every document, plus a part of one more repetition: its
documents in the order of a seeded hash, up to the words still missing. Only sums per (source, hash range)
and the documents of the one range where the count runs out are put in order, so no source is sorted whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldbook.llm.rows import WORD, read_documents, row_key, unused_name
from fieldbook.session import checkpoint_dir

CYCLE = (5.0, 2.0, 1.0)
RANGE_BITS = 10


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """``sources`` with a ``weight``: the cycle's values in turn, by code point of the name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weights = F.array(*[F.lit(float(w)) for w in cycle])
    return sources.withColumn("weight", F.get(weights, (place % len(cycle)).cast("int")))


def water_fill(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Add ``target`` to rows of (source, source_size, weight): the words to take from each source.

    The targets sum to ``share`` times all sizes (or to ``max_epochs`` times, if that is less). A source
    without words has target 0.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1
    )

    def left(column: str, total: Column) -> Column:
        return total - F.coalesce(F.sum(column).over(before), F.lit(0.0))

    wanted = F.sum("source_size").over(everything) * F.lit(float(min(share, max_epochs)))
    held = F.col("limit") * left("weight", F.sum("weight").over(everything)) <= F.col("weight") * left("limit", wanted)
    filled = sources.withColumn("limit", limit).withColumns({"wanted": wanted, "held": held})
    free_words = F.col("wanted") - F.sum(F.when(F.col("held"), F.col("limit")).otherwise(0.0)).over(everything)
    free_weight = F.sum(F.when(F.col("held"), 0.0).otherwise(F.col("weight"))).over(everything)
    return filled.withColumn(
        "target", F.when(F.col("held"), F.col("limit")).otherwise(F.col("weight") * free_words / free_weight)
    ).drop("limit", "wanted", "held")


def _taken(docs: DataFrame, share: float, max_epochs: float, seed: int, cycle: tuple[float, ...]) -> DataFrame:
    checkpoint_dir(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"])
    sized = docs.select(
        *row_key(docs),
        "doc_id",
        "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        draw.alias("draw"),
        F.shiftrightunsigned(draw, 64 - RANGE_BITS).alias("range"),
    ).checkpoint()

    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("words"))
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = water_fill(cycled_weights(sources, cycle), share, max_epochs)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = targets.withColumn("whole", whole.cast("long")).withColumn(
        "rest", F.round(F.col("target") - F.col("whole") * F.col("source_size")).cast("long")
    )
    # The hash range in which a source's last repetition ends, and the words still missing there.
    running = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, 0)
    ends = (
        ranges.withColumn("upto", F.sum("words").over(running))
        .join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
        .where(F.col("upto") >= F.col("rest"))
        .groupBy("name", "source_size", "target", "whole", "rest")
        .agg(F.min(F.struct("range", (F.col("rest") - F.col("upto") + F.col("words")).alias("missing"))).alias("end"))
        .select("name", "source_size", "target", "whole", F.col("end.range").alias("last"), "end.missing")
    )
    joined = sized.join(ends, F.col("source").eqNullSafe(F.col("name")))
    inside = joined.where(F.col("range") != F.col("last")).withColumn(
        "part", F.when(F.col("range") < F.col("last"), F.col("size")).otherwise(F.lit(0).cast("long"))
    )
    order = Window.partitionBy("source").orderBy("draw", "key_a", "key_b").rowsBetween(Window.unboundedPreceding, -1)
    taken_before = F.coalesce(F.sum("size").over(order), F.lit(0))
    at_end = joined.where(F.col("range") == F.col("last")).withColumn(
        "part", F.least("size", F.greatest(F.col("missing") - taken_before, F.lit(0)))
    )
    return inside.unionByName(at_end).withColumn("taken", F.col("whole") * F.col("size") + F.col("part"))


def mix_plan(
    docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7, cycle: tuple[float, ...] = CYCLE
) -> DataFrame:
    """doc_id, size, source_size, target and taken (words the mix takes, repeats counted) of each document.

    A null or blank text has size 0 and adds nothing. Null sources form one source, which comes last.
    Repeated rows count each by themselves. The draw is a hash of the seed, the id and the text, so
    reruns agree. Other columns of ``docs`` are not read.
    """
    return _taken(docs, share, max_epochs, seed, cycle).select("doc_id", "size", "source_size", "target", "taken")


def mixed(
    docs: DataFrame, share: float = 1.5, max_epochs: float = 2.0, seed: int = 7, cycle: tuple[float, ...] = CYCLE
) -> DataFrame:
    """The mixture itself: a row of ``docs`` for each time it is taken, numbered by ``repetition`` from 1.

    The one document of a source at which the word count runs out is cut to its first words.
    """
    plan = _taken(docs, share, max_epochs, seed, cycle).where(F.col("taken") > 0)
    # Equal rows share a key: their takings are gathered and dealt out again by number.
    plan = plan.groupBy("key_a", "key_b", "size").agg(F.sum("taken").alias("taken"), F.count("*").alias("rows"))
    names = {c: unused_name(docs, c) for c in ("key_a", "key_b", "size", "taken", "rows", "repetition")}
    key_a, key_b = row_key(docs)
    keyed = docs.withColumns({names["key_a"]: key_a, names["key_b"]: key_b}).dropDuplicates(
        [names["key_a"], names["key_b"]]
    )
    joined = keyed.join(plan.withColumnsRenamed(names), [names["key_a"], names["key_b"]])
    size, taken, number = (F.col(names[c]) for c in ("size", "taken", "repetition"))
    left = taken - (number - 1) * size
    cut = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({WORD})")), 1, left.cast("int")), " ")
    text = F.when(left >= size, F.col("text")).otherwise(cut)
    return (
        joined.withColumn(names["repetition"], F.explode(F.sequence(F.lit(1).cast("long"), F.ceil(taken / size))))
        .withColumn("text", text)
        .select(*docs.columns, names["repetition"])
    )


def mix_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes of every document."""
    return mix_plan(read_documents(spark, folder))
