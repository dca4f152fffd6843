"""Connected components of large graphs by alternating large-star and small-star contraction.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014): each round rewires every
node to the smallest node of its neighbourhood; the graph becomes a set of stars, one per component,
centred on the component's smallest node, after O(log^2 n) rounds whatever the component's diameter (a
long winding region does not need one round per step of its length, as label propagation would).

Each round is a few grouped aggregations and joins keyed by (group, node). The edge table is written to
the shared checkpoint folder every round, so lineage stays short and a lost executor recomputes at most
one round. Convergence is detected by an unchanged edge set (count and order-free checksum).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rounds after which the contraction is declared not to converge (never reached in practice:
# the bound is polylogarithmic in the component size).
MAX_ROUNDS = 200


def _symmetric(edges: DataFrame, keys: list[str]) -> DataFrame:
    return edges.unionByName(edges.select(*keys, F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect every strictly larger neighbour v of u to the smallest node of u's closed neighbourhood."""
    both = _symmetric(edges, keys)
    m = both.groupBy(*keys, "u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where(F.col("v") > F.col("u")).join(m, [*keys, "u"]).select(
        *keys, F.col("v").alias("u"), F.col("m").alias("v")
    ).distinct()


def _small_star(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Connect u and every smaller neighbour of u to the smallest of them."""
    both = _symmetric(edges, keys)
    smaller = both.where(F.col("v") < F.col("u"))
    m = smaller.groupBy(*keys, "u").agg(F.min("v").alias("m"))
    linked = smaller.join(m, [*keys, "u"]).select(*keys, F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select(*keys, "u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def _signature(edges: DataFrame, keys: list[str]) -> tuple:
    row = edges.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*keys, "u", "v").cast("decimal(38,0)")).alias("h"),
    ).first()
    return (row["n"], row["h"])


def connected_components(edges: DataFrame, group: Sequence[str] = (), max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Component label of every node that has an edge: (group..., node, component).

    ``edges`` has the ``group`` columns and ``u``, ``v`` (node ids, comparable; edges never cross groups).
    The label is the smallest node of the component. Nodes without edges are not listed; they are
    components of their own. Requires the session's checkpoint folder.
    """
    keys = list(group)
    current = edges.select(*keys, F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct().checkpoint()
    sig = _signature(current, keys)
    for _ in range(max_rounds):
        nxt = _small_star(_large_star(current, keys), keys).checkpoint()
        new_sig = _signature(nxt, keys)
        current = nxt
        if new_sig == sig:
            break
        sig = new_sig
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Converged: every edge joins a node to its component's smallest node.
    leaves = current.select(*keys, F.col("u").alias("node"), F.col("v").alias("component"))
    centres = current.select(*keys, F.col("v").alias("node"), F.col("v").alias("component"))
    return leaves.unionByName(centres).groupBy(*keys, "node").agg(F.min("component").alias("component"))
