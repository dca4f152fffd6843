"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

Vectors are packed into R-trees by sorting and tiling: rows are cut into slabs by their first coordinate, each
slab by the next one, and so on down to leaves. The box around a node bounds the inner product of an anchor
with any row in it, coordinate by coordinate. A search keeps the nodes in a queue, the highest bound first, and
drops a node for all anchors whose score window it misses, or whose last kept score it can't reach.

Trees are built where their rows lie. Anchors visit all trees in blocks of bounded size, first for their
positives, then for the negatives that the scores of these positives allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import count
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldbook.llm.rows import matrix_of
from fieldbook.session import scratch_path

# Rows of one tree, rows of a leaf, children of a node.
TREE_ROWS, LEAF_ROWS, CHILDREN = 65_536, 256, 16
# Anchors that travel to the trees together, and searches that a tree serves side by side.
BLOCK_ANCHORS, SEARCHES = 20_000, 2_048
FOUND = "search long, id long, score long"
MINED = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass
class Searches:
    """Searches for the ``most`` best rows with a score from ``low`` to ``high`` and the label, or another one."""

    x: np.ndarray
    own: np.ndarray
    label: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    most: int


def tile_order(x: np.ndarray, leaf: int) -> np.ndarray:
    """Row numbers in the order of a packed R-tree: every ``leaf`` rows in turn are near each other."""
    slabs = [np.arange(len(x))]
    for at in range(x.shape[1]):
        leaves = -(-max(map(len, slabs), default=0) // leaf)
        if leaves <= 1:
            break
        parts = max(2, round(leaves ** (1 / (x.shape[1] - at))))
        cut = []
        for slab in slabs:
            slab = slab[np.argsort(x[slab, at], kind="stable")]
            size = -(-len(slab) // leaf // parts) * leaf or leaf
            cut += [slab[i : i + size] for i in range(0, len(slab), size)]
        slabs = cut
    return np.concatenate(slabs)


def _exact_type(a: np.ndarray, b: np.ndarray) -> type:
    """The fastest type in which every inner product of whole-numbered rows of ``a`` and ``b`` is exact."""
    greatest = [np.sqrt((m.astype(float) ** 2).sum(axis=1).max(initial=0)) for m in (a, b)]
    bound = greatest[0] * greatest[1] * 1.01
    return np.float32 if bound < 2**24 else np.float64 if bound < 2**53 else np.int64


class Tree:
    """A packed R-tree over whole-numbered vectors with their ids and labels."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, x: np.ndarray):
        order = tile_order(x, LEAF_ROWS)
        self.ids, self.labels, self.x = ids[order], labels[order], x[order]
        starts = np.arange(0, len(x), LEAF_ROWS)
        self.boxes = [(np.minimum.reduceat(self.x, starts), np.maximum.reduceat(self.x, starts))]
        while len(self.boxes[-1][0]) > 1:
            low, high = self.boxes[-1]
            starts = np.arange(0, len(low), CHILDREN)
            self.boxes.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def search(self, wanted: Searches, best: np.ndarray, part: slice) -> None:
        """Improve ``best``, the (score, id) of each search in falling order, for a part of the searches."""
        kind = _exact_type(wanted.x[part], self.x)
        q, x = wanted.x[part].astype(kind), self.x.astype(kind)
        up, down = np.maximum(q, 0), np.minimum(q, 0)
        low, high, own, label = (a[part] for a in (wanted.low, wanted.high, wanted.own, wanted.label))
        mine, number = best[part], count()
        top = len(self.boxes) - 1
        queue = [(0, next(number), top, 0, np.arange(len(q)), np.full(len(q), np.iinfo(np.int64).max))]
        while queue:
            _, _, level, node, who, reach = heappop(queue)
            least = np.maximum(low, mine[:, -1, 0])
            who = who[reach >= least[who]]  # a last kept score may have risen since the node was queued
            if not len(who):
                continue
            if level:
                children = slice(node * CHILDREN, (node + 1) * CHILDREN)
                lows, highs = (b[children].astype(kind).T for b in self.boxes[level - 1])
                most = (up[who] @ highs + down[who] @ lows).astype(np.int64)
                fewest = up[who] @ lows + down[who] @ highs
                open_ = (most >= least[who, None]) & (fewest <= high[who, None])
                for child in np.flatnonzero(open_.any(axis=0)).tolist():
                    some = open_[:, child]
                    bound = most[some, child]
                    heappush(queue, (-int(bound.max()), next(number), level - 1, children.start + child, who[some], bound))
                continue
            rows = slice(node * LEAF_ROWS, (node + 1) * LEAF_ROWS)
            scores = q[who] @ x[rows].T
            at, row = np.nonzero((scores >= least[who, None]) & (scores <= high[who, None]))
            found, ids = who[at], self.ids[rows][row]
            fits = ((self.labels[rows][row] == label[found]) == wanted.same_label) & (ids != own[found])
            found, ids, scores = found[fits], ids[fits], scores[at[fits], row[fits]].astype(np.int64)
            if len(found):
                keep_best(mine, found, scores, ids)


def keep_best(best: np.ndarray, found: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge new (score, id) of the searches ``found`` into ``best``: higher scores first, then smaller ids."""
    most = best.shape[1]
    touched = np.unique(found)
    at = np.concatenate([np.repeat(touched, most), found])
    pairs = np.concatenate([best[touched].reshape(-1, 2), np.column_stack([scores, ids])])
    order = np.lexsort([pairs[:, 1], -pairs[:, 0], at])
    first = np.searchsorted(at[order], touched)
    best[touched] = pairs[order[first[:, None] + np.arange(most)]]


def search_rows(rows: DataFrame, wanted: Searches) -> DataFrame:
    """search (its number), id and score of the best rows for each search, over all ``rows`` (id, label, x)."""
    sent = rows.sparkSession.sparkContext.broadcast(wanted)
    nothing = np.iinfo(np.int64).min + 1

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = sent.value
        best = np.full((len(wanted.own), wanted.most, 2), nothing)
        held: list[tuple[np.ndarray, ...]] = []

        def visit() -> None:
            tree = Tree(*(np.concatenate(c) for c in zip(*held, strict=True)))
            held.clear()
            for at in range(0, len(best), SEARCHES):
                tree.search(wanted, best, slice(at, at + SEARCHES))

        for batch in batches:
            for at in range(0, batch.num_rows, TREE_ROWS):
                some = batch.slice(at, TREE_ROWS)
                if held and sum(len(h[0]) for h in held) + some.num_rows > TREE_ROWS:
                    visit()
                held.append((some["id"].to_numpy(), some["label"].to_numpy(), matrix_of(some["x"])))
        if held:
            visit()
        search, place = np.nonzero(best[:, :, 0] > nothing)
        score, id_ = best[search, place].T
        yield pa.RecordBatch.from_arrays([pa.array(search), pa.array(id_), pa.array(score)], ["search", "id", "score"])

    order = Window.partitionBy("search").orderBy(F.desc("score"), "id")
    found = rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(order))
    return found.where(F.col("rank") <= wanted.most)


def _columns(df: DataFrame) -> dict[str, np.ndarray]:
    """A table of bounded size as arrays; an array column as a matrix."""
    table = df.toArrow().combine_chunks()
    return {
        name: matrix_of(table[name].combine_chunks()) if pa.types.is_list(table[name].type) else table[name].to_numpy()
        for name in table.column_names
    }


def mine_hard_negatives(
    rows: DataFrame, every: int, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90)
) -> DataFrame:
    """Hard negatives of each anchor and positive; ``rows`` has id, label (long) and x (array of long).

    Anchors are the rows whose id ``every`` divides. An anchor's positives are the best other rows of its label,
    by inner product; a positive's negatives are the best rows of other labels whose score lies within ``percent``
    of the positive's. Equal scores come by id. Rows with a null in any column take no part, and of rows with the
    same id the least one does. An anchor without positives or negatives has no rows, nor has an empty table.
    """
    spark = rows.sparkSession
    out = scratch_path(spark, f"hard-negatives-{uuid4().hex}")
    single = rows.na.drop().groupBy("id").agg(F.min(F.struct("label", "x")).alias("row")).select("id", "row.*")
    single.repartitionByRange(F.get("x", F.lit(0)), "id").write.parquet(f"{out}/rows")
    packed = spark.read.parquet(f"{out}/rows")
    anchors = packed.where(F.col("id") % every == 0)
    blocks = -(-anchors.count() // BLOCK_ANCHORS)
    for block in range(blocks):
        a = _columns(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block))
        n = len(a["id"])
        low, high = np.full(n, np.iinfo(np.int64).min + 2), np.full(n, np.iinfo(np.int64).max)
        found = search_rows(packed, Searches(a["x"], a["id"], a["label"], low, high, True, positives))
        p = _columns(found.select("search", "id", "score"))
        score, of = p["score"], p["search"]
        low, high = -(-percent[0] * score // 100), percent[1] * score // 100
        p |= {"anchor_id": a["id"][of]}
        wanted = Searches(a["x"][of], a["id"][of], a["label"][of], low, high, False, negatives)
        pairs = spark.createDataFrame(
            pa.table({"search": np.arange(len(of)), "anchor_id": p["anchor_id"], "positive_id": p["id"], "positive_score": score})
        )
        mined = search_rows(packed, wanted).withColumnsRenamed({"id": "negative_id", "score": "negative_score"})
        mined.join(F.broadcast(pairs), "search").selectExpr(*(c.split()[0] for c in MINED.split(", "))).write.parquet(
            f"{out}/mined/{block}"
        )
    if not blocks:
        return spark.createDataFrame([], MINED)
    return spark.read.schema(MINED).parquet(*(f"{out}/mined/{block}" for block in range(blocks)))
