"""Hard negatives: rows of another label that score almost as high as a positive.

For an anchor and one of its positives, a useful negative scores high, but not
so high that its label is in doubt: its inner product with the anchor lies in a
window given by the positive's. An R-tree finds the best rows of each window.

The tree is packed by sort-tile-recursion: the table is cut into slabs of equal
size along the first coordinate, one task per slab; there each slab is cut along
the next coordinate, and so on down to leaves. Every node keeps the smallest and
largest value of each coordinate. These give an interval for the inner product
of any vector with all rows below the node. A queue opens the node with the
highest upper end first. Nodes are skipped if their interval misses all windows,
or if it lies strictly below the worst of the k rows that a window already has.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.llm.vector_tiles import (block_count, fast_and_exact, matrix, one_per_id, search_tiles, tile_count,
                                       whole_vectors)

LEAF_ROWS = 128
CHILDREN = 16
#: Bounds of a window without bounds.
LOWEST, HIGHEST = -(1 << 62), 1 << 62
FOUND = pa.schema([(c, pa.int64()) for c in (
    "query_id", "window", "positive_id", "positive_score", "row_id", "score")])


def packed_order(vectors: np.ndarray, leaf_rows: int = LEAF_ROWS) -> np.ndarray:
    """Row numbers in packing order: each run of ``leaf_rows`` is one leaf."""
    def cut(rows: np.ndarray, axis: int) -> list[np.ndarray]:
        leaves = -(-len(rows) // leaf_rows)
        if leaves <= 1:
            return [rows]
        rows = rows[np.argsort(vectors[rows, axis], kind="stable")]
        left = vectors.shape[1] - axis
        slabs = leaves if left == 1 else int(np.ceil(leaves ** (1 / left)))
        step = -(-leaves // slabs) * leaf_rows
        return [leaf for at in range(0, len(rows), step)
                for leaf in (cut(rows[at:at + step], axis + 1) if left > 1 else [rows[at:at + step]])]

    return np.concatenate(cut(np.arange(len(vectors)), 0))


class BoxTree:
    """Packed R-tree over the rows of a matrix; level 0 holds the leaves."""

    def __init__(self, vectors: np.ndarray, leaf_rows: int = LEAF_ROWS, children: int = CHILDREN):
        self.order = packed_order(vectors, leaf_rows)
        self.rows, self.leaf_rows, self.children = vectors[self.order], leaf_rows, children
        starts = np.arange(0, len(vectors), leaf_rows)
        self.levels = [(np.minimum.reduceat(self.rows, starts), np.maximum.reduceat(self.rows, starts))]
        while len(self.levels[-1][0]) > 1:
            low, high = self.levels[-1]
            starts = np.arange(0, len(low), children)
            self.levels.append((np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)))

    def bounds(self, query: np.ndarray, level: int, nodes: slice) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that rows below each node can have."""
        low, high = (side[nodes] for side in self.levels[level])
        up, down = np.maximum(query, 0), np.minimum(query, 0)
        return low @ up + high @ down, high @ up + low @ down

    def best(self, query: np.ndarray, k: int, low: np.ndarray, high: np.ndarray, ids: np.ndarray,
             allowed: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids and scores of the first ``k`` rows of every window ``low <= score
        <= high``: highest scores first, ties by smaller id. ``ids`` and
        ``allowed`` are in packing order."""
        none = np.zeros(0, np.int64)
        found = [(none, none)] * len(low)
        least = low.copy()  # what a row needs to enter each window's list
        top = len(self.levels) - 1
        queue = [(-HIGHEST, top, 0)]
        while queue and -queue[0][0] >= least.min():
            _, level, node = heapq.heappop(queue)
            if level:
                first = node * self.children
                bottom, most = self.bounds(query, level - 1, slice(first, first + self.children))
                useful = ((most[:, None] >= least) & (bottom[:, None] <= high)).any(1)
                for i in np.flatnonzero(useful):
                    heapq.heappush(queue, (-int(most[i]), level - 1, first + int(i)))
                continue
            leaf = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
            scores = (self.rows[leaf] @ query).astype(np.int64)
            hits = (scores[:, None] >= least) & (scores[:, None] <= high) & allowed[leaf, None]
            for w in np.flatnonzero(hits.any(0)):
                some = np.concatenate([found[w][0], ids[leaf][hits[:, w]]])
                theirs = np.concatenate([found[w][1], scores[hits[:, w]]])
                first = np.lexsort((some, -theirs))[:k]
                found[w] = some[first], theirs[first]
                if len(first) == k:
                    least[w] = found[w][1][-1]
        return found


def _best_rows(anchors: DataFrame, blocks: int, rows: DataFrame, slab: Column, slabs: int, k: int,
               same_label: bool) -> DataFrame:
    """The first ``k`` rows for every window of every anchor, with their ``rank``.

    ``anchors``: ``query_id, vector, label, windows array<struct<window,
    positive_id, positive_score, low, high>>``; ``rows``: ``row_id, vector, label``.
    Rows with the anchor's id never count.
    """
    def search(some: pa.Table, theirs: pa.Table) -> pa.Table:
        wanted, vectors = fast_and_exact(matrix(some), matrix(theirs))
        tree = BoxTree(vectors)
        ids, labels = (theirs.column(c).to_numpy()[tree.order] for c in ("row_id", "label"))
        out = []
        for query, of, label, windows in zip(wanted, *(some.column(c).to_pylist() for c in (
                "query_id", "label", "windows"))):
            low, high = (np.array([w[side] for w in windows], np.int64) for side in ("low", "high"))
            allowed = ((labels == label) == same_label) & (ids != of)
            for w, (names, scores) in zip(windows, tree.best(query, k, low, high, ids, allowed)):
                same = [np.full(len(names), v) for v in (of, w["window"], w["positive_id"], w["positive_score"])]
                out.append((*same, names, scores))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=FOUND)

    found = search_tiles(anchors, blocks, rows, slab, slabs, search, FOUND)
    order = Window.partitionBy("query_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _slab(rows: DataFrame, slabs: int) -> Column:
    """Number of the slab along the first coordinate. Rows at a value that fills
    several slabs are dealt over these by their ids."""
    first = F.col("vector")[0]
    if slabs == 1:
        return F.lit(0)
    cuts = rows.agg(F.percentile_approx(first, [i / slabs for i in range(1, slabs)], 100 * slabs)).first()[0]
    edges = F.lit(cuts or []).cast("array<bigint>")
    below, upto = (F.size(F.filter(edges, test)) for test in (lambda c: c < first, lambda c: c <= first))
    return below + F.pmod(F.xxhash64("row_id"), upto - below + 1)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id",
                        vector_col: str = "embedding", label_col: str = "label", scale: int = 256,
                        positives: int = 5, negatives: int = 10, low_percent: int = 30,
                        high_percent: int = 90) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    The positives of an anchor are its best rows of the same label. Each comes
    with the best rows of other labels that score between ``low_percent`` and
    ``high_percent`` of it. Scores are inner products of components
    ``floor(scale * x)``; ties go to the smaller id. All fewer are returned
    where there are not enough.

    Rows without an id, a label or a finite vector take no part. Only vectors of
    one length are compared. A row with the anchor's own id is never returned;
    other repeated ids count as often as they occur. An empty table gives an
    empty result; further columns do not matter.
    """
    rows = whole_vectors(vectors.select(
        F.col(id_col).cast("bigint").alias("row_id"), F.col(label_col).cast("bigint").alias("label"),
        F.col(vector_col).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("anchor"))
        .where("row_id is not null and label is not null"), "vector", scale)
    anchors = one_per_id(rows.where("anchor").select(F.col("row_id").alias("query_id"), "vector", "label"))
    rows = rows.drop("anchor")
    slabs = tile_count(rows)
    blocks = block_count(anchors, slabs)
    slab = _slab(rows, slabs)

    def window(*values: Column) -> Column:
        names = ("window", "positive_id", "positive_score", "low", "high")
        return F.struct(*[v.cast("bigint").alias(n) for v, n in zip(values, names)])

    everything = F.array(window(*map(F.lit, (0, 0, 0, LOWEST, HIGHEST))))
    alike = _best_rows(anchors.withColumn("windows", everything), blocks, rows, slab, slabs, positives, True)
    low, high = F.col("score") * low_percent, F.col("score") * high_percent
    near_positive = alike.groupBy("query_id").agg(F.collect_list(window(
        F.col("rank"), F.col("row_id"), F.col("score"), (low + F.pmod(-low, F.lit(100))) / 100,
        (high - F.pmod(high, F.lit(100))) / 100)).alias("windows"))
    others = _best_rows(anchors.join(near_positive, "query_id"), blocks, rows, slab, slabs, negatives, False)
    return others.select(
        F.col("query_id").alias("anchor_id"), "positive_id", "rank", F.col("row_id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
