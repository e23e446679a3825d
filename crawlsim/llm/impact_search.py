"""Exact top-k inner products with an impact-ordered index.

Every dimension has a posting list of the rows, cut into segments of nearly
equal components. What a segment can add to a score at most is its impact for a
query. Segments of all dimensions are processed in order of falling impact,
adding each to the rows it lists. At any moment a row can still gain at most the
next impact in each dimension where it has not been seen. Rows that could not
reach the k-th best score even so are out. As soon as few rows are left, these
are scored exactly. Nothing else ends the search, so the result is exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.llm.vector_tiles import (EXACT_BITS, block_count, matrix, one_per_id, search_tiles, tile_count,
                                       whole_vectors)

#: Segments per dimension, about.
SEGMENTS = 32
#: The possible members are counted so many times while segments are processed.
LOOKS = 8
#: Share of rows that is cheaper to score exactly than to narrow down further.
FEW = 1 / 4
#: An accumulator holds a sum in its low bits and the number of dimensions above.
SUM_BITS = 50
FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])


class ImpactIndex:
    """Impact-ordered postings over the rows of an integer matrix."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, segments: int = SEGMENTS):
        self.ids, self.vectors = ids, vectors
        low, high = int(vectors.min()), int(vectors.max())
        width = max(1, -(-(high - low + 1) // segments))
        self.limit = max(abs(low), abs(high))
        self.doubles = vectors.astype(np.float64)
        parts = []
        for d, column in enumerate(vectors.T):
            order = np.argsort(column, kind="stable")
            ranked = column[order]
            starts = np.flatnonzero(np.diff((ranked - low) // width, prepend=-1))
            stops = np.append(starts[1:], len(ranked))
            parts.append((np.full(len(starts), d), ranked[starts], ranked[stops - 1],
                          [order[a:b] for a, b in zip(starts, stops)]))
        self.dims, self.low, self.high = (np.concatenate([p[i] for p in parts]) for i in range(3))
        self.postings = [rows for p in parts for rows in p[3]]
        self.sizes = np.array([len(rows) for rows in self.postings])

    def best(self, query: np.ndarray, k: int, leave_out: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows: highest scores first, ties by
        smaller id. Rows with the id ``leave_out`` do not count."""
        rows = self._possible(query, k, leave_out)
        scores = self._exact(query, rows)
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows[first]], scores[first]

    def _exact(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        if self.limit * int(np.abs(query).max()) * len(query) < 1 << EXACT_BITS:
            return (self.doubles[rows] @ query.astype(np.float64)).astype(np.int64)
        return self.vectors[rows] @ query

    def _possible(self, query: np.ndarray, k: int, leave_out: int | None) -> np.ndarray:
        """Rows that can be among the best ``k``, proven by their bounds."""
        width, counted = self.vectors.shape[1], self.ids != leave_out
        if self.limit * int(np.abs(query).max()) * width >= 1 << (SUM_BITS - 1) or width >= 1 << (62 - SUM_BITS):
            return np.flatnonzero(counted)  # sums do not fit the accumulators
        weight = query[self.dims]
        impact = np.where(weight > 0, weight * self.high, weight * self.low)
        order = np.argsort(-impact, kind="stable")
        done = np.cumsum(self.sizes[order])
        looks = np.searchsorted(done, done[-1] * np.arange(1, LOOKS + 1) / LOOKS) + 1
        sums, at, kth = np.zeros(len(self.ids), np.int64), 0, None
        for stop in looks:
            for s in order[at:stop]:
                sums[self.postings[s]] += impact[s] + (1 << SUM_BITS)
            at = stop
            seen = (sums + (1 << (SUM_BITS - 1))) >> SUM_BITS
            rest = impact[order[at]] if at < len(order) else 0
            bound = sums - (seen << SUM_BITS) + (width - seen) * rest
            bound[~counted] = np.iinfo(np.int64).min
            # The k-th best of some exact scores is a lower bound for the k-th best of all.
            likely = np.argpartition(-bound, min(4 * k, len(bound) - 1))[:4 * k]
            scores = np.sort(self._exact(query, likely[counted[likely]]))[::-1]
            if len(scores) < k:
                return np.flatnonzero(counted)
            kth = scores[k - 1] if kth is None else max(kth, scores[k - 1])
            possible = np.flatnonzero((bound >= kth) & counted)
            if len(possible) <= max(4 * k, FEW * len(self.ids)):
                break
        return possible


def top_inner_products(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
                       vector_col: str = "embedding", scale: int = 256) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` rows with the highest inner
    product for every row that ``is_query`` picks, all if there are fewer.

    Components count as ``floor(scale * x)``; ties go to the smaller id. Rows
    without an id or a finite vector take no part, and only vectors of one
    length are compared. A row with the query's own id is never returned; other
    repeated ids count as often as they occur. An empty table gives an empty
    result; further columns do not matter.
    """
    rows = whole_vectors(vectors.select(
        F.col(id_col).cast("bigint").alias("vec_id"), F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asked")).where("vec_id is not null"), "vector", scale)
    queries = one_per_id(rows.where("asked").select(F.col("vec_id").alias("query_id"), "vector"))
    rows = rows.drop("asked")

    def search(some: pa.Table, tile: pa.Table) -> pa.Table:
        index = ImpactIndex(tile.column("vec_id").to_numpy(), matrix(tile))
        out = []
        for of, query in zip(some.column("query_id").to_pylist(), matrix(some)):
            names, scores = index.best(query, k, of)
            out.append((np.full(len(names), of), names, scores))
        return pa.table([np.concatenate(c) for c in zip(*out)], schema=FOUND)

    tiles = tile_count(rows)
    found = search_tiles(queries, block_count(queries, tiles), rows, F.pmod(F.xxhash64("vec_id"), F.lit(tiles)), tiles,
                         search, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
