"""Exact cosine top-k search over page title vectors.

Ranking rule everywhere: score rounded to 6 decimals descending, then page id
ascending; null scores (null, all-zero or other-length vectors) never rank.

Scoring is dense linear algebra, so it runs in NumPy over Arrow batches on the
executors; Spark does the partitioning, the shuffles and the final ranking.

* A bounded batch of queries (size checked before it is shipped) is
  broadcast; every candidate partition keeps a running top-k per query and
  emits only ``k`` rows per query, so candidates are never shuffled.
* Vectors searched among themselves are broadcast under the same size check, but
  as candidates: every task finishes its own queries and emits ``k`` rows for each.
* An unbounded query set is searched cluster by cluster (``clusters``), leaving
  out clusters too far away to matter. Queries and candidates of a cluster are
  split into blocks; each pair of blocks is one cogroup task that emits its
  local top-k. Only top-k rows reach the final ranking window.
* Pages with identical vectors score identically, so all-pages searches run
  on distinct vectors and keep at most ``k`` members (smallest ids) of each.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.functions.vectors import cosine, is_usable, literal_vector
from crawlsim.session import ship_package

TOP_K = 10
# Largest query batch (queries x dimensions, as doubles) shipped to every
# executor: 4M doubles = 32 MB.
MAX_BROADCAST_CELLS = 4_000_000
# Rows per side of one block-pair task in the blocked search.
BLOCK_ROWS = 16384
# Queries and candidates of one score matrix inside a task (4 MB of floats).
QUERY_CHUNK = 256
SCORE_CHUNK = 4096
# Pairs whose vectors are put side by side to be scored exactly.
PAIR_CHUNK = 8192

PARTIAL_SCHEMA = "query_id bigint, page_id bigint, similarity double"
RESULT_COLS = ["query_id", "rank", "page_id", "similarity"]


# ------------------------------------------------------------ vector helpers

def usable(vectors: DataFrame, vec: str = "vector") -> DataFrame:
    return vectors.filter(is_usable(vec))


def first_usable(vectors: DataFrame, id_col: str = "page_id"):
    """The usable row with the smallest id (a single row; None if none)."""
    return usable(vectors).orderBy(id_col).limit(1).first()


def with_cosine(vectors: DataFrame, ref_vector, out: str = "similarity") -> DataFrame:
    ref = literal_vector(ref_vector)
    return vectors.withColumn(out, cosine("vector", ref))


def rank_order():
    return [F.desc(F.round("similarity", 6)), F.asc("page_id")]


# --------------------------------------------------------------- NumPy core

def lengths(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", matrix, matrix))


def _unit(matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
    with np.errstate(divide="ignore", invalid="ignore"):
        return (matrix / np.where(norms > 0, norms, np.nan)[:, None]).astype(np.float32)


class _Best:
    """The best ``k`` candidates so far of at most ``QUERY_CHUNK`` queries.

    A float32 product first leaves out the candidates that cannot reach a
    query's k-th score, rounding errors allowed for. Only the others are scored
    exactly and ranked, so memory is one float32 matrix of ``QUERY_CHUNK`` by
    ``SCORE_CHUNK``, however many candidates there are.
    """

    def __init__(self, queries: int, k: int):
        self.k = k
        self.rows, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        self.least = np.full(queries, -np.inf)

    def add(self, qmat, qnorm, cmat, ids) -> None:
        cnorm, qunit = lengths(cmat), _unit(qmat, qnorm)
        slack = 1e-6 + 2 * (qmat.shape[1] + 4) * np.finfo(np.float32).eps
        for at in range(0, len(ids), SCORE_CHUNK):
            some = slice(at, at + SCORE_CHUNK)
            cunit = _unit(cmat[some], cnorm[some])
            fit = np.nonzero(np.isfinite(cunit).all(axis=1))[0]
            close = qunit @ cunit[fit].T
            floor = self.least
            if len(fit) >= self.k and np.isinf(floor).any():
                floor = np.maximum(floor, np.partition(close, -self.k, axis=1)[:, -self.k])
            rows, cols = np.nonzero(close >= (floor - slack).astype(np.float32)[:, None])
            cols = at + fit[cols]
            self._rank(rows, ids[cols], _pair_scores(qmat, qnorm, cmat, cnorm, rows, cols))

    def _rank(self, rows, ids, scores) -> None:
        ok = np.isfinite(scores)
        rows = np.concatenate([self.rows, rows[ok]])
        ids = np.concatenate([self.ids, ids[ok]])
        scores = np.concatenate([self.scores, scores[ok]])
        order = np.lexsort((ids, -np.round(scores, 6), rows))
        place = np.arange(len(order)) - np.searchsorted(rows[order], rows[order])
        order, place = order[place < self.k], place[place < self.k]
        self.rows, self.ids, self.scores = rows[order], ids[order], scores[order]
        full = place == self.k - 1
        self.least[self.rows[full]] = self.scores[full]

    def batch(self, qids) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(qids[self.rows]), pa.array(self.ids), pa.array(self.scores)],
            names=["query_id", "page_id", "similarity"])


def _pair_scores(qmat, qnorm, cmat, cnorm, rows, cols) -> np.ndarray:
    """Exact cosines of the pairs (query ``rows[i]``, candidate ``cols[i]``)."""
    scores = np.zeros(len(rows))
    for at in range(0, len(rows), PAIR_CHUNK):
        r, c = rows[at:at + PAIR_CHUNK], cols[at:at + PAIR_CHUNK]
        with np.errstate(divide="ignore", invalid="ignore"):
            scores[at:at + PAIR_CHUNK] = np.einsum("ij,ij->i", qmat[r], cmat[c]) / (qnorm[r] * cnorm[c])
    return scores


def dense_matrix(list_array: pa.Array):
    """Dense (n x d) float64 matrix from an Arrow list column of equal lengths.
    Doubles are not copied: the matrix is a read-only view of the column."""
    n = len(list_array)
    values = list_array.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    d = values.size // n if n else 0
    return values.reshape(n, d)


def _score(qmat, qnorm, cmat):
    """Cosine matrix (q x n); NaN where a candidate has zero length."""
    cnorm = lengths(cmat)
    with np.errstate(divide="ignore", invalid="ignore"):
        s = (qmat @ cmat.T) / (qnorm[:, None] * cnorm[None, :])
    s[:, cnorm == 0] = np.nan
    return s


def _query_chunks(table: pa.Table, rows: int = QUERY_CHUNK) -> list[tuple]:
    """``(length, ids, matrix, norms)`` of at most ``rows`` queries each,
    from ``(query_id, vector, d)`` rows; ``d`` is the vector's length."""
    ids = table.column("query_id").to_numpy().astype(np.int64)
    dims = table.column("d").to_numpy()
    vecs = table.column("vector").combine_chunks()
    chunks = []
    for d in np.unique(dims):
        same = np.nonzero(dims == d)[0]
        for start in range(0, len(same), rows):
            sel = same[start:start + rows]
            qmat = dense_matrix(vecs.take(pa.array(sel)))
            chunks.append((int(d), ids[sel], qmat, lengths(qmat)))
    return chunks


def by_length(batch: pa.RecordBatch):
    """``(length, row numbers, matrix)`` for every length of non-null vectors in a batch."""
    vecs = batch.column("vector")
    lens = pc.fill_null(pc.list_value_length(vecs), -1).to_numpy(zero_copy_only=False)
    for d in np.unique(lens[lens >= 0]):
        sel = np.nonzero(lens == d)[0]
        yield int(d), sel, dense_matrix(vecs.take(pa.array(sel)))


def _broadcast_scorer(bc, k):
    def score(batches):
        queries = bc.value
        best = [_Best(len(ids), k) for _, ids, _, _ in queries]
        for batch in batches:
            page_ids = batch.column("page_id").to_numpy(zero_copy_only=False)
            for d, rows, cmat in by_length(batch):
                for (length, _, qmat, qnorm), found in zip(queries, best):
                    if length == d:
                        found.add(qmat, qnorm, cmat, page_ids[rows])
        for (_, qids, _, _), found in zip(queries, best):
            if len(found.rows):
                yield found.batch(qids)
    return score


def _among_scorer(bc, k):
    """The top-k of every query in a batch, from all of the broadcast vectors."""
    def score(batches):
        for batch in batches:
            query_ids = batch.column("query_id").to_numpy(zero_copy_only=False)
            for d, rows, matrix in by_length(batch):
                for at in range(0, len(rows), QUERY_CHUNK):
                    qmat = matrix[at:at + QUERY_CHUNK]
                    qnorm, best = lengths(qmat), _Best(len(qmat), k)
                    for length, ids, cmat, _ in bc.value:
                        if length == d:
                            best.add(qmat, qnorm, cmat, ids)
                    yield best.batch(query_ids[rows[at:at + QUERY_CHUNK]])
    return score


def score_all_pages(queries: DataFrame, pages: DataFrame) -> DataFrame:
    """``(query_id, page_id, similarity)`` for every page and each of a few
    queries; null where a page's vector is null, all zero or of another length.

    Each Arrow batch is one matrix product, so a page's length is computed once.
    """
    spark = queries.sparkSession
    ship_package(spark)
    bc = spark.sparkContext.broadcast(
        _query_chunks(queries.select("query_id", "vector", F.size("vector").alias("d")).toArrow()))

    def score(batches):
        for batch in batches:
            ids = batch.column("page_id").to_numpy(zero_copy_only=False)
            parts = list(by_length(batch))
            for length, qids, qmat, qnorm in bc.value:
                scores = np.full((len(qids), len(ids)), np.nan)
                for d, rows, cmat in parts:
                    if d == length:
                        scores[:, rows] = _score(qmat, qnorm, cmat)
                for qid, row in zip(qids, scores):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(ids), qid)), pa.array(ids),
                         pa.array(row, from_pandas=True)], names=["query_id", "page_id", "similarity"])
    return pages.select("page_id", "vector").mapInArrow(score, PARTIAL_SCHEMA)


def _empty_partial() -> pa.Table:
    return pa.table({"query_id": pa.array([], pa.int64()),
                     "page_id": pa.array([], pa.int64()),
                     "similarity": pa.array([], pa.float64())})


def _block_scorer(k):
    """Local top-k of one (query block, candidate block) pair. The vectors stay
    where Arrow put them; only a chunk of queries is copied at a time."""
    def score(qtab: pa.Table, ctab: pa.Table) -> pa.Table:
        if qtab.num_rows == 0 or ctab.num_rows == 0:
            return _empty_partial()
        candidates = [(dense_matrix(part.column("cvec")), part.column("page_id").to_numpy().astype(np.int64))
                      for part in ctab.to_batches() if part.num_rows]
        parts = []
        for at in range(0, qtab.num_rows, QUERY_CHUNK):
            some = qtab.slice(at, QUERY_CHUNK)
            qmat = dense_matrix(some.column("qvec").combine_chunks())
            qnorm, best = lengths(qmat), _Best(len(qmat), k)
            for cmat, cids in candidates:
                best.add(qmat, qnorm, cmat, cids)
            parts.append(best.batch(some.column("query_id").to_numpy()))
        return pa.Table.from_batches(parts)
    return score


# ------------------------------------------------------------------ top-k

def final_rank(partial: DataFrame, k: int) -> DataFrame:
    """Rank partial top-k rows per query and keep the best ``k``."""
    w = Window.partitionBy("query_id").orderBy(*rank_order())
    return (partial.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k).select(*RESULT_COLS))


def top_k_cosine(queries: DataFrame, candidates: DataFrame | None, k: int = TOP_K,
                 max_broadcast_cells: int = MAX_BROADCAST_CELLS,
                 block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact cosine top-k: ``(query_id, rank, page_id, similarity)``.

    ``queries``: ``(query_id, vector)``; ``candidates``: ``(page_id, vector)``,
    or None to search the queries among themselves.
    Unusable vectors on either side are ignored; only candidates of the same
    length as a query are scored against it.
    """
    q = usable(queries.select("query_id", "vector"))
    among = candidates is None
    c = q.withColumnRenamed("query_id", "page_id") if among else usable(candidates.select("page_id", "vector"))
    spark = queries.sparkSession
    ship_package(spark)
    # Size check before shipping: count rows and cells on the executors, and
    # collect the queries only when they are known to fit.
    probe = q.select("query_id", "vector", F.size("vector").alias("d"))
    size = probe.agg(F.count(F.lit(1)).alias("rows"),
                     F.coalesce(F.sum("d"), F.lit(0)).alias("cells")).first()
    if size["cells"] <= max_broadcast_cells and size["rows"] <= max_broadcast_cells // 64:
        if not size["rows"]:
            return spark.createDataFrame([], "query_id bigint, rank int, "
                                             "page_id bigint, similarity double")
        bc = spark.sparkContext.broadcast(_query_chunks(probe.toArrow(), SCORE_CHUNK if among else QUERY_CHUNK))
        partial = (q.mapInArrow(_among_scorer(bc, k), PARTIAL_SCHEMA) if among
                   else c.mapInArrow(_broadcast_scorer(bc, k), PARTIAL_SCHEMA))
        return final_rank(partial, k)
    from crawlsim.operators.clusters import clustered_partial_top_k  # builds on this module
    return final_rank(clustered_partial_top_k(q, c, k, cluster_rows=block_rows), k)


def block_pair_top_k(qs: DataFrame, cs: DataFrame, keys: list[str], k: int) -> DataFrame:
    """Local top-k rows of every (query block, candidate block) pair."""
    return block_pairs(qs, cs, keys, _block_scorer(k), PARTIAL_SCHEMA)


def block_pairs(qs: DataFrame, cs: DataFrame, keys: list[str], scorer, schema: str) -> DataFrame:
    """Runs ``scorer`` on every (query block, candidate block) pair.

    ``qs``: ``(query_id, qvec, *keys, nq, nc)``; ``cs``: ``(page_id, cvec,
    *keys, nq, nc)``, where ``nq`` and ``nc`` are the numbers of query and
    candidate blocks of the row's key group. Each query row is hashed to one
    query block and copied to every candidate block of its group, and the
    other way round, so every (query, candidate) pair of a group meets in
    exactly one task, and no task holds more than one block of each side.
    """
    # Fresh column identities on each side: when both sides derive from one
    # table, a cogroup over shared attributes is ambiguous or loses columns.
    qs = qs.select(*[F.col(c).alias(c) for c in qs.columns])
    cs = cs.select(*[F.col(c).alias(c) for c in cs.columns])
    zero = F.lit(0).cast("bigint")
    qx = (qs.withColumn("qb", F.pmod(F.xxhash64("query_id"), F.col("nq")))
          .withColumn("cb", F.explode(F.sequence(zero, F.col("nc") - 1))))
    cx = (cs.withColumn("cb", F.pmod(F.xxhash64("page_id"), F.col("nc")))
          .withColumn("qb", F.explode(F.sequence(zero, F.col("nq") - 1))))
    gk = [*keys, "qb", "cb"]
    return (qx.select("query_id", "qvec", *gk).groupBy(*gk)
            .cogroup(cx.select("page_id", "cvec", *gk).groupBy(*gk))
            .applyInArrow(scorer, schema))


def split_into_blocks(q: DataFrame, c: DataFrame,
                      block_rows: int = BLOCK_ROWS) -> tuple[DataFrame, DataFrame]:
    """Both sides with the numbers of blocks that :func:`block_pairs` needs."""
    spark = q.sparkSession
    nq, nc = q.count(), c.count()
    parallel = int(spark.conf.get("spark.sql.shuffle.partitions", "8"))
    side = max(1, math.isqrt(parallel))
    bq = max(min(side, nq), -(-nq // block_rows), 1)
    bcn = max(min(side, nc), -(-nc // block_rows), 1)
    blocks = [F.lit(bq).cast("bigint").alias("nq"), F.lit(bcn).cast("bigint").alias("nc")]
    qs = q.select("query_id", F.col("vector").alias("qvec"), F.size("vector").alias("d"), *blocks)
    cs = c.select("page_id", F.col("vector").alias("cvec"), F.size("vector").alias("d"), *blocks)
    return qs, cs


def _digest(vector: str):
    """Equal for equal vectors only, and a tenth of the size of 100 dimensions.
    Adding 0.0 turns -0.0 into 0.0, which Spark takes for equal."""
    return F.sha2(F.transform(vector, lambda x: x + F.lit(0.0)).cast("string"), 256)


def first_members(members: DataFrame, k: int) -> DataFrame:
    """``(page_id, vid)`` of the ``k`` smallest page ids of every vector group."""
    w = Window.partitionBy("vid").orderBy("page_id")
    return members.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k).select("page_id", "vid")


def distinct_candidates(vectors: DataFrame, k: int = TOP_K):
    """``(groups, members, candidates)`` for an all-pages search.

    ``groups`` ``(vid, vector)`` holds each distinct usable vector with the
    smallest page id that has it, ``members`` is ``(page_id, vid)``; ``candidates`` ``(page_id, vid, vector)``
    keeps the ``k`` smallest page ids of each group, the only members that can
    rank (a group's members score alike and ties go to the smaller id).
    Groups and members are persisted (memory, spilling to disk) by the first
    job that computes them, so the page table is scanned and grouped once
    however often they are used; a lost block is recomputed from the scan.
    """
    u = usable(vectors.select("page_id", "vector"))
    groups = (u.groupBy("vector").agg(F.min("page_id").alias("vid"))
              .select("vid", "vector").persist(StorageLevel.MEMORY_AND_DISK))
    # Only the groups shuffle vectors; pages find theirs by the digest.
    members = (u.select("page_id", _digest("vector").alias("digest"))
               .join(groups.select("vid", _digest("vector").alias("digest")), "digest")
               .select("page_id", "vid").persist(StorageLevel.MEMORY_AND_DISK))
    cands = first_members(members, k).join(groups, "vid").select("page_id", "vid", "vector")
    return groups, members, cands


def to_members(members: DataFrame, top: DataFrame) -> DataFrame:
    """Give every member page the result rows of its vector group."""
    return (members.withColumnRenamed("page_id", "query_id")
            .join(top.withColumnRenamed("query_id", "vid"), "vid")
            .select(*RESULT_COLS))


def top_k_all_pages(vectors: DataFrame, k: int = TOP_K,
                    queries: DataFrame | None = None,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Exact top-k for every usable page (or for the usable ``queries`` rows,
    ``(query_id, vector)``), searching distinct vectors only."""
    groups, members, cands = distinct_candidates(vectors, k)
    cands = cands.select("page_id", "vector")
    if queries is None:
        qgroups = groups.select(F.col("vid").alias("query_id"), "vector")
        top = top_k_cosine(qgroups, cands, k, block_rows=block_rows)
        return to_members(members, top)
    return top_k_cosine(queries, cands, k, block_rows=block_rows)


def select_query_pages(vectors: DataFrame, n: int = 100, start: int = 0) -> DataFrame:
    """``(position, page_id)``: n consecutive usable pages from ``start``
    within the first 10n usable pages by page id (start clamped)."""
    first = usable(vectors.select("page_id", "vector")).select("page_id") \
        .orderBy("page_id").limit(10 * n)
    w_all = Window.partitionBy()
    ordered = first.withColumn("position", F.row_number().over(
        Window.orderBy("page_id")) - 1).withColumn("m", F.count(F.lit(1)).over(w_all))
    s = F.least(F.greatest(F.lit(start), F.lit(0)),
                F.greatest(F.col("m") - n, F.lit(0)))
    return (ordered.filter((F.col("position") >= s) & (F.col("position") < s + n))
            .select(F.col("position").cast("int").alias("position"), "page_id"))


def query_batch(vectors: DataFrame, n: int = 100, start: int = 0) -> DataFrame:
    """Query rows ``(query_id, vector, uri, title)`` picked by
    :func:`select_query_pages`."""
    picks = select_query_pages(vectors, n, start)
    return (picks.join(vectors, "page_id")
            .select(F.col("page_id").alias("query_id"), "vector", "uri", "title"))


def similarity_report(vectors: DataFrame, queries: DataFrame, k: int = TOP_K,
                      top: DataFrame | None = None) -> DataFrame:
    """Neighbours of each query (ranks 1..k) followed by the query row
    (rank k+1, ``is_query`` true, its vector, null similarity). ``top`` holds
    the neighbours if they have been searched for already."""
    if top is None:
        top = top_k_cosine(queries.select("query_id", "vector"),
                           vectors.select("page_id", "vector"), k)
    info = vectors.select("page_id", "uri", "title")
    neighbours = top.join(info, "page_id").select(
        "query_id", F.col("rank").cast("int").alias("rank"),
        F.lit(False).alias("is_query"), "page_id", "uri", "title", "similarity",
        F.lit(None).cast("array<double>").alias("vector"))
    query_rows = queries.select(
        "query_id", F.lit(k + 1).cast("int").alias("rank"), F.lit(True).alias("is_query"),
        F.col("query_id").alias("page_id"), "uri", "title",
        F.lit(None).cast("double").alias("similarity"), "vector")
    return neighbours.unionByName(query_rows)
