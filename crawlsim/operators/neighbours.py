"""Neighbour searches over things other than single pages: words, sites,
phrases, pages without their own copies, and groups of close titles.

All of them number their rows, run the exact search of
:mod:`crawlsim.operators.search` and translate the numbers back.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.functions.vectors import is_usable
from crawlsim.operators import search as S
from crawlsim.operators.components import connected_components
from crawlsim.session import fresh_dir, ship_package

LINK_SCHEMA = "a bigint, b bigint"
# Rows per side of one similarity matrix when looking for links.
LINK_CHUNK = 2048


def number_rows(rows: DataFrame, order: str) -> DataFrame:
    """Adds ``id``, increasing in the order of column ``order``.

    The numbered rows are written to the shared folder, so the ids stay the
    same however often they are read. No task sees more than its own range.
    """
    spark = rows.sparkSession
    folder = fresh_dir(spark, "numbered")
    (rows.orderBy(order).withColumn("id", F.monotonically_increasing_id())
     .write.parquet(folder))
    return spark.read.parquet(folder)


def most_similar_others(named: DataFrame, name: str, k: int = S.TOP_K) -> DataFrame:
    """``(name, rank, other, similarity)``: the ``k`` most similar other rows of
    ``(name, vector)``, where names are unique; ties go to the smaller name."""
    rows = number_rows(named.select(name, "vector").filter(is_usable("vector")), name)
    # A row is its own best match or ties with it, so one more than k is enough.
    top = S.top_k_cosine(rows.select(F.col("id").alias("query_id"), "vector"),
                         rows.select(F.col("id").alias("page_id"), "vector"), k + 1)
    others = S.final_rank(top.filter("query_id != page_id").drop("rank"), k)
    names = rows.select("id", name)
    return (others.join(names.withColumnRenamed("id", "query_id"), "query_id")
            .join(names.select(F.col("id").alias("page_id"), F.col(name).alias("other")), "page_id")
            .select(name, F.col("rank").cast("int").alias("rank"), "other", "similarity"))


def top_k_other_vectors(vectors: DataFrame, k: int = S.TOP_K) -> DataFrame:
    """For every usable page the ``k`` best pages whose vector differs from its
    own: ``(query_id, rank, page_id, similarity)``."""
    groups, members, _ = S.distinct_candidates(vectors, k)
    # Each vector stands for its smallest page id. A vector behind k others has k pages
    # ahead of all of its own, so the best k others hold every page that can rank.
    top = S.top_k_cosine(groups.select(F.col("vid").alias("query_id"), "vector"), None, k + 1)
    others = (top.filter("page_id != query_id").select("query_id", F.col("page_id").alias("vid"), "similarity")
              .join(S.first_members(members, k), "vid").drop("vid"))
    return S.to_members(members, S.final_rank(others, k))


def site_vectors(pages: DataFrame, host: str, dimensions: int = 100) -> DataFrame:
    """``(host, pages, vector)``: the mean vector of each site's pages.

    One average per dimension, so partial sums are built before the shuffle and
    a site with very many pages costs no task more than others.
    """
    usable = pages.filter(is_usable("vector") & (F.size("vector") == dimensions))
    means = [F.avg(F.get("vector", F.lit(i))) for i in range(dimensions)]
    return usable.groupBy(host).agg(F.count(F.lit(1)).alias("pages"),
                                    F.array(*means).alias("vector"))


# ------------------------------------------------------------- close vectors

def _links(ids_a, a, ids_b, b, threshold):
    """Links that connect the same rows as all pairs at or above the threshold,
    at most one for each row: every row is tied to the smallest id it reaches."""
    close = np.round(a @ b.T, 6) >= threshold
    rows, cols = np.nonzero(close.any(axis=1))[0], np.nonzero(close.any(axis=0))[0]
    if not len(rows):
        return ids_a[:0], ids_a[:0]
    close, top = close[np.ix_(rows, cols)], np.iinfo(np.int64).max
    low_b = ids_b[cols].copy()
    while True:
        low_a = np.minimum(np.where(close, low_b[None, :], top).min(axis=1), ids_a[rows])
        new_b = np.minimum(np.where(close, low_a[:, None], top).min(axis=0), low_b)
        if (new_b == low_b).all():
            break
        low_b = new_b
    return np.concatenate([ids_a[rows], ids_b[cols]]), np.concatenate([low_a, low_b])


def _link_scorer(threshold: float):
    def unit(column):
        m = S.dense_matrix(column.combine_chunks())
        return m / np.sqrt(np.einsum("ij,ij->i", m, m))[:, None]

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found_a, found_b = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        if left.num_rows and right.num_rows:
            ids_a, ids_b = left.column("query_id").to_numpy(), right.column("page_id").to_numpy()
            a, b = unit(left.column("qvec")), unit(right.column("cvec"))
            for i in range(0, len(a), LINK_CHUNK):
                for j in range(0, len(b), LINK_CHUNK):
                    x, y = _links(ids_a[i:i + LINK_CHUNK], a[i:i + LINK_CHUNK],
                                  ids_b[j:j + LINK_CHUNK], b[j:j + LINK_CHUNK], threshold)
                    found_a.append(x)
                    found_b.append(y)
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})
    return score


def close_vector_groups(vectors: DataFrame, threshold: float = 0.9,
                        block_rows: int = S.BLOCK_ROWS) -> DataFrame:
    """``(vector, root)``: distinct usable vectors, grouped by links of cosine
    (rounded to 6 decimals) at or above ``threshold``, directly or through others.

    The comparison is exact, block by block; a task returns at most a link for
    each row of a matrix, not every close pair.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    distinct = vectors.select("vector").filter(is_usable("vector")).distinct()
    folder = fresh_dir(spark, "distinct_vectors")
    distinct.withColumn("id", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    sides = S.split_into_blocks(rows.select(F.col("id").alias("query_id"), "vector"),
                                rows.select(F.col("id").alias("page_id"), "vector"), block_rows)
    links = S.block_pairs(*sides, ["d"], _link_scorer(threshold), LINK_SCHEMA)
    roots = connected_components(links).withColumnRenamed("node", "id")
    return (rows.join(roots, "id", "left")
            .select("vector", F.coalesce("root", "id").alias("root")))


def grouped_rows(rows: DataFrame, key: str, threshold: float = 0.9) -> DataFrame:
    """Rows ``(key, vector, ...)`` in groups of two or more close vectors, with
    ``group_id`` (smallest key of the group) and ``group_size``.

    The rows are written first: vectors that are computed twice could differ in
    their last digits and then miss their own group.
    """
    folder = fresh_dir(rows.sparkSession, "vectors")
    rows.write.parquet(folder)
    rows = rows.sparkSession.read.parquet(folder)
    rooted = rows.join(close_vector_groups(rows, threshold), "vector").drop("vector")
    groups = (rooted.groupBy("root").agg(F.min(key).alias("group_id"),
                                         F.count(F.lit(1)).alias("group_size"))
              .filter("group_size > 1"))
    return rooted.join(groups, "root").drop("root")
