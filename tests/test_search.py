"""Embedding and exact cosine search on hand-built vectors."""

import random
import re

import numpy as np

from pyspark.sql import functions as F

from crawlsim.operators import embedding as E
from crawlsim.operators import search as S
from crawlsim.operators.neighbours import top_k_other_vectors
from crawlsim.operators.sequence import exclusive_running_sum, inclusive_running_max

VOCAB = [("red", [1.0, 0.0]), ("blue", [0.0, 1.0]), ("MS", [3.0, 4.0]), ("anti", [-1.0, 0.0])]
TITLES = [(1, "red"), (2, "red blue"), (3, "red red blue"), (4, "red zzz"), (5, "Red"),
          (6, "red anti"), (7, "blue!")]


def _vocab(spark):
    return spark.createDataFrame(VOCAB, "word string, vector array<double>")


def _pages(spark):
    titles = spark.createDataFrame(TITLES, "page_id bigint, title string")
    return E.embed_titles_fallback(titles, _vocab(spark), key="page_id")


def test_title_vectors_by_hand(spark):
    got = {r["page_id"]: r["vector"] for r in _pages(spark).collect()}
    assert got[1] == [1.0, 0.0] and got[2] == [0.5, 0.5]
    assert abs(got[3][0] - 2 / 3) < 1e-12 and abs(got[3][1] - 1 / 3) < 1e-12
    assert got[4] == [1.0, 0.0] and got[5] == [3.0, 4.0]
    assert got[6] == [0.0, 0.0] and got[7] == [0.0, 1.0]


def test_ranking_by_hand(spark):
    pages = _pages(spark)
    q = pages.filter("page_id = 1").select(F.col("page_id").alias("query_id"), "vector")
    top = S.top_k_cosine(q, pages, 10).orderBy("rank").collect()
    assert [r["page_id"] for r in top] == [1, 4, 3, 2, 5, 7]
    assert abs(top[3]["similarity"] - 0.707107) < 1e-6


def _random_pages(spark, n=300, d=8, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        v = [round(rnd.uniform(-1, 1), 1) for _ in range(d)]
        if i % 10 == 0:
            v = rows[i - 1][1] if i else v  # exact duplicates of the previous page
        if i % 37 == 0:
            v = [0.0] * d
        if i % 53 == 0:
            v = None
        rows.append((i, v))
    rows.append((n, [1.0, 2.0]))  # a page with another length
    return spark.createDataFrame(rows, "page_id bigint, vector array<double>")


def test_broadcast_and_blocked_paths_agree(spark):
    pages = _random_pages(spark)
    queries = S.usable(pages).select(F.col("page_id").alias("query_id"), "vector")
    a = S.top_k_cosine(queries, pages, 10).collect()
    b = S.top_k_cosine(queries, pages.repartition(5), 10, max_broadcast_cells=0,
                       block_rows=37).collect()
    c = S.top_k_all_pages(pages.repartition(3), 10).collect()
    key = lambda r: (r["query_id"], r["rank"], r["page_id"], round(r["similarity"], 9))
    assert sorted(map(key, a)) == sorted(map(key, b)) == sorted(map(key, c))
    assert all(r["rank"] > 1 or round(r["similarity"], 6) == 1.0 for r in a)


def test_vectors_searched_among_themselves(spark):
    rng = np.random.default_rng(11)
    rows = [(i, rng.normal(size=4 + i % 2).tolist()) for i in range(300)] + [(300, None), (301, [0.0] * 4)]
    queries = spark.createDataFrame(rows, "query_id bigint, vector array<double>")
    expected = S.top_k_cosine(queries, queries.withColumnRenamed("query_id", "page_id"), 5).drop("similarity").collect()
    for limits in ({}, {"max_broadcast_cells": 0, "block_rows": 20}):
        got = S.top_k_cosine(queries.repartition(5), None, 5, **limits).drop("similarity").collect()
        assert sorted(got) == sorted(expected) and len(got) == 1500


def test_pages_find_their_vector_without_moving_it(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[0.0, 1.0], [-0.0, 1.0], [1.0, 0.0], [0.0, 1.0], [nan, 1.0], [nan, 1.0], [None, 1.0], [1.0, None],
               [None, 1.0], [inf, 1.0], [1.0], [0.0, 1.0, 0.0], [0.1 + 0.2, 1.0], [0.3, 1.0], None, [0.0, 0.0], []]
    pages = spark.createDataFrame(list(enumerate(vectors)), "page_id bigint, vector array<double>")
    groups, members, candidates = S.distinct_candidates(pages, 2)
    assert dict(members.collect()) == {0: 0, 1: 0, 2: 2, 3: 0, 4: 4, 5: 4, 6: 6, 7: 7, 8: 6, 9: 9, 10: 10, 11: 11, 12: 12, 13: 13}
    assert sorted(r["page_id"] for r in candidates.collect()) == [0, 1, 2, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13]
    plan = members._jdf.queryExecution().executedPlan().toString()
    assert set(re.findall(r"Join \[([^#(]+)", plan)) == {"digest"}


def test_others_of_vectors_with_many_copies(spark):
    rng = np.random.default_rng(5)
    distinct = rng.normal(size=(9, 3))
    rows = [(i, distinct[rng.integers(9)].tolist()) for i in range(120)]
    got = {}
    for r in top_k_other_vectors(spark.createDataFrame(rows, "page_id bigint, vector array<double>"), 4).collect():
        got.setdefault(r["query_id"], {})[r["rank"]] = r["page_id"]
    for i, v in rows:
        score = {j: round(np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w), 6) for j, w in rows if w != v}
        assert [got[i][n] for n in range(1, 5)] == sorted(score, key=lambda j: (-score[j], j))[:4]


def test_unusable_queries_find_nothing(spark):
    pages = _random_pages(spark, n=40)
    queries = spark.createDataFrame([(1, None), (2, [0.0] * 8)],
                                    "query_id bigint, vector array<double>")
    assert S.top_k_cosine(queries, pages, 10).count() == 0
    assert S.top_k_cosine(queries, pages, 10, max_broadcast_cells=0).count() == 0


def _clustered_pages(spark, n=1200, d=16, centres=24, seed=11):
    rnd = random.Random(seed)
    middles = [[rnd.gauss(0, 1) for _ in range(d)] for _ in range(centres)]
    rows = [(i, [x + rnd.gauss(0, 0.15) for x in middles[i % centres]]) for i in range(n)]
    rows += [(n, rows[0][1]), (n + 1, rows[0][1]),  # exact copies of page 0
             (n + 2, [0.0] * d), (n + 3, None), (n + 4, [1.0, 2.0])]
    return rows, spark.createDataFrame(rows, "page_id bigint, vector array<double>")


def _brute_top_k(rows, k=10):
    """Exact top-k by plain NumPy over every pair, with the same ranking rule."""
    good = [(i, np.array(v)) for i, v in rows if v is not None and any(v)]
    out = {}
    for qi, qv in good:
        scored = []
        for pi, pv in good:
            if len(pv) == len(qv):
                s = float(qv @ pv) / (np.linalg.norm(qv) * np.linalg.norm(pv))
                scored.append((-round(s, 6), pi, s))
        out[qi] = [(pi, s) for _, pi, s in sorted(scored)[:k]]
    return out


def test_cosine_laws(spark):
    pages = _random_pages(spark, n=40)
    ref = S.first_usable(pages)
    scaled = pages.select("page_id", F.transform("vector", lambda x: x * 3.5).alias("vector"))
    a = {r["page_id"]: r["similarity"] for r in S.with_cosine(pages, ref["vector"]).collect()}
    b = {r["page_id"]: r["similarity"] for r in S.with_cosine(scaled, ref["vector"]).collect()}
    for k, v in a.items():
        assert (v is None) == (b[k] is None)
        if v is not None:
            assert -1 - 1e-9 <= v <= 1 + 1e-9 and abs(v - b[k]) < 1e-9
    assert abs(a[ref["page_id"]] - 1) < 1e-12


def test_running_sequences_across_blocks(spark):
    rnd = random.Random(3)
    rows = [(g, no, rnd.randint(0, 4), (no if rnd.random() < 0.3 else None))
            for g in ("a", "b") for no in range(50)]
    df = spark.createDataFrame(rows, "g string, no bigint, v bigint, s bigint")
    sums = {(r["g"], r["no"]): r["before"] for r in
            exclusive_running_sum(df, "g", "no", "v", "before", block_size=7).collect()}
    maxes = {(r["g"], r["no"]): r["m"] for r in
             inclusive_running_max(df, "g", "no", "s", "m", block_size=7).collect()}
    for g in ("a", "b"):
        acc, best = 0, None
        for g2, no, v, s in rows:
            if g2 != g:
                continue
            assert sums[(g, no)] == acc
            acc += v
            best = s if s is not None and (best is None or s > best) else best
            assert maxes[(g, no)] == best
