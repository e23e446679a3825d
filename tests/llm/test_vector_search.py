import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsim.llm import hard_negatives, impact_search, vector_tiles

SCHEMA = "vec_id bigint, embedding array<float>, label int, vector string, score string, tile int"


def vectors(n=600, width=12):
    """Random vectors, many of them copies, with repeated ids and rows that take no part."""
    rng = np.random.default_rng(5)
    some = rng.normal(size=(n, width)).astype(np.float32)
    some[n // 2:n - 50] = some[n // 2]  # a vector that almost half of the rows share
    rows = [(i, [float(x) for x in v], i % 4) for i, v in enumerate(some)]
    rows += [rows[3], (4, rows[9][1], 1), (None, rows[0][1], 1), (n, None, 1), (n + 1, [], 1),
             (n + 2, [1.0, None], 1), (n + 3, [float("nan")] * width, 1), (n + 4, [float("inf")] * width, 1),
             (n + 5, [1.0, 2.0], 2), (n + 6, [3.0, 2.0], 1), (n + 7, rows[0][1], None), (n + 8, [1e-9] * width, 0)]
    return [(*r, "own", "own", 7) for r in rows]


def usable(rows, labelled):
    return [(i, np.floor(256 * np.array(v, float)).astype(np.int64), label) for i, v, label, *_ in rows
            if i is not None and v and None not in v and np.isfinite(v).all() and (label is not None or not labelled)]


def ranked(rows, query):
    """Other rows of the query's length, best first, as (id, label, score)."""
    of, vector, _ = query
    return sorted(((i, label, int(v @ vector)) for i, v, label in rows if i != of and len(v) == len(vector)),
                  key=lambda r: (-r[2], r[0]))


@pytest.fixture(params=["one tile", "many tiles"])
def table(spark, request, monkeypatch):
    if request.param == "many tiles":
        monkeypatch.setattr(vector_tiles, "LEAST_TILE_ROWS", 40)
        monkeypatch.setattr(vector_tiles, "QUERY_ROWS", 9)
    return spark.createDataFrame(vectors(), SCHEMA).repartition(3)


def test_top_inner_products_equal_a_full_scan(table):
    rows = usable(vectors(), labelled=False)
    expected = [(q[0], n + 1, i, s) for q in rows if q[0] % 15 == 0 for n, (i, _, s) in enumerate(ranked(rows, q)[:7])]
    found = impact_search.top_inner_products(table, F.col("vec_id") % 15 == 0, k=7)
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_equal_a_full_scan(table):
    rows = usable(vectors(), labelled=True)
    expected = []
    for q in (r for r in rows if r[0] % 25 == 0):
        others = ranked(rows, q)
        for p, _, top in [r for r in others if r[1] == q[2]][:3]:
            hard = [(i, s) for i, label, s in others if label != q[2] and 30 * top <= 100 * s <= 90 * top][:4]
            expected += [(q[0], p, n + 1, i, top, s) for n, (i, s) in enumerate(hard)]
    found = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 25 == 0, positives=3, negatives=4)
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == sorted(expected)


def test_no_vectors_and_no_queries(spark, table):
    none = spark.createDataFrame([], SCHEMA)
    for rows, asked in ((none, F.lit(True)), (table, F.lit(False)), (table, F.lit(None).cast("boolean"))):
        assert impact_search.top_inner_products(rows, asked).count() == 0
        assert hard_negatives.mine_hard_negatives(rows, asked).count() == 0


def test_scores_beyond_double_precision_stay_exact():
    rng = np.random.default_rng(1)
    many = rng.integers(-(1 << 29), 1 << 29, (300, 4))
    index = impact_search.ImpactIndex(np.arange(300), many)
    ids, scores = index.best(many[0], 5)
    exact = [sum(int(a) * int(b) for a, b in zip(row, many[0])) for row in many]
    assert [int(s) for s in scores] == sorted(exact, reverse=True)[:5] and [exact[i] for i in ids] == list(scores)


def test_the_search_looks_at_few_rows_and_boxes():
    """Close neighbours end the search early: proof, not exhaustion."""
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 16)) * 100
    many = np.floor(np.repeat(centres, 100, 0) + rng.normal(size=(4000, 16))).astype(np.int64)
    index = impact_search.ImpactIndex(np.arange(4000), many)
    assert len(index._possible(many[0], 5, None)) <= 4000 * impact_search.FEW
    tree, opened = hard_negatives.BoxTree(many), []

    class Watched(np.ndarray):
        def __getitem__(self, key):
            opened.append(key)
            return super().__getitem__(key)

    tree.rows = tree.rows.view(Watched)
    low, high = np.array([hard_negatives.LOWEST]), np.array([hard_negatives.HIGHEST])
    tree.best(many[0], 5, low, high, tree.order, np.ones(4000, bool))
    assert len(opened) < len(tree.levels[0][0]) / 2
