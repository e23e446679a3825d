"""Exact search in bounded memory."""

import tracemalloc

import numpy as np
import pyarrow as pa

from crawlsim.operators import search as S


def vectors(rng, n, names):
    rows = rng.normal(size=(n, 20))
    return rows, pa.table({names[0]: pa.array(np.arange(n)), names[1]: pa.array(list(rows))})


def test_block_search_memory_and_result():
    rng = np.random.default_rng(1)
    a, left = vectors(rng, 5000, ("query_id", "qvec"))
    b, right = vectors(rng, 9000, ("page_id", "cvec"))
    tracemalloc.start()
    got = S._block_scorer(10)(left, right).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # a matrix of 4096 x 4096 doubles alone is 134 MB
    cosines = (a / np.linalg.norm(a, axis=1)[:, None]) @ (b / np.linalg.norm(b, axis=1)[:, None]).T
    for q in range(0, 5000, 250):
        want = np.lexsort((np.arange(9000), -np.round(cosines[q], 6)))[:10]
        rows = got[got.query_id == q]
        assert rows.page_id.tolist() == want.tolist()
        assert np.allclose(rows.similarity, cosines[q, want], atol=1e-12)


def test_equal_scores_go_to_the_smaller_id():
    right = pa.table({"page_id": pa.array(np.arange(6000)[::-1]), "cvec": pa.array([[float(i % 7 + 1)] * 3 for i in range(6000)])})
    left = pa.table({"query_id": pa.array([5]), "qvec": pa.array([[1.0, 1.0, 1.0]])})
    assert S._block_scorer(4)(left, right).column("page_id").to_pylist() == [0, 1, 2, 3]


def test_many_queries_against_one_batch():
    rng = np.random.default_rng(2)
    a, left = vectors(rng, 3000, ("query_id", "vector"))
    b, right = vectors(rng, 10_000, ("page_id", "vector"))

    class Sent:
        value = S._query_chunks(left.append_column("d", pa.array([20] * 3000)))
    tracemalloc.start()
    got = pa.Table.from_batches(S._broadcast_scorer(Sent, 10)(right.to_batches())).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60e6  # a matrix of 1024 x 10,000 doubles alone is 82 MB
    cosines = (a[7] / np.linalg.norm(a[7])) @ (b / np.linalg.norm(b, axis=1)[:, None]).T
    want = np.lexsort((np.arange(10_000), -np.round(cosines, 6)))[:10]
    assert got[got.query_id == 7].page_id.tolist() == want.tolist()


def test_blocks_are_scored_without_copies_of_their_vectors():
    rng = np.random.default_rng(3)
    b = rng.normal(size=(16_000, 100))
    right = pa.concat_tables([pa.table({"page_id": pa.array(np.arange(at, at + 4000)), "cvec": pa.array(list(b[at:at + 4000]))})
                              for at in range(0, 16_000, 4000)])
    left = pa.table({"query_id": right.column("page_id").slice(0, 5000), "qvec": right.column("cvec").slice(0, 5000)})
    tracemalloc.start()
    got = S._block_scorer(10)(left, right).to_pandas()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 24e6  # the vectors of both blocks alone are 17 MB
    cosines = b @ b[4321] / (np.linalg.norm(b, axis=1) * np.linalg.norm(b[4321]))
    want = np.lexsort((np.arange(16_000), -np.round(cosines, 6)))[:10]
    assert got[got.query_id == 4321].page_id.tolist() == want.tolist()


def test_vectors_of_a_batch_are_copied_once():
    rows = np.random.default_rng(4).normal(size=(10_000, 100))
    batch = pa.record_batch([pa.array(list(rows))], names=["vector"])
    tracemalloc.start()
    [(length, _, matrix)] = S.by_length(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert length == 100 and (matrix == rows).all()
    assert peak < 2e6  # Arrow holds the one copy; a second one is 8 MB
