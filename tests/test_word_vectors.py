"""Word vectors: vocabulary and counts against plain Python, and what the jobs do with them."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crawlsim.operators import word2vec as W
from crawlsim.plans import job_runs
from tests import brute

SENTENCES = [["a", "b", "a", "c"], ["a", "a"], ["lonely"], ["lonely"], ["", "b", "", "c", "d", "e", "f", "g"],
             [None, "b"], [], None, ["a", "b", "a", "c"], ["Ünï", "b", "rare"], ["Ünï"]]


@pytest.fixture
def sentences(spark):
    return spark.createDataFrame([(s,) for s in SENTENCES], "tokens array<string>").repartition(3)


def test_vocabulary_is_numbered_without_gaps(sentences):
    counts = Counter(w for s in SENTENCES for w in s or [] if w is not None)
    for least in (1, 2):
        found = W.numbered_vocabulary(sentences, least).collect()
        assert {r["word"]: r["n"] for r in found} == {w: n for w, n in counts.items() if n >= least}
        assert sorted(r["id"] for r in found) == list(range(len(found)))


def test_cooccurrences_equal_counting_by_hand(sentences):
    vocabulary = W.numbered_vocabulary(sentences, 2)
    words = {r["id"]: r["word"] for r in vocabulary.collect()}
    expected = Counter()
    for s in SENTENCES:
        for i, one in enumerate(s or []):
            for two in s[i:i + 4]:
                if {one, two} <= set(words.values()):
                    expected[one, two] += 1
                    if one != two:
                        expected[two, one] += 1
    found = W.cooccurrences(sentences, vocabulary, 3).collect()
    assert {(words[r["a"]], words[r["b"]]): r["n"] for r in found} == expected
    assert len(found) == len({(r["a"], r["b"]) for r in found})


def test_every_word_gets_a_vector_even_alone(sentences):
    vectors = {r["word"]: r["vector"] for r in W.train_word_vectors(sentences, vector_size=7, min_count=1).collect()}
    assert set(vectors) == {w for s in SENTENCES for w in s or [] if w is not None}
    assert all(len(v) == 7 and np.isfinite(v).all() and any(v) for v in vectors.values())


def cosine(a, b):
    return float(np.dot(a, b) / (np.linalg.norm(a) * np.linalg.norm(b)))


def test_vectors_of_archive_titles(spark, sf01):
    """Words of one title are closer than words that never share one; pages get
    the mean vector of their title's words."""
    model = {r["word"]: np.array(r["vector"]) for r in job_runs.train_word2vec(spark, sf01).collect()}
    titles = [tokens for _, tokens in brute.payload_title_tokens(sf01)]
    counts = Counter(w for t in titles for w in t)
    assert set(model) == {w for w, n in counts.items() if n >= 5} and {len(v) for v in model.values()} == {100}
    together = {(a, b) for t in titles for a in t for b in t if a < b and a in model and b in model}
    apart = [(a, b) for a in model for b in model if a < b and (a, b) not in together]
    assert np.mean([cosine(model[a], model[b]) for a, b in together]) \
        > 0.03 + np.mean([cosine(model[a], model[b]) for a, b in apart])


def test_vectors_of_stored_titles_keep_every_word(spark, sf01):
    titles = [r["title"] for r in brute.rows(sf01, "title_docs") if r["title"] is not None]
    expected = {w for t in titles for w in t.lower().split(" ")}
    for job in (job_runs.train_word2vec_full_vocab, job_runs.job_train_from_collection):
        found = {r["word"] for r in job(spark, sf01).select("word").collect()}
        # Dotted capital I and final sigma may be lower-cased in two ways.
        assert {w for w in found ^ expected if "i̇" not in w and "σ" not in w and "ς" not in w} == set()


def test_trained_and_embedded_pages(spark, sf01):
    pages = job_runs.job_train_and_embed(spark, sf01)
    assert pages.count() == len(brute.page_titles(sf01))
    vectors = pages.where("vector is not null").groupBy("title").agg(F.countDistinct("vector").alias("n"))
    assert vectors.count() > 10 and vectors.where("n > 1").count() == 0
