import random
from collections import Counter

import pytest

from crawlsim.llm import spelling_variants as sv


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[at + (len(a) >= len(b)):] == b[at + (len(b) >= len(a)):]


def expected(words, min_count=2, ratio=10, min_length=7):
    upper = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(upper) for w in words if w is not None)
    counts = {w: n for w, n in counts.items() if n >= min_count and len(w) >= min_length}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= ratio * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


def word_rows():
    """Made-up words with few letters, so that many are near each other; chains of
    forms, ties, capitals, accents and a very long word."""
    rng = random.Random(4)
    words = ["".join(rng.choice("ab") for _ in range(rng.randint(6, 10))) for _ in range(4000)]
    words += ["lanterns"] * 1000 + ["Lanterms"] * 100 + ["lantezms"] * 10 + ["lantézms", None, ""] * 2
    return words + ["É" + "x" * 20_000, "é" + "x" * 20_000, "x" * 20_000, "x" * 20_000, "É" + "x" * 20_000]


@pytest.mark.parametrize("block_words", [sv.BLOCK_WORDS, 30])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, block_words):
    monkeypatch.setattr(sv.near_words, "__defaults__", (sv.MIN_LENGTH, block_words))
    rows = spark.createDataFrame([(w, "own", 1) for w in word_rows()], "word string, half string, n int")
    found = [tuple(r) for r in sv.spelling_variants(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(word_rows())
    assert ("lantezms", "lanterms", "lanterns", 10, 2, 100) in found or ("lantezms", "lanterms", "lanterns", 10, 1, 100) in found
