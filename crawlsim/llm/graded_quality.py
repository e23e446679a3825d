"""Quality grades by ordinal regression on hashed text.

Ratings have an order (say unfit, poor, good) but no distances. A cumulative
link model gives every text one score from shared hashed-word weights and
compares it with ordered thresholds:

    P(grade <= j) = sigmoid(threshold_j - score)

which yields the expected grade and the probability of reaching a grade.
Training uses a bounded sample of rated rows; scoring works row by row inside
the JVM.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import let, text_or_empty, words_of

FEATURES = 1 << 17
#: Standard errors by which the mean grade of the rows with a feature must
#: differ from the overall mean. Other features get no weight; they would only
#: be learned by heart.
MIN_EVIDENCE = 6.0
#: Rated rows used for training, chosen by hash of their id.
MAX_RATED = 8_000
#: Texts stay if the best grade has at least this probability, so that only
#: clear evidence rejects one.
MIN_TOP_CHANCE = 0.2


@dataclass
class GradeModel:
    weights: np.ndarray     # one per hashed feature
    thresholds: np.ndarray  # ascending, one fewer than there are grades


def features(text: Column) -> Column:
    """The different hashed words (letter case and edge punctuation aside) and
    word endings of a text."""
    def two(w):
        return F.array(
            F.pmod(F.xxhash64(F.lower(F.btrim(w, F.lit(".,;:!?\"'()")))), F.lit(FEATURES)).cast("int"),
            F.pmod(F.xxhash64(F.right(w, F.lit(2)), F.lit("end")), F.lit(FEATURES)).cast("int"))

    return F.array_distinct(F.flatten(F.transform(words_of(text), two)))


def fit(rated: DataFrame, id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade",
        max_rows: int = MAX_RATED, steps: int = 300) -> GradeModel:
    """Trains on up to ``max_rows`` rows with a grade from 0 upwards. Without
    any rated row every text gets grade 0."""
    sample = (rated.where(F.col(grade_col).isNotNull() & F.col(text_col).isNotNull())
              .orderBy(F.xxhash64(id_col), id_col).limit(max_rows)
              .select(F.col(grade_col).cast("int").alias("grade"), features(F.col(text_col)).alias("f")).toPandas())
    copies = sample["f"].map(lambda f: np.asarray(f).tobytes()).duplicated()
    sample = sample[(sample["f"].map(len) > 0) & ~copies]
    if sample.empty:
        return GradeModel(np.zeros(FEATURES), np.array([100.0]))
    return train(sample["f"].to_list(), sample["grade"].to_numpy(), steps)


def train(rows: list[np.ndarray], grades: np.ndarray, steps: int = 300,
          rate: float = 0.05, decay: float = 1e-4) -> GradeModel:
    """Adam on the likelihood of the grades; spreads keep the thresholds in order."""
    n, top = len(rows), max(1, int(grades.max()))
    sizes = np.array([len(r) for r in rows])
    owner, index = np.repeat(np.arange(n), sizes), np.concatenate(rows)
    count = np.bincount(index, minlength=FEATURES)
    shift = np.bincount(index, (grades - grades.mean())[owner], FEATURES)
    telling = (np.abs(shift) >= MIN_EVIDENCE * (grades.std() + 1e-9) * np.sqrt(np.maximum(count, 1)))[index]
    owner, index = owner[telling], index[telling]
    weights, base, spread = np.zeros(FEATURES), np.zeros(1), np.zeros(top - 1)
    params = [weights, base, spread]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        score = np.bincount(owner, weights[index], n)
        gaps = np.exp(spread)
        edges = np.concatenate([[-np.inf], base + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        high, low = _sigmoid(edges[grades + 1] - score), _sigmoid(edges[grades] - score)
        chance = np.maximum(high - low, 1e-9)
        d_high, d_low = high * (1 - high) / chance, low * (1 - low) / chance
        d_edge = np.bincount(grades + 1, -d_high, top + 2) + np.bincount(grades, d_low, top + 2)
        d_score = d_high - d_low
        inner = d_edge[1:-1]
        grads = [np.bincount(index, d_score[owner], FEATURES) / n + decay * weights,
                 np.array([inner.sum()]) / n,
                 gaps * np.cumsum(inner[::-1])[::-1][1:] / n]
        for p, g, m, v in zip(params, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return GradeModel(weights, base + np.concatenate([[0], np.cumsum(np.exp(spread))]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def score_grades(docs: DataFrame, model: GradeModel, text_col: str = "text") -> DataFrame:
    """Adds ``expected_grade`` and ``top_chance``, the probability of the best
    grade. A text without words has expected grade 0 and chance 0."""
    table = F.split(F.lit(",".join(f"{w:.4g}" for w in model.weights)), ",").cast("array<double>")

    def judge(f: Column) -> Column:
        total = F.aggregate(f, F.lit(0.0), lambda acc, i: acc + F.get(table, i))
        return F.when(F.size(f) > 0, let(total, lambda s: F.struct(
            sum((1 / (1 + F.exp(float(t) - s)) for t in model.thresholds), F.lit(0.0)).alias("expected_grade"),
            (1 / (1 + F.exp(float(model.thresholds[-1]) - s))).alias("top_chance")))
        ).otherwise(F.struct(F.lit(0.0).alias("expected_grade"), F.lit(0.0).alias("top_chance")))

    return (docs.withColumn("_grade", let(features(text_or_empty(F.col(text_col))), judge))
            .withColumn("expected_grade", F.col("_grade.expected_grade"))
            .withColumn("top_chance", F.col("_grade.top_chance")).drop("_grade"))
