"""Language identification with a bidirectional recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one from each end, and
label every position; a document's probabilities are the mean over all its
positions. Texts are read in segments of fixed length, many at once, so memory
stays bounded and no byte is skipped. The network is trained in numpy by
backpropagation through time on a bounded sample of labelled rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.session import ship_package

HIDDEN = 6
SEGMENT = 64
#: Segments that a worker reads at once.
BATCH = 2048
#: Labelled rows per language, and characters taken from a random place of each.
SAMPLE_ROWS, SAMPLE_CHARS = 400, 500
UNDETERMINED = "und"


def bend(x: np.ndarray) -> np.ndarray:
    """Softsign, x / (1 + |x|): the squashing function of the network, several
    times cheaper than tanh. Gates use (1 + bend(x)) / 2."""
    return x / (1 + np.abs(x))


def slope(y: np.ndarray) -> np.ndarray:
    """The derivative of ``bend`` where its value is ``y``."""
    return (1 - np.abs(y)) ** 2


@dataclass
class Direction:
    """One gated recurrent layer; gates lie side by side: update, reset, new."""
    given: np.ndarray   # 256 x 3H: what each byte adds to the gates
    own: np.ndarray     # H x 3H: what the previous state adds
    out: np.ndarray     # H x languages

    @classmethod
    def random(cls, rng: np.random.Generator, languages: int) -> "Direction":
        def make(*shape, scale):
            return (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(make(256, 3 * HIDDEN, scale=0.3), make(HIDDEN, 3 * HIDDEN, scale=0.3),
                   make(HIDDEN, languages, scale=0.3))

    def arrays(self) -> list[np.ndarray]:
        return [self.given, self.own, self.out]

    def states(self, data: np.ndarray) -> tuple[np.ndarray, list]:
        """States after every byte of ``data`` (time x rows), and what the
        backward pass needs."""
        h, states, kept = np.zeros((data.shape[1], HIDDEN), np.float32), [], []
        for row in data:
            x, u = self.given[row], h @ self.own
            gates = 0.5 + 0.5 * bend(x[:, :2 * HIDDEN] + u[:, :2 * HIDDEN])
            z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = bend(x[:, 2 * HIDDEN:] + r * u[:, 2 * HIDDEN:])
            kept.append((h, z, r, new, u[:, 2 * HIDDEN:]))
            h = new + z * (h - new)
            states.append(h)
        return np.stack(states), kept

    def logits(self, data: np.ndarray) -> np.ndarray:
        """Scores at every position (time x languages x rows), keeping only the
        current state. Rows are the last axis here, so every step runs over
        contiguous memory."""
        steps, rows = data.shape
        given, own = np.ascontiguousarray(self.given.T), np.ascontiguousarray(self.own.T)
        out = np.ascontiguousarray(self.out.T)
        scores = np.empty((steps, out.shape[0], rows), np.float32)
        h = np.zeros((HIDDEN, rows), np.float32)
        x, u, size = (np.empty((3 * HIDDEN, rows), np.float32) for _ in range(3))
        gates, new = u[:2 * HIDDEN], u[2 * HIDDEN:]

        def squash(values: np.ndarray, room: np.ndarray) -> None:  # bend, in place
            np.abs(values, out=room)
            room += 1
            values /= room

        for t in range(steps):
            np.take(given, data[t], axis=1, out=x, mode="clip")
            np.matmul(own, h, out=u)
            gates += x[:2 * HIDDEN]
            squash(gates, size[:2 * HIDDEN])
            gates += 1
            gates *= 0.5
            new *= gates[HIDDEN:]
            new += x[2 * HIDDEN:]
            squash(new, size[2 * HIDDEN:])
            h -= new
            h *= gates[:HIDDEN]
            h += new
            np.matmul(out, h, out=scores[t])
        return scores

    def gradients(self, data: np.ndarray, states: np.ndarray, kept: list, d_logits: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time."""
        d_given, d_own = np.zeros_like(self.given), np.zeros_like(self.own)
        d_out = np.einsum("tnh,tnl->hl", states, d_logits)
        d_h = np.zeros_like(states[0])
        for t in range(len(data) - 1, -1, -1):
            h, z, r, new, u_new = kept[t]
            d_h = d_h + d_logits[t] @ self.out.T
            d_new = d_h * (1 - z) * slope(new)
            d_u = np.concatenate([d_h * (h - new) * 0.5 * slope(2 * z - 1),
                                  d_new * u_new * 0.5 * slope(2 * r - 1), d_new], 1)
            np.add.at(d_given, data[t], d_u)
            d_u[:, 2 * HIDDEN:] *= r
            d_own += h.T @ d_u
            d_h = d_h * z + d_u @ self.own.T
        return [d_given, d_own, d_out]


@dataclass
class LanguageModel:
    languages: list[str]
    forward: Direction
    backward: Direction
    bias: np.ndarray

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over the positions of each text (rows x languages)."""
        total = np.zeros((len(texts), len(self.languages)))
        sizes = np.array([len(t) for t in texts])
        pieces = -(-sizes // SEGMENT)
        owner = np.repeat(np.arange(len(texts)), pieces)
        flat = np.frombuffer(b"".join(t.ljust(n * SEGMENT) for t, n in zip(texts, pieces)), np.uint8).reshape(-1, SEGMENT)
        order = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        length = np.minimum(SEGMENT, sizes[owner] - order * SEGMENT)
        for at in range(0, len(flat), BATCH):
            data = np.ascontiguousarray(flat[at:at + BATCH].T)
            scores = self.forward.logits(data)
            scores += self.backward.logits(data[::-1])[::-1]
            scores += self.bias[:, None]
            np.exp(scores, out=scores)
            scores /= scores.sum(1, keepdims=True)
            scores *= (np.arange(SEGMENT)[:, None] < length[at:at + BATCH])[:, None, :]
            np.add.at(total, owner[at:at + BATCH], scores.sum(0).T)
        return total / np.maximum(sizes, 1)[:, None]


def labelled_sample(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> list[tuple[str, str]]:
    """Pieces of up to ``rows`` different texts per language, chosen by hash of the text."""
    order = Window.partitionBy("lang").orderBy("h", "piece")
    where = F.pmod(F.xxhash64(F.lit("place"), text_col), F.greatest(F.length(text_col) - chars, F.lit(1)))
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()) \
        .withColumn("lang", F.col(lang_col).cast("string"))
    # Copies of a text count once, or a few texts with many copies could all miss
    # the share that is let through. The table has a row per language, far less than
    # the sample that is returned.
    sizes = known.groupBy("lang").agg(F.approx_count_distinct(F.xxhash64(text_col)).alias("size"))
    # About eight times the rows wanted are let through to the ranking, so what
    # it gathers per language does not grow with the input.
    share = F.pmod(F.xxhash64(F.lit("share"), text_col), F.lit(1 << 30)) / (1 << 30)
    picked = (known.select("lang", text_col).join(F.broadcast(sizes), "lang").where(share * F.col("size") < 8 * rows)
              .where(F.col(text_col).rlike(r"\p{L}"))
              .select("lang", F.xxhash64(text_col).alias("h"),
                      F.substring(F.col(text_col), where.cast("int") + 1, F.lit(chars)).alias("piece"))
              .distinct().withColumn("n", F.row_number().over(order)).where(F.col("n") <= rows))
    return [(r["lang"], r["piece"]) for r in picked.orderBy("lang", "n").collect()]


def train(sample: list[tuple[str, str]], steps: int = 500, rows: int = 192, rate: float = 0.01,
          seed: int = 7) -> LanguageModel:
    """Trains on (language, text) pairs; every language is drawn equally often."""
    rng = np.random.default_rng(seed)
    languages = sorted({lang for lang, _ in sample}) or [UNDETERMINED]
    streams = [np.frombuffer(b" ".join([t.encode() for lang, t in sample if lang == x] + [b" " * SEGMENT]), np.uint8)
               for x in languages]
    model = LanguageModel(languages, Direction.random(rng, len(languages)),
                          Direction.random(rng, len(languages)), np.zeros(len(languages), np.float32))
    if len(languages) == 1:
        return model
    params = [*model.forward.arrays(), *model.backward.arrays(), model.bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        label = rng.integers(0, len(languages), rows)
        data = np.stack([streams[x][(s := rng.integers(0, max(1, len(streams[x]) - SEGMENT))):s + SEGMENT]
                         for x in label], 1)
        back = data[::-1]
        ahead, ahead_kept = model.forward.states(data)
        behind, behind_kept = model.backward.states(back)
        scores = ahead @ model.forward.out + (behind @ model.backward.out)[::-1] + model.bias
        chance = np.exp(scores - scores.max(2, keepdims=True))
        chance /= chance.sum(2, keepdims=True)
        chance[:, np.arange(rows), label] -= 1
        chance /= rows * SEGMENT
        grads = [*model.forward.gradients(data, ahead, ahead_kept, chance),
                 *model.backward.gradients(back, behind, behind_kept, chance[::-1]), chance.sum((0, 1))]
        size = np.sqrt(sum(float((g * g).sum()) for g in grads))
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for p, g, m, v in zip(params, grads, first, second):
            g = g / max(1.0, size)
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= pace * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    return model


def identify(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Replaces ``text_col`` by ``lang_pred`` and ``score``, the probability of
    that language. A null text or one without letters is ``und`` with score 0."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    rest = [c for c in docs.columns if c != text_col]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                texts = [t if t and any(map(str.isalpha, t)) else "" for t in part.column(text_col).to_pylist()]
                chance = model.probabilities([t.encode() for t in texts])
                empty = np.array([not t for t in texts])
                best = np.where(empty, len(model.languages), chance.argmax(1))
                score = np.where(empty, 0.0, np.clip(chance.max(1), 0, 1))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in rest], pa.array(names[best], pa.string()), pa.array(score)],
                    names=[*rest, "lang_pred", "score"])

    schema = docs.select(*rest, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return docs.mapInArrow(predict, schema)
