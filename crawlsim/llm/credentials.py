"""Secrets in texts: patterns, and character Markov models for the rest.

Assignments to password-like names, access keys and long hex strings are found
by pattern. Any other long token is judged by two character-bigram models, one
of random strings and one of ordinary identifiers: the mean log-likelihood
ratio per character says which of the two it resembles. Both models are
trained from labelled samples.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import free_name, let, text_or_empty
from crawlsim.llm.spans import find_spans, merge_spans, overlaps

KINDS = ["assign", "access", "hex"]
ASSIGN = (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
          r"""([A-Za-z0-9+/_.=-]++)""")
ACCESS = r"AKIA[A-Z0-9]{14,}+"
HEX = r"[0-9a-f]{16,}+"
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}+"
#: Characters from + to z, which hold all that a token may contain.
FIRST_CHAR, N_CHARS = ord("+"), ord("z") - ord("+") + 1
#: Ordinary words, which are too short to be secrets themselves.
WORD = r"(?<![\p{L}\p{N}])[A-Za-z]{2,15}+(?![\p{L}\p{N}])"
#: Characters of each text that the sample of ordinary words is taken from.
SAMPLE_CHARS = 400
#: A token with fewer different characters is a ruled line or the like.
MIN_DIFFERENT = 5
#: Mean log-likelihood ratio per character (nats) from which a token is a secret.
MIN_RATIO = 0.5


def rule_spans(text: Column) -> Column:
    """Secrets found by pattern, in reading order (see ``spans``)."""
    assign = F.filter(find_spans(text, ASSIGN, "assign", 0),
                      lambda s: F.length(F.regexp_extract(s["value"], ASSIGN, 1)) >= 12)
    return merge_spans(assign, find_spans(text, ACCESS, "access", 1, "AKIA"),
                       find_spans(text, HEX, "hex", 2))


def labelled_samples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Tokens with a label (``token, random``). Random strings are the values
    that the patterns catch and text digests: in base64, and their letters alone
    in mixed and in lower case. Ordinary identifiers are words of the texts,
    joined as names and paths are; long tokens of the texts are not used, since
    any of them may be a secret."""
    text = text_or_empty(F.col(text_col))
    found = docs.select(text.alias("text"), rule_spans(text).alias("spans"))
    digest = F.regexp_replace(F.base64(F.unhex(F.sha2("text", 256))), "=", "")
    letters = F.regexp_replace(digest, "[^A-Za-z]", "")
    random = found.select(F.explode(F.concat(F.array(digest, letters, F.lower(letters)), F.transform(
        F.filter("spans", lambda s: s["kind"] != "assign"), lambda s: s["value"]))).alias("token"))
    words = F.regexp_extract_all(F.substring(text, 1, SAMPLE_CHARS), F.lit(WORD), F.lit(0))
    ordinary = docs.select(words.alias("w")).where(F.size("w") > 1).select(F.explode(F.array(
        *[F.array_join("w", by) for by in ("", "_", "-", "/")], F.upper(F.array_join("w", "_")),
        F.array_join(F.transform("w", lambda w: F.initcap(w)), ""))).alias("token"))
    return (random.withColumn("random", F.lit(True))
            .unionAll(ordinary.withColumn("random", F.lit(False))))


def _codes(token: Column) -> Column:
    """The characters of a token as numbers from 0."""
    return F.transform(F.split(token, ""), lambda c: F.ascii(c) - FIRST_CHAR)


def _pairs(token: Column) -> Column:
    """Each two neighbouring characters as one number."""
    return let(_codes(token), lambda a: F.slice(F.zip_with(
        a, F.slice(a, F.lit(2), F.size(a)), lambda x, y: x * N_CHARS + y),
        F.lit(1), F.greatest(F.size(a) - 1, F.lit(0))))


def count_pairs(samples: DataFrame) -> DataFrame:
    """How often each two neighbouring characters (``pair``, as bytes) occur in
    random and in ordinary tokens. Pairs are cut out by position, which Spark
    compiles; array functions over every character cost several times as much."""
    tokens = samples.where(F.col("token").rlike("^[+-z]{2,}$")).select("random", F.col("token").cast("binary").alias("token"))
    places = tokens.select("random", "token", F.explode(F.sequence(F.lit(1), F.length("token") - 1)).alias("at"))
    return places.groupBy("random", F.substring(F.col("token"), F.col("at"), F.lit(2)).alias("pair")).count()


def fit_character_models(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio (random against ordinary) of every pair of
    neighbouring characters, from ``samples`` with ``token`` and ``random``.

    The pairs are counted on the cluster; what comes back is bounded by the
    square of the alphabet. Without samples of either kind every ratio is 0.
    """
    rows = count_pairs(samples).collect()
    counts = {True: [0.2] * N_CHARS ** 2, False: [0.2] * N_CHARS ** 2}
    for r in rows:
        first, second = (byte - FIRST_CHAR for byte in r["pair"])
        counts[r["random"]][first * N_CHARS + second] += r["count"]
    if len({r["random"] for r in rows}) < 2:
        return [0.0] * N_CHARS ** 2
    after = {k: [sum(v[i * N_CHARS:(i + 1) * N_CHARS]) for i in range(N_CHARS)] for k, v in counts.items()}
    return [math.log(counts[True][i] / after[True][i // N_CHARS])
            - math.log(counts[False][i] / after[False][i // N_CHARS]) for i in range(N_CHARS ** 2)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's character pairs."""
    table = F.split(F.lit(",".join(f"{x:.4g}" for x in ratios)), ",").cast("array<double>")
    return let(F.transform(_pairs(token), lambda p: F.get(table, p)),
               lambda r: F.aggregate(r, F.lit(0.0), lambda acc, x: acc + x) / F.greatest(F.size(r), F.lit(1)))


def find_secrets(docs: DataFrame, ratios: list[float], text_col: str = "text") -> DataFrame:
    """Adds ``secret_spans``: all pattern matches, and every other long token
    (kind ``random``) that the models take for a random string. A null text
    counts as empty. Works row by row."""
    text = text_or_empty(F.col(text_col))

    def more(found: Column) -> Column:
        tokens = F.filter(find_spans(text, TOKEN, "random", len(KINDS)), lambda t: F.when(
            ~overlaps(t, found) & (F.size(F.array_distinct(F.split(t["value"], ""))) >= MIN_DIFFERENT), randomness(t["value"], ratios) >= MIN_RATIO
        ).otherwise(False))
        return merge_spans(found, tokens)

    return docs.withColumn(free_name(docs.columns, "secret_spans"), let(rule_spans(text), more))
