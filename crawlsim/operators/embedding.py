"""Title embeddings: the mean word vector of a title's known tokens.

A title's vector depends only on its text, so vectors are computed once per
distinct title and joined back. Tokens are matched to the vocabulary with an
equi-join whose strategy (broadcast or sort-merge, with skew splitting) Spark
chooses from the measured vocabulary size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.functions.text import FALLBACK_WORD, title_tokens
from crawlsim.functions.vectors import literal_vector


def join_word_vectors(titles: DataFrame, word_vectors: DataFrame,
                      key: str = "oid", title: str = "title") -> DataFrame:
    """One row per known token occurrence: ``(key, pos, word, vector)``."""
    tokens = (titles.filter(F.col(title).isNotNull())
              .select(key, F.posexplode(title_tokens(title)).alias("pos", "word")))
    return (tokens.join(word_vectors.select("word", "vector"), "word")
            .select(key, F.col("pos").cast("int").alias("pos"), "word", "vector"))


def _sum_vectors(vectors_col: str):
    first = F.element_at(F.col(vectors_col), 1)
    zero = F.transform(first, lambda x: F.lit(0.0))
    return F.aggregate(F.col(vectors_col), zero,
                       lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b))


def mean_word_vectors(words: DataFrame, key: str, word_vectors: DataFrame) -> DataFrame:
    """``(key, known, vector)`` from ``(key, word)`` rows: the mean vector of the
    known words. Repeats count, but each word's vector is gathered once per key."""
    counts = words.groupBy(key, "word").agg(F.count(F.lit(1)).alias("n"))
    known = (counts.join(word_vectors.select("word", "vector"), "word")
             .groupBy(key)
             .agg(F.sum("n").alias("known"),
                  F.collect_list(F.transform("vector", lambda x: x * F.col("n"))).alias("vs")))
    return known.select(
        key, "known", F.transform(_sum_vectors("vs"), lambda x: x / F.col("known")).alias("vector"))


def title_vectors(titles: DataFrame, word_vectors: DataFrame,
                  title: str = "title") -> DataFrame:
    """Per distinct non-null title: ``(title, tokens, known, vector)``.

    ``vector`` is the element-wise mean of the known tokens' vectors (repeats
    counted, unknown tokens ignored) and null when no token is known.
    """
    distinct = (titles.select(F.col(title).alias("title"))
                .filter(F.col("title").isNotNull()).distinct())
    tokens = distinct.select("title", F.explode(title_tokens("title")).alias("word"))
    means = mean_word_vectors(tokens, "title", word_vectors)
    return (distinct.join(means, "title", "left")
            .select("title",
                    F.size(title_tokens("title")).alias("tokens"),
                    F.coalesce("known", F.lit(0)).cast("int").alias("known"),
                    "vector"))


def fallback_vector(word_vectors: DataFrame, word: str = FALLBACK_WORD):
    """Vector of ``word`` (fetched once: a single bounded row), or None."""
    row = word_vectors.filter(F.col("word") == word).select("vector").first()
    return None if row is None else list(row["vector"])


def embed_titles(titles: DataFrame, word_vectors: DataFrame, key: str = "oid",
                 title: str = "title") -> DataFrame:
    """Rows with at least one known token, with their mean vector."""
    vecs = title_vectors(titles, word_vectors, title).filter(F.col("known") > 0)
    return (titles.select(key, title)
            .join(vecs.select(F.col("title").alias(title), "vector"), title)
            .select(key, title, "vector"))


def embed_titles_fallback(titles: DataFrame, word_vectors: DataFrame,
                          key: str = "oid", title: str = "title",
                          fallback: str | None = FALLBACK_WORD) -> DataFrame:
    """Every row gets a vector: the mean, else the fallback word's, else null."""
    vecs = title_vectors(titles, word_vectors, title)
    fb = fallback_vector(word_vectors, fallback) if fallback is not None else None
    fb_col = literal_vector(fb) if fb is not None else F.lit(None).cast("array<double>")
    joined = titles.select(key, title).join(
        vecs.select(F.col("title").alias(title), "vector"), title, "left")
    return joined.select(key, title, F.coalesce("vector", fb_col).alias("vector"))


def vocabulary_coverage(titles: DataFrame, word_vectors: DataFrame,
                        key: str = "oid", title: str = "title") -> DataFrame:
    """Per row: token count, known token count, coverage and embeddability."""
    vecs = title_vectors(titles, word_vectors, title)
    joined = titles.select(key, title).join(
        vecs.select(F.col("title").alias(title), "tokens", "known"), title, "left")
    tokens = F.coalesce("tokens", F.lit(0)).cast("int")
    known = F.coalesce("known", F.lit(0)).cast("int")
    return joined.select(
        key, tokens.alias("tokens"), known.alias("known"),
        F.when(tokens > 0, known / tokens).alias("coverage"),
        (known > 0).alias("embeddable"))
