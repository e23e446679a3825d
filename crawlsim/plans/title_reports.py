"""Stored-title and word-vector queries over a folder of crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlsim.functions import text as X
from crawlsim.operators import embedding as E
from crawlsim.operators import word2vec as W
from crawlsim.session import fresh_dir
from crawlsim.sources import tables as T


def scan_title_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.title_docs(spark, data_dir).select("title")


def clean_titles_ascii(spark: SparkSession, data_dir: str, strip: bool = True) -> DataFrame:
    docs = T.title_docs(spark, data_dir)
    return docs.select("oid", X.clean_title_ascii("title", strip).alias("title"))


def clean_titles_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = T.title_docs(spark, data_dir)
    return docs.select("oid", X.unicode_clean("title").alias("title"))


def tokenize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = T.title_docs(spark, data_dir)
    return docs.select("oid", X.split_spaces("title").alias("tokens"))


def tokenize_titles_lower(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = T.title_docs(spark, data_dir)
    return docs.select("oid", X.lower_tokens("title").alias("tokens"))


def join_word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.join_word_vectors(T.title_docs(spark, data_dir),
                               T.word_vectors(spark, data_dir))


def embed_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.embed_titles(T.title_docs(spark, data_dir), T.word_vectors(spark, data_dir))


def embed_titles_fallback(spark: SparkSession, data_dir: str,
                          fallback: str = X.FALLBACK_WORD) -> DataFrame:
    return E.embed_titles_fallback(T.title_docs(spark, data_dir),
                                   T.word_vectors(spark, data_dir), fallback=fallback)


def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.vocabulary_coverage(T.title_docs(spark, data_dir),
                                 T.word_vectors(spark, data_dir))


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return W.vocabulary_size(T.word_vectors(spark, data_dir))


def word_vector_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.word_vectors(spark, data_dir).select("word", "vector")


def save_word2vec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the word-vector model to a new path and read it back."""
    path = fresh_dir(spark, "word_vectors_model")
    W.save_word_vectors(T.word_vectors(spark, data_dir), path)
    return W.load_word_vectors(spark, path)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_WS_CLASS_SQL = (r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                 r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")
_STRIPPED_SQL = f"regexp_replace(title, '^{_WS_CLASS_SQL}+|{_WS_CLASS_SQL}+$', '', 'g')"
_ASCII_CLEAN_SQL = f"regexp_replace({_STRIPPED_SQL}, '[^A-Za-z\\t\\n\\x0b\\f\\r ]', '', 'g')"
_TOKENS_SQL = f"string_split({_ASCII_CLEAN_SQL}, ' ')"

SCAN_TITLE_COLLECTION_SQL = "SELECT title FROM title_docs"

VOCABULARY_SIZE_SQL = "SELECT count(*) AS n FROM word_vectors"

WORD_VECTOR_TABLE_SQL = "SELECT word, vector FROM word_vectors"

CLEAN_TITLES_ASCII_SQL = f"SELECT oid, {_ASCII_CLEAN_SQL} AS title FROM title_docs"

CLEAN_TITLES_UNICODE_SQL = f"""
SELECT oid, regexp_replace(lower({_STRIPPED_SQL}), '[^\\p{{L}}\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{{85}}\\x{{a0}}\\x{{1680}}\\x{{2000}}-\\x{{200a}}\\x{{2028}}\\x{{2029}}\\x{{202f}}\\x{{205f}}\\x{{3000}}]', '', 'g') AS title
FROM title_docs"""

TOKENIZE_TITLES_SQL = "SELECT oid, string_split(title, ' ') AS tokens FROM title_docs"

TOKENIZE_TITLES_LOWER_SQL = "SELECT oid, string_split(lower(title), ' ') AS tokens FROM title_docs"

JOIN_WORD_VECTORS_SQL = f"""
WITH t AS (SELECT oid, unnest({_TOKENS_SQL}) AS word,
                  unnest(range(0, len({_TOKENS_SQL}))) AS pos
           FROM title_docs WHERE title IS NOT NULL)
SELECT t.oid, CAST(t.pos AS INTEGER) AS pos, t.word, w.vector
FROM t JOIN word_vectors w USING (word)"""

_TITLE_MEANS_SQL = f"""
t AS (SELECT oid, unnest({_TOKENS_SQL}) AS word,
             unnest(range(0, len({_TOKENS_SQL}))) AS pos
      FROM title_docs WHERE title IS NOT NULL),
e AS (SELECT t.oid, t.pos, w.vector FROM t JOIN word_vectors w USING (word)),
x AS (SELECT oid, pos, unnest(vector) AS v, unnest(range(1, len(vector) + 1)) AS i FROM e),
s AS (SELECT oid, i, sum(v) AS v, count(*) AS n FROM x GROUP BY oid, i),
means AS (SELECT oid, list(v / n ORDER BY i) AS vector FROM s GROUP BY oid)"""

EMBED_TITLES_SQL = f"""
WITH {_TITLE_MEANS_SQL}
SELECT d.oid, d.title, m.vector FROM title_docs d JOIN means m USING (oid)"""

EMBED_TITLES_FALLBACK_SQL = f"""
WITH {_TITLE_MEANS_SQL}
SELECT d.oid, d.title,
       coalesce(m.vector, (SELECT vector FROM word_vectors WHERE word = 'MS')) AS vector
FROM title_docs d LEFT JOIN means m USING (oid)"""

VOCABULARY_COVERAGE_SQL = f"""
WITH t AS (SELECT oid, unnest({_TOKENS_SQL}) AS word,
                  unnest(range(0, len({_TOKENS_SQL}))) AS pos
           FROM title_docs WHERE title IS NOT NULL),
c AS (SELECT t.oid, count(*) AS tokens, count(w.word) AS known
      FROM t LEFT JOIN word_vectors w USING (word) GROUP BY t.oid)
SELECT d.oid, CAST(coalesce(c.tokens, 0) AS INTEGER) AS tokens,
       CAST(coalesce(c.known, 0) AS INTEGER) AS known,
       CASE WHEN coalesce(c.tokens, 0) > 0 THEN c.known / c.tokens END AS coverage,
       coalesce(c.known, 0) > 0 AS embeddable
FROM title_docs d LEFT JOIN c USING (oid)"""
