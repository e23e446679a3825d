"""Neighbours of pages, sites, words and search phrases: ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions.text import WHITE_SPACE_CLASS, title_tokens
from crawlsim.functions.vectors import is_usable
from crawlsim.operators import neighbours as N
from crawlsim.operators.embedding import embed_titles, mean_word_vectors
from crawlsim.operators.search import TOP_K, distinct_candidates, top_k_cosine
from crawlsim.sources import tables as T


def similar_pages_excluding_self(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every page the most similar pages that are not copies of it."""
    pages = T.page_vectors(spark, data_dir)
    return (N.top_k_other_vectors(pages, k).join(pages.select("page_id", "uri", "title"), "page_id")
            .select("query_id", F.col("rank").cast("int").alias("rank"), "page_id", "uri",
                    "title", "similarity"))


def similar_words(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every word of the model its most similar other words."""
    found = N.most_similar_others(T.word_vectors(spark, data_dir), "word", k)
    return found.withColumnRenamed("other", "similar_word")


def job_similar_sites(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """For every site the sites whose pages have the most similar titles."""
    host = F.lower(F.regexp_extract("uri", rf"(?s)^.*?://([^/?#:{WHITE_SPACE_CLASS}]*)", 1))
    pages = T.page_vectors(spark, data_dir).withColumn("host", host).filter("host != ''")
    sites = N.number_rows(N.site_vectors(pages, "host"), "host").drop("id")
    return (N.most_similar_others(sites, "host", k).withColumnRenamed("other", "similar_host")
            .join(sites.select(F.col("host").alias("similar_host"),
                               F.col("pages").alias("similar_pages")), "similar_host")
            .select("host", "rank", "similar_host", "similar_pages", "similarity"))


def job_search_pages_by_text(spark: SparkSession, data_dir: str, k: int = TOP_K) -> DataFrame:
    """The most similar pages for every stored title, taken as a search phrase.

    Phrases with the same words, in any order, are searched once.
    """
    pages = T.page_vectors(spark, data_dir)
    phrases = (T.title_docs(spark, data_dir).select(F.col("title").alias("phrase"))
               .filter("phrase IS NOT NULL").distinct()
               .withColumn("words", F.array_sort(title_tokens("phrase"))))
    bags = phrases.select("words").distinct()
    vectors = mean_word_vectors(bags.select("words", F.explode("words").alias("word")), "words",
                                T.word_vectors(spark, data_dir))
    queries = N.number_rows(vectors.filter(is_usable("vector")), "words")
    _, _, candidates = distinct_candidates(pages, k)
    top = top_k_cosine(queries.select(F.col("id").alias("query_id"), "vector"),
                       candidates.select("page_id", "vector"), k)
    return (top.join(queries.select(F.col("id").alias("query_id"), "words"), "query_id")
            .join(phrases, "words").join(pages.select("page_id", "uri", "title"), "page_id")
            .select("phrase", F.col("rank").cast("int").alias("rank"), "page_id", "uri", "title",
                    "similarity"))


def near_duplicate_title_groups(spark: SparkSession, data_dir: str,
                                threshold: float = 0.9) -> DataFrame:
    """Stored titles in groups whose vectors are close, directly or through others."""
    docs = T.title_docs(spark, data_dir)
    vectors = embed_titles(docs, T.word_vectors(spark, data_dir)).select("oid", "vector")
    return (N.grouped_rows(vectors, "oid", threshold).join(docs.select("oid", "uri", "title"), "oid")
            .select("oid", "group_id", "group_size", "uri", "title"))


# --------------------------------------------------------------------------
# Reference SQL (DuckDB) that states the same results.

_NORM = "sqrt(list_sum(list_transform(vector, lambda x: x * x)))"
_COSINE = ("list_sum(list_transform(list_zip(q.vector, p.vector), lambda e: e[1] * e[2]))"
           " / (q.nrm * p.nrm)")

SIMILAR_PAGES_EXCLUDING_SELF_SQL = f"""
WITH u AS (SELECT *, {_NORM} AS nrm FROM page_vectors
           WHERE list_bool_or(list_transform(vector, lambda x: x <> 0))),
s AS (SELECT q.page_id AS query_id, p.page_id, p.uri, p.title, {_COSINE} AS similarity
      FROM u q JOIN u p ON len(q.vector) = len(p.vector) AND q.vector <> p.vector)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id
         ORDER BY round(similarity, 6) DESC, page_id) AS INTEGER) AS rank,
       page_id, uri, title, similarity
FROM s QUALIFY rank <= 10"""

SIMILAR_WORDS_SQL = f"""
WITH u AS (SELECT *, {_NORM} AS nrm FROM word_vectors
           WHERE list_bool_or(list_transform(vector, lambda x: x <> 0))),
s AS (SELECT q.word, p.word AS similar_word, {_COSINE} AS similarity
      FROM u q JOIN u p ON len(q.vector) = len(p.vector) AND q.word <> p.word)
SELECT word, CAST(row_number() OVER (PARTITION BY word
         ORDER BY round(similarity, 6) DESC, similar_word) AS INTEGER) AS rank,
       similar_word, similarity
FROM s QUALIFY rank <= 10"""

SIMILAR_SITES_SQL = f"""
WITH pages AS (SELECT lower(regexp_extract(uri, '^(?s:.*?)://([^/?#:\\s]*)', 1)) AS host, page_id, vector
           FROM page_vectors
           WHERE len(vector) = 100 AND list_bool_or(list_transform(vector, lambda x: x <> 0))),
e AS (SELECT host, unnest(vector) AS x, unnest(range(100)) AS i FROM pages WHERE host <> ''),
m AS (SELECT host, i, avg(x) AS x, count(*) AS n FROM e GROUP BY host, i),
v AS (SELECT host, max(n) AS pages, list(x ORDER BY i) AS vector FROM m GROUP BY host),
u AS (SELECT *, {_NORM} AS nrm FROM v),
s AS (SELECT q.host, p.host AS similar_host, p.pages AS similar_pages, {_COSINE} AS similarity
      FROM u q JOIN u p ON q.host <> p.host WHERE q.nrm > 0 AND p.nrm > 0)
SELECT host, CAST(row_number() OVER (PARTITION BY host
         ORDER BY round(similarity, 6) DESC, similar_host) AS INTEGER) AS rank,
       similar_host, similar_pages, similarity
FROM s QUALIFY rank <= 10"""
