"""Page-vector queries over a folder of crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import vectors as V
from crawlsim.functions.text import strip_ws
from crawlsim.operators import search as S
from crawlsim.plans.similar import resume_similar_pages, similar_pages_job
from crawlsim.session import fresh_dir
from crawlsim.sinks.vectors import write_page_vectors as save_vectors
from crawlsim.sources import tables as T


def _pages(spark, data_dir):
    return T.page_vectors(spark, data_dir)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def count_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages(spark, data_dir).agg(F.count(F.lit(1)).alias("n"))


def scan_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages(spark, data_dir).select("page_id", "uri", "title", "vector")


def write_page_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the page vectors to a new folder and read them back."""
    path = fresh_dir(spark, "page_vectors")
    save_vectors(scan_page_vectors(spark, data_dir), path)
    return spark.read.parquet(path)


def vector_add_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Centroid of the non-null vectors: element-wise sum divided by count.

    The sum is a distributed element-wise aggregate (positions exploded and
    summed with map-side combining), so no vector list is gathered.
    """
    v = _pages(spark, data_dir).filter(F.col("vector").isNotNull())
    n = v.count()
    if n == 0:
        return spark.createDataFrame([(0, None)], "n bigint, centroid array<double>")
    sums = (v.select(F.posexplode("vector").alias("i", "x"))
            .groupBy("i").agg(F.sum("x").alias("s")))
    return sums.agg(F.sort_array(F.collect_list(F.struct("i", "s"))).alias("e")).select(
        F.lit(n).cast("bigint").alias("n"),
        F.transform("e", lambda e: e["s"] / F.lit(float(n))).alias("centroid"))


def _reference(spark, data_dir):
    return S.first_usable(_pages(spark, data_dir))


def vector_dot(spark: SparkSession, data_dir: str) -> DataFrame:
    ref = _reference(spark, data_dir)
    pages = _pages(spark, data_dir)
    if ref is None:
        return pages.select("page_id", F.lit(None).cast("double").alias("dot"))
    return pages.select("page_id", V.dot("vector", V.literal_vector(ref["vector"])).alias("dot"))


def vector_norm(spark: SparkSession, data_dir: str) -> DataFrame:
    return _pages(spark, data_dir).select("page_id", V.norm("vector").alias("norm"))


def cosine_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    ref = _reference(spark, data_dir)
    pages = _pages(spark, data_dir)
    if ref is None:
        return pages.select("page_id", F.lit(None).cast("double").alias("similarity"))
    return S.with_cosine(pages, ref["vector"]).select("page_id", "similarity")


def _single_query(spark, data_dir):
    ref = _reference(spark, data_dir)
    if ref is None:
        return None
    return (_pages(spark, data_dir).filter(F.col("page_id") == ref["page_id"])
            .select(F.col("page_id").alias("query_id"), "vector", "uri", "title"))


def top_k_similar(spark: SparkSession, data_dir: str, k: int = S.TOP_K) -> DataFrame:
    """Top ``k`` pages for the first usable page."""
    q = _single_query(spark, data_dir)
    schema = "rank int, page_id bigint, uri string, title string, similarity double"
    if q is None:
        return _empty(spark, schema)
    pages = _pages(spark, data_dir)
    top = S.top_k_cosine(q.select("query_id", "vector"), pages.select("page_id", "vector"), k)
    return (top.join(pages.select("page_id", "uri", "title"), "page_id")
            .select(F.col("rank").cast("int").alias("rank"), "page_id", "uri", "title",
                    "similarity"))


def append_query_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the first usable page: ten neighbours, then the query row."""
    q = _single_query(spark, data_dir)
    schema = ("rank int, is_query boolean, page_id bigint, uri string, title string, "
              "similarity double, vector array<double>")
    if q is None:
        return _empty(spark, schema)
    report = S.similarity_report(_pages(spark, data_dir), q)
    return report.drop("query_id")


def select_query_pages(spark: SparkSession, data_dir: str, n: int = 100,
                       start: int = 0) -> DataFrame:
    return S.select_query_pages(_pages(spark, data_dir), n, start)


def _first_queries(spark, data_dir, n=100):
    pages = _pages(spark, data_dir)
    return (S.usable(pages).orderBy("page_id").limit(n)
            .select(F.col("page_id").alias("query_id"), "vector"))


def score_query_batch(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Cosine of every page against each of the first ``n`` usable pages.

    The query batch is bounded by ``n`` and broadcast.
    """
    return S.score_all_pages(_first_queries(spark, data_dir, n), _pages(spark, data_dir))


def top_k_per_query(spark: SparkSession, data_dir: str, k: int = S.TOP_K,
                    n: int = 100) -> DataFrame:
    pages = _pages(spark, data_dir)
    return S.top_k_cosine(_first_queries(spark, data_dir, n),
                          pages.select("page_id", "vector"), k)


def similar_pages_all(spark: SparkSession, data_dir: str, k: int = S.TOP_K) -> DataFrame:
    return S.top_k_all_pages(_pages(spark, data_dir), k)


def approx_similar_pages(spark: SparkSession, data_dir: str, k: int = S.TOP_K) -> DataFrame:
    from crawlsim.operators.approx import approx_top_k_all_pages
    return approx_top_k_all_pages(_pages(spark, data_dir), k)


def similar_pages_by_uri(spark: SparkSession, data_dir: str, uri: str | None = None,
                         k: int = S.TOP_K) -> DataFrame:
    """Top ``k`` pages for every usable page saved under ``uri`` (default: the
    first usable page's URI); URIs compare after stripping white space."""
    pages = _pages(spark, data_dir)
    if uri is None:
        ref = S.first_usable(pages)
        uri = None if ref is None else pages.filter(
            F.col("page_id") == ref["page_id"]).first()["uri"]
    schema = "query_id bigint, rank int, page_id bigint, uri string, title string, similarity double"
    if uri is None:
        return _empty(spark, schema)
    target = spark.range(1).select(strip_ws(F.lit(uri)).alias("u")).first()["u"]
    queries = (S.usable(pages).filter(strip_ws("uri") == F.lit(target))
               .select(F.col("page_id").alias("query_id"), "vector"))
    top = S.top_k_all_pages(pages, k, queries=queries)
    return (top.join(pages.select("page_id", "uri", "title"), "page_id")
            .select("query_id", "rank", "page_id", "uri", "title", "similarity"))


def duplicate_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of two or more pages with identical vectors."""
    v = _pages(spark, data_dir).filter(F.col("vector").isNotNull())
    return (v.groupBy("vector")
            .agg(F.min("page_id").alias("first_page_id"), F.count(F.lit(1)).alias("pages"),
                 F.count_distinct("title").alias("titles"),
                 F.count_distinct("uri").alias("uris"))
            .filter(F.col("pages") >= 2).drop("vector"))


def job_similar_pages(spark: SparkSession, data_dir: str, n: int = 100,
                      start: int = 0) -> DataFrame:
    """Report for a batch of query pages, written one folder per query."""
    return similar_pages_job(_pages(spark, data_dir), fresh_dir(spark, "similar_pages"),
                             n, start)


def write_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_pages_job(_pages(spark, data_dir), fresh_dir(spark, "similarity_report"))


def resume_similarity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return resume_similar_pages(_pages(spark, data_dir),
                                fresh_dir(spark, "similarity_report"),
                                queries_per_batch=25)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same results; tests compare the queries above with it.

_USABLE_PAGES_SQL = """
usable AS (
  SELECT page_id, uri, title, vector,
         sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm
  FROM page_vectors
  WHERE vector IS NOT NULL AND list_bool_or(list_transform(vector, lambda x: x <> 0))
)"""

_PAIR_SCORE_SQL = ("list_sum(list_transform(list_zip(q.vector, p.vector), "
                   "lambda e: e[1] * e[2])) / (q.nrm * p.nrm)")

COUNT_PAGE_VECTORS_SQL = "SELECT count(*) AS n FROM page_vectors"

SCAN_PAGE_VECTORS_SQL = "SELECT page_id, uri, title, vector FROM page_vectors"

VECTOR_NORM_SQL = """
SELECT page_id, sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS norm
FROM page_vectors"""

VECTOR_DOT_SQL = f"""
WITH {_USABLE_PAGES_SQL},
ref AS (SELECT vector FROM usable ORDER BY page_id LIMIT 1)
SELECT p.page_id,
       CASE WHEN len(p.vector) = len(ref.vector) THEN
         list_sum(list_transform(list_zip(p.vector, ref.vector), lambda e: e[1] * e[2])) END AS dot
FROM page_vectors p, ref"""

COSINE_SIMILARITY_SQL = f"""
WITH {_USABLE_PAGES_SQL},
q AS (SELECT vector, nrm FROM usable ORDER BY page_id LIMIT 1),
p AS (SELECT page_id, vector,
             sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm FROM page_vectors)
SELECT p.page_id,
       CASE WHEN len(p.vector) = len(q.vector) AND p.nrm > 0 THEN {_PAIR_SCORE_SQL} END
         AS similarity
FROM p, q"""

VECTOR_ADD_SCALE_SQL = """
WITH v AS (SELECT vector FROM page_vectors WHERE vector IS NOT NULL),
n AS (SELECT count(*) AS n FROM v),
e AS (SELECT i, sum(x) AS s
      FROM (SELECT unnest(vector) AS x, unnest(range(1, len(vector) + 1)) AS i FROM v)
      GROUP BY i)
SELECT n.n, CASE WHEN n.n > 0 THEN
  (SELECT list(s / n.n ORDER BY i) FROM e) END AS centroid
FROM n"""

SELECT_QUERY_PAGES_SQL = f"""
WITH {_USABLE_PAGES_SQL},
first AS (SELECT page_id, row_number() OVER (ORDER BY page_id) - 1 AS position
          FROM (SELECT page_id FROM usable ORDER BY page_id LIMIT 1000)),
m AS (SELECT count(*) AS m FROM first)
SELECT CAST(position AS INTEGER) AS position, page_id
FROM first, m
WHERE position >= least(0, greatest(m.m - 100, 0))
  AND position < least(0, greatest(m.m - 100, 0)) + 100"""

_TOP_K_SQL = """
SELECT query_id, CAST(rank AS INTEGER) AS rank, page_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY query_id
                               ORDER BY round(similarity, 6) DESC, page_id) AS rank
  FROM scores WHERE similarity IS NOT NULL)
WHERE rank <= 10"""


def _scores_sql(queries_sql: str) -> str:
    return f"""
WITH {_USABLE_PAGES_SQL},
q AS ({queries_sql}),
scores AS (SELECT q.page_id AS query_id, p.page_id, {_PAIR_SCORE_SQL} AS similarity
           FROM q JOIN usable p ON len(q.vector) = len(p.vector))"""


TOP_K_PER_QUERY_SQL = (_scores_sql("SELECT * FROM usable ORDER BY page_id LIMIT 100")
                       + _TOP_K_SQL)

SIMILAR_PAGES_ALL_SQL = _scores_sql("SELECT * FROM usable") + _TOP_K_SQL

TOP_K_SIMILAR_SQL = (_scores_sql("SELECT * FROM usable ORDER BY page_id LIMIT 1") + """
SELECT CAST(t.rank AS INTEGER) AS rank, t.page_id, p.uri, p.title, t.similarity
FROM (""" + _TOP_K_SQL + """) t JOIN page_vectors p USING (page_id)""")

SIMILAR_PAGES_BY_URI_SQL = (_scores_sql("""
  SELECT * FROM usable
  WHERE regexp_replace(uri, '^[\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')
      = regexp_replace((SELECT uri FROM usable ORDER BY page_id LIMIT 1), '^[\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\f\\r \\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$', '', 'g')""")
    + """
SELECT t.query_id, t.rank, t.page_id, p.uri, p.title, t.similarity
FROM (""" + _TOP_K_SQL + """) t JOIN page_vectors p USING (page_id)""")

SCORE_QUERY_BATCH_SQL = f"""
WITH {_USABLE_PAGES_SQL},
q AS (SELECT * FROM usable ORDER BY page_id LIMIT 100),
p AS (SELECT page_id, vector,
             sqrt(list_sum(list_transform(vector, lambda x: x * x))) AS nrm FROM page_vectors)
SELECT q.page_id AS query_id, p.page_id,
       CASE WHEN len(p.vector) = len(q.vector) AND p.nrm > 0 THEN {_PAIR_SCORE_SQL} END
         AS similarity
FROM q, p"""

SIMILARITY_REPORT_SQL = (_scores_sql("""
  SELECT * FROM (SELECT * FROM usable ORDER BY page_id LIMIT 1000)
  ORDER BY page_id LIMIT 100""") + """
SELECT t.query_id, t.rank, false AS is_query, t.page_id, p.uri, p.title, t.similarity,
       CAST(NULL AS DOUBLE[]) AS vector
FROM (""" + _TOP_K_SQL + """) t JOIN page_vectors p USING (page_id)
UNION ALL
SELECT page_id AS query_id, 11 AS rank, true AS is_query, page_id, uri, title,
       CAST(NULL AS DOUBLE) AS similarity, vector
FROM q""")

APPEND_QUERY_ROW_SQL = (_scores_sql("SELECT * FROM usable ORDER BY page_id LIMIT 1") + """
SELECT t.rank, false AS is_query, t.page_id, p.uri, p.title, t.similarity,
       CAST(NULL AS DOUBLE[]) AS vector
FROM (""" + _TOP_K_SQL + """) t JOIN page_vectors p USING (page_id)
UNION ALL
SELECT 11 AS rank, true AS is_query, page_id, uri, title, CAST(NULL AS DOUBLE), vector
FROM q""")

DUPLICATE_VECTOR_GROUPS_SQL = """
SELECT min(page_id) AS first_page_id, count(*) AS pages,
       count(DISTINCT title) AS titles, count(DISTINCT uri) AS uris
FROM page_vectors WHERE vector IS NOT NULL
GROUP BY vector HAVING count(*) >= 2"""
