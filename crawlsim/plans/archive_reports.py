"""Archive-text and listing queries over a folder of crawl tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.operators import archive_text as AT
from crawlsim.operators import titles as TT
from crawlsim.operators.records import distinct_records
from crawlsim.sources import archives as A
from crawlsim.sources import tables as T


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives read as text lines: ``(path, line_no, value)``."""
    return AT.text_lines(T.warc_records(spark, data_dir))


def scan_delimited_records(spark: SparkSession, data_dir: str,
                           delimiter: str = AT.RECORD_MARKER) -> DataFrame:
    """Archives read as text cut at ``delimiter``."""
    return AT.delimited_chunks(T.warc_records(spark, data_dir), delimiter)


def filter_title_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.filter_title_lines(AT.text_lines(T.warc_records(spark, data_dir)))


def extract_line_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.archive_line_titles(T.warc_records(spark, data_dir))


def extract_uri_title_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.extract_uri_title_strict(T.warc_records(spark, data_dir))


def extract_uri_title_defaulted(spark: SparkSession, data_dir: str) -> DataFrame:
    return TT.extract_uri_title_defaulted(T.warc_records(spark, data_dir))


def title_word_counts(spark: SparkSession, data_dir: str, min_count: int = 5) -> DataFrame:
    return TT.line_word_counts(T.warc_records(spark, data_dir), min_count)


def _with_type(records: DataFrame) -> DataFrame:
    return distinct_records(records, H.last_header("headers", H.WARC_TYPE).alias("warc_type"))


def scan_manifest_segments(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Records of the first ``n`` WARC manifest entries (repeats read twice)."""
    entries = A.first_n_archives(T.crawl_files(spark, data_dir), n)
    recs = _with_type(T.warc_records(spark, data_dir))
    return entries.join(recs, "path").select("path", "record_no", "warc_type")


def scan_numbered_segments(spark: SparkSession, data_dir: str, ids=(1, 2)) -> DataFrame:
    """Records of archives chosen by archive number, once per time chosen."""
    records = T.warc_records(spark, data_dir)
    picks = A.numbered_archives(records, ids)
    recs = distinct_records(
        records, H.last_header("headers", H.WARC_TYPE).alias("warc_type"),
        F.length("payload").cast("bigint").alias("payload_bytes"))
    return (picks.join(recs, "path")
            .select("path", "record_no", "warc_type", "payload_bytes"))


def discover_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.discover_all(T.crawl_files(spark, data_dir))


def sample_first_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.sample_archives(spark, T.crawl_files(spark, data_dir),
                             T.warc_records(spark, data_dir),
                             T.wet_records(spark, data_dir))


def union_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title corpora of every WARC manifest entry, concatenated (UNION ALL)."""
    entries = A.manifest(T.crawl_files(spark, data_dir))
    corpus = TT.line_title_sentences(T.warc_records(spark, data_dir))
    return entries.join(corpus, "path").select("path", "tokens")


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_WARC_TYPE_SQL = "list_filter(headers, lambda h: lower(h.name) = 'warc-type')[-1].value"

DISCOVER_ARCHIVES_SQL = """
SELECT DISTINCT 'warc' AS mode, path FROM crawl_files
WHERE regexp_extract(path, '([^/]*)$', 1) NOT SIMILAR TO '[_.].*'
  AND contains(path, '/warc/') AND contains(regexp_extract(path, '([^/]*)$', 1), '.gz')
UNION ALL
SELECT DISTINCT 'wet' AS mode, path FROM crawl_files
WHERE regexp_extract(path, '([^/]*)$', 1) NOT SIMILAR TO '[_.].*'
  AND contains(path, '/wet/')"""

SAMPLE_FIRST_ARCHIVE_SQL = """
WITH cand AS (
  SELECT DISTINCT path FROM crawl_files
  WHERE regexp_extract(path, '([^/]*)$', 1) NOT SIMILAR TO '[_.].*'),
warc AS (
  SELECT min(c.path) AS path FROM cand c
  WHERE contains(c.path, '/warc/') AND contains(regexp_extract(c.path, '([^/]*)$', 1), '.gz')
    AND EXISTS (SELECT 1 FROM warc_records r WHERE r.path = c.path
                AND len(list_filter(r.headers,
                                    lambda h: lower(h.name) = 'warc-target-uri')) > 0)),
wet AS (SELECT min(path) AS path FROM cand WHERE contains(path, '/wet/'))
SELECT 'warc' AS mode, path FROM warc WHERE path IS NOT NULL
UNION ALL
SELECT 'wet' AS mode, path FROM wet WHERE path IS NOT NULL"""

SCAN_MANIFEST_SEGMENTS_SQL = f"""
WITH m AS (SELECT path FROM crawl_files WHERE kind = 'warc' ORDER BY path LIMIT 1),
recs AS (SELECT * FROM warc_records
         QUALIFY row_number() OVER (PARTITION BY path, record_no) = 1)
SELECT r.path, r.record_no, {_WARC_TYPE_SQL.replace('headers', 'r.headers')} AS warc_type
FROM m JOIN recs r USING (path)"""

SCAN_NUMBERED_SEGMENTS_SQL = f"""
WITH ids AS (SELECT unnest([1, 2]) AS i),
recs AS (SELECT * FROM warc_records
         QUALIFY row_number() OVER (PARTITION BY path, record_no) = 1)
SELECT r.path, r.record_no, {_WARC_TYPE_SQL.replace('headers', 'r.headers')} AS warc_type,
       octet_length(r.payload) AS payload_bytes
FROM ids JOIN recs r ON ends_with(r.path, '-' || lpad(CAST(ids.i AS VARCHAR), 5, '0') || '.warc.gz')"""
