"""Record-table queries over a folder of crawl tables: ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.operators import records as R
from crawlsim.operators.validation import write_checked
from crawlsim.plans.upsert import merge_by_record_id
from crawlsim.session import fresh_dir
from crawlsim.sources import tables as T


def scan_warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct WARC record with a header map and its full payload."""
    return R.scan_records(T.warc_records(spark, data_dir), "payload")


def scan_wet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct WET record with a header map and its full text."""
    return R.scan_records(T.wet_records(spark, data_dir), "content")


def filter_target_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.filter_target_uri(T.warc_records(spark, data_dir))


def flatten_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.flatten_headers(T.warc_records(spark, data_dir))


def cap_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cap_payload(T.warc_records(spark, data_dir), R.WARC_PAYLOAD_CAP)


def header_key_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.header_key_inventory(T.warc_records(spark, data_dir))


def records_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.records_by_type(T.warc_records(spark, data_dir))


def host_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.host_record_counts(T.warc_records(spark, data_dir))


def approx_distinct_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_hosts(T.warc_records(spark, data_dir))


def approx_payload_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_payload_size_quantiles(T.warc_records(spark, data_dir))


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ingest_counts(T.warc_records(spark, data_dir))


def _verdicts(spark: SparkSession, records: DataFrame, payload) -> DataFrame:
    out = fresh_dir(spark, "validated")
    write_checked(records, out, payload)
    return spark.read.parquet(out).select(
        "path", "record_no", (F.col("verdict") == "clean").alias("valid"), "reason")


def validate_warc_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every record, write the clean and quarantine tables, and
    return the per-record verdicts."""
    return _verdicts(spark, T.warc_records(spark, data_dir), "payload")


def validate_wet_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same checks for text records as received, over the UTF-8 bytes of
    their text."""
    return _verdicts(spark, T.wet_received(spark, data_dir), F.encode("content", "UTF-8"))


def upsert_warc_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all records into an empty collection keyed by record id."""
    table = fresh_dir(spark, "warc_by_id")
    return merge_by_record_id(T.warc_records(spark, data_dir), table)


# --------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names) that
# states the same results; tests compare the queries above with it.

_DISTINCT_WARC_SQL = """
recs AS (SELECT * FROM warc_records
         QUALIFY row_number() OVER (PARTITION BY path, record_no) = 1)"""


def _last_header_sql(name: str) -> str:
    return (f"list_filter(headers, lambda h: lower(h.name) = '{name}')[-1].value")


def _has_header_sql(name: str) -> str:
    return f"len(list_filter(headers, lambda h: lower(h.name) = '{name}')) > 0"


_WS_CLASS_SQL = (r"[\t\n\x0b\f\r \x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                 r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WS_CLASS_SQL}+|{_WS_CLASS_SQL}+$', '', 'g')"


FILTER_TARGET_URI_SQL = f"""
WITH {_DISTINCT_WARC_SQL}
SELECT path, record_no, {_last_header_sql('warc-type')} AS warc_type
FROM recs WHERE {_has_header_sql('warc-target-uri')}"""

FLATTEN_HEADERS_SQL = f"""
WITH {_DISTINCT_WARC_SQL}
SELECT path, record_no,
       {_last_header_sql('warc-type')} AS warc_type,
       {_last_header_sql('warc-date')} AS warc_date,
       {_last_header_sql('warc-record-id')} AS warc_record_id,
       {_last_header_sql('warc-target-uri')} AS warc_target_uri,
       {_last_header_sql('content-type')} AS content_type,
       {_last_header_sql('content-length')} AS content_length
FROM recs"""

CAP_PAYLOAD_SQL = f"""
WITH {_DISTINCT_WARC_SQL}
SELECT path, record_no, headers,
       CASE WHEN octet_length(payload) <= 3000000 THEN payload
            ELSE unhex(substring(hex(payload), 1, 6000000)) END AS content,
       octet_length(payload) AS payload_bytes
FROM recs"""

HEADER_KEY_INVENTORY_SQL = f"""
WITH {_DISTINCT_WARC_SQL},
names AS (SELECT path, record_no, lower(unnest(headers).name) AS name FROM recs)
SELECT name, count(DISTINCT (path, record_no)) AS records, count(*) AS occurrences
FROM names GROUP BY name"""

RECORDS_BY_TYPE_SQL = f"""
WITH {_DISTINCT_WARC_SQL}
SELECT lower({_strip_sql(_last_header_sql('warc-type'))}) AS warc_type,
       count(*) AS records, sum(octet_length(payload)) AS payload_bytes
FROM recs GROUP BY 1"""

HOST_RECORD_COUNTS_SQL = f"""
WITH {_DISTINCT_WARC_SQL},
u AS (SELECT {_strip_sql(_last_header_sql('warc-target-uri'))} AS uri,
             lower({_strip_sql(_last_header_sql('warc-type'))}) AS t
      FROM recs)
SELECT CASE WHEN strpos(uri, '://') > 0
            THEN lower(regexp_extract(uri, '^.*?://([^/?#:]*)', 1)) END AS host,
       count(*) AS records, count(*) FILTER (WHERE t = 'response') AS pages
FROM u WHERE uri IS NOT NULL GROUP BY 1"""

INGEST_COUNTS_SQL = f"""
WITH {_DISTINCT_WARC_SQL}
SELECT path, count(*) AS records_seen,
       count(*) FILTER (WHERE {_has_header_sql('warc-target-uri')}) AS records_loaded
FROM recs GROUP BY path"""

UPSERT_WARC_COLLECTION_SQL = f"""
WITH {_DISTINCT_WARC_SQL},
k AS (SELECT {_strip_sql(_last_header_sql('warc-record-id'))} AS record_id, path, record_no,
             {_last_header_sql('warc-type')} AS warc_type,
             {_last_header_sql('warc-target-uri')} AS target_uri,
             octet_length(payload) AS payload_bytes
      FROM recs)
SELECT record_id, path, record_no, warc_type, target_uri, payload_bytes FROM k
WHERE record_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY path DESC, record_no DESC) = 1"""
