"""Record-level operators over WARC and WET record tables.

Record tables can hold exact copies of a record (a restarted load writes its
first records twice), so every operator works on distinct ``(path,
record_no)``. Where only a few columns are needed the projection happens
before the de-duplication, so payloads are never shuffled for a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.functions.text import decode_utf8, strip_ws

KEY = ["path", "record_no"]

# Payload caps used by the collection loads: WARC payload bytes, WET text bytes.
WARC_PAYLOAD_CAP = 3_000_000
WET_TEXT_CAP = 3_145_728

# Archives with repeated records that one filter may name.
MAX_REPEATING_ARCHIVES = 1000

DEFAULT_FLAT_KEYS = (H.WARC_TYPE, H.WARC_DATE, H.RECORD_ID, H.TARGET_URI,
                     "content-type", H.CONTENT_LENGTH)


def distinct_records(records: DataFrame, *cols: Column | str) -> DataFrame:
    """One row per ``(path, record_no)``, projecting ``cols`` first.

    With no extra columns every input column is kept.
    """
    if cols:
        records = records.select(*KEY, *cols)
    return records.dropDuplicates(KEY)


def drop_copies(records: DataFrame, max_archives: int = MAX_REPEATING_ARCHIVES) -> DataFrame:
    """One row per ``(path, record_no)``, all columns kept, moving few payloads.

    Copies come from restarted loads, so they sit in few archives. Those are
    found from the two key columns alone; only their records are shuffled, and
    all others stay where they were read. With more than ``max_archives`` such
    archives every record is shuffled: the same result, at a higher price.
    """
    repeated = (records.groupBy(*KEY).agg(F.count(F.lit(1)).alias("copies"))
                .filter("copies > 1").select("path").distinct()
                .limit(max_archives + 1).collect())
    if not repeated:
        return records
    if len(repeated) > max_archives:
        return records.dropDuplicates(KEY)
    paths = [r["path"] for r in repeated if r["path"] is not None]
    inside = F.col("path").isNull() | F.col("path").isin(paths)
    outside = F.col("path").isNotNull() & ~F.col("path").isin(paths)
    return records.filter(outside).unionByName(records.filter(inside).dropDuplicates(KEY))


def scan_records(records: DataFrame, content_col: str = "payload") -> DataFrame:
    """Record table with headers as a lower-cased map and the full content."""
    return (drop_copies(records)
            .select(*KEY, H.header_map("headers").alias("headers"),
                    F.col(content_col).alias("content")))


def filter_target_uri(records: DataFrame) -> DataFrame:
    """Records carrying a target URI header, of any type, with their type."""
    return (distinct_records(
                records,
                H.has_header("headers", H.TARGET_URI).alias("_uri"),
                H.last_header("headers", H.WARC_TYPE).alias("warc_type"))
            .filter("_uri").drop("_uri"))


def flatten_headers(records: DataFrame, keys=DEFAULT_FLAT_KEYS) -> DataFrame:
    """One string column per chosen header (last value, unparsed)."""
    cols = [H.last_header("headers", k.lower()).alias(k.replace("-", "_"))
            for k in keys]
    return distinct_records(records, *cols)


def cap_bytes(payload, max_bytes: int) -> Column:
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.substring(p, 1, int(max_bytes))


def cap_utf8_text(text, max_bytes: int) -> Column:
    """Longest prefix whose UTF-8 encoding fits ``max_bytes``; a character cut
    by the limit becomes one U+FFFD (the cut bytes decode as one invalid
    sequence)."""
    t = F.col(text) if isinstance(text, str) else text
    raw = F.encode(t, "UTF-8")
    return F.when(F.octet_length(t) <= max_bytes, t).otherwise(
        decode_utf8(F.substring(raw, 1, int(max_bytes))))


def cap_payload(records: DataFrame, max_bytes: int = WARC_PAYLOAD_CAP) -> DataFrame:
    """First ``max_bytes`` bytes of each payload; headers unchanged."""
    return drop_copies(records).select(
        *KEY, "headers",
        cap_bytes("payload", max_bytes).alias("content"),
        F.length("payload").cast("bigint").alias("payload_bytes"))


def header_key_inventory(records: DataFrame) -> DataFrame:
    """Every lower-cased header name with record and occurrence counts."""
    recs = distinct_records(
        records,
        F.transform("headers", lambda h: H.ascii_lower(h["name"])).alias("names"))
    per_record = recs.select(F.explode(F.transform(
        F.array_distinct("names"),
        lambda n: F.struct(n.alias("name"),
                           F.size(F.filter("names", lambda x: x == n)).alias("n"))
    )).alias("e"))
    return (per_record.groupBy(F.col("e.name").alias("name"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("e.n").cast("bigint").alias("occurrences")))


def records_by_type(records: DataFrame) -> DataFrame:
    recs = distinct_records(
        records, H.record_type("headers").alias("warc_type"),
        F.length("payload").cast("bigint").alias("size"))
    return (recs.groupBy("warc_type")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum("size").cast("bigint").alias("payload_bytes")))


def host_record_counts(records: DataFrame) -> DataFrame:
    """Records and response pages per target host (hot hosts are fine: the
    aggregation combines map-side before the shuffle)."""
    recs = distinct_records(
        records,
        H.last_header_stripped("headers", H.TARGET_URI).alias("uri"),
        H.record_type("headers").alias("t"))
    return (recs.filter(F.col("uri").isNotNull())
            .groupBy(H.uri_host("uri").alias("host"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("t") == "response", 1)).alias("pages")))


def segment_of(path) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"segments/([^/]*)", 1)


def approx_distinct_hosts(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct target hosts per crawl segment.

    Copies do not change a distinct count, so no de-duplication is needed.
    """
    host = H.uri_host(H.last_header_stripped("headers", H.TARGET_URI))
    return (records.select(segment_of("path").alias("segment"), host.alias("host"))
            .filter(F.col("host").isNotNull())
            .groupBy("segment")
            .agg(F.approx_count_distinct("host", rsd).alias("hosts")))


def approx_payload_size_quantiles(records: DataFrame,
                                  quantiles=(0.5, 0.9, 0.99),
                                  accuracy: int = 10_000) -> DataFrame:
    """Approximate payload-size quantiles of response records."""
    recs = distinct_records(
        records, H.record_type("headers").alias("t"),
        F.length("payload").cast("bigint").alias("size"))
    qs = [float(q) for q in quantiles]
    est = (recs.filter(F.col("t") == "response")
           .agg(F.percentile_approx("size", qs, accuracy).alias("v")))
    return est.select(F.posexplode("v").alias("i", "bytes")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("bytes").cast("bigint").alias("bytes"))


def ingest_counts(records: DataFrame) -> DataFrame:
    """Per archive: distinct records read and records a load keeps."""
    recs = distinct_records(
        records, H.has_header("headers", H.TARGET_URI).alias("kept"))
    return (recs.groupBy("path")
            .agg(F.count(F.lit(1)).alias("records_seen"),
                 F.count(F.when(F.col("kept"), 1)).alias("records_loaded")))


def upsert_rows(records: DataFrame) -> DataFrame:
    """Records keyed by their stripped record id (null when absent)."""
    return distinct_records(
        records,
        H.last_header_stripped("headers", H.RECORD_ID).alias("record_id"),
        H.last_header("headers", H.WARC_TYPE).alias("warc_type"),
        H.last_header("headers", H.TARGET_URI).alias("target_uri"),
        F.length("payload").cast("bigint").alias("payload_bytes"))
