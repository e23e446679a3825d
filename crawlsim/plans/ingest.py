"""Loading WARC and WET records into collection tables.

A load picks archives from the crawl listing, keeps records that carry a
target URI, turns header lines into a lower-cased map (the later value wins),
caps the payload and appends the rows to the kind's collection. Copies of a
record are loaded once. Sample loads read a single archive into a separate
twin table. The resumable load replaces whole archives and keeps a ledger of
finished archives, so it can be stopped and restarted at any point.
"""

from __future__ import annotations

import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.operators.records import (KEY, WARC_PAYLOAD_CAP, WET_TEXT_CAP,
                                        cap_bytes, cap_utf8_text, drop_copies,
                                        ingest_counts)
from crawlsim.sinks.collections import (collection_path, replace_archives,
                                        write_collection, write_load_report)
from crawlsim.sources import archives as A
from crawlsim.sources import fs

log = logging.getLogger(__name__)

WARC_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "warc_date",
                "record_id", "headers", "content"]
WARC_SAMPLE_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "headers",
                       "content"]
WET_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "refers_to",
               "headers", "content"]
WET_SAMPLE_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "headers",
                      "content"]


def warc_load_rows(records: DataFrame, max_bytes: int = WARC_PAYLOAD_CAP) -> DataFrame:
    """Collection rows for WARC records that carry a target URI.

    Only archives that hold copies are shuffled.
    """
    kept = (drop_copies(records).filter(H.has_header("headers", H.TARGET_URI))
            .select(*KEY, H.header_map("headers").alias("headers"),
                    cap_bytes("payload", max_bytes).alias("content")))
    h = F.col("headers")
    return kept.select(
        *KEY, h[H.WARC_TYPE].alias("warc_type"), h[H.TARGET_URI].alias("target_uri"),
        h[H.WARC_DATE].alias("warc_date"), h[H.RECORD_ID].alias("record_id"),
        "headers", "content")


def wet_load_rows(records: DataFrame, max_bytes: int = WET_TEXT_CAP) -> DataFrame:
    """Collection rows for WET records that carry a target URI; text is cut
    to ``max_bytes`` UTF-8 bytes."""
    kept = (drop_copies(records).filter(H.has_header("headers", H.TARGET_URI))
            .select(*KEY, H.header_map("headers").alias("headers"),
                    cap_utf8_text("content", max_bytes).alias("content")))
    h = F.col("headers")
    return kept.select(
        *KEY, h[H.WARC_TYPE].alias("warc_type"), h[H.TARGET_URI].alias("target_uri"),
        h[H.REFERS_TO].alias("refers_to"), "headers", "content")


def restrict_to_archives(records: DataFrame, archives: DataFrame | list[str]) -> DataFrame:
    """Records of the given archives: a short list of paths is pushed into the
    scan, a table of paths is semi-joined."""
    if isinstance(archives, list):
        return records.filter(F.col("path").isin(archives))
    return records.join(archives.select("path").distinct(), "path", "left_semi")


def ingest_warc(listing: DataFrame, records: DataFrame, root: str,
                sample: bool = False, max_bytes: int = WARC_PAYLOAD_CAP) -> DataFrame:
    """Load WARC archives found in the listing into ``warc_data`` (or the
    sample twin, reading only the first archive that yields a record).

    Writes a per-archive load report next to the collection and returns the
    collection as written.
    """
    spark = records.sparkSession
    archives = A.discover_archives(listing, None)
    if sample:
        first = A.first_archive_with_uri(archives, records)
        archives = [first] if first else []
    chosen = restrict_to_archives(records, archives)
    path = write_collection(warc_load_rows(chosen, max_bytes), root, "warc", sample)
    write_load_report(ingest_counts(chosen), path + "_report")
    cols = WARC_SAMPLE_COLUMNS if sample else WARC_COLUMNS
    return spark.read.parquet(path).select(*cols)


def ingest_wet(records: DataFrame, root: str, sample: bool = False,
               max_bytes: int = WET_TEXT_CAP) -> DataFrame:
    """Load WET records into ``wet_data`` (or, in sample mode, only the
    smallest archive path into ``wet_data_sample``, even if it yields
    nothing)."""
    spark = records.sparkSession
    chosen = records
    if sample:
        first = records.agg(F.min("path").alias("p")).first()["p"]
        chosen = records.filter(F.col("path") == F.lit(first))
    path = write_collection(wet_load_rows(chosen, max_bytes), root, "wet", sample)
    counts = chosen.select(*KEY, H.has_header("headers", H.TARGET_URI).alias("kept")) \
        .dropDuplicates(KEY).groupBy("path").agg(
            F.count(F.lit(1)).alias("records_seen"),
            F.count(F.when(F.col("kept"), 1)).alias("records_loaded"))
    write_load_report(counts, path + "_report")
    cols = WET_SAMPLE_COLUMNS if sample else WET_COLUMNS
    return spark.read.parquet(path).select(*cols)


class StopRequested(RuntimeError):
    """Raised by a resumable job when asked to stop after some batches."""


def _ledger_paths(spark: SparkSession, ledger: str) -> set[str]:
    return {r["path"] for r in fs.read_or_empty(spark, ledger, "path string").collect()}


def resume_ingest_warc(listing: DataFrame, records: DataFrame, root: str,
                       archives_per_batch: int = 8,
                       max_bytes: int = WARC_PAYLOAD_CAP,
                       stop_after_batches: int | None = None) -> DataFrame:
    """Restartable full WARC load.

    Archives are loaded in batches. Each batch replaces its archives'
    partitions of the collection (so a partly written archive is rewritten,
    never doubled), then appends the archives to a ledger. A restart skips
    archives in the ledger. ``stop_after_batches`` stops the run early, as an
    interruption would.
    """
    spark = records.sparkSession
    path = collection_path(root, "warc")
    ledger = path + "_loaded"
    done = _ledger_paths(spark, ledger)
    todo = [r["path"] for r in A.discover_archives(listing, None)
            .orderBy("path").collect() if r["path"] not in done]
    for b, start in enumerate(range(0, len(todo), archives_per_batch)):
        if stop_after_batches is not None and b >= stop_after_batches:
            raise StopRequested(f"stopped after {b} batches")
        batch = todo[start:start + archives_per_batch]
        rows = warc_load_rows(restrict_to_archives(records, batch), max_bytes)
        replace_archives(rows.withColumn("archive", F.col("path")), path)
        stamp = datetime.now(timezone.utc)
        (spark.createDataFrame([(p, stamp) for p in batch],
                               "path string, loaded_at timestamp")
         .write.mode("append").parquet(ledger))
        log.info("loaded archives %d..%d of %d", start + 1, start + len(batch), len(todo))
    if not fs.exists(spark, path):
        return warc_load_rows(records.limit(0), max_bytes).select(*WARC_SAMPLE_COLUMNS)
    return spark.read.parquet(path).select(*WARC_SAMPLE_COLUMNS)
