"""Similar-pages jobs: query batches, reports and the restartable report."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.operators.search import (TOP_K, query_batch, similarity_report, top_k_all_pages,
                                       usable)
from crawlsim.sinks.reports import (REPORT_COLUMNS, read_report,
                                    replace_report_queries, write_report)
from crawlsim.sources import fs

log = logging.getLogger(__name__)

QUERIES_PER_BATCH = 100


class StopRequested(RuntimeError):
    """Raised when a restartable job is asked to stop early."""


def similar_pages(vectors: DataFrame, n: int = 100, start: int = 0,
                  k: int = TOP_K) -> DataFrame:
    """Report rows for ``n`` query pages (see :func:`query_batch`).

    The batch (``n`` rows) is persisted: it is sized, shipped to the
    executors and reported, and each use would otherwise sort and scan the
    page table again.
    """
    queries = query_batch(vectors, n, start).persist(StorageLevel.MEMORY_AND_DISK)
    return similarity_report(vectors, queries, k).select(*REPORT_COLUMNS)


def similar_pages_job(vectors: DataFrame, out: str, n: int = 100, start: int = 0,
                      k: int = TOP_K) -> DataFrame:
    """Write one JSON-lines folder per query and return the report read back."""
    write_report(similar_pages(vectors, n, start, k), out)
    return read_report(vectors.sparkSession, out)


def similar_pages_for_all(vectors: DataFrame, out: str, k: int = TOP_K) -> DataFrame:
    """The report for every usable page, as one Parquet table at ``out``."""
    queries = usable(vectors).select(F.col("page_id").alias("query_id"), "vector", "uri", "title")
    report = similarity_report(vectors, queries, k, top_k_all_pages(vectors, k))
    report.select(*REPORT_COLUMNS).write.parquet(out)
    return vectors.sparkSession.read.parquet(out)


def resume_similar_pages(vectors: DataFrame, out: str, n: int = 100,
                         start: int = 0, k: int = TOP_K,
                         queries_per_batch: int = QUERIES_PER_BATCH,
                         stop_after_batches: int | None = None) -> DataFrame:
    """Restartable report: batches of queries whose folders are (re)written,
    then recorded in a ledger; a restart skips recorded queries and rewrites
    any folder left partly written."""
    spark = vectors.sparkSession
    ledger = out.rstrip("/") + "_done"
    done = {r["query_id"] for r in fs.read_or_empty(spark, ledger, "query_id bigint").collect()}
    queries = query_batch(vectors, n, start).persist(StorageLevel.MEMORY_AND_DISK)
    todo = [r["query_id"] for r in queries.select("query_id").orderBy("query_id").collect()
            if r["query_id"] not in done]
    for b, s in enumerate(range(0, len(todo), queries_per_batch)):
        if stop_after_batches is not None and b >= stop_after_batches:
            raise StopRequested(f"stopped after {b} batches")
        ids = todo[s:s + queries_per_batch]
        batch = queries.filter(F.col("query_id").isin(ids))
        replace_report_queries(similarity_report(vectors, batch, k), out)
        spark.createDataFrame([(i,) for i in ids], "query_id bigint") \
            .write.mode("append").parquet(ledger)
        log.info("report written for %d of %d queries", s + len(ids), len(todo))
    return read_report(spark, out)
