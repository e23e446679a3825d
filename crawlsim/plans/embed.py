"""Embedding fetched pages with word vectors and saving page vectors.

A page is a request record with the records after it up to the next request;
its title is the raw head title of those payloads. Page ids are
``archive number << 32 | record_no``: unique, computed without a global sort
of the pages, and stable across runs once an archive has a number.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.functions.text import FALLBACK_WORD
from crawlsim.functions.vectors import literal_vector
from crawlsim.operators.embedding import fallback_vector, title_vectors
from crawlsim.operators.titles import page_titles
from crawlsim.operators.word2vec import vocabulary_size
from crawlsim.sinks.collections import replace_archives
from crawlsim.sinks.vectors import write_page_vectors
from crawlsim.sources import fs

log = logging.getLogger(__name__)

PAGE_COLUMNS = ["path", "record_no", "page_id", "uri", "title", "vector"]


def vectors_for_titles(titles: DataFrame, word_vectors: DataFrame,
                       fallback: str | None = FALLBACK_WORD) -> DataFrame:
    """Adds ``vector`` to rows with a ``title``: the mean of its known words'
    vectors, else the fallback word's vector, else null."""
    vecs = title_vectors(titles, word_vectors).select("title", "vector")
    fb = fallback_vector(word_vectors, fallback) if fallback is not None else None
    fb_col = literal_vector(fb) if fb is not None else F.lit(None).cast("array<double>")
    return (titles.join(vecs, "title", "left")
            .withColumn("vector", F.coalesce("vector", fb_col)))


def archive_numbers(paths: DataFrame, first: int = 0) -> DataFrame:
    """``(path, archive_no)`` numbering distinct paths in path order.

    The window runs over one row per archive (a file listing), not per record.
    """
    w = Window.orderBy("path")
    return (paths.select("path").distinct()
            .select("path", (F.row_number().over(w) - 1 + first).alias("archive_no")))


def with_page_ids(pages: DataFrame, numbers: DataFrame) -> DataFrame:
    return (pages.join(numbers, "path")
            .withColumn("page_id", F.shiftleft(F.col("archive_no").cast("bigint"), 32)
                        .bitwiseOR(F.col("record_no")))
            .drop("archive_no"))


def embed_pages(records: DataFrame, word_vectors: DataFrame,
                fallback: str | None = FALLBACK_WORD,
                numbers: DataFrame | None = None) -> DataFrame:
    """``(path, record_no, page_id, uri, title, vector)`` per request record.

    The page titles feed three parts of the plan (the pages, their distinct
    titles and those titles' words); they are persisted so the payloads are
    read, de-duplicated and grouped into pages once rather than three times.
    """
    titles = page_titles(records).persist(StorageLevel.MEMORY_AND_DISK)
    # A broadcast passes through the driver, again in every run; a merge join does not.
    pages = vectors_for_titles(titles.hint("merge"), word_vectors.hint("merge"), fallback)
    if numbers is None:
        numbers = archive_numbers(pages)
    return with_page_ids(pages, numbers).select(*PAGE_COLUMNS)


def embed_with_saved_model(records: DataFrame, word_vectors: DataFrame, out: str,
                           fallback: str | None = FALLBACK_WORD) -> DataFrame:
    """Embed every page with a saved model's words and write the page table.
    The size of the model's vocabulary is saved next to it (``<out>_vocabulary``)."""
    vocabulary_size(word_vectors).write.mode("overwrite").parquet(out.rstrip("/") + "_vocabulary")
    write_page_vectors(embed_pages(records, word_vectors, fallback), out)
    return records.sparkSession.read.parquet(out).select(*PAGE_COLUMNS)


def embed_new_archives(records: DataFrame, word_vectors: DataFrame, table: str,
                       available: list[str], fallback: str | None = FALLBACK_WORD) -> int:
    """One incremental run: embed archives in ``available`` that no earlier
    run embedded, append their pages to ``table`` and record them in the
    ledger ``<table>_archives``. Returns the number of archives embedded.

    New archives are numbered after the largest number in
    ``<table>_numbers``, so page ids already assigned never change. Archive partitions are replaced,
    so a run interrupted before its ledger entry is simply redone.
    """
    spark = records.sparkSession
    ledger = table.rstrip("/") + "_archives"
    done = {r["path"] for r in fs.read_or_empty(spark, ledger, "path string").collect()}
    numbering = table.rstrip("/") + "_numbers"
    known = {r["path"]: r["archive_no"] for r in fs.read_or_empty(
        spark, numbering, "path string, archive_no bigint").collect()}
    with_records = {r["path"] for r in records.filter(F.col("path").isin(
        sorted(set(available) - done))).select("path").distinct().collect()}
    new = sorted(with_records)
    if not new:
        return 0
    # Numbers are committed before any page that uses them, so a rerun after a
    # stop gives the same pages the same ids.
    fresh = [p for p in new if p not in known]
    first = max(known.values(), default=-1) + 1
    added = [(p, first + i) for i, p in enumerate(fresh)]
    if added:
        spark.createDataFrame(added, "path string, archive_no bigint") \
            .write.mode("append").parquet(numbering)
    known.update(added)
    numbers = spark.createDataFrame([(p, known[p]) for p in new], "path string, archive_no bigint")
    batch = records.filter(F.col("path").isin(new))
    rows = embed_pages(batch, word_vectors, fallback, numbers)
    replace_archives(rows.withColumn("archive", F.col("path")), table)
    numbers.write.mode("append").parquet(ledger)
    return len(new)


def listing_batches(listing: DataFrame, records: DataFrame) -> list[list[str]]:
    """Archives grouped by the day they were first listed, in day order;
    archives with records but absent from the listing come last."""
    first_seen = (listing.groupBy("path").agg(F.min("listed_at").alias("t"))
                  .select("path", F.to_date("t").alias("day")))
    rows = first_seen.orderBy("day", "path").collect()
    batches: dict = {}
    for r in rows:
        batches.setdefault(r["day"], []).append(r["path"])
    listed = {r["path"] for r in rows}
    unlisted = [r["path"] for r in records.select("path").distinct()
                .join(first_seen, "path", "left_anti").orderBy("path").collect()]
    out = [batches[d] for d in sorted(batches)]
    if unlisted:
        out.append([p for p in unlisted if p not in listed])
    return out


def embed_archives_incrementally(listing: DataFrame, records: DataFrame,
                                 word_vectors: DataFrame, table: str,
                                 fallback: str | None = FALLBACK_WORD) -> DataFrame:
    """Run :func:`embed_new_archives` once per listing day, as a scheduler
    would over a growing crawl, and return the page table."""
    available: list[str] = []
    for batch in listing_batches(listing, records):
        available.extend(batch)
        n = embed_new_archives(records, word_vectors, table, available, fallback)
        log.info("embedded %d new archives", n)
    spark = records.sparkSession
    if not fs.exists(spark, table):
        return embed_pages(records.limit(0), word_vectors, fallback)
    return spark.read.parquet(table).select(*PAGE_COLUMNS)
