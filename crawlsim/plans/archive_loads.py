"""Jobs that start from compressed archive files instead of record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.operators.archive_text import REQUEST_MARKER
from crawlsim.operators.records import KEY, WARC_PAYLOAD_CAP, cap_bytes
from crawlsim.operators.titles import defaulted_titles_from_chunks
from crawlsim.plans.embed import vectors_for_titles
from crawlsim.sinks.collections import write_collection
from crawlsim.sinks.vectors import write_page_vectors
from crawlsim.sources.archive_files import read_delimited_files, read_warc_files


def ingest_archive_files(spark: SparkSession, files: str, root: str,
                         max_bytes: int = WARC_PAYLOAD_CAP) -> DataFrame:
    """Append every record with a target URI to the collection below ``root``."""
    headers = F.col("headers")
    rows = (read_warc_files(spark, files).filter(H.has_header("headers", H.TARGET_URI))
            .select(*KEY, H.header_map("headers").alias("headers"),
                    cap_bytes("payload", max_bytes).alias("content"))
            .select(*KEY, headers[H.WARC_TYPE].alias("warc_type"),
                    headers[H.TARGET_URI].alias("target_uri"), "headers", "content"))
    return spark.read.parquet(write_collection(rows, root, "warc"))


def embed_archive_files(spark: SparkSession, files: str, word_vectors: DataFrame,
                        out: str) -> DataFrame:
    """A title vector for every request piece of the files' text, saved to ``out``.

    Titles and URIs are cut out where the files are read; only they are numbered
    per file and joined with the words.
    """
    pieces = read_delimited_files(spark, files, REQUEST_MARKER).withColumnRenamed("piece", "chunk_no")
    titles = defaulted_titles_from_chunks(pieces).withColumn(
        "chunk_no", F.col("chunk_no") - F.min("chunk_no").over(Window.partitionBy("path")))
    folder = out.rstrip("/") + "_titles"
    titles.write.parquet(folder)
    pages = vectors_for_titles(spark.read.parquet(folder), word_vectors)
    write_page_vectors(pages.select("path", "chunk_no", "uri", "title", "vector"), out)
    return spark.read.parquet(out)
