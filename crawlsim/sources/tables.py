"""Reading the crawl tables.

Each table is a Parquet dataset named ``<name>.parquet`` inside a data folder.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CRAWL_FILES = "crawl_files"
WARC_RECORDS = "warc_records"
WET_RECORDS = "wet_records"
WET_RECEIVED = "wet_received"
TITLE_DOCS = "title_docs"
WORD_VECTORS = "word_vectors"
PAGE_VECTORS = "page_vectors"

HEADERS_TYPE = "array<struct<name:string,value:string>>"

WARC_RECORDS_SCHEMA = (
    f"path string, record_no bigint, headers {HEADERS_TYPE}, payload binary")
WET_RECORDS_SCHEMA = (
    f"path string, record_no bigint, headers {HEADERS_TYPE}, content string")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def crawl_files(spark, data_dir):
    return read_table(spark, data_dir, CRAWL_FILES)


def warc_records(spark, data_dir):
    return read_table(spark, data_dir, WARC_RECORDS)


def wet_records(spark, data_dir):
    return read_table(spark, data_dir, WET_RECORDS)


def wet_received(spark, data_dir):
    return read_table(spark, data_dir, WET_RECEIVED)


def title_docs(spark, data_dir):
    return read_table(spark, data_dir, TITLE_DOCS)


def word_vectors(spark, data_dir):
    return read_table(spark, data_dir, WORD_VECTORS)


def page_vectors(spark, data_dir):
    return read_table(spark, data_dir, PAGE_VECTORS)
