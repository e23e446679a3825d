"""Streaming jobs over a folder of crawl tables.

The record table files of the folder are the stream source; each job drains
what has arrived (``availableNow``) and returns its sink read back. Run with
``once=False`` (library functions) to keep a query running instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crawlsim.session import fresh_dir
from crawlsim.sources import fs
from crawlsim.sources.tables import (WARC_RECORDS, WARC_RECORDS_SCHEMA, WET_RECORDS,
                                     WET_RECORDS_SCHEMA, table_path)
from crawlsim.streaming import ingest as SI
from crawlsim.streaming import titles as ST


def table_stream(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Stream the files of a table, which is a folder or a single file."""
    path = table_path(data_dir, name)
    if fs.is_folder(spark, path):
        return SI.record_stream(spark, path, schema)
    return SI.record_stream(spark, data_dir, schema, f"{name}.parquet")


def _warc_stream(spark, data_dir):
    return table_stream(spark, data_dir, WARC_RECORDS, WARC_RECORDS_SCHEMA)


def _wet_stream(spark, data_dir):
    return table_stream(spark, data_dir, WET_RECORDS, WET_RECORDS_SCHEMA)


def job_stream_ingest_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_warc")
    SI.stream_ingest(_warc_stream(spark, data_dir), root + "/warc_data",
                     root + "/checkpoint", "warc")
    return fs.read_or_empty(spark, root + "/warc_data", SI.WARC_SCHEMA).select(*SI.WARC_STREAM_COLUMNS)


def job_stream_ingest_wet(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_wet")
    SI.stream_ingest(_wet_stream(spark, data_dir), root + "/wet_data",
                     root + "/checkpoint", "wet")
    return fs.read_or_empty(spark, root + "/wet_data", SI.WET_SCHEMA).select(*SI.WET_STREAM_COLUMNS)


def stream_ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_counts")
    SI.stream_counts(_warc_stream(spark, data_dir), root + "/counts", root + "/checkpoint")
    return fs.read_or_empty(spark, root + "/counts", SI.COUNT_SCHEMA).select(*SI.COUNT_COLUMNS)


def stream_title_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    root = fresh_dir(spark, "stream_titles")
    ST.stream_titles(_warc_stream(spark, data_dir), root + "/staged", root + "/titles",
                     root + "/checkpoint")
    return fs.read_or_empty(spark, root + "/titles", ST.TITLE_SCHEMA).select(*ST.TITLE_COLUMNS)
