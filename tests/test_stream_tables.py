"""Streamed loads of tables that are folders of files, or have no rows yet."""

import pytest

from crawlsim.sources.tables import WARC_RECORDS_SCHEMA, WET_RECORDS_SCHEMA
from crawlsim.streaming import runs

URI = ("WARC-Target-URI", "http://a.example/")
PAGE = b"<html><head><title>One</title></head></html>"
WARC = [("one.gz", 0, [("WARC-Type", "request"), URI], b""),
        ("one.gz", 1, [("WARC-Type", "response"), URI], PAGE),
        ("two.gz", 0, [("WARC-Type", "warcinfo")], b"")]


@pytest.fixture
def save(spark, tmp_folder):
    """Writes rows as a table of several files and returns the data folder."""
    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_folder}/{name}.parquet")
        return tmp_folder
    return write


def test_warc_load_of_a_folder(spark, save):
    got = runs.job_stream_ingest_warc(spark, save("warc_records", WARC, WARC_RECORDS_SCHEMA))
    assert sorted((r.path, r.record_no, bytes(r.content)) for r in got.collect()) == [
        ("one.gz", 0, b""), ("one.gz", 1, PAGE)]


def test_warc_load_of_nothing(spark, save):
    assert runs.job_stream_ingest_warc(spark, save("warc_records", [], WARC_RECORDS_SCHEMA)).collect() == []


def test_wet_load_of_a_folder(spark, save):
    rows = [(path, n, headers, f"text {n}") for path, n, headers, _ in WARC]
    got = runs.job_stream_ingest_wet(spark, save("wet_records", rows, WET_RECORDS_SCHEMA))
    assert sorted((r.path, r.record_no, r.content) for r in got.collect()) == [
        ("one.gz", 0, "text 0"), ("one.gz", 1, "text 1")]


def test_wet_load_of_nothing(spark, save):
    assert runs.job_stream_ingest_wet(spark, save("wet_records", [], WET_RECORDS_SCHEMA)).collect() == []


def test_counts_of_a_folder(spark, save):
    got = runs.stream_ingest_counts(spark, save("warc_records", WARC, WARC_RECORDS_SCHEMA))
    assert sorted(map(tuple, got.collect())) == [("one.gz", 2, 2), ("two.gz", 1, 0)]


def test_counts_of_nothing(spark, save):
    assert runs.stream_ingest_counts(spark, save("warc_records", [], WARC_RECORDS_SCHEMA)).collect() == []


def test_titles_of_a_folder(spark, save):
    got = runs.stream_title_extraction(spark, save("warc_records", WARC, WARC_RECORDS_SCHEMA))
    assert [tuple(r) for r in got.collect()] == [("one.gz", 0, "http://a.example/", "One")]


def test_titles_of_nothing(spark, save):
    assert runs.stream_title_extraction(spark, save("warc_records", [], WARC_RECORDS_SCHEMA)).collect() == []
