"""Jobs restarted after a write that died before it committed anything."""

import os
import time

import pytest
from pyspark.sql import functions as F

from crawlsim.functions.text import strip_ws
from crawlsim.operators.search import top_k_all_pages
from crawlsim.plans import embed, ingest, similar, upsert
from crawlsim.sources import tables as T
from crawlsim.streaming import ingest as SI
from crawlsim.streaming import titles as ST
from tests.conftest import data_root


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


def half_written(path):
    """What a first write leaves that is killed before its commit."""
    os.makedirs(f"{path}/_temporary/0")


def keys(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_resumable_load_after_a_dead_ledger_write(spark, small, tmp_folder):
    half_written(f"{tmp_folder}/warc_data_loaded")
    records = T.warc_records(spark, small)
    got = ingest.resume_ingest_warc(T.crawl_files(spark, small), records, tmp_folder)
    clean = ingest.resume_ingest_warc(T.crawl_files(spark, small), records, tmp_folder + "/clean")
    assert keys(got, "path", "record_no") == keys(clean, "path", "record_no") != []


def test_streams_after_dead_sink_writes(spark, small, tmp_folder):
    records = T.warc_records(spark, small)
    for name in ("load", "counts_seen", "counts", "staged", "titles"):
        half_written(f"{tmp_folder}/{name}")
    for _ in range(2):  # a replayed batch changes nothing
        SI.append_new_records(records, f"{tmp_folder}/load")
        SI.count_new_records(records, f"{tmp_folder}/counts")
    loaded = spark.read.parquet(f"{tmp_folder}/load")
    assert loaded.count() == SI.load_rows(records).count() > 0
    assert spark.read.parquet(f"{tmp_folder}/counts").agg(F.sum("records_loaded")).first()[0] == loaded.count()


def test_streamed_titles_with_a_missing_record(spark, small, tmp_folder):
    from crawlsim.operators.titles import page_titles
    part = f"{tmp_folder}/in"
    T.warc_records(spark, small).where("record_no != 2").write.parquet(part)
    half_written(f"{tmp_folder}/staged")
    half_written(f"{tmp_folder}/titles")
    ST.stream_titles(SI.record_stream(spark, part, T.WARC_RECORDS_SCHEMA), f"{tmp_folder}/staged",
                     f"{tmp_folder}/titles", f"{tmp_folder}/checkpoint")
    assert keys(spark.read.parquet(f"{tmp_folder}/titles"), *ST.TITLE_COLUMNS) \
        == keys(page_titles(spark.read.parquet(part)), *ST.TITLE_COLUMNS) != []


def test_page_ids_survive_a_stop_before_the_ledger(spark, small, tmp_folder):
    records, words, table = T.warc_records(spark, small), T.word_vectors(spark, small), f"{tmp_folder}/pages"
    paths = sorted(r["path"] for r in records.select("path").distinct().collect())
    embed.embed_new_archives(records, words, table, paths[1:])
    before = keys(spark.read.parquet(table), "path", "record_no", "page_id")
    os.rename(f"{table}_archives", f"{tmp_folder}/never-written")
    half_written(f"{table}_archives")
    assert embed.embed_new_archives(records, words, table, paths) == len(paths)
    after = keys(spark.read.parquet(table), "path", "record_no", "page_id")
    assert before and set(before) <= set(after)


def test_report_and_merge_after_dead_writes(spark, small, tmp_folder):
    half_written(f"{tmp_folder}/report_done")
    vectors = T.page_vectors(spark, small)
    report = similar.resume_similar_pages(vectors, f"{tmp_folder}/report", n=3)
    assert report.where("is_query").count() == 3
    half_written(f"{tmp_folder}/merged/v=0")
    merged = upsert.merge_by_record_id(T.warc_records(spark, small), f"{tmp_folder}/merged")
    assert merged.count() == merged.select("record_id").distinct().count() > 0


def test_stripping_takes_linear_time(spark):
    title = F.concat(F.lit("  a"), F.repeat(F.lit(" "), F.lit(1_000_000)), F.lit("b \n"))
    start = time.perf_counter()
    assert spark.range(1).select(F.length(strip_ws(title))).first()[0] == 1_000_002
    assert time.perf_counter() - start < 10
