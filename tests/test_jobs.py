"""Jobs that write: restarts, streams, models, merges and reports."""

import glob
import json
import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from crawlsim.operators import search as S
from crawlsim.operators import word2vec as W
from crawlsim.operators.titles import page_titles
from crawlsim.plans import embed as EM
from crawlsim.plans import ingest as IN
from crawlsim.plans import similar as SIM
from crawlsim.plans.upsert import merge_by_record_id
from crawlsim.sinks.reports import read_report
from crawlsim.sinks.vectors import write_page_vectors
from crawlsim.sources import tables as T
from crawlsim.sources.tables import WARC_RECORDS_SCHEMA, WET_RECORDS_SCHEMA
from crawlsim.streaming import ingest as SI
from crawlsim.streaming import titles as ST


def _plain(v):
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, dict):
        return tuple(sorted(v.items()))
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, list):
        return tuple(_plain(x) for x in v)
    return v


def rows_of(df, cols=None):
    df = df.select(*cols) if cols else df
    return sorted((tuple(_plain(v) for v in r) for r in df.collect()), key=repr)


def test_resume_ingest_after_stop_and_partial_write(spark, sf01, tmp_folder):
    listing, records = T.crawl_files(spark, sf01), T.warc_records(spark, sf01)
    with pytest.raises(IN.StopRequested):
        IN.resume_ingest_warc(listing, records, tmp_folder, archives_per_batch=1,
                              stop_after_batches=1)
    # A crash in the middle of the next archive leaves a partial partition.
    loaded = {r["path"] for r in spark.read.parquet(tmp_folder + "/warc_data_loaded").collect()}
    todo = sorted(r["path"] for r in records.select("path").distinct().collect()
                  if r["path"] not in loaded)
    partial = IN.warc_load_rows(records.filter(F.col("path") == todo[0])).limit(5)
    partial.withColumn("archive", F.col("path")).write.mode("append") \
        .partitionBy("archive").parquet(tmp_folder + "/warc_data")
    got = IN.resume_ingest_warc(listing, records, tmp_folder, archives_per_batch=1)
    once = IN.ingest_warc(listing, records, tmp_folder + "/once")
    cols = ["path", "record_no", "warc_type", "target_uri", "headers", "content"]
    assert rows_of(got, cols) == rows_of(once, cols)


def test_resume_report_after_stop(spark, sf01, tmp_folder):
    vectors = T.page_vectors(spark, sf01)
    out = tmp_folder + "/report"
    with pytest.raises(SIM.StopRequested):
        SIM.resume_similar_pages(vectors, out, n=20, queries_per_batch=7,
                                 stop_after_batches=1)
    got = SIM.resume_similar_pages(vectors, out, n=20, queries_per_batch=7)
    full = SIM.similar_pages(vectors, n=20)
    assert rows_of(got.drop("vector")) == rows_of(full.drop("vector"))
    assert got.count() == 20 * 11


def test_report_folders_in_rank_order(spark, sf01, tmp_folder):
    out = tmp_folder + "/report"
    SIM.similar_pages_job(T.page_vectors(spark, sf01), out, n=5)
    folders = sorted(glob.glob(out + "/query_id=*"))
    assert len(folders) == 5
    for folder in folders:
        lines = [json.loads(line) for f in sorted(glob.glob(folder + "/*.json"))
                 for line in open(f)]
        assert [x["rank"] for x in lines] == list(range(1, 12))
        assert lines[-1]["is_query"] is True
    with pytest.raises(Exception):
        SIM.similar_pages_job(T.page_vectors(spark, sf01), out, n=5)


def _split_shuffled(src, folder, parts, seed=1, repeat=0.2):
    """Write a table's rows, shuffled and partly repeated, as several files."""
    table = pq.read_table(src)
    rnd = random.Random(seed)
    idx = list(range(table.num_rows))
    idx += rnd.sample(idx, int(len(idx) * repeat))
    rnd.shuffle(idx)
    os.makedirs(folder, exist_ok=True)
    size = -(-len(idx) // parts)
    for p in range(parts):
        chunk = table.take(pa.array(idx[p * size:(p + 1) * size]))
        pq.write_table(chunk, f"{folder}/part-{p:03d}.parquet")


def test_stream_ingest_survives_restart(spark, sf01, tmp_folder):
    src = tmp_folder + "/in"
    _split_shuffled(f"{sf01}/warc_records.parquet", src + "_all", 4)
    os.makedirs(src)
    files = sorted(glob.glob(src + "_all/*.parquet"))
    for f in files[:2]:
        os.link(f, f"{src}/{os.path.basename(f)}")
    sink, ck = tmp_folder + "/warc_data", tmp_folder + "/ck"
    SI.stream_ingest(SI.record_stream(spark, src, WARC_RECORDS_SCHEMA, max_files=1), sink, ck)
    for f in files[2:]:
        os.link(f, f"{src}/{os.path.basename(f)}")
    SI.stream_ingest(SI.record_stream(spark, src, WARC_RECORDS_SCHEMA, max_files=1), sink, ck)
    got = spark.read.parquet(sink).select(*SI.WARC_STREAM_COLUMNS)
    exp = IN.warc_load_rows(T.warc_records(spark, sf01)).select(*SI.WARC_STREAM_COLUMNS)
    assert got.count() == got.select("path", "record_no").distinct().count()
    assert rows_of(got) == rows_of(exp)


def test_replayed_batch_adds_nothing(spark, sf01, tmp_folder):
    records = T.warc_records(spark, sf01)
    first = records.filter(F.col("record_no") % 2 == 0)
    sink = tmp_folder + "/warc_data"
    SI.append_new_records(first, sink)
    SI.append_new_records(first, sink)  # the same batch again, as after a failure
    SI.append_new_records(records, sink)  # overlaps the first batch
    got = spark.read.parquet(sink).select(*SI.WARC_STREAM_COLUMNS)
    exp = IN.warc_load_rows(records).select(*SI.WARC_STREAM_COLUMNS)
    assert got.count() == got.select("path", "record_no").distinct().count()
    assert rows_of(got) == rows_of(exp)


def test_replayed_batch_counts_once(spark, sf01, tmp_folder):
    from crawlsim.operators.records import ingest_counts
    records = T.warc_records(spark, sf01)
    first = records.filter(F.col("record_no") % 3 == 0)
    sink = tmp_folder + "/counts"
    SI.count_new_records(first, sink)
    SI.count_new_records(first, sink)  # the same batch again, as after a failure
    SI.count_new_records(records, sink)  # overlaps the first batch
    got = spark.read.parquet(sink).select(*SI.COUNT_COLUMNS)
    assert rows_of(got) == rows_of(ingest_counts(records))


def test_stream_wet_and_counts(spark, sf01, tmp_folder):
    _split_shuffled(f"{sf01}/wet_records.parquet", tmp_folder + "/wet", 3)
    SI.stream_ingest(SI.record_stream(spark, tmp_folder + "/wet", WET_RECORDS_SCHEMA),
                     tmp_folder + "/wet_data", tmp_folder + "/ck1", "wet")
    got = spark.read.parquet(tmp_folder + "/wet_data").select(*SI.WET_STREAM_COLUMNS)
    exp = IN.wet_load_rows(T.wet_records(spark, sf01)).select(*SI.WET_STREAM_COLUMNS)
    assert rows_of(got) == rows_of(exp)
    _split_shuffled(f"{sf01}/warc_records.parquet", tmp_folder + "/warc", 3)
    stream = SI.record_stream(spark, tmp_folder + "/warc", WARC_RECORDS_SCHEMA, max_files=1)
    SI.stream_counts(stream, tmp_folder + "/counts", tmp_folder + "/ck2")
    from crawlsim.operators.records import ingest_counts
    assert rows_of(spark.read.parquet(tmp_folder + "/counts").select(*SI.COUNT_COLUMNS)) == \
        rows_of(ingest_counts(T.warc_records(spark, sf01)))


def test_stream_titles_out_of_order(spark, sf01, tmp_folder):
    _split_shuffled(f"{sf01}/warc_records.parquet", tmp_folder + "/in", 5, seed=9)
    stream = SI.record_stream(spark, tmp_folder + "/in", WARC_RECORDS_SCHEMA, max_files=1)
    ST.stream_titles(stream, tmp_folder + "/staged", tmp_folder + "/titles",
                     tmp_folder + "/ck")
    got = spark.read.parquet(tmp_folder + "/titles")
    assert rows_of(got, ST.TITLE_COLUMNS) == rows_of(page_titles(T.warc_records(spark, sf01)))


def test_drained_titles_are_put_together_once(spark, sf01, tmp_folder, monkeypatch):
    _split_shuffled(f"{sf01}/warc_records.parquet", tmp_folder + "/in", 3, seed=4)
    stream = SI.record_stream(spark, tmp_folder + "/in", WARC_RECORDS_SCHEMA, max_files=1)
    places = [f"{tmp_folder}/{name}" for name in ("staged", "titles", "ck")]
    calls, emit = [], ST.emit_titles
    monkeypatch.setattr(ST, "emit_titles", lambda *a, **b: calls.append(b) or emit(*a, **b))
    with monkeypatch.context() as stopped:  # the run ends after its last batch, before the flush
        stopped.setattr(ST, "flush_titles", lambda *a: None)
        ST.stream_titles(stream, *places)
    assert not calls

    ST.stream_titles(stream, *places, once=False).stop()
    every = page_titles(T.warc_records(spark, sf01))
    last = {r["path"]: r["last"] for r in every.groupBy("path").agg(F.max("record_no").alias("last")).collect()}
    complete = [r for r in every.select(*ST.TITLE_COLUMNS).collect() if r["record_no"] != last[r["path"]]]
    got = spark.read.parquet(places[1]).select(*ST.TITLE_COLUMNS).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, complete)) != []

    calls.clear()
    ST.stream_titles(stream, *places)
    assert calls == [{"final": True}]
    assert rows_of(spark.read.parquet(places[1]), ST.TITLE_COLUMNS) == rows_of(every)


def test_embed_new_archives_holds_every_page_once(spark, sf01, tmp_folder):
    listing, records = T.crawl_files(spark, sf01), T.warc_records(spark, sf01)
    words = T.word_vectors(spark, sf01)
    table = tmp_folder + "/pages"
    got = EM.embed_archives_incrementally(listing, records, words, table)
    ids = {(r["path"], r["record_no"]): r["page_id"] for r in got.collect()}
    again = EM.embed_archives_incrementally(listing, records, words, table)
    assert {(r["path"], r["record_no"]): r["page_id"] for r in again.collect()} == ids
    assert len(set(ids.values())) == len(ids)
    full = EM.embed_pages(records, words)
    cols = ["path", "record_no", "uri", "title", "vector"]
    assert rows_of(got, cols) == rows_of(full, cols)


def test_word2vec_vocabulary_persistence_and_topics(spark, tmp_folder):
    rnd = random.Random(5)
    topic_a, topic_b = ["red", "green", "blue", "cyan"], ["cat", "dog", "cow", "pig"]
    sentences = [[rnd.choice(t) for _ in range(6)] for t in [topic_a, topic_b] * 400]
    sentences.append(["rare"])
    df = spark.createDataFrame([(s,) for s in sentences], "tokens array<string>")
    model = W.train_word_vectors(df, min_count=5, vector_size=20)
    words = {r["word"]: r["vector"] for r in model.collect()}
    assert set(words) == set(topic_a + topic_b)
    assert all(len(v) == 20 for v in words.values())

    def cos(a, b):
        va, vb = words[a], words[b]
        dot = sum(x * y for x, y in zip(va, vb))
        return dot / (sum(x * x for x in va) ** 0.5 * sum(x * x for x in vb) ** 0.5)
    within = sum(cos(a, b) for t in (topic_a, topic_b) for a in t for b in t if a != b) / 24
    across = sum(cos(a, b) for a in topic_a for b in topic_b) / 16
    assert within > across
    path = tmp_folder + "/model"
    W.save_word_vectors(model, path)
    with pytest.raises(Exception):
        W.save_word_vectors(model, path)
    assert rows_of(W.load_word_vectors(spark, path)) == rows_of(model)
    with pytest.raises(ValueError):
        W.train_word_vectors(df.limit(1), min_count=50)


def test_upsert_is_idempotent_and_order_free(spark, sf01, tmp_folder):
    records = T.warc_records(spark, sf01)
    a, b = records.filter(F.col("record_no") % 2 == 0), records.filter(F.col("record_no") % 2 == 1)
    merge_by_record_id(a, tmp_folder + "/x")
    one = merge_by_record_id(b, tmp_folder + "/x")
    merge_by_record_id(b, tmp_folder + "/y")
    two = merge_by_record_id(a, tmp_folder + "/y")
    again = merge_by_record_id(records, tmp_folder + "/y")
    assert rows_of(one) == rows_of(two) == rows_of(again)
    assert one.count() == one.select("record_id").distinct().count()


def test_page_vector_table_round_trip(spark, sf01, tmp_folder):
    vectors = T.page_vectors(spark, sf01)
    write_page_vectors(vectors, tmp_folder + "/pv")
    with pytest.raises(Exception):
        write_page_vectors(vectors, tmp_folder + "/pv")
    assert rows_of(spark.read.parquet(tmp_folder + "/pv")) == rows_of(vectors)


def test_top_k_does_not_depend_on_partitioning(spark, sf01):
    vectors = T.page_vectors(spark, sf01)
    q = S.usable(vectors).orderBy("page_id").limit(30) \
        .select(F.col("page_id").alias("query_id"), "vector")
    a = rows_of(S.top_k_cosine(q, vectors, 10))
    b = rows_of(S.top_k_cosine(q, vectors.repartition(7, "title"), 10))
    assert a == b
