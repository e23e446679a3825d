"""Archive-text, title and load queries against plain-Python statements."""

import math

import pytest

from crawlsim.operators import archive_text as AT
from crawlsim.operators import titles as TT
from crawlsim.operators.validation import checked_records
from crawlsim.plans import archive_reports as ar
from crawlsim.plans import embed as EM
from crawlsim.plans import ingest as IN
from crawlsim.plans import job_runs as jr
from crawlsim.sources import tables as T
from tests import brute


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, str):
        return v.replace("ς", "σ")  # final sigma: either lower-casing accepted
    return v


def same(df, expected):
    got = sorted((norm(tuple(r)) for r in df.collect()), key=repr)
    exp = sorted((norm(tuple(r)) for r in expected), key=repr)
    assert len(got) == len(exp)
    assert got == exp


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    from tests.conftest import data_root
    return f"{data_root()}/{request.param}"


def test_scan_text_lines(spark, data_dir):
    same(ar.scan_text_lines(spark, data_dir), brute.text_lines(data_dir))


@pytest.mark.parametrize("delimiter", ["WARC/1.0", "WARC-Type: request", "\r\n\r\nWARC/1.0", "\r\nWARC/1.0\r\n"])
def test_scan_delimited_records(spark, data_dir, delimiter):
    same(ar.scan_delimited_records(spark, data_dir, delimiter),
         brute.chunks(data_dir, delimiter))


def test_filter_title_lines(spark, data_dir):
    same(ar.filter_title_lines(spark, data_dir), brute.filter_title_lines(data_dir))


def test_extract_line_titles(spark, data_dir):
    same(ar.extract_line_titles(spark, data_dir), brute.extract_line_titles(data_dir))


def test_extract_uri_title_strict(spark, data_dir):
    same(ar.extract_uri_title_strict(spark, data_dir),
         brute.extract_uri_title_strict(data_dir))


def test_extract_uri_title_defaulted(spark, data_dir):
    same(ar.extract_uri_title_defaulted(spark, data_dir),
         brute.extract_uri_title_defaulted(data_dir))


def test_title_word_counts(spark, data_dir):
    same(ar.title_word_counts(spark, data_dir), brute.title_word_counts(data_dir))


def test_union_segments(spark, data_dir):
    same(ar.union_segments(spark, data_dir), brute.union_segments(data_dir))


def test_build_title_collection(spark, data_dir):
    same(jr.job_build_title_collection(spark, data_dir),
         brute.build_title_collection(data_dir))


def test_page_titles_and_vectors(spark, data_dir):
    records = T.warc_records(spark, data_dir)
    vocab = {r["word"]: r["vector"] for r in brute.rows(data_dir, "word_vectors")}
    titles = brute.page_titles(data_dir)
    same(TT.page_titles(records), titles)
    pages = EM.embed_pages(records, T.word_vectors(spark, data_dir))
    same(pages.select("path", "record_no", "uri", "title", "vector"),
         [(p, n, u, t, brute.title_vector(t, vocab)) for p, n, u, t in titles])
    assert pages.select("page_id").distinct().count() == pages.count()


def test_validate_warc_records(spark, data_dir):
    checked = checked_records(T.warc_records(spark, data_dir))
    same(checked.selectExpr("path", "record_no", "reason IS NULL AS valid", "reason"),
         brute.validate(data_dir))


def test_ingest_warc(spark, data_dir, tmp_folder):
    listing = T.crawl_files(spark, data_dir)
    got = IN.ingest_warc(listing, T.warc_records(spark, data_dir), tmp_folder)
    archives = {r["path"] for r in brute.rows(data_dir, "crawl_files")
                if ".gz" in r["path"].rsplit("/", 1)[-1]
                and not r["path"].rsplit("/", 1)[-1].startswith(("_", "."))}
    exp = brute.warc_load(data_dir, archives)
    same(got.select("path", "record_no", "warc_type", "target_uri", "headers", "content"), exp)
    report = spark.read.parquet(tmp_folder + "/warc_data_report")
    assert report.agg({"records_loaded": "sum"}).first()[0] == len(exp)


def test_ingest_wet(spark, data_dir, tmp_folder):
    got = IN.ingest_wet(T.wet_records(spark, data_dir), tmp_folder)
    same(got, brute.wet_load(data_dir))


def test_ingest_warc_sample_reads_one_archive(spark, data_dir, tmp_folder):
    got = IN.ingest_warc(T.crawl_files(spark, data_dir), T.warc_records(spark, data_dir),
                         tmp_folder, sample=True)
    paths = {r["path"] for r in got.select("path").distinct().collect()}
    assert len(paths) == 1
    full = brute.warc_load(data_dir)
    first = min(p for p, *_ in full)
    assert paths == {first}
    same(got.select("path", "record_no", "warc_type", "target_uri", "headers", "content"),
         [r for r in full if r[0] == first])
