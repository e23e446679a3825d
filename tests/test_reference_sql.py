"""Queries compared with their reference SQL, run in DuckDB over the same tables."""

import math

import duckdb
import pytest

from crawlsim.plans import archive_reports as ar
from crawlsim.plans import neighbour_reports as nr
from crawlsim.plans import record_reports as rr
from crawlsim.plans import title_reports as tr
from crawlsim.plans import vector_reports as vr
from tests.conftest import data_root

TABLES = ["crawl_files", "warc_records", "wet_records", "title_docs", "word_vectors",
          "page_vectors"]

CASES = [
    (vr.count_page_vectors, vr.COUNT_PAGE_VECTORS_SQL),
    (vr.scan_page_vectors, vr.SCAN_PAGE_VECTORS_SQL),
    (vr.vector_norm, vr.VECTOR_NORM_SQL),
    (vr.vector_dot, vr.VECTOR_DOT_SQL),
    (vr.cosine_similarity, vr.COSINE_SIMILARITY_SQL),
    (vr.vector_add_scale, vr.VECTOR_ADD_SCALE_SQL),
    (vr.select_query_pages, vr.SELECT_QUERY_PAGES_SQL),
    (vr.top_k_per_query, vr.TOP_K_PER_QUERY_SQL),
    (vr.similar_pages_all, vr.SIMILAR_PAGES_ALL_SQL),
    (vr.top_k_similar, vr.TOP_K_SIMILAR_SQL),
    (vr.similar_pages_by_uri, vr.SIMILAR_PAGES_BY_URI_SQL),
    (vr.score_query_batch, vr.SCORE_QUERY_BATCH_SQL),
    (vr.job_similar_pages, vr.SIMILARITY_REPORT_SQL),
    (vr.write_similarity_report, vr.SIMILARITY_REPORT_SQL),
    (vr.resume_similarity_report, vr.SIMILARITY_REPORT_SQL),
    (vr.append_query_row, vr.APPEND_QUERY_ROW_SQL),
    (vr.duplicate_vector_groups, vr.DUPLICATE_VECTOR_GROUPS_SQL),
    (rr.filter_target_uri, rr.FILTER_TARGET_URI_SQL),
    (rr.flatten_headers, rr.FLATTEN_HEADERS_SQL),
    (rr.cap_payload, rr.CAP_PAYLOAD_SQL),
    (rr.header_key_inventory, rr.HEADER_KEY_INVENTORY_SQL),
    (rr.records_by_type, rr.RECORDS_BY_TYPE_SQL),
    (rr.host_record_counts, rr.HOST_RECORD_COUNTS_SQL),
    (rr.ingest_counts, rr.INGEST_COUNTS_SQL),
    (rr.upsert_warc_collection, rr.UPSERT_WARC_COLLECTION_SQL),
    (ar.discover_archives, ar.DISCOVER_ARCHIVES_SQL),
    (ar.sample_first_archive, ar.SAMPLE_FIRST_ARCHIVE_SQL),
    (ar.scan_manifest_segments, ar.SCAN_MANIFEST_SEGMENTS_SQL),
    (ar.scan_numbered_segments, ar.SCAN_NUMBERED_SEGMENTS_SQL),
    (tr.scan_title_collection, tr.SCAN_TITLE_COLLECTION_SQL),
    (tr.vocabulary_size, tr.VOCABULARY_SIZE_SQL),
    (tr.word_vector_table, tr.WORD_VECTOR_TABLE_SQL),
    (tr.save_word2vec, tr.WORD_VECTOR_TABLE_SQL),
    (tr.clean_titles_ascii, tr.CLEAN_TITLES_ASCII_SQL),
    (tr.clean_titles_unicode, tr.CLEAN_TITLES_UNICODE_SQL),
    (tr.tokenize_titles, tr.TOKENIZE_TITLES_SQL),
    (tr.tokenize_titles_lower, tr.TOKENIZE_TITLES_LOWER_SQL),
    (tr.join_word_vectors, tr.JOIN_WORD_VECTORS_SQL),
    (tr.embed_titles, tr.EMBED_TITLES_SQL),
    (tr.embed_titles_fallback, tr.EMBED_TITLES_FALLBACK_SQL),
    (tr.vocabulary_coverage, tr.VOCABULARY_COVERAGE_SQL),
    (nr.similar_pages_excluding_self, nr.SIMILAR_PAGES_EXCLUDING_SELF_SQL),
    (nr.similar_words, nr.SIMILAR_WORDS_SQL),
    (nr.job_similar_sites, nr.SIMILAR_SITES_SQL),
]


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, str):
        return v.replace("ς", "σ")
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request):
    folder = f"{data_root()}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return folder, con


@pytest.mark.parametrize("query,sql", CASES, ids=[f.__name__ for f, _ in CASES])
def test_matches_reference_sql(spark, tables, query, sql):
    folder, con = tables
    got = sorted((_norm(tuple(r)) for r in query(spark, folder).collect()), key=repr)
    exp = sorted((_norm(tuple(r)) for r in con.sql(sql).fetchall()), key=repr)
    assert len(got) == len(exp)
    assert got == exp
