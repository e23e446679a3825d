"""Page histories, coverage, topics and archive files against plain Python."""

import gzip
import itertools
import os
import re

import numpy as np
import pytest

from crawlsim.operators.neighbours import grouped_rows
from crawlsim.operators.records import drop_copies
from crawlsim.plans import neighbour_reports as nr
from crawlsim.plans import page_reports as pr
from crawlsim.plans import record_reports as rr
from crawlsim.plans.archive_loads import embed_archive_files, ingest_archive_files
from crawlsim.sources import tables as T
from tests.conftest import data_root


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return f"{data_root()}/{request.param}"


def records(spark, folder, table):
    rows = T.read_table(spark, folder, table).collect()
    return list({(r.path, r.record_no): r for r in rows}.values())


def header(record, name):
    values = [h.value for h in record.headers if (h.name or "").lower() == name]
    return (values[-1] or "").strip() if values else ""


def clean_ascii(title):
    return re.sub(r"[^A-Za-z\t-\r ]", "", title.strip())


def test_pages_join_their_texts(spark, folder):
    pages = [r for r in records(spark, folder, "warc_records") if header(r, "warc-type") == "response"]
    texts = [r for r in records(spark, folder, "wet_records") if header(r, "warc-type") == "conversion"]
    expected, joined = set(), set()
    for page in pages:
        name = header(page, "warc-record-id")
        mine = [t for t in texts if name and header(t, "warc-refers-to") == name]
        joined.update((t.path, t.record_no) for t in mine)
        for t in mine:
            expected.add((page.path, page.record_no, t.path, t.record_no,
                          header(page, "warc-target-uri") or None, t.content))
        if not mine:
            expected.add((page.path, page.record_no, None, None,
                          header(page, "warc-target-uri") or None, None))
    expected.update((None, None, t.path, t.record_no, header(t, "warc-target-uri") or None, t.content)
                    for t in texts if (t.path, t.record_no) not in joined)
    got = [tuple(r) for r in pr.job_join_pages_and_text(spark, folder).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_title_changes(spark, folder):
    fetches = {}
    for r in records(spark, folder, "warc_records"):
        if header(r, "warc-type") == "response" and header(r, "warc-target-uri"):
            found = re.search(r"<title>([^\n]*)</title>", bytes(r.payload).decode("utf-8", "replace"))
            title = found and "".join(c for c in found[1].strip().lower() if c.isalpha() or c.isspace())
            fetches.setdefault(header(r, "warc-target-uri"), []).append((r.path, r.record_no, title))
    expected = {row for rows in fetches.values() for row in rows
                if len({"".join(t.split()) for _, _, t in rows if t is not None}) > 1}
    got = pr.title_changes_by_uri(spark, folder).collect()
    assert {(r.path, r.record_no, r.title) for r in got} == expected and len(got) == len(expected)


def test_title_coverage(spark, folder):
    known = {r.word for r in T.word_vectors(spark, folder).collect()}
    expected = {}
    for r in records(spark, folder, "warc_records"):
        counts = expected.setdefault(r.path, [0, 0, 0])
        if header(r, "warc-type") == "response":
            counts[0] += 1
            text = bytes(r.payload).decode("utf-8", "replace")
            found = re.search(r"(?s)<html.*<head.*<title>(.+)</title>.*/head>", text)
            if found:
                counts[1] += 1
                counts[2] += any(w in known for w in clean_ascii(found[1]).split(" "))
    got = {r.path: [r.responses, r.titled, r.embedded] for r in
           pr.archive_title_coverage(spark, folder).collect()}
    assert got == expected


def test_received_texts_are_checked(spark, folder):
    got = rr.validate_wet_records(spark, folder).collect()
    rows = {(r.path, r.record_no): r for r in records(spark, folder, "wet_received")}
    assert {(r.path, r.record_no) for r in got} == set(rows) and len(got) == len(rows)
    for r in got:
        row = rows[r.path, r.record_no]
        assert r.valid == (r.reason is None)
        assert (r.reason == "no_type") == (not header(row, "warc-type"))
        if r.valid:
            assert int(header(row, "content-length")) == len(row.content.encode())


def title_vector(title, model):
    known = [model[w] for w in clean_ascii(title).split(" ") if w in model]
    return np.mean(known, axis=0) if known else None


def test_close_titles_share_a_group(spark, folder):
    model = {r.word: np.array(r.vector) for r in T.word_vectors(spark, folder).collect()}
    docs = [(r.oid, title_vector(r.title, model)) for r in T.title_docs(spark, folder).collect()
            if r.title is not None]
    docs = [(oid, v / np.linalg.norm(v)) for oid, v in docs if v is not None and v.any()]
    root = {oid: oid for oid, _ in docs}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for (a, x), (b, y) in itertools.combinations(docs, 2):
        if round(float(x @ y), 6) >= 0.9:
            low, high = sorted([find(a), find(b)])
            root[high] = low
    groups = {}
    for oid, _ in docs:
        groups.setdefault(find(oid), []).append(oid)
    expected = {(oid, g, len(m)) for g, m in groups.items() if len(m) > 1 for oid in m}
    got = {(r.oid, r.group_id, r.group_size) for r in nr.near_duplicate_title_groups(spark, folder).collect()}
    assert got == expected


def test_groups_reach_across_chains(spark):
    angles = [0.0, 0.4, 0.8, 1.2, 2.5, 2.5]
    rows = spark.createDataFrame([(str(i), [float(np.cos(a)), float(np.sin(a))])
                                  for i, a in enumerate(angles)], "oid string, vector array<double>")
    got = {r.oid: (r.group_id, r.group_size) for r in grouped_rows(rows, "oid", 0.9).collect()}
    assert got == {**{str(i): ("0", 4) for i in range(4)}, "4": ("4", 2), "5": ("4", 2)}


def test_search_by_phrase(spark, folder):
    model = {r.word: np.array(r.vector) for r in T.word_vectors(spark, folder).collect()}
    pages = [(r.page_id, np.array(r.vector)) for r in T.page_vectors(spark, folder).collect()
             if r.vector is not None and any(r.vector)]
    expected = {}
    for title in {r.title for r in T.title_docs(spark, folder).collect()} - {None}:
        v = title_vector(title, model)
        if v is not None and v.any():
            scores = [(-round(float(v @ p / np.linalg.norm(v) / np.linalg.norm(p)), 6), i) for i, p in pages]
            expected[title] = sorted(scores)[:10]
    got = {}
    for r in nr.job_search_pages_by_text(spark, folder).orderBy("phrase", "rank").collect():
        got.setdefault(r.phrase, []).append((-round(r.similarity, 6), r.page_id))
    assert got.keys() == expected.keys()
    for phrase, found in got.items():
        assert np.allclose([s for s, _ in found], [s for s, _ in expected[phrase]], atol=2e-6)


def test_topic_shares(spark, folder):
    got = pr.job_text_topics(spark, folder, topics=3).collect()
    texts = [r for r in records(spark, folder, "wet_records") if header(r, "warc-type") == "conversion"]
    assert {(r.path, r.record_no) for r in got} == {(r.path, r.record_no) for r in texts}
    for r in got:
        if r.weights is not None:
            assert len(r.weights) == 3 and min(r.weights) >= 0 and abs(sum(r.weights) - 1) < 1e-6
            assert r.topic == r.weights.index(max(r.weights))


def write_archive(folder, name, blocks):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as out:
        for head, payload in blocks:
            out.write(gzip.compress(b"WARC/1.0\r\n" + head + b"Content-Length: %d\r\n\r\n" % len(payload)
                                    + payload + b"\r\n\r\n"))


def test_archive_files_load_whole_records(spark, tmp_folder):
    # Made-up records: payloads that look like record starts, and bytes that are not UTF-8.
    tricky = b"a\r\n\r\nWARC/1.0\r\nWARC-Target-URI: x\r\n\r\nWARC/1.0\r\n"
    uri = b"WARC-Type: request\r\nwarc-target-uri:  http://a.example/ \r\n"
    write_archive(f"{tmp_folder}/in", "seg=1/a b+c.warc.gz",
                  [(b"WARC-Type: warcinfo\r\n", b"x"), (uri, tricky), (uri, b""), (uri, b"\xff\x00")])
    write_archive(f"{tmp_folder}/in", "seg=1/_hidden.gz", [(uri, b"no")])
    write_archive(f"{tmp_folder}/in", "b.warc.gz", [(uri, b"<html><head><title>Home</title></head>")])
    got = ingest_archive_files(spark, f"{tmp_folder}/in", f"{tmp_folder}/out").collect()
    assert {(r.path, r.record_no): bytes(r.content) for r in got} == {
        ("seg=1/a b+c.warc.gz", 1): tricky, ("seg=1/a b+c.warc.gz", 2): b"",
        ("seg=1/a b+c.warc.gz", 3): b"\xff\x00",
        ("b.warc.gz", 0): b"<html><head><title>Home</title></head>"}
    assert {r.target_uri for r in got} == {"http://a.example/"}
    words = spark.createDataFrame([("Home", [1.0, 2.0]), ("MS", [3.0, 4.0])],
                                  "word string, vector array<double>")
    pages = embed_archive_files(spark, f"{tmp_folder}/in", words, f"{tmp_folder}/pages").collect()
    assert {(r.path, r.chunk_no): r.vector for r in pages} == {
        ("b.warc.gz", 0): [3.0, 4.0], ("b.warc.gz", 1): [1.0, 2.0],
        **{("seg=1/a b+c.warc.gz", i): [3.0, 4.0] for i in range(4)}}


@pytest.mark.parametrize("most", [0, 5])
def test_copies_are_dropped(spark, most):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "y"), ("b", 1, "z"), (None, 1, "n"), (None, 1, "n")]
    got = drop_copies(spark.createDataFrame(rows, "path string, record_no bigint, v string"), most)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, set(rows)))
