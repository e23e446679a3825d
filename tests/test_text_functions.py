"""Title expressions on hand-made HTML fragments (all made up for the tests)."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crawlsim.functions import text as X
from crawlsim.operators import records as R
from crawlsim.operators import titles as TT

WRAP = "<html><head>{}</head><body></body></html>"

# (fragment, line title, strict title, head title); None means no row / default.
CASES = [
    ("<title>Hello World</title>", "Hello World", "hello world", "Hello World"),
    ("<title> Café - 24 News </title>", " Caf   News ", "café   news", " Café - 24 News "),
    ("<title>A\nB</title>", None, None, "A\nB"),
    ("<TITLE>Up</TITLE>", None, None, None),
    ("<title></title>", None, "", None),
    ("<title>Q&amp;A</title>", "QampA", "qampa", "Q&amp;A"),
    ("<title>404</title>", "", "", "404"),
    ('<title id="t">X</title>', None, None, None),
    ("<title>a\tb</title>", "a\tb", "a\tb", "a\tb"),
]


def _rows(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")


def test_line_titles(spark):
    df = _rows(spark, [WRAP.format(c[0]) for c in CASES])
    lines = df.select("i", F.explode(F.split("value", "\n")).alias("value"))
    got = {r["i"]: r["title"] for r in TT.extract_line_titles(lines).collect()}
    assert got == {i: c[1] for i, c in enumerate(CASES) if c[1] is not None}


def test_strict_titles(spark):
    texts = ["WARC-Target-URI: http://a.example/\r\n\r\n" + WRAP.format(c[0]) for c in CASES]
    df = _rows(spark, texts).select(F.lit("p").alias("path"),
                                    F.col("i").alias("chunk_no"), "value")
    got = {r["chunk_no"]: (r["uri"], r["title"])
           for r in TT.strict_titles_from_chunks(df).collect()}
    assert got == {i: ("http://a.example/", c[2]) for i, c in enumerate(CASES)
                   if c[2] is not None}


def test_head_titles_with_defaults(spark):
    texts = ["WARC-Target-URI: http://a.example/\r\n" + WRAP.format(c[0]) for c in CASES]
    texts.append("<title>Bare</title>")
    df = _rows(spark, texts).select(F.lit("p").alias("path"),
                                    F.col("i").alias("chunk_no"), "value")
    got = {r["chunk_no"]: (r["uri"], r["title"])
           for r in TT.defaulted_titles_from_chunks(df).collect()}
    exp = {i: ("http://a.example/", c[3] or X.DEFAULT_TITLE) for i, c in enumerate(CASES)}
    exp[len(CASES)] = (X.DEFAULT_URI, X.DEFAULT_TITLE)
    assert got == exp


def test_svg_title_in_body(spark):
    page = "<html><head><title>A</title></head><body><svg><title>B</title></svg></body></html>"
    row = _rows(spark, [page]).select(X.head_title("value").alias("h"),
                                      X.ascii_clean(X.line_title_span("value")).alias("l")).first()
    assert row["h"] == "A"
    assert row["l"] == "AtitleheadbodysvgtitleB"


HEAD_RE = re.compile(r"<html.*<head.*<title>(.+)</title>.*/head>", re.S)
PIECES = ["<html>", "<html", "<head>", "<head", "</head>", "/head>", "<title>", "</title>",
          "x", "\n", " ", "é", "<body>"]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=14), min_size=20, max_size=20))
def test_head_title_equals_single_pattern(spark, docs):
    texts = ["".join(d) for d in docs]
    got = [r["t"] for r in _rows(spark, texts).orderBy("i")
           .select(X.head_title("value").alias("t")).collect()]
    exp = [(m.group(1) if (m := HEAD_RE.search(t)) else "") for t in texts]
    assert got == exp


def test_cleaning_laws(spark):
    titles = ["  Ab c\x1c ", "İstanbul ΣΑΣ", "a  b", "", "\tx\n", "日本 語"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    out = df.select(X.clean_title_ascii("title").alias("a"),
                    X.unicode_clean("title").alias("u"),
                    X.split_spaces("title").alias("tok")).collect()
    for t, r in zip(titles, out):
        assert re.fullmatch(r"[A-Za-z\t\n\x0b\x0c\r ]*", r["a"])
        assert r["u"] == r["u"].lower() or "İ" in t
        assert " ".join(r["tok"]) == t
    # Without stripping, cleaning is idempotent. With stripping it is not
    # always: deleting characters can expose white space at an end.
    once = X.clean_title_ascii("title", strip=False)
    twice = df.select(X.clean_title_ascii(once, strip=False).alias("a2"),
                      once.alias("a1")).collect()
    assert all(r["a1"] == r["a2"] for r in twice)
    u = X.unicode_clean("title")
    assert all(r["u1"] == r["u2"] for r in df.select(
        u.alias("u1"), X.unicode_clean(u).alias("u2")).collect()
        if "Σ" not in (r["u1"] or "") )
    assert out[2]["tok"] == ["a", "", "b"] and out[3]["tok"] == [""]


def test_utf8_cap_and_header_map(spark):
    df = spark.createDataFrame(
        [("aé", [("WARC-Type", "a"), ("warc-type", "b"), ("X", " v ")])],
        "t string, headers array<struct<name:string,value:string>>")
    row = df.select(R.cap_utf8_text("t", 2).alias("c"), R.cap_utf8_text("t", 3).alias("d"),
                    TT.H.header_map("headers").alias("m")).first()
    assert row["c"] == "a�" and row["d"] == "aé"
    assert row["m"] == {"warc-type": "b", "x": " v "}
