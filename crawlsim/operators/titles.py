"""Page-title extraction from archive lines, delimited chunks and records.

Three extractors exist because the crawl tools that fed the word-vector
models disagreed on what a title is:

* line titles: a one-line ``<title>...</title>`` span, ASCII-cleaned, case kept;
* strict titles: a record's first target URI and first one-line title,
  Unicode-cleaned and lower-cased, dropped when either is missing;
* head titles: the raw, possibly multi-line ``<head>`` title of a request
  chunk, with separate defaults for a missing URI and a missing title.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.functions.text import (DEFAULT_URI, WHITE_SPACE_CLASS, ascii_clean,
                                     decode_utf8, has_line_title,
                                     head_title_or_default, line_title_span,
                                     split_spaces, strip_ws, unicode_clean)
from crawlsim.operators.archive_text import (REQUEST_MARKER, RECORD_MARKER,
                                             delimited_chunks, text_lines)
from crawlsim.operators.records import KEY, distinct_records
from crawlsim.operators.sequence import inclusive_running_max

URI_TAG = "WARC-Target-URI:"


def rstrip_ws(c: Column) -> Column:
    return F.regexp_replace(c, rf"(?<![{WHITE_SPACE_CLASS}])[{WHITE_SPACE_CLASS}]++\z", "")


# ---------------------------------------------------------------- line titles

def filter_title_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Lines containing both ``<title>`` and ``</title>`` (any order)."""
    v = F.col(value_col)
    return lines.filter(v.contains("<title>") & v.contains("</title>"))


def extract_line_titles(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Replace each title line by its ASCII-cleaned title span (case kept).

    Lines without a non-empty span are dropped. Cheap ``contains`` tests run
    before the regular expression.
    """
    v = F.col(value_col)
    kept = filter_title_lines(lines, value_col).filter(has_line_title(v))
    return kept.withColumn("title", ascii_clean(line_title_span(v))).drop(value_col)


def payload_lines(records: DataFrame) -> DataFrame:
    """``(path, record_no, value)``: payload lines split at ``\\n``."""
    recs = distinct_records(records, decode_utf8("payload").alias("text"))
    return recs.select(*KEY, F.explode(F.split("text", "\n", -1)).alias("value"))


def line_title_sentences(records: DataFrame) -> DataFrame:
    """Training sentences from payload title lines: ``(path, tokens)``.

    Each title line gives its ASCII-cleaned span split at single spaces;
    empty tokens stay.
    """
    # Copies go after the titles are cut out, so no payload is shuffled.
    lines = F.filter(F.split(decode_utf8("payload"), "\n", -1),
                     lambda v: v.contains("<title>") & v.contains("</title>"))
    found = (records.select(*KEY, lines.alias("lines")).filter(F.size("lines") > 0)
             .dropDuplicates(KEY).select("path", F.explode("lines").alias("value")))
    return extract_line_titles(found).select("path", split_spaces("title").alias("tokens"))


def line_word_counts(records: DataFrame, min_count: int = 5) -> DataFrame:
    """Title-line tokens occurring at least ``min_count`` times."""
    tokens = line_title_sentences(records).select(F.explode("tokens").alias("word"))
    return (tokens.groupBy("word").agg(F.count(F.lit(1)).alias("occurrences"))
            .filter(F.col("occurrences") >= min_count))


def archive_line_titles(records: DataFrame) -> DataFrame:
    """Titles of archive text lines: ``(path, line_no, title)``."""
    return extract_line_titles(text_lines(records))


# -------------------------------------------------------------- strict titles

def _strict_fields(text: Column) -> tuple[Column, Column, Column]:
    has_uri = text.contains("WARC-Target-URI: ")
    uri = rstrip_ws(F.regexp_extract(text, r"WARC-Target-URI: ([^\n]*)", 1))
    has_title = text.rlike(r"<title>[^\n]*</title>")
    title = unicode_clean(F.regexp_extract(text, r"<title>([^\n]*)</title>", 1))
    return has_uri & has_title, uri, title


def strict_titles_from_chunks(chunks: DataFrame) -> DataFrame:
    """First URI and first one-line title of each chunk, Unicode-cleaned and
    lower-cased; chunks lacking either give no row."""
    ok, uri, title = _strict_fields(F.col("value"))
    return (chunks.filter(ok)
            .select("path", "chunk_no", uri.alias("uri"), title.alias("title")))


def extract_uri_title_strict(records: DataFrame) -> DataFrame:
    """Strict titles of the ``WARC/1.0`` chunks of the archives."""
    return strict_titles_from_chunks(delimited_chunks(records, RECORD_MARKER))


def record_header_text(headers="headers", payload="payload") -> Column:
    """A record as ``name: value`` header lines, a line break, then the
    payload decoded as UTF-8."""
    h = F.col(headers) if isinstance(headers, str) else headers
    lines = F.array_join(F.transform(h, lambda x: F.concat(
        F.coalesce(x["name"], F.lit("")), F.lit(": "),
        F.coalesce(x["value"], F.lit("")))), "\n")
    return F.concat(lines, F.lit("\n"), decode_utf8(payload))


def strict_titles_from_records(records: DataFrame) -> DataFrame:
    """``(path, record_no, uri, title)`` for records with both a target URI
    line and a one-line title."""
    ok, uri, title = _strict_fields(F.col("value"))
    found = (records.select(*KEY, record_header_text().alias("value")).filter(ok)
             .select(*KEY, uri.alias("uri"), title.alias("title")))
    return found.dropDuplicates(KEY)  # after extraction, so only titles are shuffled


# ---------------------------------------------------------------- head titles

def defaulted_titles_from_chunks(chunks: DataFrame) -> DataFrame:
    """URI and raw head title of each chunk, each with its own default."""
    v = F.col("value")
    uri = F.when(v.contains(URI_TAG),
                 strip_ws(F.regexp_extract(v, r"WARC-Target-URI:([^\n]*)", 1))
                 ).otherwise(F.lit(DEFAULT_URI))
    return chunks.select("path", "chunk_no", uri.alias("uri"),
                         head_title_or_default(v).alias("title"))


def extract_uri_title_defaulted(records: DataFrame,
                                delimiter: str = REQUEST_MARKER) -> DataFrame:
    """Head titles of the request chunks of the archives."""
    return defaulted_titles_from_chunks(delimited_chunks(records, delimiter))


def page_record_fields(records: DataFrame) -> DataFrame:
    """Per distinct record: ``is_request``, the first exact ``WARC-Target-URI``
    header value (``uri``) and the payload decoded as UTF-8 (``text``)."""
    return distinct_records(
        records,
        (H.record_type("headers") == "request").alias("is_request"),
        H.first_header_exact("headers", "WARC-Target-URI").alias("uri"),
        decode_utf8("payload").alias("text"))


def assign_chunks(fields: DataFrame) -> DataFrame:
    """Adds ``chunk``: the record_no of the latest request at or before each
    record of its archive; records before the first request are dropped."""
    starts = fields.select(*KEY, F.when(F.col("is_request"), F.col("record_no"))
                           .alias("start"))
    starts = inclusive_running_max(starts, "path", "record_no", "start", "chunk")
    # One row per record: too many to pass through the driver in a broadcast.
    return (fields.join(starts.select(*KEY, "chunk").hint("merge"), KEY)
            .filter(F.col("chunk").isNotNull()))


def chunk_texts(members: DataFrame) -> DataFrame:
    """``(path, record_no, uri_raw, text)`` per chunk from its member records."""
    grouped = members.groupBy("path", "chunk").agg(
        F.array_sort(F.collect_list(F.struct("record_no", "uri", "text"))).alias("m"))
    return grouped.select(
        "path", F.col("chunk").alias("record_no"),
        F.try_element_at(F.filter("m", lambda s: s["uri"].isNotNull()),
                         F.lit(1))["uri"].alias("uri_raw"),
        F.array_join(F.transform("m", lambda s: s["text"]), "\n").alias("text"))


def request_chunks(records: DataFrame) -> DataFrame:
    """Group each request record with the records that follow it in its
    archive, up to the next request: ``(path, record_no, uri_raw, text)``.

    ``record_no`` is the request's. ``uri_raw`` is the first header named
    exactly ``WARC-Target-URI`` in the chunk; ``text`` is the chunk's
    payloads decoded as UTF-8 and joined by ``\\n``. Records before an
    archive's first request belong to no chunk.
    """
    return chunk_texts(assign_chunks(page_record_fields(records)))


def chunk_titles(chunks: DataFrame) -> DataFrame:
    """``(path, record_no, uri, title)`` with the URI and title defaults."""
    return chunks.select(
        "path", "record_no",
        F.coalesce(strip_ws("uri_raw"), F.lit(DEFAULT_URI)).alias("uri"),
        head_title_or_default("text").alias("title"))


def page_titles(records: DataFrame) -> DataFrame:
    """``(path, record_no, uri, title)``: one row per request record, with the
    stripped target URI (or the default) and the raw head title (or the
    default)."""
    return chunk_titles(request_chunks(records))
