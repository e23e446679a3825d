"""WARC header lookups over ``array<struct<name, value>>`` columns.

Header names compare ASCII case-insensitively; when a name repeats the later
header wins, as a map built from the header lines in file order would.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsim.functions.text import ascii_lower, strip_ws

# Header names (lower case) that the collection tables expose as columns.
WARC_TYPE = "warc-type"
TARGET_URI = "warc-target-uri"
WARC_DATE = "warc-date"
RECORD_ID = "warc-record-id"
REFERS_TO = "warc-refers-to"
CONTENT_LENGTH = "content-length"
BLOCK_DIGEST = "warc-block-digest"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_header(headers, name: str) -> Column:
    """Some header is named ``name`` (ignoring ASCII case)."""
    return F.exists(_col(headers), lambda h: ascii_lower(h["name"]) == name)


def last_header(headers, name: str) -> Column:
    """Value of the last header named ``name`` ignoring case, else null."""
    matches = F.filter(_col(headers), lambda h: ascii_lower(h["name"]) == name)
    return F.try_element_at(matches, F.lit(-1))["value"]


def last_header_stripped(headers, name: str) -> Column:
    return strip_ws(last_header(headers, name))


def first_header_exact(headers, name: str) -> Column:
    """Value of the first header whose name equals ``name`` exactly."""
    matches = F.filter(_col(headers), lambda h: h["name"] == name)
    return F.try_element_at(matches, F.lit(1))["value"]


def header_map(headers) -> Column:
    """``map<string,string>`` of lower-cased names; the later value wins."""
    h = _col(headers)
    kept = F.filter(
        h,
        lambda x, i: ~F.exists(
            F.slice(h, i + 2, F.greatest(F.size(h), F.lit(1))),
            lambda y: ascii_lower(y["name"]) == ascii_lower(x["name"])))
    return F.map_from_entries(F.transform(
        kept, lambda x: F.struct(ascii_lower(x["name"]).alias("key"),
                                 x["value"].alias("value"))))


def record_type(headers) -> Column:
    """Record type: last ``warc-type`` header, stripped and lower-cased."""
    return F.lower(last_header_stripped(headers, WARC_TYPE))


def uri_host(uri) -> Column:
    """Host of a URI: after the first '://' up to '/', '?', '#', ':' or the end,
    lower-cased. Null when the URI has no '://'."""
    u = _col(uri)
    return F.when(
        F.instr(u, "://") > 0,
        F.lower(F.regexp_extract(u, r"^.*?://([^/?#:]*)", 1)))
