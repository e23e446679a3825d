"""Title text expressions.

All of these are built-in Spark expressions (regular expressions run in the
JVM inside whole-stage code generation); none needs a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: the Unicode White_Space
# property plus the four ASCII information separators U+001C..U+001F.
WHITE_SPACE_CLASS = r"\p{IsWhite_Space}\x1C-\x1F"

# Default values the title extractors fall back to when a chunk has no target
# URI or no head title (the second one is spelled as the crawler wrote it).
DEFAULT_URI = "http://default.com"
DEFAULT_TITLE = "default, hello word"

# Word whose vector stands in for a title with no known word.
FALLBACK_WORD = "MS"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove white space (Unicode White_Space and U+001C..U+001F) at both ends.

    The tail is tried only where a run of white space begins and never given
    back in part, so long inner runs take linear time."""
    return F.regexp_replace(
        _col(c), rf"^[{WHITE_SPACE_CLASS}]+|(?<![{WHITE_SPACE_CLASS}])[{WHITE_SPACE_CLASS}]++\z", "")


def ascii_clean(c) -> Column:
    """Delete every character except ASCII letters and ASCII white space."""
    return F.regexp_replace(_col(c), r"[^A-Za-z\x09-\x0D ]", "")


def unicode_clean(c) -> Column:
    """Strip, lower-case, then keep only Unicode letters and white space."""
    return F.regexp_replace(
        F.lower(strip_ws(c)), rf"[^\p{{L}}{WHITE_SPACE_CLASS}]", "")


def clean_title_ascii(c, strip: bool = True) -> Column:
    """ASCII title cleaning, optionally stripping the ends first; case is kept."""
    return ascii_clean(strip_ws(c) if strip else _col(c))


def split_spaces(c) -> Column:
    """Split at every single U+0020 space; empty tokens are kept."""
    return F.split(_col(c), " ", -1)


def title_tokens(c) -> Column:
    """Tokens used for embedding: strip, ASCII-clean, split at single spaces."""
    return split_spaces(clean_title_ascii(c, strip=True))


def lower_tokens(c) -> Column:
    """Lower-case (Unicode rules) and split at single spaces."""
    return split_spaces(F.lower(_col(c)))


def ascii_lower(c) -> Column:
    """ASCII-only lower-casing (used for header names)."""
    return F.translate(_col(c), "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                       "abcdefghijklmnopqrstuvwxyz")


def line_title_span(line) -> Column:
    """Span of a one-line title: after the leftmost ``<title>`` that has a
    ``</title>`` at least one character later, up to the line's last
    ``</title>``. Empty string when the line has no such span."""
    return F.regexp_extract(_col(line), r"<title>([^\n]+)</title>", 1)


def has_line_title(line) -> Column:
    """True when the line holds a non-empty one-line title span."""
    return _col(line).rlike(r"<title>[^\n]+</title>")


def head_title(text) -> Column:
    """Raw ``<head>`` title of an HTML document, '' when there is none.

    Equivalent to group 1 of ``<html.*<head.*<title>(.+)</title>.*/head>``
    with dot matching newlines, but evaluated as five anchored greedy cuts so
    that large pages never trigger catastrophic backtracking:

    1. text before the last ``/head>``;
    2. of that, text before the last ``</title>``;
    3. of that, text after the first ``<html``;
    4. of that, text after the first ``<head``;
    5. of that, text after the last ``<title>`` that leaves at least one
       character.
    """
    t = F.regexp_extract(_col(text), r"(?s)^(.*)/head>", 1)
    t = F.regexp_extract(t, r"(?s)^(.*)</title>", 1)
    t = F.regexp_extract(t, r"(?s)<html(.*)", 1)
    t = F.regexp_extract(t, r"(?s)<head(.*)", 1)
    return F.regexp_extract(t, r"(?s)^.*<title>(.+)", 1)


def head_title_or_default(text) -> Column:
    t = head_title(text)
    return F.when(t != "", t).otherwise(F.lit(DEFAULT_TITLE))


def decode_utf8(binary) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(binary).cast("string"))
