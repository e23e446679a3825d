"""Archive text rebuilt from record tables.

The line- and delimiter-based title jobs read WARC archives as plain text. The
text of an archive is the concatenation, in ``record_no`` order, of each
record written as ``WARC/1.0\\r\\n``, its header lines ``name: value\\r\\n``,
an empty line, the payload and ``\\r\\n\\r\\n``.

Because every record's text ends with a line break and starts with an ASCII
marker, lines never cross records and UTF-8 decoding can happen record by
record. Line and chunk numbers are offsets computed with block-wise running
sums, so no archive is ever gathered into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.functions.text import decode_utf8
from crawlsim.operators.records import KEY, drop_copies
from crawlsim.operators.sequence import exclusive_running_sum

RECORD_MARKER = "WARC/1.0"
REQUEST_MARKER = "WARC-Type: request"

LINE_BREAK = r"\r\n|\r|\n"


def record_text(headers="headers", payload="payload") -> Column:
    """One record as it appears in an archive, decoded as UTF-8."""
    h = F.col(headers) if isinstance(headers, str) else headers
    header_lines = F.array_join(F.transform(h, lambda x: F.concat(
        F.coalesce(x["name"], F.lit("")), F.lit(": "),
        F.coalesce(x["value"], F.lit("")), F.lit("\r\n"))), "")
    return F.concat(F.lit(RECORD_MARKER + "\r\n"), header_lines, F.lit("\r\n"),
                    decode_utf8(payload), F.lit("\r\n\r\n"))


def record_texts(records: DataFrame) -> DataFrame:
    """``(path, record_no, text)`` for each distinct record."""
    return drop_copies(records).select(*KEY, record_text().alias("text"))


def text_lines(records: DataFrame) -> DataFrame:
    """Archive text split into lines: ``(path, line_no, value)``.

    Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; terminators are dropped.
    """
    recs = record_texts(records).select(
        *KEY, F.split("text", LINE_BREAK, -1).alias("parts"))
    # A record's text ends with a terminator, so its last split part is empty.
    recs = recs.select(*KEY, F.slice("parts", 1, F.size("parts") - 1).alias("lines"))
    counts = recs.select(*KEY, F.size("lines").alias("n"))
    offsets = exclusive_running_sum(counts, "path", "record_no", "n", "first_line")
    return (recs.join(offsets.select(*KEY, "first_line"), KEY)
            .select("path", F.posexplode("lines").alias("pos", "value"), "first_line")
            .select("path", (F.col("first_line") + F.col("pos")).alias("line_no"),
                    "value"))


def _border_cuts(texts: DataFrame, delimiter: str) -> DataFrame:
    """For every record, what a delimiter that spans two records needs:
    ``(path, record_no, following, taken)``.

    ``following`` is the start of the next record, one character short of the
    delimiter; ``taken`` counts the record's own first characters that belong
    to a delimiter begun in the record before. Only such short ends of the
    texts are moved, never whole ones.
    """
    reach = len(delimiter) - 1
    ends = exclusive_running_sum(
        texts.select(*KEY, F.left("text", F.lit(reach)).alias("head"),
                     F.right("text", F.lit(reach)).alias("tail"), F.lit(1).alias("one")),
        "path", "record_no", "one", "place").drop("one")
    heads = ends.select("path", (F.col("place") - 1).alias("place"), F.col("head").alias("following"))
    ends = ends.join(heads, ["path", "place"], "left").withColumn(
        "following", F.coalesce("following", F.lit("")))
    at = F.instr(F.concat("tail", "following"), delimiter)
    passed = F.when(at > 0, at - 1 + len(delimiter) - F.length("tail")).otherwise(0)
    before = ends.select("path", (F.col("place") + 1).alias("place"), passed.alias("taken"))
    return ends.join(before, ["path", "place"], "left").select(
        *KEY, "following", F.coalesce("taken", F.lit(0)).alias("taken"))


def _pieces(texts: DataFrame, delimiter: str) -> DataFrame:
    """``(path, record_no, pieces)``: each record's text cut at the delimiter."""
    pattern = "\\Q" + delimiter.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    if "\nW" not in delimiter:  # the border of two records ends a line, then reads WARC
        return texts.select(*KEY, F.split("text", pattern, -1).alias("pieces"))
    own = F.substring("text", F.col("taken") + 1, F.length("text"))
    cut = texts.join(_border_cuts(texts, delimiter), KEY).select(
        *KEY, F.length("following").alias("extra"),
        F.split(F.concat(own, "following"), pattern, -1).alias("pieces"))
    # The last piece gives back what was borrowed from the next record.
    last = F.element_at("pieces", -1)
    return cut.select(*KEY, F.concat(
        F.slice("pieces", F.lit(1), F.size("pieces") - 1),
        F.array(F.left(last, F.length(last) - F.col("extra")))).alias("pieces"))


def delimited_chunks(records: DataFrame, delimiter: str = RECORD_MARKER) -> DataFrame:
    """Archive text cut at every ``delimiter``: ``(path, chunk_no, value)``.

    Cuts are made left to right without overlap and the delimiter is dropped.
    The piece before the first delimiter is chunk 0 (empty when the archive
    starts with the delimiter); an empty piece after a delimiter that ends
    the archive is not emitted. Chunks may span records, and so may a
    delimiter, unless it is longer than the record it runs into.
    """
    if not delimiter:
        raise ValueError("delimiter must not be empty")
    recs = _pieces(record_texts(records), delimiter)
    counts = recs.select(*KEY, (F.size("pieces") - 1).alias("cuts"))
    offsets = exclusive_running_sum(counts, "path", "record_no", "cuts", "cuts_before")
    pieces = (recs.join(offsets.select(*KEY, "cuts_before"), KEY)
              .select("path", "record_no", "cuts_before",
                      F.posexplode("pieces").alias("i", "piece")))
    # Every chunk keeps its starting piece (a piece after a cut, or the very
    # first piece of the archive) even when empty; empty continuation pieces
    # add nothing to the text and are dropped before the shuffle.
    pieces = pieces.filter((F.col("i") > 0) | (F.col("piece") != "")
                           | (F.col("cuts_before") == 0))
    chunks = (pieces.groupBy("path", (F.col("cuts_before") + F.col("i")).alias("chunk_no"))
              .agg(F.array_join(F.transform(
                  F.array_sort(F.collect_list(F.struct("record_no", "i", "piece"))),
                  lambda s: s["piece"]), "").alias("value")))
    last = counts.groupBy("path").agg(F.sum("cuts").alias("_last"))
    return (chunks.join(last, "path")
            .filter((F.col("chunk_no") < F.col("_last")) | (F.col("value") != ""))
            .drop("_last"))
