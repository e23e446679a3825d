"""Compressed archive files, read with Spark's text source.

The text source cuts a file at a separator and hands on the bytes between as
they are, whatever the compression, so a file is never held whole. A gzip file
cannot be split: one task reads it from start to end, and its pieces stay in
order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.session import ship_package
from crawlsim.sources.tables import WARC_RECORDS_SCHEMA

RECORD_START = "WARC/1.0\r\n"


def text_pieces(spark: SparkSession, root: str, separator: str) -> DataFrame:
    """``(path, value)``: the files below ``root`` cut at ``separator``; ``path``
    is relative to ``root``. Only names that contain ``.gz`` and start with
    neither ``_`` nor ``.`` are read."""
    files = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "[!_.]*.gz*")
             .text(root, lineSep=separator))
    folder = root.rstrip("/").rpartition("/")[2]
    # File names come URL-encoded; a plus sign stands for itself in them.
    whole = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    return files.select(F.substring_index(whole, f"/{folder}/", -1).alias("path"), "value")


def _header_lines(block: bytes) -> list[dict]:
    pairs = (line.partition(":") for line in block.decode("utf-8", "replace").split("\r\n") if line)
    return [{"name": name, "value": value.strip(" \t")} for name, _, value in pairs]


def _declared_length(lines: list[dict]) -> int | None:
    values = [h["value"] for h in lines if h["name"].lower() == H.CONTENT_LENGTH]
    return int(values[-1]) if values and values[-1].isascii() and values[-1].isdigit() else None


def _join_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Records from pieces: a piece that ends before the declared length was cut
    at a separator inside the payload, so the next piece belongs to it."""
    start, schema = RECORD_START.encode(), pa.schema([
        ("path", pa.string()), ("record_no", pa.int64()),
        ("headers", pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())]))),
        ("payload", pa.binary())])
    path, number, lines, need, parts, have = None, 0, None, 0, [], 0

    def record():
        payload = b"".join(parts)
        payload = payload[:need] if need is not None else payload.removesuffix(b"\r\n\r\n")
        return pa.RecordBatch.from_pylist(
            [{"path": path, "record_no": number, "headers": lines, "payload": payload}], schema)

    for batch in batches:
        for file, piece in zip(batch.column("path").to_pylist(), batch.column("value")):
            piece = piece.as_py()
            if file != path:
                if lines is not None:
                    yield record()  # the file ended inside a record
                path, number, lines = file, 0, None
            if lines is not None:
                parts += [start, piece]
                have += len(start) + len(piece)
            elif piece:
                block, _, body = piece.partition(b"\r\n\r\n")
                lines = _header_lines(block)
                need, parts, have = _declared_length(lines), [body], len(body)
            if lines is not None and (need is None or have >= need):
                yield record()
                number, lines = number + 1, None
    if lines is not None:
        yield record()


def read_warc_files(spark: SparkSession, root: str) -> DataFrame:
    """``(path, record_no, headers, payload)`` of the compressed WARC files below
    ``root``. Records end by their declared length, so nothing inside a payload
    starts a record."""
    ship_package(spark)
    pieces = text_pieces(spark, root, RECORD_START)
    return (pieces.select("path", F.col("value").cast("binary").alias("value"))
            .mapInArrow(_join_pieces, WARC_RECORDS_SCHEMA))


def read_delimited_files(spark: SparkSession, root: str, delimiter: str) -> DataFrame:
    """``(path, piece, value)``: file text cut at every ``delimiter``, decoded as
    UTF-8; ``piece`` increases within a file, without gaps."""
    return (text_pieces(spark, root, delimiter)
            .select("path", F.monotonically_increasing_id().alias("piece"),
                    F.make_valid_utf8("value").alias("value")))
