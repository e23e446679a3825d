"""WARC record validation: required headers, date, declared length, digest.

Every check is a JVM expression. The block digest is ``sha1:`` followed by the
RFC 4648 base32 form of the payload's SHA-1; Spark gives the SHA-1 in hex, and
the 40 hex digits are re-encoded as 32 base32 characters, 20 bits at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.operators.records import drop_copies

# RFC 4648 base32 alphabet.
BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

WARC_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def sha1_base32(payload) -> Column:
    """Upper-case base32 of SHA-1(payload), 32 characters."""
    hexd = F.sha1(F.col(payload) if isinstance(payload, str) else payload)
    chars = []
    for group in range(8):  # 8 groups of 5 hex digits = 20 bits = 4 symbols
        bits = F.conv(F.substring(hexd, group * 5 + 1, 5), 16, 10).cast("int")
        for shift in (15, 10, 5, 0):
            idx = F.shiftright(bits, shift).bitwiseAND(31)
            chars.append(F.substring(F.lit(BASE32_ALPHABET), idx + 1, 1))
    return F.concat(*chars)


def _present(c: Column) -> Column:
    return c.isNotNull() & (c != "")


def validation_reason(headers="headers", payload="payload") -> Column:
    """Name of the first failing check, or null for a valid record.

    ``payload`` is the record's block as bytes. A header without a value counts
    as empty, so an empty digest is a wrong one.
    """
    payload = F.col(payload) if isinstance(payload, str) else payload
    wtype = H.last_header_stripped(headers, H.WARC_TYPE)
    rid = H.last_header_stripped(headers, H.RECORD_ID)
    date = H.last_header_stripped(headers, H.WARC_DATE)
    length = H.last_header_stripped(headers, H.CONTENT_LENGTH)
    digest = F.when(H.has_header(headers, H.BLOCK_DIGEST),
                    F.coalesce(H.last_header_stripped(headers, H.BLOCK_DIGEST), F.lit("")))
    date_ok = (F.coalesce(date.rlike(WARC_DATE_PATTERN), F.lit(False))
               & F.try_to_timestamp(date, F.lit("yyyy-MM-dd'T'HH:mm:ss'Z'")).isNotNull())
    size = F.length(payload).cast("decimal(38,0)")
    length_ok = (F.coalesce(length.rlike(r"^[0-9]+$"), F.lit(False))
                 & (length.try_cast("decimal(38,0)") == size))
    digest_ok = digest.isNull() | (
        digest == F.concat(F.lit("sha1:"), sha1_base32(payload)))
    return (F.when(~_present(wtype), "no_type")
            .when(~_present(rid), "no_id")
            .when(~date_ok, "bad_date")
            .when(~F.coalesce(length_ok, F.lit(False)), "bad_length")
            .when(~digest_ok, "bad_digest"))


def checked_records(records: DataFrame, payload="payload") -> DataFrame:
    """Every distinct record with ``reason`` (null when valid) and
    ``verdict`` (``clean`` or ``quarantine``)."""
    return (drop_copies(records).withColumn("reason", validation_reason(payload=payload))
            .withColumn("verdict", F.when(F.col("reason").isNull(), F.lit("clean"))
                        .otherwise(F.lit("quarantine"))))


def write_checked(records: DataFrame, path: str, payload="payload") -> None:
    """Write the clean and quarantine tables in one pass over the records,
    as the partitions ``verdict=clean`` and ``verdict=quarantine`` of
    ``path``; payloads are read and digested once."""
    checked_records(records, payload).write.partitionBy("verdict").parquet(path)
