"""Merging records into a collection keyed by WARC record id.

Parquet has no MERGE, so each merge writes a new version of the table:
existing rows and incoming rows are unioned and, per record id, the row with
the greatest ``(path, record_no)`` wins. The merge is idempotent and does not
depend on batch order. Versions are folders ``v=<n>``; readers take the
highest committed one. Records without an id are not merged; their number is
saved per version in ``<table>_unmerged``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.operators.records import upsert_rows
from crawlsim.sources import fs

COLUMNS = ["record_id", "path", "record_no", "warc_type", "target_uri", "payload_bytes"]


def _versions(spark: SparkSession, table: str) -> list[int]:
    out = []
    for name in fs.list_names(spark, table):
        if name.startswith("v=") and fs.exists(spark, f"{table}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    versions = _versions(spark, table)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={versions[-1]}")


def merge_by_record_id(records: DataFrame, table: str) -> DataFrame:
    """Merge ``records`` into ``table``; returns the new current version."""
    spark = records.sparkSession
    incoming = upsert_rows(records)
    rows = incoming.filter(F.col("record_id").isNotNull()).select(*COLUMNS)
    current = read_current(spark, table)
    if current is not None:
        rows = rows.unionByName(current.select(*COLUMNS))
    winner = F.max(F.struct("path", "record_no", "warc_type", "target_uri",
                            "payload_bytes")).alias("w")
    merged = rows.groupBy("record_id").agg(winner).select("record_id", "w.*")
    # A merge that died leaves its folder behind; its number is not used again.
    taken = [int(name[2:]) for name in fs.list_names(spark, table) if name.startswith("v=")]
    nxt = max(taken, default=-1) + 1
    (incoming.filter(F.col("record_id").isNull()).agg(F.count(F.lit(1)).alias("records_without_id"))
     .write.mode("errorifexists").parquet(f"{table}_unmerged/v={nxt}"))
    merged.write.mode("errorifexists").parquet(f"{table}/v={nxt}")
    return spark.read.parquet(f"{table}/v={nxt}").select(*COLUMNS)
