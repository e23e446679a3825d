"""Record collections: the tables WARC and WET loads append to.

A collection ``<kind>_data`` (or ``<kind>_data_sample`` for sample loads) is a
Parquet table under a collections root. Plain appends duplicate rows when a
load is rerun; the resumable writer replaces whole archives instead.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def collection_path(root: str, kind: str = "warc", sample: bool = False) -> str:
    return f"{root.rstrip('/')}/{kind}_data{'_sample' if sample else ''}"


def write_collection(rows: DataFrame, root: str, kind: str = "warc",
                     sample: bool = False) -> str:
    """Append rows to the kind's collection (created if missing)."""
    path = collection_path(root, kind, sample)
    rows.write.mode("append").parquet(path)
    return path


def replace_archives(rows: DataFrame, path: str, archive_col: str = "archive") -> None:
    """Write rows partitioned by archive, replacing only the archives present.

    Rerunning a partly written archive overwrites it instead of doubling it.
    """
    (rows.repartition(archive_col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(archive_col).parquet(path))


def write_load_report(counts: DataFrame, path: str) -> dict:
    """Save per-archive load counts and return the totals."""
    counts.write.mode("overwrite").parquet(path)
    saved = counts.sparkSession.read.parquet(path)
    total = saved.agg(F.coalesce(F.sum("records_seen"), F.lit(0)).alias("seen"),
                      F.coalesce(F.sum("records_loaded"), F.lit(0)).alias("loaded"),
                      F.count(F.lit(1)).alias("archives")).first().asDict()
    log.info("loaded %(loaded)d of %(seen)d records from %(archives)d archives", total)
    return total
