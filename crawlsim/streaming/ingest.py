"""Continuous record loads with Structured Streaming.

Records arrive as files in a folder; the same record may arrive more than
once, always identical. Progress lives in a checkpoint folder, so a stopped
query restarts where it left off.

Collection loads keep no streaming state: the collection itself says which
records are held. Each micro-batch appends only records whose
``(path, record_no)`` the collection lacks, and the collection is
partitioned by archive, so a batch reads only the keys of the archives it
touches. A batch that is replayed after a failure finds its rows already
written and adds nothing. The running counts work the same way over a table
of the keys seen.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.operators.records import KEY, WARC_PAYLOAD_CAP, WET_TEXT_CAP
from crawlsim.plans.ingest import wet_load_rows, warc_load_rows
from crawlsim.sources import fs
from crawlsim.sources.tables import WARC_RECORDS_SCHEMA, WET_RECORDS_SCHEMA

WARC_STREAM_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "headers", "content"]
WET_STREAM_COLUMNS = ["path", "record_no", "warc_type", "target_uri", "refers_to",
                      "headers", "content"]
WARC_SCHEMA = ("path string, record_no bigint, warc_type string, target_uri string, "
               "headers map<string,string>, content binary")
WET_SCHEMA = ("path string, record_no bigint, warc_type string, target_uri string, "
              "refers_to string, headers map<string,string>, content string")

KEY_SCHEMA = "path string, record_no bigint"


def record_stream(spark: SparkSession, folder: str, schema: str,
                  glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Stream Parquet record files from ``folder`` (optionally only names
    matching ``glob``)."""
    reader = spark.readStream.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    return reader.parquet(folder)


def _run(query_builder, checkpoint: str, once: bool = True):
    q = query_builder.option("checkpointLocation", checkpoint)
    q = q.trigger(availableNow=True) if once else q
    handle = q.start()
    if once:
        handle.awaitTermination()
    return handle


def load_rows(records: DataFrame, kind: str = "warc") -> DataFrame:
    """Loadable rows of a batch of records, one per ``(path, record_no)``."""
    if kind == "warc":
        return warc_load_rows(records, WARC_PAYLOAD_CAP).select(*WARC_STREAM_COLUMNS)
    return wet_load_rows(records, WET_TEXT_CAP).select(*WET_STREAM_COLUMNS)


def append_new_records(batch: DataFrame, sink: str, kind: str = "warc") -> None:
    """Append the loadable records of ``batch`` that ``sink`` does not hold.

    ``sink`` is partitioned by ``path``; only the partitions of the archives
    in the batch are read, and only their keys. Running this twice on the
    same batch leaves the collection as after one run.
    """
    spark = batch.sparkSession
    loaded = load_rows(batch, kind).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        paths = [r["path"] for r in loaded.select("path").distinct().collect()]
        if not paths:
            return
        held = fs.read_or_empty(spark, sink, KEY_SCHEMA).filter(F.col("path").isin(paths))
        rows = loaded.join(held, KEY, "left_anti")
        rows.write.mode("append").partitionBy("path").parquet(sink)
    finally:
        loaded.unpersist()


def stream_ingest(stream: DataFrame, sink: str, checkpoint: str, kind: str = "warc",
                  once: bool = True):
    """Append loadable records of ``stream`` to the collection at ``sink``.

    With ``once`` the query processes what has arrived and stops
    (``availableNow``); otherwise it keeps running and the handle is returned.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        append_new_records(batch, sink, kind)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)


COUNT_COLUMNS = ["path", "records_seen", "records_loaded"]
COUNT_SCHEMA = "path string, records_seen bigint, records_loaded bigint"


def count_new_records(batch: DataFrame, sink: str) -> None:
    """Fold a batch of records into the per-archive counts at ``sink``.

    Distinct keys seen so far, with whether the record is loaded, live in the
    archive-partitioned table ``<sink>_seen``; the batch adds only keys it
    lacks. The counts of the archives in the batch are then recounted from
    their partitions of that table and replace those archives' partitions of
    ``sink``. Running this twice on the same batch changes nothing.
    """
    spark = batch.sparkSession
    seen = sink.rstrip("/") + "_seen"
    keys = (batch.select(*KEY, H.has_header("headers", H.TARGET_URI).alias("kept"))
            .dropDuplicates(KEY).persist(StorageLevel.MEMORY_AND_DISK))
    try:
        paths = [r["path"] for r in keys.select("path").distinct().collect()]
        if not paths:
            return
        held = fs.read_or_empty(spark, seen, KEY_SCHEMA).filter(F.col("path").isin(paths))
        new = keys.join(held, KEY, "left_anti")
        new.write.mode("append").partitionBy("path").parquet(seen)
        touched = fs.read_or_empty(spark, seen, KEY_SCHEMA + ", kept boolean").filter(F.col("path").isin(paths))
        (touched.groupBy("path")
         .agg(F.count(F.lit(1)).alias("records_seen"),
              F.count(F.when(F.col("kept"), 1)).alias("records_loaded"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("path").parquet(sink))
    finally:
        keys.unpersist()


def stream_counts(stream: DataFrame, sink: str, checkpoint: str, once: bool = True):
    """Keep per-archive counts of distinct records read and kept at ``sink``
    (see :func:`count_new_records`); no streaming state is kept, and a
    repeated record never raises a count."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        count_new_records(batch, sink)

    return _run(stream.writeStream.foreachBatch(publish), checkpoint, once)
