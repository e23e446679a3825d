"""Page titles from WARC records arriving as a stream.

A page's title needs its whole chunk (the request record and the records
after it up to the next request), but records arrive in any order. Each
micro-batch stages its new records (repeats dropped against what is already
staged). A query that keeps running then re-examines only the archives the
batch touched and emits the chunks that have become complete:

* the chunk's records are contiguous from its request, and
* the record right after its last one is the archive's next request.

The last chunk of an archive has no next request; it is emitted by
:func:`flush_titles` once the input is known to be complete. An
``availableNow`` run does this when it has drained the source, so its batches
only stage records, and all chunks are put together once, at the end. Emitted
pages are anti-joined against the output, so replayed batches never duplicate
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.operators.records import KEY
from crawlsim.operators.titles import (assign_chunks, chunk_texts, chunk_titles,
                                       page_record_fields)
from crawlsim.sources import fs

TITLE_COLUMNS = ["path", "record_no", "uri", "title"]
TITLE_SCHEMA = "path string, record_no bigint, uri string, title string"
STAGED_SCHEMA = "path string, record_no bigint, is_request boolean, uri string, text string"
KEY_SCHEMA = "path string, record_no bigint"


def _complete_chunks(staged: DataFrame, final: bool) -> DataFrame:
    members = assign_chunks(staged)
    if final:  # nothing more will come, so a missing record holds nothing up
        return members
    shape = members.groupBy("path", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.max("record_no").alias("last"))
    contiguous = shape.filter(F.col("n") == F.col("last") - F.col("chunk") + 1)
    nxt = staged.filter("is_request").select(
        "path", (F.col("record_no") - 1).alias("last"))
    contiguous = contiguous.join(nxt, ["path", "last"], "left_semi")
    return members.join(contiguous.select("path", "chunk"), ["path", "chunk"], "left_semi")


def _not_held(rows: DataFrame, table: str, paths: list[str] | None) -> DataFrame:
    """The ``rows`` whose keys ``table`` lacks. It is partitioned by archive, so
    only ``paths`` (all if None) are read; before its first write nothing is."""
    spark = rows.sparkSession
    if not fs.exists(spark, table):
        return rows
    held = fs.read_or_empty(spark, table, KEY_SCHEMA)
    if paths is not None:
        held = held.filter(F.col("path").isin(paths))
    return rows.join(held, KEY, "left_anti")


def emit_titles(spark: SparkSession, staging: str, out: str,
                paths: list[str] | None, final: bool = False) -> None:
    """Append titles of newly complete chunks of ``paths`` (all if None). Both
    tables are partitioned by archive, so only those archives are read."""
    staged = fs.read_or_empty(spark, staging, STAGED_SCHEMA)
    if paths is not None:
        staged = staged.filter(F.col("path").isin(paths))
    titles = _not_held(chunk_titles(chunk_texts(_complete_chunks(staged, final))), out, paths)
    titles.select(*TITLE_COLUMNS).write.mode("append").partitionBy("path").parquet(out)


def flush_titles(spark: SparkSession, staging: str, out: str) -> None:
    """Emit every remaining chunk, treating the staged records as complete."""
    emit_titles(spark, staging, out, None, final=True)


def stream_titles(stream: DataFrame, staging: str, out: str, checkpoint: str,
                  once: bool = True):
    """Run the title extraction over ``stream``; with ``once``, drain the
    source, flush the last chunks and return."""
    spark = stream.sparkSession

    def process(batch: DataFrame, batch_id: int) -> None:
        paths = None
        if not once or fs.exists(spark, staging):  # else there is nothing to narrow down
            paths = [r["path"] for r in batch.select("path").distinct().collect()]
        new = _not_held(page_record_fields(batch), staging, paths)
        new.write.mode("append").partitionBy("path").parquet(staging)
        if not once:
            emit_titles(spark, staging, out, paths)

    q = (stream.writeStream.foreachBatch(process)
         .option("checkpointLocation", checkpoint))
    if once:
        q.trigger(availableNow=True).start().awaitTermination()
        flush_titles(spark, staging, out)
        return None
    if fs.exists(spark, staging):  # a drained run that was stopped before its flush
        emit_titles(spark, staging, out, None)
    return q.start()
