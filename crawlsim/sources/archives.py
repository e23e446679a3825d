"""Archive discovery from a crawl file listing.

A listing row names an archive path; the loads pick archives by file name
(hidden names, starting with ``_`` or ``.``, are never read) and by folder
(``/warc/`` or ``/wet/``). Only paths are handled here, so these plans are
cheap even for listings of millions of files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.functions import headers as H

WARC = "warc"
WET = "wet"


def file_name(path) -> Column:
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]*)$", 1)


def is_hidden(path) -> Column:
    name = file_name(path)
    return name.startswith("_") | name.startswith(".")


def archive_filter(mode: str | None) -> Column:
    """Listing filter for a load mode.

    ``warc``: under ``/warc/`` with ``.gz`` anywhere in the name (so partial
    ``.gz.open`` files count); ``wet``: everything under ``/wet/``;
    ``None``: any ``.gz`` name, whatever the folder.
    """
    name = file_name("path")
    visible = ~is_hidden("path")
    if mode == WARC:
        return visible & F.col("path").contains("/warc/") & name.contains(".gz")
    if mode == WET:
        return visible & F.col("path").contains("/wet/")
    if mode is None:
        return visible & name.contains(".gz")
    raise ValueError(f"unknown mode {mode!r}")


def discover_archives(listing: DataFrame, mode: str | None = WARC) -> DataFrame:
    """Distinct archive paths a load in ``mode`` would read: ``(path)``."""
    return listing.filter(archive_filter(mode)).select("path").distinct()


def discover_all(listing: DataFrame, modes=(WARC, WET)) -> DataFrame:
    """``(mode, path)`` for every mode."""
    parts = [discover_archives(listing, m).select(F.lit(m).alias("mode"), "path")
             for m in modes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def manifest(listing: DataFrame, kind: str = WARC) -> DataFrame:
    """Listing entries of one kind, repeats kept: ``(path)``."""
    return listing.filter(F.col("kind") == kind).select("path")


def first_n_archives(listing: DataFrame, n: int = 1, kind: str = WARC) -> DataFrame:
    """The first ``n`` manifest entries by path (fewer if the manifest is
    shorter); a repeated entry stays repeated."""
    return manifest(listing, kind).orderBy("path").limit(max(0, int(n)))


def numbered_archives(records: DataFrame, ids=(1, 2)) -> DataFrame:
    """``(path, read_no)`` for archives whose name ends with ``-NNNNN.warc.gz``
    for each id in ``ids``; an id listed twice reads its archives twice."""
    suffixes = F.array(*[F.lit(f"-{int(i):05d}.warc.gz") for i in ids])
    paths = records.select("path").distinct()
    picks = paths.select("path", F.posexplode(suffixes).alias("read_no", "suffix"))
    return picks.filter(F.col("path").endswith(F.col("suffix"))).select("path", "read_no")


def first_archive_with_uri(candidates: DataFrame, records: DataFrame,
                           probe_sizes=(4, 16, 64, 256)):
    """Smallest candidate path (byte order) that has a record with a target
    URI, or None.

    Candidates are probed in path order, a few at a time, with each probe
    reading only the records of those paths, like a sample load that stops at
    the first archive that yields a record.
    """
    ordered = [r["path"] for r in candidates.select("path").distinct()
               .orderBy("path").collect()]
    with_uri = records.filter(H.has_header("headers", H.TARGET_URI)).select("path")
    pos, step = 0, 0
    while pos < len(ordered):
        size = probe_sizes[min(step, len(probe_sizes) - 1)]
        batch = ordered[pos:pos + size]
        hit = (with_uri.filter(F.col("path").isin(batch))
               .agg(F.min("path").alias("p")).first())
        if hit is not None and hit["p"] is not None:
            return hit["p"]
        pos += size
        step += 1
    return None


def sample_archives(spark, listing: DataFrame, warc_records: DataFrame,
                    wet_records: DataFrame | None = None) -> DataFrame:
    """``(mode, path)``: the archive a sample-mode load reads, per mode.

    WARC moves past archives without a record carrying a target URI; WET
    takes the smallest listed WET path whether or not it has records.
    """
    rows = []
    warc = first_archive_with_uri(discover_archives(listing, WARC), warc_records)
    if warc is not None:
        rows.append((WARC, warc))
    wet = discover_archives(listing, WET).agg(F.min("path").alias("p")).first()["p"]
    if wet is not None:
        rows.append((WET, wet))
    return spark.createDataFrame(rows, "mode string, path string")
