"""Similar-pages reports: one folder of JSON lines per query.

Each query's rows (neighbours by rank, then the query row) are written to the
folder ``query_id=<id>``; within a folder lines are in rank order. The write
hash-partitions by query and sorts within partitions, so every query's file
is produced by one task without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REPORT_SCHEMA = ("query_id bigint, rank int, is_query boolean, page_id bigint, "
                 "uri string, title string, similarity double, vector array<double>")
REPORT_COLUMNS = ["query_id", "rank", "is_query", "page_id", "uri", "title",
                  "similarity", "vector"]


def _ordered(report: DataFrame) -> DataFrame:
    return (report.select(*REPORT_COLUMNS).repartition("query_id")
            .sortWithinPartitions("query_id", "rank"))


def write_report(report: DataFrame, path: str) -> None:
    """Write a new report folder; fails if ``path`` exists."""
    _ordered(report).write.mode("errorifexists").partitionBy("query_id").json(path)


def replace_report_queries(report: DataFrame, path: str) -> None:
    """(Re)write the folders of the queries present, leaving others alone."""
    (_ordered(report).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("query_id").json(path))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REPORT_SCHEMA).json(path).select(*REPORT_COLUMNS)
