"""Page-vector tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAGE_VECTOR_COLUMNS = ["page_id", "uri", "title", "vector"]


def write_page_vectors(vectors: DataFrame, path: str) -> None:
    """Save page vectors to a new folder; fails if ``path`` exists."""
    vectors.write.mode("errorifexists").parquet(path)


def read_page_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
