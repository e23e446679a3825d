"""From raw documents to training tokens, in five stages.

Each stage is a function of ``(spark, docs, data_dir)``. What it returns is
written as Parquet and read again as the next stage's documents, so a lost
executor costs at most one stage's tasks. All stages but the last return the
columns of the documents.

    python corpus_pipeline.py DATA_DIR      # prints the folder of the result
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.llm import byte_pairs, decontamination, near_copies, personal_data, text_quality
from crawlsim.session import build_session, fresh_dir
from crawlsim.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops texts that are too short, mostly repetition, or unlike any language."""
    scored = text_quality.score_quality(docs, text_quality.fit_references(docs))
    return scored.where("quality.kept").select(*docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of every group of near copies."""
    return near_copies.keep_one_per_group(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def personal_details(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Generalises or removes personal data inside the texts."""
    return personal_data.sanitise(docs)


def tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every remaining text."""
    encoded = byte_pairs.encode_texts(docs.select("doc_id", "lang", "source", "text"))
    return encoded.select("doc_id", "lang", "source", "token_ids",
                          F.size("token_ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("personal data", personal_details),
    ("byte-pair tokens", tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs


if __name__ == "__main__":
    print(run(build_session(app_name="corpus-pipeline"), sys.argv[1]).inputFiles()[0].rpartition("/")[0])
