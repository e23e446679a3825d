"""End-to-end jobs run over a folder of crawl tables.

Each job writes its tables, models and reports into fresh folders under the
session's shared working root and returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.operators.search import TOP_K
from crawlsim.operators.titles import strict_titles_from_records
from crawlsim.operators.word2vec import MIN_COUNT
from crawlsim.plans import embed as EM
from crawlsim.plans import ingest as IN
from crawlsim.plans import train as TR
from crawlsim.plans.similar import similar_pages_for_all
from crawlsim.session import fresh_dir
from crawlsim.sinks.collections import write_collection as append_rows
from crawlsim.sources import tables as T


def job_ingest_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.ingest_warc(T.crawl_files(spark, data_dir), T.warc_records(spark, data_dir),
                          fresh_dir(spark, "collections"))


def job_ingest_warc_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.ingest_warc(T.crawl_files(spark, data_dir), T.warc_records(spark, data_dir),
                          fresh_dir(spark, "collections"), sample=True)


def job_ingest_wet(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.ingest_wet(T.wet_records(spark, data_dir), fresh_dir(spark, "collections"))


def job_ingest_wet_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.ingest_wet(T.wet_records(spark, data_dir), fresh_dir(spark, "collections"),
                         sample=True)


def job_resume_ingest_warc(spark: SparkSession, data_dir: str) -> DataFrame:
    return IN.resume_ingest_warc(T.crawl_files(spark, data_dir),
                                 T.warc_records(spark, data_dir),
                                 fresh_dir(spark, "collections"))


def write_collection(spark: SparkSession, data_dir: str, kind: str = "warc",
                     sample: bool = False) -> DataFrame:
    """Append loadable WARC records to an empty collection and read it back."""
    rows = IN.warc_load_rows(T.warc_records(spark, data_dir)).select(
        "path", "record_no", "headers", "content")
    path = append_rows(rows, fresh_dir(spark, "collections"), kind, sample)
    return spark.read.parquet(path)


def job_build_title_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill a title collection from WARC records with a URI and a title."""
    out = fresh_dir(spark, "title_collection")
    strict_titles_from_records(T.warc_records(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


def train_word2vec(spark: SparkSession, data_dir: str,
                   min_count: int = MIN_COUNT) -> DataFrame:
    """Word vectors trained on title lines of the WARC payloads."""
    return TR.train_on_line_titles(T.warc_records(spark, data_dir), min_count)


def train_word2vec_full_vocab(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.train_on_collection(T.title_docs(spark, data_dir))


def job_train_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.train_from_archive(T.warc_records(spark, data_dir),
                                 fresh_dir(spark, "model"))


def job_train_from_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.train_from_collection(T.title_docs(spark, data_dir),
                                    fresh_dir(spark, "model"))


def job_train_and_embed(spark: SparkSession, data_dir: str) -> DataFrame:
    return TR.train_and_embed(T.warc_records(spark, data_dir), fresh_dir(spark, "model"),
                              fresh_dir(spark, "page_vectors"))


def job_embed_new_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incremental embedding, one run per listing day."""
    return EM.embed_archives_incrementally(
        T.crawl_files(spark, data_dir), T.warc_records(spark, data_dir),
        T.word_vectors(spark, data_dir), fresh_dir(spark, "page_vectors"))


def job_title_search_end_to_end(spark: SparkSession, data_dir: str,
                                min_count: int = MIN_COUNT, k: int = TOP_K) -> DataFrame:
    """Extract titles from WARC records, train word vectors, embed every page,
    and report the ten most similar pages of every page."""
    records = T.warc_records(spark, data_dir)
    pages = TR.train_and_embed(records, fresh_dir(spark, "model"),
                               fresh_dir(spark, "page_vectors"), min_count)
    vectors = pages.select("page_id", "uri", "title", "vector")
    return similar_pages_for_all(vectors, fresh_dir(spark, "similar_pages"), k)
