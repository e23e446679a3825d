"""Training word vectors from archive titles and stored title collections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlsim.functions.text import lower_tokens, split_spaces
from crawlsim.operators.titles import (line_title_sentences,
                                       strict_titles_from_records)
from crawlsim.operators.word2vec import (MIN_COUNT, SEED, VECTOR_SIZE,
                                         load_word_vectors, save_word_vectors,
                                         train_word_vectors)
from crawlsim.plans.embed import PAGE_COLUMNS, embed_pages
from crawlsim.sinks.vectors import write_page_vectors


def train_on_line_titles(records: DataFrame, min_count: int = MIN_COUNT,
                         vector_size: int = VECTOR_SIZE, seed: int = SEED) -> DataFrame:
    """Word vectors from case-kept ASCII tokens of payload title lines."""
    return train_word_vectors(line_title_sentences(records), "tokens",
                              vector_size, min_count, seed)


def train_on_collection(titles: DataFrame, min_count: int = 1,
                        vector_size: int = VECTOR_SIZE, seed: int = SEED) -> DataFrame:
    """Word vectors from lower-cased stored titles, every word kept."""
    sentences = (titles.filter(F.col("title").isNotNull())
                 .select(lower_tokens("title").alias("tokens")))
    return train_word_vectors(sentences, "tokens", vector_size, min_count, seed)


def train_from_archive(records: DataFrame, model_path: str,
                       min_count: int = MIN_COUNT) -> DataFrame:
    """Train on lower-cased Unicode titles of WARC records, save the model
    (failing if the path exists) and return its word table."""
    titles = strict_titles_from_records(records)
    sentences = titles.select(split_spaces("title").alias("tokens"))
    save_word_vectors(train_word_vectors(sentences, "tokens", min_count=min_count),
                      model_path)
    return load_word_vectors(records.sparkSession, model_path)


def train_from_collection(titles: DataFrame, model_path: str) -> DataFrame:
    save_word_vectors(train_on_collection(titles), model_path)
    return load_word_vectors(titles.sparkSession, model_path)


def train_and_embed(records: DataFrame, model_path: str, pages_path: str,
                    min_count: int = MIN_COUNT) -> DataFrame:
    """Train on title lines, save the model, embed every page with it and
    write the page-vector table."""
    save_word_vectors(train_on_line_titles(records, min_count), model_path)
    model = load_word_vectors(records.sparkSession, model_path)
    write_page_vectors(embed_pages(records, model), pages_path)
    return records.sparkSession.read.parquet(pages_path).select(*PAGE_COLUMNS)
