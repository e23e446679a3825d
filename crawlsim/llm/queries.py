"""The text operators applied to the tables of a data folder.

Every function takes ``(spark, data_dir)`` and works on whole tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.llm import (byte_pairs, credentials, decontamination, graded_quality, language_id, main_text,
                          impact_search, near_copies, personal_data, perspectives, text_quality)
from crawlsim.llm.spans import count_kind, render_spans
from crawlsim.sources.tables import read_table


def _span_digest(found: DataFrame, spans: str, kinds: list[str]) -> DataFrame:
    """Per document: counts by kind, a digest of the pattern spans, all spans."""
    base: Column = F.filter(spans, lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *[count_kind(F.col(spans), k).alias(f"n_{k}") for k in kinds],
        F.sha2(render_spans(base), 256).alias("base_sha256"),
        render_spans(F.col(spans)).alias("spans"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that give it away."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return _span_digest(personal_data.find_personal_data(docs), "pii_spans", personal_data.KINDS)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, by pattern and by character models."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    ratios = credentials.fit_character_models(credentials.labelled_samples(docs))
    return _span_digest(credentials.find_secrets(docs, ratios), "secret_spans", credentials.KINDS)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to language references and the verdict per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    scored = text_quality.score_quality(docs, text_quality.fit_references(docs))
    return scored.select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")])


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontamination.contamination(docs, read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return perspectives.rotate_perspectives(read_table(spark, data_dir, "conversations"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document and what they decode to, as digests."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = byte_pairs.encode_texts(docs).select("doc_id", "token_ids")
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    digests = encoded.withColumn("ids_sha256", F.sha2(ids, 256))
    decoded = byte_pairs.decode_tokens(digests)
    return decoded.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"), "ids_sha256",
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    groups = near_copies.near_copy_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages).withColumn("n_chars", F.length("text").cast("bigint"))


def document_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document. A third of the ids is held out of
    training, to measure accuracy on."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.train(language_id.labelled_sample(docs.where(~held_out)))
    return language_id.identify(
        docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text"), model)


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected grade of every document: 0 toxic, 1 poor, 2 good."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    rated = read_table(spark, data_dir, "labels").select("doc_id", grade.alias("grade"))
    # The rated rows are chosen before their texts are read.
    chosen = rated.where("grade is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(graded_quality.MAX_RATED)
    model = graded_quality.fit(docs.join(F.broadcast(chosen), "doc_id"))
    return graded_quality.score_grades(docs, model).select(
        "doc_id", "expected_grade", "top_chance", (F.col("top_chance") >= graded_quality.MIN_TOP_CHANCE).alias("kept"))


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner products for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return impact_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)
