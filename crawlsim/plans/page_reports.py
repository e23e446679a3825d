"""Fetched pages over time and next to their texts: ``f(spark, data_dir)``."""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlsim.functions import headers as H
from crawlsim.functions.text import (WHITE_SPACE_CLASS, decode_utf8, head_title, title_tokens,
                                     unicode_clean)
from crawlsim.operators.records import KEY, distinct_records, drop_copies
from crawlsim.session import fresh_dir
from crawlsim.sources import tables as T

TOPICS = 10
TOPIC_SEED = 42
# Most frequent words a topic model keeps; its topics x words matrix is held by the driver.
TOPIC_WORDS = 1 << 18


def _header(name: str) -> Column:
    """Stripped value of the last header of that name; null when empty."""
    return F.nullif(H.last_header_stripped("headers", name), F.lit(""))


def job_join_pages_and_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fetched page with its extracted texts; a missing side is null.

    Records without an id get a key of their own that starts with a space, which
    no stripped header value does: they match nothing and spread over all tasks.
    """
    own = F.concat_ws(":", F.lit(" "), F.col("side"), *KEY)
    pages = (distinct_records(T.warc_records(spark, data_dir), _header(H.WARC_TYPE).alias("type"),
                              _header(H.RECORD_ID).alias("id"), _header(H.TARGET_URI).alias("page_uri"))
             .filter("type = 'response'").withColumn("side", F.lit("page"))
             .select(F.coalesce("id", own).alias("id"), F.col("path").alias("page_path"),
                     F.col("record_no").alias("page_record_no"), "page_uri"))
    texts = (drop_copies(T.wet_records(spark, data_dir)).filter(_header(H.WARC_TYPE) == "conversion")
             .withColumn("side", F.lit("text"))
             .select(F.coalesce(_header(H.REFERS_TO), own).alias("id"), F.col("path").alias("text_path"),
                     F.col("record_no").alias("text_record_no"),
                     _header(H.TARGET_URI).alias("text_uri"), "content"))
    uri = F.when(F.col("page_path").isNotNull(), F.col("page_uri")).otherwise(F.col("text_uri"))
    return pages.join(texts, "id", "full_outer").select(
        "page_path", "page_record_no", "text_path", "text_record_no", uri.alias("uri"), "content")


def title_changes_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fetches of the URIs whose title changed between fetches.

    Titles are cut out before copies are dropped, so no payload is shuffled.
    """
    pattern = r"<title>([^\n]*)</title>"
    text = decode_utf8("payload")
    title = F.when(text.rlike(pattern), unicode_clean(F.regexp_extract(text, pattern, 1)))
    fetches = (T.warc_records(spark, data_dir).filter(_header(H.WARC_TYPE) == "response")
               .select(*KEY, _header(H.TARGET_URI).alias("uri"),
                       H.last_header_stripped("headers", H.WARC_DATE).alias("fetched_at"),
                       title.alias("title"))
               .filter("uri IS NOT NULL").dropDuplicates(KEY))
    letters = F.regexp_replace("title", f"[{WHITE_SPACE_CLASS}]", "")
    changed = (fetches.groupBy("uri").agg(F.min(letters).alias("low"), F.max(letters).alias("high"))
               .filter("low != high").select("uri"))
    return fetches.join(changed, "uri").select("path", "record_no", "uri", "fetched_at", "title")


def archive_title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archive, how many responses have a title, and one with a known word."""
    is_response = F.coalesce(_header(H.WARC_TYPE) == "response", F.lit(False))
    title = F.when(is_response, F.nullif(head_title(decode_utf8("payload")), F.lit("")))
    records = distinct_records(T.warc_records(spark, data_dir), is_response.alias("response"),
                               title.alias("title"))
    words = records.select(*KEY, "response", F.col("title").isNotNull().alias("titled"),
                           F.explode_outer(F.array_distinct(title_tokens("title"))).alias("word"))
    known = T.word_vectors(spark, data_dir).select("word", F.lit(True).alias("known"))
    pages = (words.join(known, "word", "left").groupBy(*KEY)
             .agg(F.bool_or("response").alias("response"), F.bool_or("titled").alias("titled"),
                  F.bool_or("known").alias("embedded")))
    counts = pages.groupBy("path").agg(F.count_if("response").alias("responses"),
                                       F.count_if("titled").alias("titled"),
                                       F.count_if("embedded").alias("embedded"))
    return counts.select("*", F.try_divide("titled", "responses").alias("title_share"),
                         F.try_divide("embedded", "responses").alias("vector_share"))


def job_text_topics(spark: SparkSession, data_dir: str, topics: int = TOPICS,
                    seed: int = TOPIC_SEED, max_words: int = TOPIC_WORDS) -> DataFrame:
    """Topic shares of every extracted text.

    The model and the table of each topic's words with their weights are saved
    side by side in a new folder. Texts without words have no shares.
    """
    letters = F.regexp_replace(F.lower("content"), rf"[^\p{{L}}{WHITE_SPACE_CLASS}]", "")
    words = F.filter(F.split(letters, f"[{WHITE_SPACE_CLASS}]+"), lambda w: w != "")
    out = fresh_dir(spark, "topics")
    (drop_copies(T.wet_records(spark, data_dir)).filter(_header(H.WARC_TYPE) == "conversion")
     .select(*KEY, F.coalesce(words, F.array().cast("array<string>")).alias("words"))
     .write.parquet(f"{out}/texts"))
    texts = spark.read.parquet(f"{out}/texts")
    spoken = texts.filter(F.size("words") > 0)
    if spoken.isEmpty():
        return texts.select(*KEY, F.lit(None).cast("int").alias("topic"),
                            F.lit(None).cast("array<double>").alias("weights"))
    counter = CountVectorizer(inputCol="words", outputCol="features", vocabSize=max_words).fit(spoken)
    model = LDA(k=topics, seed=seed).fit(counter.transform(spoken).select("features"))
    model.save(f"{out}/model")
    vocabulary = spark.createDataFrame(list(enumerate(counter.vocabulary)), "term int, word string")
    (model.describeTopics(len(counter.vocabulary))
     .select("topic", F.explode(F.arrays_zip("termIndices", "termWeights")).alias("t"))
     .select("topic", F.col("t.termIndices").alias("term"), F.col("t.termWeights").alias("weight"))
     .join(vocabulary, "term").select("topic", "word", "weight").write.parquet(f"{out}/words"))
    shares = vector_to_array("topicDistribution")
    total = F.aggregate("shares", F.lit(0.0), lambda a, x: a + x)
    # A text of none but words outside the vocabulary says nothing about its topics.
    weights = F.when(F.size("words") > 0, F.when(total > 0, F.transform("shares", lambda x: x / total))
                     .otherwise(F.array_repeat(F.lit(1.0 / topics), topics)))
    return (model.transform(counter.transform(texts)).withColumn("shares", shares)
            .select(*KEY, weights.alias("weights"))
            .select(*KEY, (F.array_position("weights", F.array_max("weights")) - 1).cast("int")
                    .alias("topic"), "weights"))
