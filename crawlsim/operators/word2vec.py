"""Word-vector models: training, persistence and the word table.

Words that keep the same company get similar vectors. Training counts how often
words stand near each other and factorises these counts with Spark ML's ``ALS``,
block by block. Words, counts and vectors stay in distributed tables, so the
vocabulary may be larger than any one machine's memory. A model is kept as a
table ``(word string, vector array<double>)``; saving writes that table as
Parquet and refuses an existing path unless overwriting is asked for.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlsim.session import fresh_dir

VECTOR_SIZE = 100
MIN_COUNT = 5
SEED = 42
ITERATIONS = 3
REGULARISATION = 0.3
WINDOW_SIZE = 5
# Words per block of the factorisation, and the least number of blocks.
BLOCK_WORDS = 50_000
LEAST_BLOCKS = 8
# Parts of the vocabulary that are numbered side by side.
NUMBERING_PARTS = 4096


def numbered_vocabulary(sentences: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """``(word, n, id)`` for every word seen at least ``min_count`` times. Ids
    count from 0 without gaps and depend on the words alone."""
    words = (sentences.select(F.explode("tokens").alias("word")).filter(F.col("word").isNotNull())
             .groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)
             .withColumn("part", F.pmod(F.xxhash64("word"), F.lit(NUMBERING_PARTS))))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per part, whatever the size of the vocabulary.
    offsets = words.groupBy("part").agg(F.count(F.lit(1)).alias("size")).select(
        "part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("offset"))
    place = F.row_number().over(Window.partitionBy("part").orderBy("word")) - 1
    return (words.withColumn("place", place).join(F.broadcast(offsets), "part")
            .select("word", "n", (F.col("offset") + F.col("place")).cast("int").alias("id")))


def cooccurrences(sentences: DataFrame, vocabulary: DataFrame, window_size: int = WINDOW_SIZE) -> DataFrame:
    """``(a, b, n)``: how often the words with ids a and b stand at most
    ``window_size`` places apart, in both orders. A word is near itself, so that
    words which only ever stand alone are there too."""
    near = sentences.select("tokens", F.posexplode("tokens").alias("i", "one")).select(
        "one", F.explode(F.slice("tokens", F.col("i") + 1, window_size + 1)).alias("two")) \
        .filter(F.col("one").isNotNull() & F.col("two").isNotNull())
    # Spark adds these up before the shuffle, so common words do not gather in one task.
    counts = (near.groupBy(F.least("one", "two").alias("one"), F.greatest("one", "two").alias("two"))
              .agg(F.count(F.lit(1)).alias("n")))
    ids = vocabulary.select("word", "id")
    pairs = (counts.join(ids.select(F.col("word").alias("one"), F.col("id").alias("a")), "one")
             .join(ids.select(F.col("word").alias("two"), F.col("id").alias("b")), "two"))
    both = F.when(F.col("a") == F.col("b"), F.array(F.struct("a", "b"))).otherwise(
        F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return pairs.select(F.explode(both).alias("pair"), "n").select("pair.a", "pair.b", "n")


def train_word_vectors(sentences: DataFrame, tokens_col: str = "tokens",
                       vector_size: int = VECTOR_SIZE, min_count: int = MIN_COUNT,
                       seed: int = SEED, max_iter: int = ITERATIONS,
                       window_size: int = WINDOW_SIZE) -> DataFrame:
    """Train word vectors; returns ``(word, vector array<double>)``.

    Every word seen at least ``min_count`` times gets a vector. An empty
    vocabulary raises ``ValueError``. The corpus is persisted while it is
    counted; vocabulary and vectors are written to the shared folder.
    """
    spark = sentences.sparkSession
    corpus = (sentences.select(F.col(tokens_col).alias("tokens"))
              .filter(F.col("tokens").isNotNull())
              .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        folder = fresh_dir(spark, "vocabulary")
        numbered_vocabulary(corpus, min_count).write.parquet(folder)
        vocabulary = spark.read.parquet(folder)
        size = vocabulary.count()
        if not size:
            raise ValueError("no word reaches the minimum count")
        # Logarithms keep the few most common pairs from ruling the fit.
        weights = cooccurrences(corpus, vocabulary, window_size).withColumn("weight", F.log1p("n").cast("float"))
        blocks = max(LEAST_BLOCKS, -(-size // BLOCK_WORDS))
        model = ALS(rank=vector_size, maxIter=max_iter, implicitPrefs=True, regParam=REGULARISATION, seed=seed,
                    numUserBlocks=blocks, numItemBlocks=blocks, userCol="a", itemCol="b",
                    ratingCol="weight").fit(weights)
        folder = fresh_dir(spark, "word-vectors")
        # A word has one vector as itself and one as company. Their sum is close to
        # that of words in the same company and of the company itself.
        company = model.itemFactors.select("id", F.col("features").alias("company"))
        both = F.zip_with("features", "company", lambda x, y: x.cast("double") + y.cast("double"))
        (vocabulary.join(model.userFactors.join(company, "id"), "id")
         .select("word", both.alias("vector")).write.parquet(folder))
        return spark.read.parquet(folder)
    finally:
        corpus.unpersist()


def save_word_vectors(word_vectors: DataFrame, path: str,
                      overwrite: bool = False) -> None:
    """Save a model's word table; fails if ``path`` exists unless ``overwrite``."""
    (word_vectors.select("word", F.col("vector").cast("array<double>"))
     .write.mode("overwrite" if overwrite else "errorifexists").parquet(path))


def load_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("word", "vector")


def vocabulary_size(word_vectors: DataFrame) -> DataFrame:
    return word_vectors.agg(F.count(F.lit(1)).alias("n"))
