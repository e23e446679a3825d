"""Benchmark decontamination by winnowing.

A text is reduced to fingerprints: of every ``w`` neighbouring k-gram hashes
the smallest is kept. Two texts that share ``w + k - 1`` words in a row share
all hashes of one such neighbourhood, hence a fingerprint, so joining
fingerprints misses no shared span of that length. Each hit is then extended
to the full windows around it, which settles what is really shared.

A benchmark item is searched in windows of ten words; an item with fewer words
is one window of its own length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import let, sliding, text_or_empty, window_hashes

WINDOW_WORDS = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Up to so many benchmark fingerprints, text keys or found items (about 100
#: bytes each) go to every task; beyond that they are joined by shuffle.
BROADCAST_ROWS = 300_000


def _sized(df: DataFrame, weight: Column | None = None) -> DataFrame:
    """``df``, persisted and marked for broadcast if it has few enough rows
    (or a small enough sum of ``weight``). The other side of a join with it then
    stays where it is, however many of its rows share one text."""
    kept = df.persist()
    size = kept.agg(F.sum(F.lit(1) if weight is None else weight)).first()[0] or 0
    return F.broadcast(kept) if size <= BROADCAST_ROWS else kept


def plain_words(text: Column) -> Column:
    """Words of digits, letters a-z and characters outside ASCII; A-Z count as
    a-z. A null text has none."""
    return F.array_remove(F.split(F.translate(text_or_empty(text), UPPER, LOWER), NOT_WORD), "")


def gram_words(window: int) -> int:
    """Words per k-gram, so that ``window`` shared words always give a hit."""
    return (window + 1) // 2


def fingerprints(grams: Column, window: int) -> Column:
    """The k-gram hashes that are smallest in some neighbourhood."""
    return F.array_distinct(sliding(grams, window - gram_words(window) + 1,
                                    lambda a, b: F.least(a, b)))


def _located(rows: DataFrame, keys: list[str], window: int) -> DataFrame:
    """A row per k-gram of ``words``: its hash, its position and the hashes of
    the whole windows that contain it, by how far they start before it. Rows
    without k-grams give a null, which no join matches."""
    # A plain posexplode would have every text's k-grams computed before the
    # joins that leave most texts out, to test whether there are any.
    spread = range(window - gram_words(window) + 1)
    return (rows.select(*keys, window_hashes(F.col("words"), gram_words(window)).alias("grams"),
                        window_hashes(F.col("words"), window).alias("windows"))
            .select(*keys, "windows", fingerprints(F.col("grams"), window).alias("prints"),
                    F.posexplode_outer("grams").alias("at", "gram"))
            .select(*keys, "prints", "at", "gram",
                    F.array(*[F.get("windows", F.col("at") - o) for o in spread]).alias("around")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Benchmark text in documents, one row per contaminated text.

    Returns ``text_hash, text_check`` (``text_keys`` of the text), ``n_hit``
    (words inside shared windows) and ``items`` (ids of the items found, null
    ids left out). Equal texts share a row, so copies and repeated ids do no
    harm.
    """
    items = benchmark.select(F.col(item_col).alias("item"), plain_words(F.col(item_text_col)).alias("words")) \
        .where(F.size("words") > 0).withColumn("window", F.least(F.size("words"), F.lit(WINDOW_WORDS)))
    windows = sorted(r["window"] for r in items.select("window").distinct().collect())  # ten at most
    hits = None
    for window in windows:
        found = _hits(docs, items.where(F.col("window") == window).drop("window"), window, text_col)
        hits = found if hits is None else hits.unionByName(found)
    if hits is None:
        return docs.sparkSession.createDataFrame(
            [], "text_hash bigint, text_check int, n_hit bigint, items array<string>")

    def covered(spans: Column) -> Column:
        """Positions inside any of the sorted (start, stop) spans."""
        start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))
        return F.aggregate(spans, start, lambda acc, s: F.struct(
            F.greatest(acc["end"], s["stop"]).alias("end"),
            (acc["n"] + F.greatest(s["stop"] - F.greatest(acc["end"], s["start"]), F.lit(0))).alias("n")),
            lambda acc: acc["n"])

    return hits.groupBy("text_hash", "text_check").agg(
        covered(F.sort_array(F.collect_set(F.struct("start", "stop")))).alias("n_hit"),
        F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))


def text_keys(text: Column) -> list[Column]:
    """Two independent hashes that together name a text."""
    return [F.xxhash64(text_or_empty(text)).alias("text_hash"), F.hash(text_or_empty(text)).alias("text_check")]


def _hits(docs: DataFrame, items: DataFrame, window: int, text_col: str) -> DataFrame:
    """Shared windows of one length: ``text_hash, text_check, item, start, stop``."""
    keys = ["text_hash", "text_check"]
    prints = _sized(_located(items, ["item"], window).where(F.array_contains("prints", F.col("gram")))
                    .select("item", "gram", F.col("around").alias("item_around")).distinct())
    grams = _sized(prints.select("gram").distinct())
    texts = docs.select(*text_keys(F.col(text_col)), F.col(text_col).alias("text"))
    suspects = _sized(texts.select(*keys, F.explode(fingerprints(
                          window_hashes(plain_words(F.col("text")), gram_words(window)), window)).alias("gram"))
                      .join(grams, "gram", "left_semi").select(*keys).distinct())
    rows = texts.join(suspects, keys, "left_semi").select(*keys, plain_words(F.col("text")).alias("words"))
    return (_located(rows, keys, window).drop("prints").join(prints, "gram")
            .select(*keys, "item", F.explode(F.filter(F.transform(
                F.zip_with("around", "item_around", lambda a, b: a == b),
                lambda same, before: F.when(same, F.col("at") - before)), lambda s: s.isNotNull())).alias("start"))
            .withColumn("stop", F.col("start") + window))


def contamination(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_hit, items, contaminated`` for every row."""
    leaks = _sized(find_leaks(docs, benchmark, text_col), 1 + F.size("items"))
    keys = text_keys(F.col(text_col))
    return (docs.withColumn("n_words", F.size(plain_words(F.col(text_col))).cast("bigint"))
            .withColumn("text_hash", keys[0]).withColumn("text_check", keys[1])
            .join(leaks, ["text_hash", "text_check"], "left").drop("text_hash", "text_check")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0).cast("bigint")))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .withColumn("contaminated", F.col("n_hit") > 0))


def decontaminate(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents that share no window with the benchmark, all columns kept."""
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    wrapped = docs.select(row, *text_keys(F.col(text_col)))
    leaks = _sized(find_leaks(docs.select(F.col(text_col).alias("text")), benchmark).select("text_hash", "text_check"))
    return wrapped.join(leaks, ["text_hash", "text_check"], "left_anti").select("row.*")
