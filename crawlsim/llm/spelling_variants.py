"""Spelling variants: rare words one edit away from a much more frequent word.

Two words are near if one inserted, deleted or replaced character turns one into
the other, that is if their common prefix and common suffix together reach the
longer length minus one. A block of words is a matrix of code points, padded to
one length; two blocks are compared as a whole, once from the start and once
from the end.

One edit leaves the first or the second half of a word intact, so only words
that share a half are compared. Words are dealt by their halves into groups of
bounded size; a half with more words is cut into blocks, and every pair of
blocks is a group of its own. So no pair is missed and no group grows with the
table.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.session import fresh_dir, ship_package

#: Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
#: How much more frequent the right form is.
RATIO = 10
#: Words per block of a half, and about as many per group.
BLOCK_WORDS = 2048
#: Words to a tile, and code points that one comparison of two tiles may take.
TILE_WORDS = 128
TILE_CELLS = 1 << 22
NEAR = "word string, near string, near_n bigint"


def letter_runs(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH,
                out_col: str = "word") -> DataFrame:
    """One row per maximal run of letters with at least ``min_length``, in place of
    the text. Null and empty texts have none."""
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"{LETTERS}{{{min_length},}}+"), F.lit(0))
    rest = [c for c in docs.columns if c not in (text_col, out_col)]
    return docs.select(*rest, F.explode(runs).alias(out_col))


def lower_ascii(word: Column) -> Column:
    upper = "".join(map(chr, range(ord("A"), ord("Z") + 1)))
    return F.translate(word, upper, upper.lower())


def _code_points(words: list[str], width: int, end: int) -> np.ndarray:
    """One row of code points per word, filled up with ``end``."""
    points = np.array(words, f"U{width}").view(np.uint32).reshape(len(words), width)
    return np.where(points == 0, np.uint32(end), points)


def common_ends(some: list[str], others: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the common prefix and common suffix of each word of ``some``
    with each of ``others``, both up to the length of the shorter word."""
    width = max(map(len, (*some, *others))) + 1
    back = [w[::-1] for w in some], [w[::-1] for w in others]
    # The two sides are filled up differently, so that every pair has a first difference.
    return tuple((_code_points(a, width, 1)[:, None] != _code_points(b, width, 2)[None]).argmax(2)
                 for a, b in ((some, others), back))


def _tiles(short: np.ndarray, block: np.ndarray) -> list[slice]:
    """Stretches of the sorted rows that lie in one block and are small enough
    to be compared with each other at once."""
    tiles, at = [], 0
    while at < len(short):
        stop = min(at + TILE_WORDS, len(short))
        # Rows are sorted by length, so the last one is the longest.
        stop = min(stop, at + max(1, int((TILE_CELLS / (short[stop - 1] + 2)) ** 0.5)))
        changes = np.flatnonzero(block[at:stop] != block[at])
        stop = at + int(changes[0]) if len(changes) else stop
        tiles.append(slice(at, stop))
        at = stop
    return tiles


def near_pairs(group: pa.Table) -> pa.Table:
    """All near words of one group, each pair in both directions."""
    group = group.sort_by([(c, "ascending") for c in ("short", "half", "block")])
    short, half, block, n = (group.column(c).to_numpy() for c in ("short", "half", "block", "n"))
    first = group.column("first").to_numpy(zero_copy_only=False)
    words = np.array(group.column("word").to_pylist(), object)
    sizes = np.array([len(w) for w in words])
    between = group.column("a")[0].as_py() != group.column("b")[0].as_py()
    tiles, left, right = _tiles(short, block), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, one in enumerate(tiles):
        for two in tiles[i:]:
            if two is not one and half[two.start] != half[one.stop - 1]:
                break  # no half reaches from one tile into the other
            if between and block[one.start] == block[two.start]:
                continue  # compared in the group of that block
            prefix, suffix = common_ends(list(words[one]), list(words[two]))
            pair = sizes[one, None], sizes[None, two]
            near = ((prefix + suffix >= np.maximum(*pair) - 1) & (np.minimum(*pair) == short[one, None])
                    & (half[one, None] == half[None, two])
                    # Pairs with both halves in common are found by the first.
                    & (first[one, None] | (prefix < short[one, None] // 2)))
            a, b = np.nonzero(np.triu(near, 1) if one is two else near)
            left.append(a + one.start)
            right.append(b + two.start)
    a, b = np.concatenate(left + right), np.concatenate(right + left)
    return pa.table([pa.array(words[a], pa.string()), pa.array(words[b], pa.string()), pa.array(n[b])],
                    names=["word", "near", "near_n"])


def _halves(words: DataFrame, min_length: int) -> DataFrame:
    """Every word once per half that it can share with a near word. ``short`` is
    the length of the shorter word of such a pair, which sets the halves."""
    word, short = F.col("word"), F.col("short")
    cut = F.floor(short / 2).cast("int")
    lengths = F.array(F.length(word), F.length(word) - 1)
    return (words.select("word", "n", F.explode(F.filter(lengths, lambda m: m >= min_length)).alias("short"))
            .select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("first"))
            .withColumn("half", F.xxhash64(short, "first", F.when(F.col("first"), F.substring(word, F.lit(1), cut))
                                           .otherwise(F.substring(word, F.length(word) - short + cut + 1, short)))))


def near_words(words: DataFrame, min_length: int = MIN_LENGTH, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``word, near, near_n`` for every word and each word one edit away.
    ``words`` holds each ``word`` once, with its count ``n``; shorter words than
    ``min_length`` take no part."""
    ship_package(words.sparkSession)
    halves = _halves(words, min_length)
    groups = F.lit(max(1, -(-halves.count() // block_words)))
    full = (halves.groupBy("half").count().where(F.col("count") > block_words)
            .select("half", F.ceil(F.col("count") / block_words).cast("int").alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1))
    dealt = (halves.join(full, "half", "left")
             .withColumn("block", F.pmod(F.xxhash64("word"), blocks).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
             .withColumn("a", F.least("block", "other")).withColumn("b", F.greatest("block", "other"))
             .withColumn("group", F.when(blocks == 1, F.pmod("half", groups)).otherwise(F.col("half"))))
    return (dealt.select("word", "n", "short", "first", "half", "block", "blocks", "group", "a", "b")
            .groupBy("blocks", "group", "a", "b").applyInArrow(near_pairs, NEAR))


def _roots(links: DataFrame) -> DataFrame:
    """``word, root`` for ``links`` (``word, form``) without circles: where the
    links from each word end. Every round doubles the length of the paths."""
    paths = links.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        after = paths.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = paths.join(after, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        paths = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return paths


def spelling_variants(words: DataFrame, word_col: str = "word", min_length: int = MIN_LENGTH,
                      min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every different word.

    ``words`` has one row per occurrence; A-Z count as lower case. Words that are
    null, shorter than ``min_length`` or seen less than ``min_count`` times are
    left out. ``form`` is the most frequent near word (ties: the first in
    code-point order) if it is ``ratio`` times as frequent, else null. ``root``
    is where the forms of forms end: the word itself if it has none. An empty
    table gives an empty result; further columns do not matter.
    """
    if min_length < 2 or ratio < 2:
        raise ValueError("min_length and ratio must be at least 2")
    spark = words.sparkSession
    folder = fresh_dir(spark, "word-counts")
    (words.select(lower_ascii(F.col(word_col)).alias("word")).where(F.length("word") >= min_length)
     .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count).write.parquet(folder))
    counts = spark.read.parquet(folder)
    best = F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best")
    near = near_words(counts, min_length).groupBy("word").agg(F.count("*").alias("n_near"), best)
    much_more = -F.col("best.less") >= ratio * F.col("n")
    folder = fresh_dir(spark, "word-forms")
    counts.join(near, "word", "left").select(
        "word", F.when(much_more, F.col("best.form")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(much_more, -F.col("best.less")).alias("form_n")).write.parquet(folder)
    forms = spark.read.parquet(folder)
    return forms.join(_roots(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
