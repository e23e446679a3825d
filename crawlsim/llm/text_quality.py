"""Quality rules by distribution divergence.

A text is compared with language references: the shares of its character
classes and of a language's most common words, by Jensen-Shannon distance.
Real prose lies close to the reference of its language; symbol soup, shouted
text, tables and word salad do not. Plain counts (repeated lines, repeated
eight-word windows) reject texts that are too short or mostly repetition.

``fit_references`` learns the references from all documents that carry a
language; ``score_quality`` works row by row, without any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlsim.llm.columns import let, text_or_empty, window_hashes, words_of

#: Character classes in the order in which they are taken out of a text; what
#: is left over is the class of other symbols.
CHARACTER_CLASSES = [r"\p{Ll}+", r"\p{Lu}+", r"[\x20\x09-\x0D]+", r"[.,;:?'()\-]+",
                     r"\p{N}+", r"\p{L}+"]
SHORT_WORD = r"(?<!\p{L})\p{L}{1,5}(?!\p{L})"
COMMON_WORDS = 12
REPEAT_WIDTH = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
#: A histogram says little about a short text: below these sizes it is not used.
MIN_CLASS_CHARS = 120
MIN_COMMON_WORDS_TEXT = 60
MAX_CLASS_DISTANCE = 0.25
MAX_DISTANCE_SUM = 0.42


def class_counts(text: Column) -> Column:
    """Characters per class, as ``array<int>``; the last item counts the rest."""
    def take(rest: Column, patterns: list[str]) -> Column:
        if not patterns:
            return F.array(F.length(rest))
        return let(F.regexp_replace(rest, patterns[0], ""), lambda left: F.concat(
            F.array(F.length(rest) - F.length(left)), take(left, patterns[1:])))

    return take(text, CHARACTER_CLASSES)


def fit_references(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> list[dict]:
    """One reference per language: shares of the character classes and of the
    common words of all languages among all words.

    Counted over every document with a language and a text. Only words of up
    to five letters can become common words, so the counted vocabulary stays
    small. The result grows with the number of languages, not of documents.
    """
    known = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"))
    size = len(CHARACTER_CLASSES) + 1
    counted = known.select("lang", class_counts(F.col("text")).alias("c"),
                           F.size(words_of(F.col("text"))).alias("n"))
    classes = (counted.groupBy("lang")
               .agg(F.sum("n").alias("n_words"), *[F.sum(F.col("c")[i]).alias(f"c{i}") for i in range(size)])
               .where("n_words > 0").orderBy(F.desc("n_words"), "lang").collect())
    if not classes:
        return []
    words = (known.select("lang", F.explode(F.regexp_extract_all(
                F.lower("text"), F.lit(SHORT_WORD), F.lit(0))).alias("word"))
             .groupBy("lang", "word").count())
    order = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (words.where(F.col("lang").isin([r["lang"] for r in classes]))
           .withColumn("place", F.row_number().over(order))
           .where(F.col("place") <= 4 * COMMON_WORDS).collect())
    common = sorted({r["word"] for r in top if r["place"] <= COMMON_WORDS})
    count = {(r["lang"], r["word"]): r["count"] for r in top}
    references = []
    for r in classes:
        chars = [r[f"c{i}"] for i in range(size)]
        shares = [count.get((r["lang"], w), 0) / r["n_words"] for w in common]
        references.append({"lang": r["lang"], "classes": [c / max(1, sum(chars)) for c in chars],
                           "common": common, "words": [*shares, max(0.0, 1 - sum(shares))]})
    return references


def _distance(shares: Column, reference: Column) -> Column:
    """Jensen-Shannon distance (base 2, so from 0 to 1) of two histograms."""
    def part(a, b):
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    divergence = F.aggregate(F.zip_with(shares, reference, lambda p, q: part(p, q) + part(q, p)),
                             F.lit(0.0), lambda acc, x: acc + x) / 2
    return F.sqrt(F.greatest(divergence, F.lit(0.0)))


def _nearest(shares: Column, references: list[list[float]]) -> Column:
    refs = F.array(*[F.lit(r) for r in references])
    return let(shares, lambda s: F.array_min(F.transform(refs, lambda r: _distance(s, r))))


def _shares(counts: Column) -> Column:
    return let(counts, lambda c: let(
        F.aggregate(c, F.lit(0), lambda acc, x: acc + x),
        lambda total: F.transform(c, lambda x: x / F.greatest(total, F.lit(1)))))


def class_distance(text: Column, references: list[dict]) -> Column:
    """Distance of the character classes to the nearest language's."""
    return _nearest(_shares(class_counts(text)), [r["classes"] for r in references])


def word_distance(text: Column, n_words: Column, references: list[dict]) -> Column:
    """Distance of the common-word histogram to the nearest language's."""
    common = references[0]["common"]
    if not common:
        return F.lit(0.0)
    # The look-ahead passes long words over before any common word is tried.
    any_common = rf"(?<!\p{{L}})(?=\p{{L}}{{1,5}}+(?!\p{{L}}))(?:{'|'.join(common)})(?!\p{{L}})"
    found = F.concat(F.lit("|"), F.array_join(F.regexp_extract_all(
        F.lower(text), F.lit(any_common), F.lit(0)), "||"), F.lit("|"))
    counts = let(found, lambda f: F.array(*[
        ((F.length(f) - F.length(F.replace(f, F.lit(f"|{w}|"), F.lit("")))) / (len(w) + 2)).cast("int")
        for w in common]))
    with_rest = let(counts, lambda c: F.concat(c, F.array(F.greatest(
        n_words - F.aggregate(c, F.lit(0), lambda acc, x: acc + x), F.lit(0)))))
    return _nearest(_shares(with_rest), [r["words"] for r in references])


def repeated_words(words: Column, width: int = REPEAT_WIDTH) -> Column:
    """Words that lie in a window of ``width`` words found twice or more in the
    text. Windows are compared by 64-bit hash."""
    def cover(grams: Column) -> Column:
        placed = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        def twice(rows: Column) -> Column:
            same = lambda row, i, step: F.coalesce(
                F.get(rows, i + step)["g"] == row["g"], F.lit(False))
            return F.sort_array(F.transform(
                F.filter(rows, lambda row, i: same(row, i, -1) | same(row, i, 1)), lambda row: row["i"]))
        def length(at: Column) -> Column:
            # Each window adds the words up to the next repeated window.
            return F.aggregate(
                F.transform(at, lambda p, i: F.least(
                    F.lit(width), F.coalesce(F.get(at, i + 1) - p, F.lit(width)))),
                F.lit(0), lambda acc, x: acc + x)
        return let(let(placed, twice), length)

    return let(window_hashes(words, width), lambda grams: F.when(
        F.size(F.array_distinct(grams)) < F.size(grams), cover(grams)).otherwise(0))


def score_quality(docs: DataFrame, references: list[dict], text_col: str = "text") -> DataFrame:
    """Adds the struct ``quality``: the plain counts, both distances (null when
    the text is too short for them), ``base_failed`` and ``kept``.

    A null or blank text has no words and fails. Without references only the
    plain counts decide.
    """
    text = text_or_empty(F.col(text_col))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    words = words_of(text)

    def counts(w: Column) -> Column:
        return F.struct(
            F.size(w).cast("bigint").alias("n_words"),
            F.length(F.array_join(w, "")).cast("bigint").alias("word_chars"),
            repeated_words(w).cast("bigint").alias("n_repeat_words"))

    no_distance = F.lit(None).cast("double")

    def judge(c: Column) -> Column:
        base_failed = (c["n_words"] < MIN_WORDS) | (
            100 * c["n_repeat_words"] > MAX_REPEAT_PERCENT * c["n_words"])
        by_class = by_word = no_distance
        if references:
            by_class = F.when(~base_failed & (c["word_chars"] >= MIN_CLASS_CHARS),
                              class_distance(text, references))
            by_word = F.when(~base_failed & (c["n_words"] >= MIN_COMMON_WORDS_TEXT),
                             word_distance(text, c["n_words"].cast("int"), references))
        return let(F.struct(by_class.alias("c"), by_word.alias("w")), lambda d: F.struct(
            c["n_words"].alias("n_words"), c["word_chars"].alias("word_chars"),
            (F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))
             ).cast("bigint").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            d["c"].alias("class_distance"), d["w"].alias("word_distance"),
            base_failed.alias("base_failed"),
            (~base_failed & (F.coalesce(d["c"], F.lit(0.0)) <= MAX_CLASS_DISTANCE)
             & (F.coalesce(d["c"] + d["w"], F.lit(0.0)) <= MAX_DISTANCE_SUM)).alias("kept")))

    return docs.withColumn("quality", let(let(words, counts), judge))
