"""Personal data: found by pattern, then by what gives it away.

E-mail addresses, IP addresses, card and phone numbers are *protected
entities*, found by pattern. Words near them can reveal them as well: a name
that appears only beside one phone number is as good as the number. The corpus
tells how strongly. For a term t and an entity e, the pointwise mutual
information PMI(t; e) is what t says about e, in the same unit as the
information content IC(e) of the entity itself, so

    disclosure(t, e) = PMI(t; e) / IC(e)        (1: t identifies e fully)

Terms above a threshold are generalised to their kind of word; those that
identify an entity almost fully are removed. This holds wherever a term occurs,
also far from the entity and in texts without it: there the name would still
lead to the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlsim.llm.columns import free_name, let, text_or_empty
from crawlsim.llm.spans import (SPANS_TYPE, find_spans, merge_spans, no_spans, overlaps,
                                replace_spans)

KINDS = ["email", "ip", "card", "phone"]
#: Possessive repeats and the look-behinds keep the search linear on long runs;
#: \G lets a match begin where the one before it ended.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?+[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

TERM = r"[\p{L}\p{N}]{3,}"
#: Characters on either side of an entity that count as its context.
CONTEXT_CHARS = 60
#: A term must accompany the entity in so many differently worded contexts.
MIN_CONTEXTS = 3
GENERALISE_FROM = 0.8
REMOVE_FROM = 0.95
#: Up to so many disclosing candidates are sent to every task (some 100 bytes each).
BROADCAST_TERMS = 200_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(acc, i):
        doubled = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int") * (1 + i % 2)
        return acc + F.when(doubled > 9, doubled - 9).otherwise(doubled)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def entity_spans(text: Column) -> Column:
    """Protected entities of a text, in reading order (see ``spans``)."""
    ip = F.filter(find_spans(text, IP, "ip", 1, "."), lambda s: F.forall(
        F.split(s["value"], r"\."), lambda part: F.regexp_replace(part, "^0+(?=.)", "").rlike(
            "^(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")))
    card = F.filter(find_spans(text, CARD, "card", 2), lambda s: let(
        _digits(s["value"]), lambda d: F.when(F.length(d).between(12, 19), _luhn(d)).otherwise(False)))
    phone = F.filter(find_spans(text, PHONE, "phone", 3, "+"),
                     lambda s: F.length(_digits(s["value"])).between(9, 15))
    return merge_spans(find_spans(text, EMAIL, "email", 0, "@"), ip, card, phone)


def _terms_near(text: Column, spans: Column) -> Column:
    """The terms in the context of each entity, as ``array<struct<entity,
    context, terms>>``. Words cut by the edge of the context and words inside
    any entity are left out."""
    def around(s: Column) -> Column:
        first = F.greatest(s["start"] - CONTEXT_CHARS, F.lit(0))
        piece = F.substring(text, first + 1, s["stop"] - first + CONTEXT_CHARS)

        def shift(t: Column) -> Column:
            return F.struct((t["start"] + first).alias("start"), F.lit(len(KINDS)).alias("kind_no"),
                            (t["stop"] + first).alias("stop"), F.lit("term").alias("kind"),
                            F.lower(t["value"]).alias("value"))

        whole = F.filter(find_spans(piece, TERM, "term", len(KINDS)), lambda t: (
            ((t["start"] > 0) | (first == 0))
            & ((t["stop"] < F.length(piece)) | (s["stop"] + CONTEXT_CHARS >= F.length(text)))))
        terms = F.filter(F.transform(whole, shift), lambda t: ~overlaps(t, spans))
        return let(terms, lambda t: F.struct(
            F.xxhash64(s["kind"], F.lower(s["value"])).alias("entity"),
            F.xxhash64(F.transform(t, lambda x: x["value"])).alias("context"), t.alias("terms")))

    return F.transform(spans, around)


def disclosing_terms(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Terms with the greatest ``disclosure`` that each has for any entity, if
    at or above ``GENERALISE_FROM``.

    Everything is counted in documents over the whole input. Copies of one
    context count as one piece of evidence for ``MIN_CONTEXTS``.
    """
    text = F.col(text_col)
    found = (docs.where(text.rlike(r"[0-9@]")).select(text.alias("text"), entity_spans(text).alias("spans"))
             .where(F.size("spans") > 0))
    near = found.select(F.explode(_terms_near(F.col("text"), F.col("spans"))).alias("c")) \
        .select("c.entity", "c.context", F.array_distinct(
            F.transform("c.terms", lambda t: t["value"])).alias("terms"))
    entities = near.groupBy("entity").agg(F.count("*").alias("entity_docs"))
    pairs = (near.select("entity", "context", F.explode("terms").alias("term"))
             .groupBy("entity", "term", "context").count()
             .groupBy("entity", "term").agg(F.sum("count").alias("both"), F.count("*").alias("contexts"))
             .where(F.col("contexts") >= MIN_CONTEXTS)
             .join(entities, "entity"))
    # Words are counted before the join: it then makes one row per term, however common the term.
    totals = docs.select(F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower(text), F.lit(TERM), F.lit(0)))).alias("term")).groupBy("term").agg(F.count("*").alias("term_docs"))
    size = docs.agg(F.count("*").alias("n"))
    n = F.col("n")
    pmi = F.log(F.col("both") * n / (F.greatest("term_docs", "both") * F.greatest("entity_docs", "both")))
    content = F.log(n / F.least(F.col("entity_docs"), n))
    return (pairs.join(totals, "term").join(F.broadcast(size))
            .groupBy("term").agg(F.max(F.when(content > 0, pmi / content).otherwise(0.0)).alias("disclosure"))
            .where(F.col("disclosure") >= GENERALISE_FROM))


def _term_spans(text: Column, entities: Column, terms: Column) -> Column:
    """Every whole-word occurrence of ``terms`` (``array<struct<term, kind>>``)
    outside the entities. Only these are gathered, so a long text costs one pass."""
    def place(words: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, TERM, -1), 1, F.size(words)), words,
                           lambda gap, word: F.struct(F.length(gap).alias("gap"), word.alias("word")))
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

        def add(acc, pair):
            first = acc["at"] + pair["gap"]
            stop = first + F.length(pair["word"])
            value = F.lower(pair["word"])
            hits = F.transform(F.filter(terms, lambda t: t["term"] == value), lambda t: F.struct(
                first.alias("start"), F.lit(len(KINDS)).alias("kind_no"), stop.alias("stop"),
                t["kind"].alias("kind"), value.alias("value")))
            return F.struct(stop.alias("at"), F.when(F.size(hits) > 0, F.concat(acc["found"], hits))
                            .otherwise(acc["found"]).alias("found"))

        return F.aggregate(pairs, start, add, lambda acc: acc["found"])

    return F.filter(let(F.regexp_extract_all(text, F.lit(TERM), F.lit(0)), place), lambda t: ~overlaps(t, entities))


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Adds ``pii_spans``: all entity spans and every occurrence of disclosing terms.

    A null text counts as empty. Rows are never dropped or merged: what is
    found depends on the text alone, so equal texts get equal spans. Texts are
    not shuffled unless so many of them hold disclosing terms that their
    hashes are too many to send to every task.
    """
    text = text_or_empty(F.col(text_col))
    one, two = free_name(docs.columns, "text_hash"), free_name(docs.columns, "text_check")
    hits = free_name(docs.columns, "disclosing")
    plain = docs.select(text.alias("text"))
    disclosing = disclosing_terms(plain).persist()
    if disclosing.count() <= BROADCAST_TERMS:
        disclosing = F.broadcast(disclosing)
    kind = F.when(F.col("disclosure") >= REMOVE_FROM, "identifier").otherwise("term")
    flagged = (plain.select(F.xxhash64("text").alias(one), F.hash("text").alias(two), F.explode(F.array_distinct(
                   F.regexp_extract_all("text", F.lit(TERM), F.lit(0)))).alias("word"))
               .select(one, two, F.lower("word").alias("term"))
               .join(disclosing, "term").select(one, two, "term", kind.alias("kind")).distinct()
               .groupBy(one, two).agg(F.collect_list(F.struct("term", "kind")).alias(hits)))
    out = free_name(docs.columns, "pii_spans")
    spans = let(entity_spans(text), lambda found: F.when(F.col(hits).isNull(), found).otherwise(
        merge_spans(found, _term_spans(text, found, F.col(hits)).cast(SPANS_TYPE))))
    return (docs.withColumn(one, F.xxhash64(text)).withColumn(two, F.hash(text))
            .join(flagged, [one, two], "left").withColumn(out, spans).drop(one, two, hits))


def generalised(span: Column) -> Column:
    """What stands in for a span: the kind of entity, the kind of word, or
    nothing for a term that identifies an entity."""
    return (F.when(span["kind"] == "identifier", F.lit(""))
            .when(span["kind"] != "term", F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
            .when(span["value"].rlike("[0-9]"), F.lit("[NUMBER]")).otherwise(F.lit("[WORD]")))


def sanitise(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` generalised or removed.
    A null text stays null."""
    found = find_personal_data(docs, text_col)
    spans = free_name(docs.columns, "pii_spans")
    clean = F.when(F.size(spans) > 0, replace_spans(F.col(text_col), F.col(spans), generalised)
                   ).otherwise(F.col(text_col))
    return found.withColumn(text_col, clean).select(*docs.columns)
