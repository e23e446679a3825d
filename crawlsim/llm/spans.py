"""Spans of regular-expression matches as columns.

A span is ``struct<start, kind_no, stop, kind, value>``: code-point offsets,
end exclusive. The field order makes the natural order of spans the reading
order, with ties in the order in which the kinds are listed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlsim.llm.columns import let

SPANS_TYPE = "array<struct<start:int,kind_no:int,stop:int,kind:string,value:string>>"


def no_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def find_spans(text: Column, pattern: str, kind: str, kind_no: int,
               hint: str | None = None) -> Column:
    """Leftmost non-overlapping matches of ``pattern`` (never empty ones).

    Offsets are running sums over the lengths of the matches and of the pieces
    between them. ``hint`` is a string that every match contains; texts without
    it are not searched.
    """
    def place(matches: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(matches)), matches,
                           lambda gap, value: F.struct(F.length(gap).alias("gap"),
                                                       value.alias("value")))
        start = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

        def add(acc, pair):
            first = acc["at"] + pair["gap"]
            stop = first + F.length(pair["value"])
            span = F.struct(first.alias("start"), F.lit(kind_no).alias("kind_no"),
                            stop.alias("stop"), F.lit(kind).alias("kind"),
                            pair["value"].alias("value"))
            return F.struct(stop.alias("at"),
                            F.concat(acc["found"], F.array(span)).alias("found"))

        return F.aggregate(pairs, start, add, lambda acc: acc["found"])

    present = text.rlike(pattern)
    if hint is not None:
        present = text.contains(hint) & present
    return F.when(present, let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)
                  ).otherwise(no_spans())


def merge_spans(*groups: Column) -> Column:
    """All spans in reading order."""
    return F.sort_array(F.concat(*groups))


def render_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["stop"]) & (span["start"] < o["stop"]))


def replace_spans(text: Column, spans: Column, label) -> Column:
    """``text`` with each span replaced by ``label(span)``. ``spans`` are in
    reading order; of overlapping spans the first gives the label and all of
    their characters go."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def add(acc, span):
        gap = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return (F.when(span["start"] >= acc["at"], F.struct(
                    span["stop"].alias("at"), F.concat(acc["out"], gap, label(span)).alias("out")))
                .otherwise(F.struct(F.greatest(acc["at"], span["stop"]).alias("at"),
                                    acc["out"].alias("out"))))

    return F.aggregate(spans, start, add, lambda acc: F.concat(
        acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
