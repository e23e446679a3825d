"""Column helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row however
    often ``body`` (or a lambda inside it) mentions it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    return F.array_remove(F.split(text, WHITE_SPACE), "")


def text_or_empty(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def sliding(items: Column, width: int, combine: Callable[[Column, Column], Column]) -> Column:
    """``combine`` over every run of ``width`` consecutive array items; a
    shorter array gives an empty one.

    Results for overlapping or adjoining runs are combined until the run is
    wide enough, so the work per item grows with the logarithm of ``width``.
    ``combine`` must not mind overlap (a minimum, a hash of hashes).
    """
    def widen(runs: Column, have: int) -> Column:
        if have == width:
            return F.slice(runs, F.lit(1), F.greatest(F.size(runs) - (width - 1), F.lit(0)))
        step = min(have, width - have)
        later = F.slice(runs, F.lit(step + 1), F.size(runs))
        return let(F.zip_with(runs, later, combine), lambda wider: widen(wider, have + step))

    return let(items, lambda runs: widen(runs, 1))


def window_hashes(items: Column, width: int) -> Column:
    """64-bit hashes of every run of ``width`` consecutive array items."""
    return sliding(F.transform(items, lambda item: F.xxhash64(item)), width,
                   lambda a, b: F.xxhash64(a, b))


def free_name(columns: list[str], wanted: str) -> str:
    """``wanted``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted
