"""Dense vector arithmetic on ``array<double>`` columns.

Spark has no built-in dot product or cosine, so these are written with array
higher-order functions. A zero or null norm yields a null score instead of an
error (ANSI mode is on), and vectors of different lengths never compare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_vector(values) -> Column:
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")


def dot(a, b) -> Column:
    """Sum of element-wise products; null when lengths differ."""
    a, b = _col(a), _col(b)
    products = F.zip_with(a, b, lambda x, y: x * y)
    return F.when(F.size(a) == F.size(b),
                  F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x))


def norm(a) -> Column:
    """Euclidean length; null for a null vector."""
    return F.sqrt(F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x))


def cosine(a, b, b_norm: Column | None = None) -> Column:
    """dot(a, b) / (|a| |b|); null for null, all-zero or other-length vectors."""
    bn = norm(b) if b_norm is None else b_norm
    return F.try_divide(dot(a, b), norm(a) * bn)


def is_usable(v) -> Column:
    """A vector that can be scored: non-null with some non-zero element."""
    v = _col(v)
    return v.isNotNull() & F.exists(v, lambda x: x != 0)
