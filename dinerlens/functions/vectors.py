"""Vector expressions over ARRAY<FLOAT> columns, computed in double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_double(v: Column) -> Column:
    return F.transform(v, lambda x: x.cast("double"))


def dot(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(as_double(a), as_double(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def norm(v: Column) -> Column:
    return F.sqrt(F.aggregate(as_double(v), F.lit(0.0), lambda s, x: s + x * x))


def l2_normalize(v: Column) -> Column:
    """v / ||v||; a zero vector gives NULL elements."""
    n = norm(v)
    return F.transform(as_double(v), lambda x: F.try_divide(x, F.when(n != 0, n)))


def cosine_plus_one(a: Column, b: Column) -> Column:
    """cosine(a, b) + 1, in [0, 2]."""
    return F.try_divide(dot(a, b), norm(a) * norm(b)) + 1


def softmax(logits: Column) -> Column:
    """Softmax of an array of scores, shifted by the maximum for stability."""
    x = as_double(logits)
    m = F.array_max(x)
    e = F.transform(x, lambda v: F.exp(v - m))
    total = F.aggregate(e, F.lit(0.0), lambda s, v: s + v)
    return F.transform(e, lambda v: v / total)


def argmax(values: Column) -> Column:
    """0-based index of the largest value, lowest index on ties."""
    return (F.array_position(values, F.array_max(values)) - 1).cast("int")
