"""Factor-vector expressions over ``array<float|double>`` columns, in double precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vec: Column) -> Column:
    """Non-null, with every element present and finite (all-zero vectors count)."""
    return vec.isNotNull() & F.forall(
        vec,
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < F.lit(float("inf"))),
    )


def is_usable_nonzero(vec: Column) -> Column:
    """Usable and not all zero: the vectors a cosine is defined for."""
    return is_usable(vec) & F.exists(vec, lambda x: x != 0)


def dot(a: Column, b: Column) -> Column:
    """Sum of position-wise products, accumulated in double precision."""
    return F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, v: acc + v,
    )


def norm(a: Column) -> Column:
    return F.sqrt(dot(a, a))


def cosine(a: Column, b: Column) -> Column:
    return dot(a, b) / (norm(a) * norm(b))
