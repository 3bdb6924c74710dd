"""Strict number parsing from text: malformed values become null, never an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?[0-9]+\z"
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def parse_long(col: Column) -> Column:
    """A decimal integer that fits 64 bits, else null ('123.0' and '' are null)."""
    return F.when(col.rlike(_INTEGER), col.try_cast("bigint"))


def parse_double(col: Column) -> Column:
    """A finite decimal number, else null (NaN, Infinity, '4,5' and '' are null)."""
    value = F.when(col.rlike(_DECIMAL), col.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)
