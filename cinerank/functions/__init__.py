"""Column expressions shared by the jobs. All run inside the JVM (no Python UDFs)."""

from cinerank.functions.numbers import parse_double, parse_long
from cinerank.functions.text import (
    WHITESPACE,
    double_text,
    java_string_hash,
    split_fields,
    tokens,
    trim_ws,
)
from cinerank.functions.vectors import cosine, dot, is_usable, is_usable_nonzero, norm

__all__ = [
    "WHITESPACE",
    "cosine",
    "dot",
    "double_text",
    "is_usable",
    "is_usable_nonzero",
    "java_string_hash",
    "norm",
    "parse_double",
    "parse_long",
    "split_fields",
    "tokens",
    "trim_ws",
]
