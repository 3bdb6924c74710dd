"""Helpers shared by the text operators: Arrow functions over whole texts, span digests."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    SPANS: pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
}

#: Byte map: letters in lower case; other ASCII characters that are no digits end a word.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    """Words of ASCII letters and digits and any other characters, in lower case, as UTF-8."""
    return text.encode("utf-8", "replace").translate(_PLAIN).split()


def struct_function(run: Callable[..., Iterable[tuple]], fields: dict, arrow_types: dict | None = None):
    """A Spark function from columns to a struct of ``fields`` (name to SQL type).

    ``run`` gets the values of one Arrow batch, a list for each column with nulls
    included, and yields one tuple for each row. It is evaluated once per row even
    when filters follow.
    """
    known = _ARROW_TYPES | (arrow_types or {})
    kinds = [pa.field(name, known[kind]) for name, kind in fields.items()]

    def batch(*given: pa.Array) -> pa.Array:
        columns = list(zip(*run(*(g.to_pylist() for g in given)), strict=True)) or [()] * len(kinds)
        return pa.StructArray.from_arrays([pa.array(c, k.type) for c, k in zip(columns, kinds, strict=True)], fields=kinds)

    returns = ",".join(f"`{name}`:{kind}" for name, kind in fields.items())
    return F.arrow_udf(batch, f"struct<{returns}>").asNondeterministic()


class EachText:
    """Applies ``function`` to every text of a batch; a null text counts as empty."""

    def __init__(self, function: Callable[[str], tuple]):
        self.function = function

    def __call__(self, texts: list) -> Iterable[tuple]:
        return (self.function(text or "") for text in texts)


def quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` has it in any letter case."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def add_fields(frame: DataFrame, value: Column, names: Iterable[str]) -> DataFrame:
    """``frame`` with the fields of the struct ``value``; they replace columns of the same name."""
    names = list(names)
    new = {n.lower() for n in names}
    kept = [F.col(quoted(c)) for c in frame.columns if c.lower() not in new]
    found = unused_name(frame, "found_fields")
    return frame.select(*kept, value.alias(found)).select(*kept, *(F.col(found)[n].alias(n) for n in names))


def span_text(spans: Column) -> Column:
    """All spans as ``kind:start:end``, comma-joined in their order."""
    parts = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(parts, ",")


def spans_of(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def long_size(values: Column) -> Column:
    return F.size(values).cast("bigint")
