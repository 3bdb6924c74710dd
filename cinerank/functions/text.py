"""String expressions: trimming, splitting, hashing, tokenizing, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim_ws: space, tab, carriage return, newline.
WHITESPACE = " \t\r\n"

# A token is a maximal run of Unicode letters and digits.
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def trim_ws(col: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, carriage returns and newlines.

    Spark's one-argument ``trim`` removes spaces only.
    """
    return F.trim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def split_fields(col: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty fields, a trailing one included."""
    return F.split(col, "\\" + sep if sep in "|^$.*+?()[]{}\\" else sep, -1)


def java_string_hash(col: Column) -> Column:
    """Java's ``String.hashCode``: fold ``31 * h + c`` over UTF-16 code units.

    The string is encoded as UTF-16BE; every four hex digits are one code unit.
    The fold is kept modulo 2^32 and turned into a signed 32-bit value at the end.
    """
    hx = F.hex(F.encode(col, "UTF-16BE"))
    units = F.length(hx) / 4
    folded = F.aggregate(
        F.sequence(F.lit(0), (units - 1).cast("int")),
        F.lit(0).cast("bigint"),
        lambda h, i: F.pmod(
            h * 31 + F.conv(F.substring(hx, i * 4 + 1, 4), 16, 10).cast("bigint"),
            F.lit(4294967296),
        ),
    )
    unsigned = F.when(F.length(hx) == 0, F.lit(0).cast("bigint")).otherwise(folded)
    return F.when(col.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.when(unsigned >= 2147483648, unsigned - 4294967296).otherwise(unsigned)
    )


def tokens(col: Column) -> Column:
    """Lower-cased maximal runs of letters and digits; other characters separate."""
    return F.transform(F.regexp_extract_all(col, F.lit(TOKEN_PATTERN), 0), lambda t: F.lower(t))


def double_text(col: Column) -> Column:
    """A double as the shortest plain decimal that reads back to it, e.g. 4.0, 0.0005, 10000000.0."""
    text = col.cast("string")
    sign, lead, rest, power = (F.regexp_extract(text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5))
    power = power.try_cast("int")
    digits = F.concat(lead, F.regexp_replace(rest, r"^0$", ""))
    # The digits with zeros on the side where the point moves to.
    left = F.concat(F.repeat(F.lit("0"), F.greatest(-power, F.lit(0))), digits)
    both = F.concat(left, F.repeat(F.lit("0"), F.greatest(power + 2 - F.length(digits), F.lit(0))))
    point = F.greatest(power, F.lit(0)) + 1
    plain = F.concat(sign, F.substr(both, F.lit(1), point), F.lit("."), F.substr(both, point + 1))
    return F.when(F.contains(text, F.lit("E")), plain).otherwise(text)
