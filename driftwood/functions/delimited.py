"""Strict ``name;age`` fields and delimited formatting.

Delimited text here is not CSV: a line is split on every separator with no
quoting, trimming or header handling, and an age is an optional sign then
ASCII digits that fit a 32-bit signed integer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, then ASCII digits, to the very end of the value.
STRICT_INT_PATTERN = r"^[+-]?[0-9]+\z"

# White space that XML allows around element text.
XML_SPACE = " \t\r\n"


def field(line: Column, n: int, sep: str = ";") -> Column:
    """The n-th (1-based) field of a line split on every ``sep``; '' when absent."""
    return F.split_part(line, F.lit(sep), F.lit(n))


def strict_int(text: Column) -> Column:
    """The 32-bit integer the text spells, or NULL when it is not strictly one."""
    return F.when(text.rlike(STRICT_INT_PATTERN), text.try_cast("int"))


def xml_int_or_zero(text: Column) -> Column:
    """Bind XML element text to an int: trimmed strict integer, else 0."""
    trimmed = F.btrim(text, F.lit(XML_SPACE))
    return F.coalesce(strict_int(trimmed), F.lit(0)).cast("int")


def format_delimited(cols: list[Column], sep: str, null_text: str = "null") -> Column:
    """Join values with ``sep`` unquoted, printing NULL as ``null_text``."""
    return F.concat_ws(sep, *[F.coalesce(c.cast("string"), F.lit(null_text)) for c in cols])
