"""Text measures and decoding on raw file content.

File readers hand content over as a STRING column that still holds the raw
bytes, so byte-level facts (size, BOM, validity) can be taken before the
bytes are decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"

# Code points outside the Basic Multilingual Plane take two UTF-16 units.
_SUPPLEMENTARY = r"[\x{10000}-\x{10FFFF}]"

# Line terminators: CRLF, a lone CR or a lone LF.
_TERMINATOR = r"\r\n|\r|\n"


def decode_utf8(raw: Column) -> Column:
    """Decode raw bytes as UTF-8, replacing each invalid sequence by U+FFFD."""
    return F.make_valid_utf8(raw)


def is_invalid_utf8(raw: Column) -> Column:
    """True when the raw bytes are not valid UTF-8."""
    return ~F.is_valid_utf8(raw)


def has_bom(raw: Column) -> Column:
    """True when the content starts with the UTF-8 byte order mark EF BB BF."""
    return raw.startswith(BOM)


def utf16_length(text: Column) -> Column:
    """Length in UTF-16 code units: code points, plus one per supplementary character."""
    return (F.length(text) + F.regexp_count(text, F.lit(_SUPPLEMENTARY))).cast("bigint")


def text_length(text: Column, unit: str = "utf16") -> Column:
    """Length of decoded text in ``utf16`` code units, ``code_points`` or UTF-8 ``bytes``."""
    if unit == "utf16":
        return utf16_length(text)
    if unit == "code_points":
        return F.length(text).cast("bigint")
    if unit == "bytes":
        return F.octet_length(text).cast("bigint")
    raise ValueError("unit must be 'utf16', 'code_points' or 'bytes'")


def split_lines(text: Column) -> Column:
    """Split decoded content into lines at LF, CRLF or CR, terminators removed.

    A leading BOM is not part of the first line, and a final terminator does
    not start an extra empty line, so empty content gives an empty array.
    """
    body = F.regexp_replace(text, "^" + BOM, "")
    parts = F.split(body, _TERMINATOR, -1)
    return (
        F.when(body == "", F.array().cast("array<string>"))
        .when(body.rlike(r"[\r\n]\z"), F.slice(parts, 1, F.size(parts) - 1))
        .otherwise(parts)
    )
