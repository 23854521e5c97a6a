"""Column expressions shared by the readers, operators and jobs.

All of them are built from ``pyspark.sql.functions`` so they run inside
whole-stage code generation on the JVM.
"""

from driftwood.functions.delimited import (
    field,
    format_delimited,
    strict_int,
    xml_int_or_zero,
)
from driftwood.functions.paths import (
    day_folder,
    file_name,
    is_hidden_name,
    unescape_path,
)
from driftwood.functions.text import (
    decode_utf8,
    has_bom,
    is_invalid_utf8,
    split_lines,
    text_length,
    utf16_length,
)

__all__ = [
    "day_folder",
    "decode_utf8",
    "field",
    "file_name",
    "format_delimited",
    "has_bom",
    "is_hidden_name",
    "is_invalid_utf8",
    "split_lines",
    "strict_int",
    "text_length",
    "unescape_path",
    "utf16_length",
    "xml_int_or_zero",
]
