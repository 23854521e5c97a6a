"""DataFrame transforms: line validation, counts and sketches, duplicates."""
from driftwood.operators.delimited import (
    classify_lines,
    drop_empty,
    line_report,
    parse_delimited,
    quarantine,
    reason,
)
from driftwood.operators.duplicates import first_notices, repeated_contents
from driftwood.operators.history import value_history

__all__ = [
    "classify_lines",
    "drop_empty",
    "first_notices",
    "line_report",
    "parse_delimited",
    "quarantine",
    "reason",
    "repeated_contents",
    "value_history",
]
