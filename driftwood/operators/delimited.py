"""Validation and parsing of delimited lines against a flat record schema.

The rule: a zero-length line is dropped (it is neither valid nor bad); any
other line is split on every separator with no quoting or trimming; the
i-th schema field binds to the i-th part.  A string field is taken as
written ('' when the line has fewer parts); an int field must be an optional
``+`` or ``-`` then ASCII digits within 32-bit signed range; later parts are
ignored.  The default schema is ``name STRING, age INT``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from driftwood.functions.delimited import field, strict_int

PEOPLE = "name STRING, age INT"


def _fields(schema: str | StructType) -> list[tuple[str, str]]:
    struct = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
    kinds = []
    for f in struct.fields:
        if isinstance(f.dataType, StringType):
            kinds.append((f.name, "string"))
        elif isinstance(f.dataType, IntegerType):
            kinds.append((f.name, "int"))
        else:
            raise ValueError(f"field {f.name}: only STRING and INT fields are supported")
    return kinds


def _bound(line: Column, schema, sep: str) -> list[tuple[str, str, Column, Column]]:
    """(name, kind, raw part, bound value) for each schema field."""
    out = []
    for i, (name, kind) in enumerate(_fields(schema), start=1):
        part = field(line, i, sep)
        out.append((name, kind, part, strict_int(part) if kind == "int" else part))
    return out


def reason(line: Column, schema: str | StructType = PEOPLE, sep: str = ";") -> Column:
    """Why a non-empty line fails the rule, NULL when it is valid.

    ``no_<field>`` when an int field's part is missing or empty, ``bad_<field>``
    when it is not a strict 32-bit integer; the first failing field decides.
    """
    checks = [
        F.when(part == "", F.lit(f"no_{name}")).when(value.isNull(), F.lit(f"bad_{name}"))
        for name, kind, part, value in _bound(line, schema, sep)
        if kind == "int"
    ]
    return F.coalesce(*checks) if checks else F.lit(None).cast("string")


def drop_empty(lines: DataFrame, col: str = "line") -> DataFrame:
    """Drop zero-length lines; lines of white space stay."""
    return lines.where(F.col(col) != "")


def classify_lines(lines: DataFrame, col: str = "line", sep: str = ";", schema: str | StructType = PEOPLE) -> DataFrame:
    """Add ``ok``, ``reason`` and the schema's fields to each non-empty line.

    ``reason`` is NULL for a valid line; the fields are set only for valid
    lines.
    """
    line = F.col(col)
    why = reason(line, schema, sep)
    fields = [F.when(why.isNull(), value).alias(name) for name, _, _, value in _bound(line, schema, sep)]
    return drop_empty(lines, col).select("*", why.isNull().alias("ok"), why.alias("reason"), *fields)


def parse_delimited(
    lines: DataFrame,
    col: str = "line",
    sep: str = ";",
    *,
    on_error: str = "fail",
    path_col: str | None = "path",
    schema: str | StructType = PEOPLE,
) -> DataFrame:
    """Parse non-empty lines into the schema's fields, one row per line.

    ``on_error="fail"`` makes the job fail on the first bad line, naming its
    file when ``path_col`` is given; ``on_error="skip"`` keeps only valid
    lines.  The check sits inside each int field's expression, so it cannot
    be pruned away by any sink that writes the fields.
    """
    line = F.col(col)
    bound = _bound(line, schema, sep)
    kept = drop_empty(lines, col)
    if on_error == "skip":
        valid = reduce(lambda a, b: a & b, [v.isNotNull() for _, k, _, v in bound if k == "int"], F.lit(True))
        return kept.where(valid).select(*[v.alias(n) for n, _, _, v in bound])
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'skip'")
    where = F.col(path_col) if path_col else F.lit("input")
    failed = F.raise_error(F.concat(F.lit("malformed delimited line in "), where, F.lit(": "), reason(line, schema, sep)))
    cols = []
    for name, kind, _, value in bound:
        cols.append((F.when(value.isNotNull(), value).otherwise(failed).cast("int") if kind == "int" else value).alias(name))
    return kept.select(*cols)


def quarantine(lines: DataFrame, col: str = "line", sep: str = ";", schema: str | StructType = PEOPLE) -> DataFrame:
    """The bad non-empty lines with their ``reason``, other columns kept."""
    why = reason(F.col(col), schema, sep)
    return drop_empty(lines, col).select("*", why.alias("reason")).where(F.col("reason").isNotNull())


def line_report(
    lines: DataFrame, files: DataFrame, col: str = "line", sep: str = ";", schema: str | StructType = PEOPLE
) -> DataFrame:
    """Per file: ``lines, empty_lines, valid_lines, bad_lines``.

    ``lines`` has ``path`` and the line column; ``files`` lists every file
    (``path``), so files with no lines report zeros.  Counts are partially
    aggregated before the shuffle, so a file with many lines costs one row
    per task.
    """
    line = F.col(col)
    empty = line == ""
    valid = ~empty & reason(line, schema, sep).isNull()
    counts = lines.groupBy("path").agg(
        F.count("*").alias("lines"),
        F.count_if(empty).alias("empty_lines"),
        F.count_if(valid).alias("valid_lines"),
    )
    report = files.select("path").distinct().join(counts, "path", "left")
    zero = F.lit(0).cast("bigint")
    return report.select(
        "path",
        F.coalesce("lines", zero).alias("lines"),
        F.coalesce("empty_lines", zero).alias("empty_lines"),
        F.coalesce("valid_lines", zero).alias("valid_lines"),
        (F.coalesce("lines", zero) - F.coalesce("empty_lines", zero) - F.coalesce("valid_lines", zero)).alias("bad_lines"),
    )
