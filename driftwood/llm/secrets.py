"""Find secrets in texts, scanning every distinct content once.

Versions of files are addressed by the hash of their content.  A ledger says
which contents were scanned with which version of each rule; only pairs that it
lacks are scanned, and findings are joined back to every row with that content.
Everything is column expressions: no Python runs on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftwood.session import fresh_dir


class Rule(NamedTuple):
    """A kind of secret: a match of ``pattern`` counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1


_DASHES = "-----"
#: What stands between the lines of a key: white space, also in escaped form, and marks of quotes, comments and lists.
_BETWEEN = r"""(?:[\s"'>#*|,;+/]|\\[nrt]?)++"""
_KEY_HEADER = _BETWEEN + r"(?:[A-Z][A-Za-z]*-[A-Z][A-Za-z]*|Comment|Version):[^\r\n\\]*+"
_KEY_LINE = _BETWEEN + r"[A-Za-z0-9+/]{16,}+=*+(?!_)"
_LAST_KEY_LINE = _BETWEEN + r"""[A-Za-z0-9+/]{1,15}+(?:=++|(?=\x20*(?:[\r\n"'\\]|\z)))"""
#: From the BEGIN line to the END line that comes next, or without one over all lines of the key.
PRIVATE_KEY = (
    rf"{_DASHES}BEGIN [A-Z ]*PRIVATE KEY{_DASHES}"
    rf"(?:[^-]*+(?:-(?!----)[^-]*+)*+{_DASHES}END [A-Z ]*PRIVATE KEY{_DASHES}|(?:{_KEY_HEADER})*+(?:{_KEY_LINE})++(?:{_LAST_KEY_LINE})?+)?+"
)

RULES = (
    Rule("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("prefixed", r"(?:gh[opsru]_|glpat-|xox[abprs]-)[A-Za-z0-9_-]{16,}"),
)

_FOUND = "array<struct<rule: int, nth: int, gap: int, size: int, ok: boolean>>"


def _matches(text: Column, rule: Rule, number: int) -> Column:
    """The rule's matches in order: characters since the match before, own length, and whether it counts."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )
    each = lambda x, i: F.struct(
        F.lit(number).alias("rule"), i.alias("nth"), F.length(x["gap"]).alias("gap"), F.length(x["whole"]).alias("size"), (F.length(x["value"]) >= rule.least).alias("ok")
    )
    return F.when(text.rlike(rule.pattern), F.transform(parts, each).cast(_FOUND))


def scan(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan ``(blob, text, todo)`` with the rules numbered in ``todo``: ``(blob, rule, start, end)`` per secret.

    Positions count characters from 0, the end excluded.
    """
    found = [F.coalesce(F.when(F.array_contains("todo", i), _matches(F.col("text"), r, i)), F.array().cast(_FOUND)) for i, r in enumerate(rules)]
    rows = blobs.select("blob", F.explode(F.concat(*found)).alias("m")).select("blob", "m.*").where("size is not null")
    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("blob", "rule").orderBy("nth"))
    return rows.withColumn("end", end).where("ok").select("blob", "rule", (F.col("end") - F.col("size")).alias("start"), "end")


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the ledger, empty before its first write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)
    return spark.read.schema(schema).parquet(path) if there else spark.createDataFrame([], schema)


def find_secrets(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``(<id_col>, blob, secrets)`` for every row of ``versions``.

    ``blob`` is the SHA-256 of the text, and ``secrets`` lists ``(start, rule,
    end, kind)`` by start and then by the order of the rules.  ``ledger`` is a
    folder that later calls may name again: they scan only contents that are new
    to it, or rules whose version is.  Findings are written before the ledger
    says that they are there, so a run that is cut off is made up for by the next.

    A null text is an empty one and holds no secret; equal texts are scanned
    once; repeated rows come out as often as they go in; an empty table gives an
    empty result; other columns are ignored.
    """
    spark = versions.sparkSession
    ledger = ledger or fresh_dir(spark, "secret-ledger")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = versions.select(F.col(id_col).alias("_id"), F.sha2(text, 256).alias("blob"))
    scanned = _read(spark, f"{ledger}/scanned", "blob string, kind string, version int")
    found = _read(spark, f"{ledger}/found", "blob string, rule int, start long, end long, kind string, version int")

    known = F.array(*[F.struct(F.lit(i).alias("rule"), F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for i, r in enumerate(rules)])
    contents = rows.groupBy("blob").agg(F.min("_id").alias("_id"))
    unseen = contents.select("blob", "_id", F.inline(known)).join(scanned, ["blob", "kind", "version"], "left_anti")
    todo = unseen.groupBy("blob", "_id").agg(F.collect_set("rule").alias("todo"))
    texts = versions.select(F.col(id_col).alias("_id"), F.sha2(text, 256).alias("blob"), text.alias("text"))
    new = texts.alias("t").join(todo.alias("n"), F.col("t._id").eqNullSafe(F.col("n._id")) & (F.col("t.blob") == F.col("n.blob"))).select("t.blob", "text", "todo")
    kinds = spark.createDataFrame([(i, r.kind, r.version) for i, r in enumerate(rules)], "rule int, kind string, version int")
    scan(new, rules).distinct().join(F.broadcast(kinds), "rule").select("blob", "rule", "start", "end", "kind", "version").write.mode("append").parquet(f"{ledger}/found")
    unseen.select("blob", "kind", "version").write.mode("append").parquet(f"{ledger}/scanned")

    found = _read(spark, f"{ledger}/found", "blob string, rule int, start long, end long, kind string, version int")
    current = found.drop("rule").join(F.broadcast(kinds), ["kind", "version"]).distinct()
    by_blob = current.groupBy("blob").agg(F.sort_array(F.collect_list(F.struct("start", "rule", "end", "kind"))).alias("secrets")).checkpoint()  # read apart, a join can divide a large content
    none = F.array().cast("array<struct<start: long, rule: int, end: long, kind: string>>")
    return rows.join(by_blob, "blob", "left").select(F.col("_id").alias(id_col), "blob", F.coalesce("secrets", none).alias("secrets"))


def redact(text: Column, secrets: Column) -> Column:
    """Column: the text with every secret replaced by its kind in square brackets; overlapping ones by the first."""
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))

    def add(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (s["start"] - done["at"]).cast("int"))
        return F.struct(
            F.greatest(done["at"], s["end"]).alias("at"),
            F.when(s["start"] >= done["at"], F.concat(done["out"], gap, F.lit("["), s["kind"], F.lit("]"))).otherwise(done["out"]).alias("out"),
        )

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.lit(2**31 - 1)))
    return F.when(F.size(secrets) > 0, F.aggregate(secrets, start, add, rest)).otherwise(text)


def redact_secrets(docs: DataFrame, ledger: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace the secrets in every text by their kinds, and keep all rows and columns.  Texts without one stay as they are."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = find_secrets(docs, ledger, id_col=id_col, text_col=text_col).where(F.size("secrets") > 0)
    found = found.select(F.col(id_col).alias("_id"), F.col("blob").alias("_blob"), F.col("secrets").alias("_secrets")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.sha2(text, 256).alias("blob"))
    both = rows.join(found, F.col("id").eqNullSafe(F.col("_id")) & (F.col("blob") == F.col("_blob")), "left")
    clean = F.when(F.col("_secrets").isNotNull(), redact(F.col("text"), F.col("_secrets"))).otherwise(F.col("text"))
    return both.select(F.col("row").withField(f"`{text_col}`", clean).alias("row")).select("row.*")
