"""Mix document sources to target weights by entropy balancing.

Every source gets a target number of words.  The document rates that meet the
targets while staying as close as possible to taking every document once
minimise a relative entropy; the convex dual has one multiplier per source and
is solved by Newton steps, whose sums run over all documents.  Rates are then
rounded into whole copies, so that each source's words come out near its target.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of a source that one task rounds together.
SHARE = 2_000


def word_count(text):
    """Column: the number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: Sequence[float] = (5, 2, 1), amount: float = 1.5, most: float = 2.0) -> DataFrame:
    """Add ``target`` to a table of ``(source, source_size, ...)`` with a row per source.

    Sources in the order of their names (code points, null last) take the
    weights in turn and share ``amount`` times all words by weight.  A target
    stops at ``most`` times the size of its source; what that leaves over goes
    to the other sources by weight, until no target is above.
    """
    name = F.col("source").asc_nulls_last()
    placed = totals.repartitionByRange(name).sortWithinPartitions(name).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    begins = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_begin"))  # a row per partition
    turn = F.pmod(F.col("_begin") + row, F.lit(len(weights))).cast("int") + 1
    weighed = placed.withColumn("_part", part).join(begins, "_part").withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn))
    weighed = weighed.drop("_part", "_begin", "_at").checkpoint()

    level, full = 0.0, most * F.col("source_size")
    while True:
        at = full <= level * F.col("weight")
        x = weighed.agg(F.sum("source_size").alias("all"), F.sum(F.when(at, full)).alias("full"), F.sum(F.when(~at, F.col("weight"))).alias("free")).first()
        higher = (amount * (x["all"] or 0) - (x["full"] or 0)) / x["free"] if x["free"] else level
        if higher <= level * (1 + 1e-12):
            return weighed.withColumn("target", F.least(full, level * F.col("weight")))
        level = higher


def balance(sizes: DataFrame, targets: DataFrame, most: float = 2.0, tolerance: float = 1e-6) -> DataFrame:
    """Solve for every source's ``multiplier``, from which :func:`rate_of` gives its documents' rates.

    ``sizes`` has ``(source, size, docs)``, a row per source and document size;
    ``targets`` has a row per source, as :func:`source_targets` gives it.

    Minimises the sum over documents of ``size / log(1 + size) * (r log r - r + 1)``
    under ``sum of size * r = target`` for every source and ``r <= most``.  The
    solution tilts each document by ``exp(multiplier * log(1 + size))``: of a source
    above its target, long documents go first; of one below it, long ones are
    repeated first.  (With a weight of 1 instead, hardly any long document would
    stay; with a weight of ``size``, length would not count.)

    Every step sums words and curvature over the documents of all sources, then
    takes a Newton step in the dual.  A step that leaves the interval known to
    hold the solution halves that interval instead, so every source ends within
    ``tolerance`` of its target.  The sums are decimals: their order changes nothing.
    """
    size, target = F.col("source_size"), F.col("target")
    shortest = math.log(2)  # the tilt of one word, the least there is
    live = (size > 0) & (target > 0)
    full = target >= most * size * (1 - tolerance)
    high = F.when(target > size, math.log(most) / shortest).otherwise(0.0)
    low = F.when(live & (target < size), F.log(target / size) / shortest).otherwise(0.0)
    dual = targets.select("source", "source_size", "target", low.alias("low"), high.alias("high"), F.when(live & full, high).otherwise(0.0).alias("multiplier"))
    dual = dual.where(live).checkpoint()

    rate = rate_of(F.col("size"), F.col("multiplier"), most)
    words = F.col("docs") * F.col("size") * rate
    bend = F.when(rate < most, words * F.log1p("size")).otherwise(0.0)
    exact = lambda x: F.sum(x.cast("decimal(38,9)")).cast("double")
    while True:
        sides = sizes.join(_small(dual), sizes.source.eqNullSafe(dual.source)).drop(sizes.source)
        sums = sides.groupBy(*dual.columns).agg(exact(words).alias("words"), exact(bend).alias("bend")).checkpoint()
        if (sums.agg(F.max(F.abs(F.col("words") / target - 1))).first()[0] or 0) <= tolerance:
            return targets.join(_small(sums.select(F.col("source").alias("_s"), "multiplier")), F.col("source").eqNullSafe(F.col("_s")), "left").drop("_s")
        over = F.col("words") > target
        sums = sums.withColumn("high", F.when(over, F.col("multiplier")).otherwise(F.col("high")))
        sums = sums.withColumn("low", F.when(over, F.col("low")).otherwise(F.col("multiplier")))
        newton = F.col("multiplier") + F.try_divide(target - F.col("words"), F.col("bend"))
        inside = (newton > F.col("low")) & (newton < F.col("high"))
        met = F.abs(F.col("words") / target - 1) <= tolerance
        step = F.when(met, F.col("multiplier")).when(inside, newton).otherwise((F.col("low") + F.col("high")) / 2)
        dual = sums.withColumn("multiplier", step).select(*dual.columns)


def rate_of(size: Column, multiplier: Column, most: float) -> Column:
    """How often to take a document of so many words: once if it has none, never if its source has no multiplier."""
    return F.when(size == 0, 1.0).when(multiplier.isNull(), 0.0).otherwise(F.least(F.lit(float(most)), F.exp(multiplier * F.log1p(size))))


def _small(sources: DataFrame) -> DataFrame:
    """A checkpointed table of sources, marked for broadcast unless it is long."""
    return F.broadcast(sources) if sources.count() <= 10_000 else sources


def whole_copies(size: np.ndarray, rate: np.ndarray, most: int) -> np.ndarray:
    """Round rates to copies, largest document first, handing on what is over or missing in words.

    Later documents are smaller, so the last error is about half a small document.
    """
    copies, owed = np.zeros(len(size), np.int64), 0.0
    for i, (n, r) in enumerate(zip(size.tolist(), rate.tolist(), strict=True)):
        copies[i] = c = min(most, max(0, round(r + owed / n))) if n else round(r)
        owed += (r - c) * n
    return copies


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    amount: float = 1.5,
    most: int = 2,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how many copies of each document a training mix takes.

    Returns a row per document: ``(<id_col>, source, size, source_size, target,
    rate, copies, taken)``, where ``size`` and ``taken`` count words.  No
    document is taken more than ``most`` times, and the result depends on the
    rows alone, not on their order or partitions.

    Documents without a source form a source of their own.  A text without words
    (null, empty, blank) adds nothing and is kept once; repeated rows are decided
    one by one; an empty table gives an empty result; other columns are ignored.
    """
    sized = docs.select(F.col(id_col).alias("_id"), F.col(source_col).cast("string").alias("source"), word_count(F.col(text_col)).alias("size")).checkpoint()
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
    sizes = sized.groupBy("source", "size").agg(F.count("*").alias("docs")).checkpoint()
    solved = balance(sizes, source_targets(totals, weights, amount, most).checkpoint(), most).checkpoint()
    joined = sized.join(_small(solved), sized.source.eqNullSafe(solved.source)).drop(solved.source)
    joined = joined.withColumn("rate", rate_of(F.col("size"), F.col("multiplier"), most))
    share = F.pmod(F.xxhash64("_id"), F.ceil(F.col("_docs") / SHARE))

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "_id"], ascending=[False, True], ignore_index=True)
        rows["copies"] = whole_copies(rows["size"].to_numpy(), rows["rate"].to_numpy(), most)
        return rows

    columns = joined.select("_id", "source", "size", "source_size", "target", "rate", share.alias("share"))
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns.schema) + ", copies long"
    decided = columns.groupBy("source", "share").applyInPandas(decide, types)
    return decided.select(F.col("_id").alias(id_col), "source", "size", "source_size", "target", "rate", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_copies(docs: DataFrame, mixed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Repeat every document as often as :func:`mix` decided, with all its columns.

    Rows that share an id are matched with the decisions by their size.
    """
    mixed = mixed.select(F.col(id_col).alias("_id"), F.col("size").alias("_words"), F.col("copies").cast("int").alias("_copies"))
    mixed = mixed.withColumn("_place", F.row_number().over(Window.partitionBy("_id").orderBy("_words", "_copies"))).where("_copies > 0")
    nth = F.row_number().over(Window.partitionBy(id_col).orderBy(word_count(F.col(text_col))))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("own"), nth.alias("nth"))
    both = rows.join(mixed, F.col("own").eqNullSafe(F.col("_id")) & (F.col("nth") == F.col("_place")))
    return both.select("row", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select("row.*")
