"""Ranked lexical search: the documents that best match each of a set of queries by their words.

Documents are reduced to what can matter for the queries: how often each word of
the queries occurs in them, and a weight for their length.  Those that agree in both
form a class and have equal scores, so classes are scored once, however many copies
a document has, and only the best classes are turned back into documents.

All scores are integers, so that ranks do not depend on the order of a sum.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.session import materialize

#: A word is a run of ASCII letters and digits and of any other characters beyond ASCII.
_WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
_GAP = re.compile(rb"[^0-9A-Za-z\x80-\xff]")

#: Bytes of a text that are cut into words at once.
STRETCH = 1 << 20

#: Words of queries that are searched for together; more of them take further passes over the documents.
BLOCK_WORDS = 1 << 20

#: Matches of a query word in a document that are added up at once.
MATCHES = 1 << 20


def words(text: bytes | None) -> Iterator[list[bytes]]:
    """The words of a UTF-8 text in order, with A-Z in lower case, some at a time."""
    text, at = text or b"", 0
    while at < len(text):
        gap = _GAP.search(text, at + STRETCH)
        end = gap.start() if gap else len(text)
        yield _WORD.findall(text[at:end].lower())
        at = end


def _bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``id, length, bag``: all words of each document, and its counts of known words as pairs of 32-bit numbers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, bags = [], []
            for text in batch["text"]:
                found, length = Counter(), 0
                for some in words(text.as_py()):
                    length += len(some)
                    found.update(map(vocabulary.get, some))
                found.pop(None, None)
                lengths.append(length)
                bags.append(np.array(sorted(found.items()), "<u4").tobytes())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lengths, pa.int64()), pa.array(bags, pa.binary())], names=["id", "length", "bag"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, length long, bag binary")


def _document_counts(bags: DataFrame, n_words: int) -> np.ndarray:
    """In how many documents each known word occurs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_words, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch["bag"].to_pylist()), "<u4")[::2]
            counts += np.bincount(held, minlength=n_words)
        word = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(word), pa.array(counts[word])], names=["word", "n"])

    counts = np.zeros(n_words, np.int64)
    totals = bags.select("bag").mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    for row in totals.collect():  # a row per word of the queries
        counts[row.word] = row.n
    return counts


class _Scorer:
    """Adds up the scores of classes for queries, given as the numbers of their words."""

    def __init__(self, queries: list[list[int]], weights: np.ndarray):
        self.n = len(queries)
        self.weights = weights
        pairs = sorted((word, i) for i, known in enumerate(queries) for word in known)
        self.query = np.array([i for _, i in pairs], np.int64)
        self.first = np.searchsorted(np.array([w for w, _ in pairs], np.int64), np.arange(len(weights) + 1))

    def scores(self, bags: list[bytes], m: np.ndarray) -> np.ndarray:
        """The score of each class (row) for each query (column)."""
        sizes = np.array([len(b) // 8 for b in bags])
        word, tf = np.frombuffer(b"".join(bags), "<u4").reshape(-1, 2).T.astype(np.int64)
        row = np.repeat(np.arange(len(bags)), sizes)
        worth = self.weights[word] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
        times = self.first[word + 1] - self.first[word]
        total = np.zeros(len(bags) * self.n, np.int64)
        cuts = np.searchsorted(np.cumsum(times), np.arange(MATCHES, times.sum() + MATCHES, MATCHES)) + 1
        for lo, hi in zip([0, *cuts[:-1]], cuts):
            some = times[lo:hi]
            place = np.arange(some.sum()) + np.repeat(self.first[word[lo:hi]] - (np.cumsum(some) - some), some)
            cell, part = np.repeat(row[lo:hi] * self.n, some) + self.query[place], np.repeat(worth[lo:hi], some)
            # Sums of doubles are exact below 2**53, so large numbers are added in two halves.
            for shift, half in ((0, part & 0xFFFFF), (20, part >> 20)):
                total += np.bincount(cell, half, minlength=len(total)).astype(np.int64) << shift
        return total.reshape(-1, self.n)


def _best_classes(classes: DataFrame, scorer: _Scorer, top: int) -> DataFrame:
    """``query, score, first, hash, m``: each task's best classes for each query, of equal ones those with the first document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((0, 5), np.int64)  # query, -score, first, hash, m
        rows = max(1, min(1024, (1 << 22) // max(1, scorer.n)))
        for batch in batches:
            keys = np.stack([batch[c].to_numpy(zero_copy_only=False) for c in ("first", "hash", "m")], 1)
            for at in range(0, len(batch), rows):
                score = scorer.scores(batch["bag"].slice(at, rows).to_pylist(), keys[at : at + rows, 2])
                row, query = np.nonzero(score)
                found = np.column_stack([query, -score[row, query], keys[at + row]])
                best = np.concatenate([best, found])
                best = best[np.lexsort(best.T[2::-1])]
                begins = np.searchsorted(best[:, 0], np.arange(scorer.n))
                best = best[np.arange(len(best)) - begins[best[:, 0]] < top]
        best[:, 1] *= -1
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.T], names=["query", "score", "first", "hash", "m"])

    return classes.mapInArrow(run, "query long, score long, first long, hash long, m long")


def _first(rows: DataFrame, n: int, by: str | list[str], *order) -> DataFrame:
    """The first ``n`` rows of each group, numbered as ``place``."""
    return rows.withColumn("place", F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col("place") <= n)


def _search_block(docs: DataFrame, queries: dict, top: int) -> DataFrame:
    """``query, place, id, score`` for queries given as their sets of words."""
    vocabulary = {word: i for i, word in enumerate(sorted(set().union(*queries.values())))}
    bags = materialize(_bags(docs, vocabulary), "search-bags")
    n, total = bags.agg(F.count_if(F.col("length") > 0), F.coalesce(F.sum("length"), F.lit(0))).first()
    counts = _document_counts(bags, len(vocabulary))
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in counts.tolist()], np.int64)
    scorer = _Scorer([[vocabulary[w] for w in known] for known in queries.values()], weights)

    relevant = bags.where((F.length("bag") > 0) & F.col("id").isNotNull())
    relevant = relevant.withColumn("m", 50 + F.expr(f"(50 * length * {n}L) div {max(total, 1)}L"))
    relevant = relevant.select("id", "m", "bag", F.xxhash64("m", "bag").alias("hash"))
    # Hashes bring equal rows together; grouping by the counts themselves keeps different ones with one hash apart.
    classes = relevant.groupBy("hash", "m", "bag").agg(F.min("id").alias("first"))
    by_rank = [F.col("score").desc(), "first"]
    best = materialize(_first(_best_classes(classes, scorer, top), top, "query", *by_rank).drop("place"), "search-classes")

    # A class is known by its hash and first document, which gives back its counts to find the members by.
    chosen = best.select("hash", "m", "first").distinct()
    of_first = relevant.withColumnRenamed("id", "first").join(chosen, ["hash", "m", "first"]).distinct()
    members = relevant.join(of_first, ["hash", "m", "bag"]).select("hash", "m", "first", "id")
    members = _first(members, top, ["hash", "m", "first"], "id").drop("place")
    return _first(best.join(members, ["hash", "m", "first"]), top, "query", F.col("score").desc(), "id").select("query", "place", "id", "score")


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Rank all documents for each item, and return its ``top`` best.

    Returns ``<item_col>, rank, <id_col>, score``, ranks from 1.  Only documents that
    share a word with an item are ranked for it; equal scores go by ascending id.  A
    word counts more the fewer documents hold it and the more often this one does, in
    proportion to the document's length; see :func:`_search_block` for the formula.

    A null text has no words and counts as no document.  Documents without an id count
    towards the frequencies but are not returned; repeated rows are documents of their
    own.  Rows with one item id make up one item, and an item without words, or an empty
    table, gives no rows.  Ids of documents are integers.  Other columns are left aside.

    Items are taken in blocks of about ``BLOCK_WORDS`` words, each with its own pass over
    the documents; what the tasks and the driver hold grows with a block, not with the
    documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(item_text_col), F.lit("")).alias("text"))
    size = asked.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = 1 + size // (4 * BLOCK_WORDS)
    found = None
    for i in range(blocks):
        queries: dict = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == i).toLocalIterator():
            known = queries.setdefault(row.item, set())
            for some in words(row.text.encode()):
                known.update(some)
        queries = {item: known for item, known in queries.items() if known}
        if not queries:
            continue
        names = spark.createDataFrame(list(enumerate(queries)), f"query long, item {asked.schema['item'].dataType.simpleString()}")
        ranked = _search_block(texts, queries, top).join(names, "query")
        ranked = ranked.select(F.col("item").alias(item_col), F.col("place").alias("rank"), F.col("id").alias(id_col), "score")
        if blocks > 1:
            ranked = materialize(ranked, "search-results")
        found = ranked if found is None else found.unionByName(ranked)
    if found is None:
        none = asked.select(F.col("item").alias(item_col), F.lit(0).alias("rank"), F.lit(0).cast("long").alias(id_col))
        found = none.withColumn("score", F.lit(0).cast("long")).where("false")
    return found
