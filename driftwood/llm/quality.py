"""Document quality by weak supervision.

Each rule looks at one property of a text and votes good or bad, or abstains.
No rule is trusted by itself: expectation-maximisation over the votes of all
documents estimates how often each rule is right about good and about bad
documents, and a document is kept by the posterior probability that it is good.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwood.llm import arrays

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_letters", "n_ends")

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_CAPITAL = np.isin(np.arange(256), np.arange(65, 91))
_LETTER = _CAPITAL | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)  # a non-ASCII character counts as one
_STARTS_CHAR = (np.arange(256) & 0xC0) != 0x80
_END = np.isin(np.arange(256), list(b".!?"))
#: Sentence ends of other scripts, by their last two or three bytes: Armenian, Arabic, Indic, Tibetan, Burmese, Ethiopic, Khmer, Chinese and Japanese ones.
_WIDE_ENDS = np.array([int.from_bytes(c.encode(), "big") for c in "։؟۔।॥།༎။።፧។៕…‼⁇⁈⁉。！．？｡"])
WINDOW = 5
#: How much the first view of the votes counts against what they show together.
ANCHOR = 0.1


def _shared(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Flags for the keys found more than once, and for those found earlier too."""
    order = np.argsort(keys, kind="stable")
    equal = keys[order[1:]] == keys[order[:-1]]
    again, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    later[order[1:]] = equal
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    return again, later


def _ends_sentence(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Flags for the words, given by their ends, whose last character ends a sentence."""
    found = _END[data[ends - 1]]
    wide = np.flatnonzero(data[ends - 1] >= 0x80)
    at = ends[wide]
    two = data[at - 2].astype(np.int64) << 8 | data[at - 1]
    found[wide] = np.isin(two, _WIDE_ENDS) | np.isin(data[at - 3].astype(np.int64) << 16 | two, _WIDE_ENDS)
    return found


def measure(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    """The measures of every row of a block of texts."""
    n, hashed = len(offsets) - 1, arrays.RollingHash(data)
    total = lambda flags: np.diff(np.r_[0, np.cumsum(flags, dtype=np.int64)][offsets])
    starts, ends, rows = arrays.words(data, offsets)
    salt = arrays.mix(np.arange(n, dtype=np.uint64) + np.uint64(1))
    covered = np.zeros(len(starts), bool)
    if len(starts) >= WINDOW:
        windows = arrays.RollingHash(hashed.of(starts, ends)).every(WINDOW)
        whole = np.flatnonzero(rows[: len(windows)] == rows[WINDOW - 1 :])
        again = whole[_shared(windows[whole] ^ salt[rows[whole]])[0]]
        for k in range(WINDOW):
            covered[again + k] = True
    in_word = ~arrays.SPACE[data]
    so_far = np.r_[0, np.cumsum(in_word)]
    a, b, line_rows = arrays.runs(data != 10, offsets)
    filled = so_far[b] > so_far[a]
    a, b, line_rows = a[filled], b[filled], line_rows[filled]
    copies = _shared(hashed.of(a, b) ^ salt[line_rows])[1] if len(a) else filled[:0]
    return {
        "n_words": arrays.per_row(rows, n),
        "word_chars": total(in_word & _STARTS_CHAR[data]),
        "n_symbols": total(_SYMBOL[data]),
        "n_dup_lines": arrays.per_row(line_rows[copies], n),
        "n_repeat_words": arrays.per_row(rows[covered], n),
        "n_lines": arrays.per_row(line_rows, n),
        "n_capitals": total(_CAPITAL[data]),
        "n_letters": total(_LETTER[data]),
        "n_ends": arrays.per_row(rows[_ends_sentence(data, ends)], n),
    }


def text_measures(text: Column) -> Column:
    """Column: the measures of a text as a struct; all zero for a null or empty text."""

    @F.arrow_udf(", ".join(f"{m} long" for m in MEASURES))
    def run(column: pa.Array) -> pa.Array:
        out = {m: np.zeros(len(column), np.int64) for m in MEASURES}
        for rows, data, offsets in arrays.blocks(column):
            for name, values in measure(data, offsets).items():
                out[name][rows] = values
        return pa.StructArray.from_arrays([pa.array(out[m]) for m in MEASURES], names=list(MEASURES))

    return run(text)


def rules(m: Column) -> dict[str, Column]:
    """Each rule's vote on the measures ``m``: 1 good, -1 bad, 0 no opinion.

    Lists, verse and some scripts have no sentence ends, so their lack is bad only
    with more symbols than words; where words are not spaced, each may end a sentence.
    """

    def vote(good: Column, bad: Column) -> Column:
        return F.coalesce(F.when(bad, -1).when(good, 1), F.lit(0))

    words, never = F.greatest(m.n_words, F.lit(1)), F.lit(False)
    ends = m.n_ends / words
    return {
        "symbols": vote(m.n_symbols * 100 < words, m.n_symbols * 10 > words),
        "capitals": vote(never, (m.n_letters >= 20) & (m.n_capitals * 10 > 4 * m.n_letters)),
        "repeats": vote(never, m.n_repeat_words * 5 > words),
        "copied_lines": vote(never, (m.n_lines >= 4) & (m.n_dup_lines * 10 > 3 * m.n_lines)),
        "word_length": vote(never, (m.word_chars > 15 * words) | (m.word_chars < 2 * words)),
        "sentences": vote((ends >= 0.02) & (ends <= 0.34), (m.n_words >= 30) & ((((m.n_ends > 0) | (m.n_symbols > words)) & (ends < 0.005)) | ((ends > 0.6) & (m.word_chars < 8 * words)))),
        "size": vote(m.n_words >= 30, m.n_words < 10),
    }


def fit(patterns: list[tuple[tuple[int, ...], int]], steps: int = 50) -> tuple[float, np.ndarray]:
    """Estimate the share of good documents and every rule's votes on good and on bad ones.

    ``patterns`` are distinct tuples of votes with their number of documents.
    The search starts from the view that a document is probably bad if no more than
    two good votes stand against each bad one.  Each kind of bad text tends to meet one
    rule alone, and rules that never agree say nothing about each other, so the share
    ``ANCHOR`` of the evidence stays with that view in every step.  Returns the share
    and an array by class (bad, good), rule and vote (-1, 0, 1).
    """
    votes = np.array([p for p, _ in patterns]).reshape(len(patterns), -1) + 1
    count = np.array([c for _, c in patterns], float)
    against = (votes == 0).sum(axis=1)
    good = at_first = np.where((against == 0) | ((votes == 2).sum(axis=1) > 2 * against), 0.9, 0.1)
    one_hot = np.eye(3)[votes]
    for _ in range(steps):
        believed = ANCHOR * at_first + (1 - ANCHOR) * good
        weight = np.stack([count * (1 - believed), count * believed])
        likely = np.einsum("cp,prv->crv", weight, one_hot) + [[[0.2, 1, 0.1]], [[0.1, 1, 0.2]]]
        likely /= likely.sum(axis=2, keepdims=True)
        likely[0, :, 0], likely[1, :, 2] = likely[:, :, 0].max(axis=0), likely[:, :, 2].max(axis=0)  # no rule is worse than chance
        likely /= likely.sum(axis=2, keepdims=True)
        likely[0, :, 1] = likely[:, :, 1].min(axis=0)  # an abstention never counts against a document
        share = (weight[1].sum() + 1) / (count.sum() + 2)
        good = posterior(votes - 1, share, likely)
    return ((count * good).sum() + 1) / (count.sum() + 2), likely


def posterior(votes: np.ndarray, share: float, likely: np.ndarray) -> np.ndarray:
    """The probability that documents with these votes are good."""
    log = np.log(likely)[:, np.arange(votes.shape[1]), votes + 1].sum(axis=2)
    return 1 / (1 + np.exp(np.clip(log[0] - log[1] + np.log((1 - share) / share), -500, 500)))


def unused_name(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that the table does not have."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def score_quality(docs: DataFrame, text_col: str = "text", threshold: float = 0.5, name: str = "quality") -> DataFrame:
    """Add the column ``name``, a struct of measures, votes, posterior probability and verdict, to every row.

    Its field ``base_failed`` marks texts under 10 words or with over 20% of the
    words in repeated five-word windows; they are never kept.  Any other text is
    kept if its posterior probability of being good is at least ``threshold``.

    The votes of all other texts are counted by pattern, of which there are at most
    three to the power of the rules, and only these counts are fitted on the
    driver.  A null or empty text has no words and is rejected; equal texts get
    equal verdicts; an empty table stays empty; an own column ``name`` of the
    table is replaced, and all others are kept.
    """
    column = unused_name(docs, "measured")
    m = F.col(column)
    measured = docs.withColumn(column, text_measures(F.col(text_col)))
    pattern = F.concat(*[(v + 1).cast("string") for v in rules(m).values()])
    failed = (m.n_words < 10) | (100 * m.n_repeat_words > 20 * m.n_words)
    counted = docs.select(text_measures(F.col(text_col)).alias(column)).groupBy(failed.alias("failed"), pattern.alias("p")).count()
    counted = [r for r in counted.collect() if not r.failed]  # a row per pattern
    share, likely = fit([(tuple(int(v) - 1 for v in r.p), r["count"]) for r in counted] or [((0,) * len(rules(m)), 1)])
    weights = np.log(likely[1]) - np.log(likely[0])
    odds = F.lit(float(np.log(share / (1 - share))))
    for i, v in enumerate(rules(m).values()):
        odds = odds + F.element_at(F.array(*[F.lit(float(w)) for w in weights[i]]), v + 2)
    probability = 1 / (1 + F.exp(-odds))
    fields = [m[x].alias(x) for x in MEASURES] + [pattern.alias("votes"), failed.alias("base_failed"), probability.alias("probability")]
    fields.append((~failed & (probability >= threshold)).alias("kept"))
    return measured.withColumn(name, F.struct(*fields)).drop(column)
