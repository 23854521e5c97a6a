"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 in windows.  One network reads each window forwards, one
backwards; together they give language probabilities at every byte, and a
document's probabilities are the mean over all of its bytes.  Training is
backpropagation through time in numpy on a bounded sample of excerpts; the model
is a few kilobytes and goes to the tasks that read the texts.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from driftwood.llm import arrays

WIDTH, SPAN, LANES = 8, 64, 4096  # hidden units a direction, bytes a window, windows read side by side
PAD = 256


class Model(NamedTuple):
    """Languages, then for each direction the input table and recurrent weights, then the output layer."""

    languages: list[str]
    tables: np.ndarray  # (2, 3 * WIDTH, 257): update, reset and candidate gates for every byte
    recurrent: np.ndarray  # (2, 3 * WIDTH, WIDTH)
    out: np.ndarray  # (languages, 2 * WIDTH + 1), the last column the bias


def _sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x += 1
    x *= 0.5
    return x


def _read(table: np.ndarray, recurrent: np.ndarray, codes: np.ndarray, keep: bool = False):
    """States after each of the ``(SPAN, n)`` byte codes; with ``keep`` also what the gradient needs."""
    w = recurrent.shape[1]
    h, states, saved = np.zeros((w, codes.shape[1]), np.float32), np.empty((len(codes), w, codes.shape[1]), np.float32), []
    for t, x in enumerate(codes):
        given, past = np.take(table, x, axis=1), recurrent @ h
        gates = _sigmoid(given[: 2 * w] + past[: 2 * w])
        new = np.tanh(given[2 * w :] + gates[w:] * past[2 * w :])
        if keep:
            saved.append((h, gates, new, past[2 * w :]))
        h = new + gates[:w] * (h - new)
        states[t] = h
    return states, saved


def label(model: Model, codes: np.ndarray) -> np.ndarray:
    """Language probabilities at every position of ``(SPAN, n)`` byte codes: ``(SPAN, languages, n)``."""
    ahead, _ = _read(model.tables[0], model.recurrent[0], codes)
    behind, _ = _read(model.tables[1], model.recurrent[1], codes[::-1])
    w = ahead.shape[1]
    odds = model.out[:, :w] @ ahead + model.out[:, w : 2 * w] @ behind[::-1] + model.out[:, 2 * w :]
    np.exp(odds - odds.max(axis=1, keepdims=True), out=odds)
    return odds / odds.sum(axis=1, keepdims=True)


def _backward(recurrent: np.ndarray, codes: np.ndarray, saved: list, given: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the input table and the recurrent weights from those of the states, back through time."""
    w = recurrent.shape[1]
    d_table, d_recurrent, back = np.zeros((3 * w, PAD + 1), np.float32), np.zeros_like(recurrent), 0.0
    for t in range(len(codes) - 1, -1, -1):
        h, gates, new, past = saved[t]
        d = given[t] + back
        update, reset = gates[:w], gates[w:]
        d_new = d * (1 - update) * (1 - new * new)
        d_in = np.concatenate([d * (h - new) * update * (1 - update), d_new * past * reset * (1 - reset), d_new])
        d_past = np.concatenate([d_in[: 2 * w], d_new * reset])
        d_recurrent += d_past @ h.T
        for row, values in zip(d_table, d_in, strict=True):
            row += np.bincount(codes[t], values, PAD + 1)
        back = d * update + recurrent.T @ d_past
    return d_table, d_recurrent


def train(codes: np.ndarray, languages: list[str], answers: np.ndarray, steps: int = 240, lanes: int = 256, rate: float = 0.02) -> Model:
    """Fit the network to ``(SPAN, n)`` byte codes and the language number of each window.

    Windows are drawn evenly by language.  Adam with a falling rate; the same
    input gives the same model.
    """
    rng, w = np.random.default_rng(1), WIDTH
    shapes = ((2, 3 * w, PAD + 1), (2, 3 * w, w), (len(languages), 2 * w + 1))
    weights = [(rng.standard_normal(s) * 0.3).astype(np.float32) for s in shapes]
    first, second = [np.zeros_like(x) for x in weights], [np.zeros_like(x) for x in weights]
    chance = 1 / np.bincount(answers, minlength=len(languages))[answers]
    for step in range(1, steps + 1):
        pick = rng.choice(len(answers), lanes, p=chance / chance.sum())
        x, y = codes[:, pick], answers[pick]
        tables, recurrent, out = weights
        ahead, saved_a = _read(tables[0], recurrent[0], x, keep=True)
        behind, saved_b = _read(tables[1], recurrent[1], x[::-1], keep=True)
        both = np.concatenate([ahead, behind[::-1], np.ones((SPAN, 1, lanes), np.float32)], axis=1)
        odds = out @ both
        odds = np.exp(odds - odds.max(axis=1, keepdims=True))
        wrong = odds / odds.sum(axis=1, keepdims=True)
        wrong[:, y, np.arange(lanes)] -= 1
        wrong *= (x != PAD)[:, None] / max(1, (x != PAD).sum())
        d_both = out.T @ wrong
        grads_a = _backward(recurrent[0], x, saved_a, d_both[:, :w])
        grads_b = _backward(recurrent[1], x[::-1], saved_b, d_both[::-1, w : 2 * w])
        grads = [np.stack(g) for g in zip(grads_a, grads_b, strict=True)] + [np.einsum("tln,twn->lw", wrong, both)]
        for value, g, m, v in zip(weights, grads, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            value -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(languages, *weights)


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut rows into windows of SPAN bytes, the last one padded: codes ``(SPAN, n)`` and row numbers."""
    counts = -(-np.diff(offsets) // SPAN)
    rows = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = offsets[rows] + nth * SPAN + np.arange(SPAN)[:, None]
    return np.where(at < offsets[rows + 1], data[np.minimum(at, len(data) - 1)], PAD) if len(rows) else np.zeros((SPAN, 0), int), rows


def fit_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id", excerpts: int = 4000) -> Model:
    """Train on at most ``excerpts`` labelled rows, equally many for each language, drawn by a hash of their id.

    A language with fewer rows gives all that it has, and every language at least
    one.  Without any labelled text the model knows no language.  An excerpt is 256 characters from a place that the hash chooses, so the
    driver holds about a megabyte whatever the size of the table.
    """
    chance, text = F.xxhash64(F.col(id_col).cast("string")), F.col(text_col)
    place = F.pmod(chance, F.greatest(F.length(text) - 256, F.lit(0)) + 1).cast("int") + 1
    labelled = docs.where(F.col(lang_col).isNotNull() & (F.length(text) > 0)).select(F.col(lang_col).alias("lang"), chance.alias("_at"), text.alias("_text"), place.alias("_place"))
    sizes = labelled.groupBy("lang").count().collect()
    each = max(1, excerpts // max(1, len(sizes)))
    limits = [(r.lang, int(min(1.0, (2 * each + 30) / r["count"]) * (1 << 31))) for r in sizes]  # some more than needed, so that hardly any draw falls short
    drawn = labelled.join(F.broadcast(docs.sparkSession.createDataFrame(limits, "lang string, _limit long")), "lang").where(F.pmod("_at", F.lit(1 << 31)) < F.col("_limit"))
    drawn = drawn.select("_at", "lang", F.expr("substring(_text, _place, 256)").alias("text"))
    nth = F.row_number().over(Window.partitionBy("lang").orderBy("_at", "text"))
    rows = drawn.withColumn("_nth", nth).where(F.col("_nth") <= each).orderBy("_at", "lang", "text").collect()
    if not rows:
        return Model([], *[np.zeros(0, np.float32)] * 3)
    languages = sorted({r.lang for r in rows})
    codes, owner = windows(*arrays.text_rows(pa.array([r.text for r in rows])))
    return train(codes, languages, np.array([languages.index(r.lang) for r in rows])[owner])


def identify(model: Model, text: Column, unknown: str = "und") -> Column:
    """Column: ``(language, score)`` of a text, by all of its bytes.

    A null text, or one without a letter, is ``unknown`` with score 0, and so is
    any text to a model that knows no language.
    """
    none = F.struct(F.lit(unknown).alias("language"), F.lit(0.0).alias("score"))
    if not model.languages:
        return none

    @F.arrow_udf("language string, score double")
    def run(column: pa.Array) -> pa.Array:
        total = np.zeros((len(column), len(model.languages)))
        for rows, data, offsets in arrays.blocks(column, LANES * SPAN):
            codes, owner = windows(data, offsets)
            for i in range(0, len(owner), LANES):
                part = codes[:, i : i + LANES]
                sums = np.einsum("tln,tn->nl", label(model, part), (part != PAD).astype(np.float32))
                np.add.at(total, rows.start + owner[i : i + LANES], sums)
        size = total.sum(axis=1)
        names = np.array(model.languages, object)[total.argmax(axis=1)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(total.max(axis=1) / np.maximum(size, 1e-9))], names=["language", "score"])

    return F.when(text.rlike(r"\p{L}"), run(text)).otherwise(none)
