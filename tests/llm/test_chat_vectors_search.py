"""Chat formatting, vector codes and lexical search, on small rows made up for the tests."""

import collections
import itertools
import math
import os
import random
import re

import duckdb
import numpy as np
import pytest

from driftwood.llm import chat, lexical_search, vector_codes

# Invented chat turns, among them texts that look like the template's own marks.
MARKS = ["<s>", "</s>", "[INST]", " [/INST]", "[TURN]", "[SAYS]", "[/TURN]", "<\\/s>", "[\\\\INST]", "<", "[", "\\", "/s>", "a", "é😀\n", ""]


def test_marks_inside_texts_come_back():
    rng = random.Random(5)
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", "system", "", "[SAYS]"]), "".join(rng.choices(MARKS, k=rng.randrange(5)))) for _ in range(rng.randrange(1, 5))]
        text, spans, rewritten = chat.locate(turns, chat.instruct, frozenset(["assistant"]))
        assert chat.parse(text) == turns and rewritten is None
        assert "".join(text[s["start"] : s["end"]] for s in spans) == text
        for (role, said), s in zip(turns, spans, strict=True):
            if role == "assistant":
                assert chat.restore(text[s["text_start"] : s["text_end"]]) == said
            else:
                assert s["text_start"] is None


def test_a_template_that_rewrites_history_is_noticed(spark):
    def forgetful(turns):
        """Drops the thoughts of all but the last turn."""
        return "".join(f"{r}: {t if i == len(turns) - 1 else re.sub('<think>.*</think>', '', t)}\n" for i, (r, t) in enumerate(turns))

    rows = [(1, 0, "user", "hi"), (1, 1, "assistant", "<think>hm</think>ho"), (1, 2, "user", "more"), (2, 0, "user", "hi"), (2, 1, "assistant", "ho")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat.format_conversations(turns, forgetful).collect()}
    assert found[1].text == "user: hi\nassistant: ho\nuser: more\n"
    assert found[1].rewritten == 3 and all(s.text_start is None for s in found[1].turns)
    assert found[2].rewritten is None
    (said,) = [s for s in found[2].turns if s.role == "assistant"]
    assert found[2].text[said.text_start : said.text_end] == "ho"


def test_conversations_with_nulls_ties_and_repeats(spark):
    rows = [(7, 1, None, None, "x"), (7, None, "user", "b", "x"), (7, 1, "assistant", "a", "y"), (7, 1, "assistant", "a", "y"), (None, 0, "user", "z" * 100_000, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, id string")
    found = chat.format_conversations(turns)
    said = {r.conv_id: [tuple(t) for t in r.said] for r in found.withColumn("said", chat.read_back(found["text"])).collect()}
    assert said == {7: [("user", "b"), ("", ""), ("assistant", "a"), ("assistant", "a")], None: [("user", "z" * 100_000)]}
    masked = found.select(chat.trained_text(found["text"], found["turns"])).collect()
    assert sorted(r[0] for r in masked) == ["", "aa"]
    assert chat.format_conversations(turns.where("false")).collect() == []


def test_balls_find_the_nearest_entries():
    rng = np.random.default_rng(3)
    for spread, n in itertools.product((1, 4, 1000), (1, 5, 64)):
        parts, entries = rng.integers(-spread, spread + 1, (500, 4)), rng.integers(-spread, spread + 1, (n, 4))
        want = vector_codes.nearest(parts, entries)
        for held in (want[0], rng.integers(0, n, 500)):
            got = vector_codes.reassign(parts, entries, held)
            # An equally near entry with a smaller index wins, even over the one that held the part.
            assert (got[0] == want[0]).all() and (got[1] == want[1]).all()


def plain_codes(rows, parts, entries, rounds):
    rows = sorted((i, [math.floor(256 * x) for x in v], label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(rows[0][1]) // parts
    cut = [[tuple(v[p * width : (p + 1) * width]) for p in range(parts)] for _, v, _ in rows]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    closest = lambda p, part: min((distance(part, e), i) for i, e in enumerate(books[p]))
    for _ in range(rounds):
        moved = []
        for p in range(parts):
            held = collections.defaultdict(list)
            for v in cut:
                held[closest(p, v[p])[1]].append(v[p])
            moved.append([tuple(sum(c) // len(c) for c in zip(*held[i])) if i in held else e for i, e in enumerate(books[p])])
        books = moved
    found = {i: [closest(p, v[p]) for p in range(parts)] for (i, _, _), v in zip(rows, cut)}
    errors = {i: sum(d for d, _ in f) for i, f in found.items()}
    by_label = collections.Counter()
    for i, _, label in rows:
        by_label[label] += errors[i]
    return {(i, label, bytes(c for _, c in found[i]), errors[i], by_label[label]) for i, _, label in rows}, books


def test_vector_codes_equal_plain_k_means(spark):
    rng = random.Random(8)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)], rng.choice([None, "a", "b"])) for i in range(200)]
    rows += [(200 + i, rows[3][1], "a") for i in range(60)] + [(-1, None, "a"), (-2, [0.1] * 7 + [None], "a"), (-3, [float("nan")] * 8, "b"), (-4, [float("inf")] * 8, None)]
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<double>, label string, codes string").repartition(5)
    codes, books = vector_codes.compress(df, parts=4, entries=9, rounds=2)
    want, plain = plain_codes(rows, 4, 9, 2)
    assert {(r.vec_id, r.label, bytes(r.codes), r.error, r.label_error) for r in codes.collect()} == want
    assert [[tuple(e) for e in book] for book in books.tolist()] == plain


def test_vector_codes_of_few_odd_or_no_vectors(spark):
    kind = "vec_id long, embedding array<float>, label int"
    few = spark.createDataFrame([(1, [0.5, 0.25, 1.0], 1), (2, [1.0], 1), (3, [], 1), (None, [0.5, 0.25, 1.0], None)], kind)
    codes, books = vector_codes.compress(few, parts=2)
    assert {(r.vec_id, bytes(r.codes), r.error) for r in codes.collect()} == {(1, b"\0\0", 0), (None, b"\0\0", 0)}
    assert books.shape == (2, 2, 2)
    codes, _ = vector_codes.compress(few.where("false"))
    assert codes.collect() == [] and codes.columns == ["vec_id", "label", "codes", "error", "label_error"]


def test_search_equals_its_sql(spark, folder):
    rng = random.Random(2)
    known = ["The", "the", "cat", "sat", "É", "é", "x1", "naïve", "漢字", "dog's", "mat-a"]
    docs = [(i, " ".join(rng.choices(known + [f"w{rng.randrange(300)}"], k=rng.randrange(40)))) for i in range(400)]
    docs += [(400 + i, "the cat sat") for i in range(120)] + [(600, None), (601, ""), (602, "the " * 50_000), (603, "...")]
    items = [(1, "the cat"), (2, "É naïve"), (3, None), (4, "nowhere"), (5, "dog the x1 w7 w7"), (5, "sat")]
    docs = spark.createDataFrame([(i, t, "a") for i, t in docs], "doc_id long, text string, bag string").repartition(7)
    items = spark.createDataFrame(items, "item_id long, text string")
    docs.write.parquet(f"{folder}/documents")
    items.write.parquet(f"{folder}/benchmark")
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}/*.parquet'")
    with open(os.path.join(os.path.dirname(lexical_search.__file__), "lexical_search.sql")) as query:
        want = con.execute(query.read()).fetchall()
    got = [tuple(r) for r in lexical_search.search(docs, items).collect()]
    assert len(got) == len(want) and set(got) == set(want)


@pytest.mark.parametrize("limit", ["STRETCH", "BLOCK_WORDS", "MATCHES"])
def test_search_in_small_pieces(spark, monkeypatch, limit):
    docs = spark.createDataFrame([(i, f"alpha beta{i % 3} gamma{i % 5} alpha") for i in range(90)] + [(None, "alpha")], "doc_id int, text string")
    items = spark.createDataFrame([(i, f"alpha beta{i} gamma{i}") for i in range(3)], "item_id int, text string")
    want = sorted(map(tuple, lexical_search.search(docs, items, top=20).collect()))
    monkeypatch.setattr(lexical_search, limit, 4)
    assert sorted(map(tuple, lexical_search.search(docs, items, top=20).collect())) == want
    assert len(want) == 60 and lexical_search.search(docs.where("false"), items).collect() == []
    assert lexical_search.search(docs, items.where("false")).collect() == []
