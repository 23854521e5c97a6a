"""Operators on texts, against brute force on small rows made up for the tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from driftwood.llm import arrays, language, quality, repeats, simhash, winnowing

SCHEMA = "doc_id long, text string, key string, row long, quality string"
SPACES = " \t\n\r\x0b\x0c"


def table(spark, texts):
    return spark.createDataFrame([(i, t, "k", 1, "own") for i, t in enumerate(texts)], SCHEMA)


def split(text):
    for c in SPACES:
        text = text.replace(c, " ")
    return [w for w in text.split(" ") if w]


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(5)
    words = ["alpha", "Béta", "çä", "d.", "E", "漢字", " x", "##", "token"]
    made = [rng.choice(SPACES).join(rng.choice(words) for _ in range(rng.randint(1, 80))) for _ in range(60)]
    return [None, "", " ", "\n\n", "one", "one two", *made, made[0], made[0], "a b c d e " * 400, "x" * 3000, "same line\n" * 5]


def test_words_lines_and_repeats_are_measured_like_a_plain_count(spark, odd_texts):
    rows = {r.doc_id: r for r in quality.score_quality(table(spark, odd_texts), name="q").select("doc_id", "quality", "q.*").collect()}
    assert len(rows) == len(odd_texts)
    for i, text in enumerate(odd_texts):
        text, r = text or "", rows[i]
        words = split(text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        inside = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if split(x)]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(inside))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected
        assert r.base_failed == (len(words) < 10 or 100 * len(inside) > 20 * len(words))
        assert r.quality == "own" and not (r.base_failed and r.kept)


def test_rules_learn_to_reject_symbols_and_keep_prose(spark):
    prose = [f"Today the boat number {i} left the quay. It came back before noon with nets full of fish. Nobody asked why, as ever." for i in range(80)]
    noise = [" ".join(f"w{i}x{j}###" for j in range(40)) for i in range(12)]
    kept = {r.doc_id for r in quality.score_quality(table(spark, prose + noise)).where("quality.kept").collect()}
    assert kept == set(range(80))


def test_clean_texts_without_ascii_full_stops_are_kept(spark):
    rng = random.Random(7)
    some = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    latin, hindi = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "ir", "om")], [f"{a}{b}" for a in "कखगघचछजझ" for b in ("मल", "नर", "िस", "ोत")]
    prose = [" ".join(some(latin, 9) + "." for _ in range(6)) for _ in range(80)]
    other = [" ".join(some(hindi, 9) + "।" for _ in range(6)) for _ in range(20)] + ["\n".join(some(latin, 6) for _ in range(9)) for _ in range(20)]
    noise = [" ".join(f"w{i}x{j}###" for j in range(40)) for i in range(12)]
    rows = quality.score_quality(table(spark, prose + other + noise), name="q").select("doc_id", "q.*").collect()
    assert {r.doc_id for r in rows if r.kept} == set(range(120))
    assert {r.n_ends for r in rows if r.doc_id < 100} == {6}
    place = list(quality.rules(quality.F.col("q"))).index("sentences")
    assert {r.votes[place] for r in rows if r.doc_id < 100} == {"2"} and {r.votes[place] for r in rows if 100 <= r.doc_id < 120} == {"1"}


def test_accuracies_are_found_from_votes_alone():
    rng = np.random.default_rng(2)
    good = rng.random(4000) < 0.8
    votes = np.where(rng.random((4000, 5)) < 0.85, np.where(good, 1, -1)[:, None], np.where(good, -1, 1)[:, None])
    share, likely = quality.fit(list(Counter(map(tuple, votes.tolist())).items()))
    assert abs(share - good.mean()) < 0.03
    assert ((quality.posterior(votes, share, likely) > 0.5) == good).mean() > 0.96


def plain_simhash(text, n=3):
    words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in split(text or "")]
    shingles = [" ".join(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_groups_match_all_pairs(spark, odd_texts):
    docs = table(spark, odd_texts)
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_simhash(t) for t in odd_texts]
    assert [rows[i].fingerprint & (2**64 - 1) for i in range(len(odd_texts))] == prints
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    assert [rows[i].component_id for i in range(len(prints))] == group
    kept = simhash.keep_one_per_group(docs.union(docs.limit(3)))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group)) and kept.columns == docs.columns


@pytest.mark.parametrize("bucket", [4096, 4])
def test_close_fingerprints_are_linked_also_in_divided_buckets(spark, bucket):
    rng = random.Random(1)
    points = {rng.getrandbits(64) for _ in range(40)}
    for _ in range(160):  # families of fingerprints a few bits apart
        points.add(rng.choice(sorted(points)) ^ sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 5))}))
    points = sorted(points)
    rows = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(points)]
    found = simhash.near_fingerprints(spark.createDataFrame(rows, "fingerprint long, node long"), 3, bucket)
    group = {r.node: r.component for r in simhash.connected_components(found).collect()}
    label = list(range(len(points)))
    for _ in range(30):
        label = [min(label[j] for j, b in enumerate(points) if (a ^ b).bit_count() <= 3) for a in points]
    assert [group.get(i, i) for i in range(len(points))] == label


def plain_repeats(texts, length):
    count = Counter(t[k : k + length] for t in texts for k in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = {j for k in range(len(t) - length + 1) if count[t[k : k + length]] > 1 for j in range(k, k + length)}
        spans = sum(j - 1 not in gone for j in gone)
        out.append((len(t), len(gone), spans, bytes(c for j, c in enumerate(t) if j not in gone)))
    return out


@pytest.mark.parametrize("group", [2048, 1])
def test_repeated_strings_are_removed_as_by_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    rng = random.Random(8)
    passage = "".join(rng.choice("abcdé ") for _ in range(150))
    texts = [None, "", "short", "ab" * 90, "z" * 64, "z" * 65, passage, passage]
    for _ in range(25):
        cut = rng.randrange(90)
        texts.append("".join(rng.choice("abcd ") for _ in range(rng.randint(0, 70))) + passage[cut : cut + rng.randint(40, 110)] + rng.choice("abc") * 3)
    rows = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(table(spark, texts), length=64).collect()}
    assert [rows[i] for i in range(len(texts))] == plain_repeats([(t or "").encode() for t in texts], 64)


def test_repeated_rows_lose_everything(spark):
    text = "".join(chr(97 + i * i % 23) for i in range(100))
    rows = repeats.remove_repeats(spark.createDataFrame([(1, text), (1, text), (None, "x")], "doc_id long, text string"), length=64).collect()
    assert sorted((r.n_removed, len(r.kept)) for r in rows) == [(0, 1), (100, 0), (100, 0)]


def test_winnowing_keeps_the_rightmost_least_hash_of_every_window():
    rng = random.Random(4)
    for text in ["", "a", "ab" * 60, "é漢😀" * 9, *("".join(rng.choice("ab ") for _ in range(rng.randint(1, 200))) for _ in range(40))]:
        k, window = 5, 8
        points = np.array([ord(c) for c in text], np.uint32)
        hashes, at = winnowing.winnow(text, k, window)
        if text:
            every = (arrays.RollingHash(points).every(min(k, len(points))) >> np.uint64(32)).tolist()
            assert [x.tolist() for x in winnowing.decode(winnowing.encode(hashes, at, window), window)] == [hashes.tolist(), at.tolist()]
            width = min(window, len(every))
            best = [min(range(s, s + width), key=lambda i: (every[i], -i)) for s in range(len(every) - width + 1)]
            assert at.tolist() == sorted(set(best)) and hashes.tolist() == [every[i] >> 2 for i in sorted(set(best))]
        else:
            assert not len(at)


def test_shared_passages_share_a_kept_hash():
    rng = random.Random(6)
    noise = lambda n: "".join(chr(rng.randrange(97, 123)) for _ in range(n))
    for _ in range(30):
        passage = noise(winnowing.WINDOW + winnowing.K - 1)
        a, b = (winnowing.winnow(noise(rng.randint(0, 300)) + passage + noise(rng.randint(0, 300)))[0] for _ in range(2))
        assert np.intersect1d(a, b).size


@pytest.mark.parametrize("length", [21, 40, 60, 120, 238, 1000])
def test_half_of_a_text_is_found_whatever_its_length(length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz ") for _ in range(n))
    for _ in range(30):
        text = noise(length)
        edited = text[: length - length // 2] + noise(length // 2)
        assert winnowing.likeness(winnowing.winnow(text)[0], winnowing.winnow(edited)[0]) > 0


def test_fingerprint_columns_take_nulls_and_report_likeness(spark):
    docs = spark.createDataFrame([(None, None), ("abc" * 90, "abc" * 90), ("abc", "xyz")], "a string, b string")
    rows = winnowing.compare(docs.withColumn("f", winnowing.fingerprint("a")), "a", "b").collect()
    assert [r.likeness for r in rows] == [[1.0], [1.0], [0.0]]
    assert [r.f for r in rows] == [r.fingerprint for r in rows] and rows[0].f == ""


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    codes, w = rng.integers(0, 257, (6, 5)), 3
    table, recurrent = rng.standard_normal((3 * w, 257)).astype(np.float32), rng.standard_normal((3 * w, w)).astype(np.float32)
    pull = rng.standard_normal((6, w, 5)).astype(np.float32)
    loss = lambda: float((language._read(table, recurrent, codes)[0].astype(float) * pull).sum())
    _, saved = language._read(table, recurrent, codes, keep=True)
    d_table, d_recurrent = language._backward(recurrent, codes, saved, pull)
    for value, gradient, places in ((recurrent, d_recurrent, [(i, j) for i in range(9) for j in range(3)]), (table, d_table, [(i, codes[2, 1]) for i in range(9)])):
        for at in places:
            held, step = value[at], 1e-2
            value[at] = held + step
            up = loss()
            value[at] = held - step
            down = loss()
            value[at] = held
            assert abs((up - down) / (2 * step) - gradient[at]) < 2e-2 * max(1, abs(gradient[at]))


def test_languages_are_told_apart_on_held_out_texts(spark):
    rng = random.Random(3)
    parts = {"en": "the and ing that with for thing this was".split(), "de": "der und nicht sch ein zu für ung keit".split(), "fr": "les est que aux été dans pour eau une".split()}
    rows = [(i, " ".join(rng.choice(parts[k]) for _ in range(rng.randint(5, 150))), k) for i, k in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame([*rows, (900, None, "en"), (901, "12 !", "de"), (902, "", None)], "doc_id long, text string, lang string")
    model = language.fit_languages(docs.where("doc_id % 4 != 2"))
    found = {r.doc_id: r for r in docs.select("doc_id", "lang", language.identify(model, docs.text).alias("l")).collect()}
    held = [found[i] for i in range(2, 180, 4)]
    assert sum(r.l.language == r.lang for r in held) / len(held) > 0.95
    assert [found[i].l.language for i in (900, 901, 902)] == ["und"] * 3 and all(0 <= r.l.score <= 1 for r in found.values())


def test_rare_languages_are_learned_too(spark):
    rows = [(i, f"the thing number {i}", "en") if i % 2 else (i, f"das ding nummer {i}", "de") for i in range(4000)] + [(4000, "une chose", "fr")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language.fit_languages(docs, excerpts=60).languages == ["de", "en", "fr"]


def test_empty_tables_give_empty_results(spark):
    docs = table(spark, ["x"]).where("false")
    for found in (quality.score_quality(docs), simhash.near_duplicates(docs), simhash.keep_one_per_group(docs), repeats.remove_repeats(docs)):
        assert found.count() == 0
    unlabelled = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    knows_none = language.fit_languages(unlabelled)
    assert unlabelled.select(language.identify(knows_none, unlabelled.text)).first()[0] == ("und", 0.0)


def test_long_texts_are_blocks_of_their_own():
    texts = pa.array(["a" * 10, None, "b" * 5000, "", "c"])
    rows = [(r.start, r.stop, len(d)) for r, d, _ in arrays.blocks(texts, limit=100)]
    assert rows[0][0] == 0 and rows[-1][1] == 5 and sum(n for *_, n in rows) == 5011
    assert hashlib.sha1(b"".join(d.tobytes() for _, d, _ in arrays.blocks(texts, 100))).digest() == hashlib.sha1(b"a" * 10 + b"b" * 5000 + b"c").digest()


def test_texts_full_of_symbols_go_though_they_have_sentences(spark):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "ir", "om", "us", "ating")]
    sentence = lambda: " ".join(rng.choices(words, k=9)).capitalize() + "."
    clean = [" ".join(sentence() for _ in range(rng.randint(4, 30))) for _ in range(400)]
    bad = [t.replace(" ", " | ") for t in clean[:24]]
    kept = {r.doc_id for r in quality.score_quality(table(spark, clean + bad)).where("quality.kept").collect()}
    assert kept == set(range(len(clean)))
