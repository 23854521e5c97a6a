"""All stages of the corpus pipeline over a small collection made up for the test."""

import random

import pytest

import corpus_pipeline


@pytest.fixture
def collection(spark, folder):
    rng = random.Random(11)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "ir", "om", "us")]
    prose = lambda: " ".join(" ".join(rng.choice(words) for _ in range(9)).capitalize() + "." for _ in range(8))
    rows = [(i, prose(), "en", f"s{i % 3}") for i in range(60)]
    rows += [(60, rows[5][1], "en", "s1"), (61, "### " * 50, "en", "s1"), (62, None, None, None), (63, prose() + " password = hunter2hunter2", "en", "s2")]  # an invented password
    own = ["measured", "_measured", "quality", "_quality", "_kept", "_copies", "_secrets", "row", "blob", "nth"]  # names that a stage might use itself
    kind = "doc_id long, text string, lang string, source string, n_chars long" + "".join(f", {name} string" for name in own)
    spark.createDataFrame([(*r, len(r[1] or ""), *own) for r in rows], kind).write.parquet(f"{folder}/documents.parquet")
    return folder


def test_stages_hand_on_documents(spark, collection):
    docs = spark.read.parquet(f"{collection}/documents.parquet")
    columns, ids = docs.columns, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, collection).checkpoint()
        assert docs.columns == columns
        assert docs.select(*columns[5:]).distinct().collect() == [tuple(columns[5:])]
        ids.append(sorted(r.doc_id for r in docs.collect()))
    assert ids[0] == [*range(61), 63] and ids[1] == ids[2] == [*range(60), 63]
    assert set(ids[3]) <= set(ids[2])
    assert not docs.where("text like '%hunter2%'").count()


def test_the_last_stage_packs_what_is_left(spark, collection):
    packed = corpus_pipeline.run(spark, collection)
    assert packed.count() > 60 and packed.agg({"length": "max"}).first()[0] <= 4096
    sequences = {}
    for r in packed.orderBy("sequence_id", "offset").collect():
        tokens = sequences.setdefault(r.sequence_id, [])
        assert r.offset == len(tokens) and r.length == len(r.ids)
        tokens += r.ids
    assert all(len(tokens) <= 4096 and tokens[-1] == 1 for tokens in sequences.values())


def test_no_documents_stay_none(spark, collection):
    docs = spark.read.parquet(f"{collection}/documents.parquet").where("false")
    for _, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, collection)
        assert found.count() == 0
