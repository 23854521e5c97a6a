"""Periods in which a value held, against a plain loop over deliveries made up for the tests."""

import itertools
import random
from datetime import UTC, datetime, timedelta

from filemaker import put

from driftwood import plans
from driftwood.operators import value_history
from driftwood.sources import files as sources


def test_history_of_many_deliveries(spark):
    rng, start = random.Random(5), datetime(2026, 3, 1, tzinfo=UTC)
    files = [(start + timedelta(hours=rng.randint(0, 150)), i) for i in range(120)]
    rows = [(name, rng.choice(ages), *file) for name, ages in (("a", [1, 2]), ("b", [1, 1, 1, 1, 1, 2]), ("", [3]), (None, [None, 4]), ("c", [5, None])) for file in files if rng.random() < 0.7]
    rows.append(("once", 9, *files[0]))
    want = set()
    for name, own in itertools.groupby(sorted(rows, key=lambda r: (str(r[0]), r[2], r[3])), key=lambda r: r[0]):
        runs = [list(run) for _, run in itertools.groupby(own, key=lambda r: r[1])]
        ends = [run[0][2] for run in runs[1:]] + [None]
        want |= {(name, i + 1, run[0][1], run[0][2], end, len(run)) for i, (run, end) in enumerate(zip(runs, ends))}
    df = spark.createDataFrame(rows, "name STRING, age INT, modified_at TIMESTAMP, file_id BIGINT").repartition(7)
    utc = lambda t: t and t.astimezone(UTC)
    got = value_history(df).collect()
    assert len(got) == len(want) and {(r.name, r.version, r.age, utc(r.valid_from), utc(r.valid_to), r.files) for r in got} == want
    assert value_history(df.where("false")).count() == 0


def test_people_history_ends_with_the_current_people(spark, folder):
    texts = ["Ann;1\nBob;2\nAnn;3\nbad", "Ann;3;x\n;4", "Ann;5\nBob;2\n", "Eve;7"]
    dates = [datetime(2026, 3, d, tzinfo=UTC) for d in (1, 2, 2, 1)]
    for i, text in enumerate(texts):
        put(folder, f"in/{i}.csv", text.encode())
    files = spark.createDataFrame([(f"file:{folder}/in/{i}.csv", d, i) for i, d in enumerate(dates)], "path STRING, modified_at TIMESTAMP, file_id BIGINT")
    found = plans.people_history(spark, f"{folder}/in", files)
    assert {(r.name, r.version, r.age, r.files) for r in found.collect()} == {("Ann", 1, 3, 2), ("Ann", 2, 5, 1), ("Bob", 1, 2, 2), ("", 1, 4, 1), ("Eve", 1, 7, 1)}
    last = {(r.name, r.age) for r in found.where("valid_to IS NULL").collect()}
    assert last == {(r.name, r.age) for r in plans.current_people(spark, f"{folder}/in", files).collect()}


def test_tasks_of_histories_grow_with_the_files(spark, folder, monkeypatch):
    monkeypatch.setattr(sources, "TASK_BYTES", 50)
    lines = [f"name {i % 70};{i}" for i in range(300)]
    path = f"file:{put(folder, 'in/a.csv', chr(10).join(lines).encode())}"
    delivered = spark.createDataFrame([(path, datetime(2026, 3, 1, tzinfo=UTC), 1)], "path STRING, modified_at TIMESTAMP, file_id BIGINT")
    tasks = sources.tasks_for(spark, f"{folder}/in")
    assert tasks > 60
    for plan in (plans.current_people, plans.people_history):
        found = plan(spark, f"{folder}/in", delivered)
        assert {r.name: r.age for r in found.collect()} == {f"name {i % 70}": i for i in range(230, 300)}
        assert found.rdd.getNumPartitions() == tasks
