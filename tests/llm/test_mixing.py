"""Targets equal a step-by-step resharing; the mix meets them and repeats itself."""

from __future__ import annotations

import random

import pytest

from comercia.llm.mixing import mix_documents, schedule


def reshared(sizes: dict, weights=(3.0, 1.0, 2.0), share=1.5, passes=2) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = {}, share * sum(sizes.values()), set(sizes)
    while free:
        total = sum(weight[s] for s in free)
        full = {s for s in free if left * weight[s] / total > passes * sizes[s]}
        for s in full or free:
            target[s] = passes * sizes[s] if full else left * weight[s] / total
        if not full:
            break
        left -= sum(target[s] for s in full)
        free -= full
    return target


@pytest.fixture(scope="module")
def docs(spark):
    draw = random.Random(3)
    # Made-up sources: one large, some small, one null, one without words.
    rows = []
    for source, n in {"a": 3000, "b": 40, "é": 90, "c": 300, None: 120, "z": 700}.items():
        rows += [("w " * draw.randint(0, 30), source, "x") for _ in range(n)]
    rows += [(None, "none", "x"), ("", "none", "x")]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id long, text string, source string, size string")


def test_each_source_meets_its_target(docs):
    rows = schedule(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    assert len(rows) == docs.count()
    sizes, taken = {}, {}
    for r in rows:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.plays
    want = reshared(sizes)
    for r in rows:
        assert r.source_size == sizes[r.source] and r.plays in (0, 1, 2)
        assert r.target == pytest.approx(want[r.source])
    for source in sizes:
        assert abs(taken[source] - want[source]) <= 30


def test_mix_has_a_row_for_each_play(docs):
    plays = {r.doc_id: r.plays for r in schedule(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    found = {}
    for r in mixed.collect():
        found[r.doc_id] = found.get(r.doc_id, 0) + 1
    assert found == {i: n for i, n in plays.items() if n}
    again = {r.doc_id: r.plays for r in schedule(docs.repartition(7)).collect()}
    assert again == plays


def test_odd_tables(spark, docs):
    assert schedule(docs.where("false")).count() == 0 and mix_documents(docs.where("false")).count() == 0
    assert [r.plays for r in schedule(docs.where("source = 'none'")).collect()] == [0, 0]
    twice = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (2, "c", "s"), (None, None, None)], "doc_id long, text string, source string")
    assert schedule(twice).count() == 4
    assert mix_documents(twice).count() >= 2
