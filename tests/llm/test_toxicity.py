"""Held-out accuracy on made-up insults, and tables that lack labels."""

from __future__ import annotations

import random
import zlib

import pytest

from comercia.llm.toxicity import drop_toxic, score_toxicity


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(11)
    # Made-up language: insults are the stem "gruk" with any ending, put into plain texts.
    syllables = ["ba", "lo", "mi", "ne", "ru", "sa", "ti", "vo"]

    def word() -> str:
        return "".join(draw.choices(syllables, k=draw.randint(1, 3)))

    rows = []
    for i in range(600):
        words = [word() for _ in range(draw.randint(30, 200))]
        toxic = int(i % 6 == 0)
        for _ in range(toxic * (2 + len(words) // 40)):
            words.insert(draw.randrange(len(words)), "Gruk" + word())
        rows.append((i, " ".join(words), "xx", 0.5, toxic))
    rows += [(600, None, None, None, None), (601, "", None, None, 0), (602, "ba " * 50_000, None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, toxic int")
    return table.drop("toxic"), table.select("doc_id", "toxic")


def test_held_out_documents_are_told_apart(tables):
    docs, labels = tables
    rows = score_toxicity(docs, labels).join(labels, "doc_id").collect()
    assert len(rows) == 603
    for r in rows:
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    held = [r for r in rows if r.held_out and r.toxic is not None]
    assert sum(r.predicted == r.toxic for r in held) >= 0.95 * len(held)
    assert all(r.predicted == 0 for r in rows if r.doc_id >= 600)


def test_filter_keeps_columns_and_clean_rows(tables):
    docs, labels = tables
    kept = drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert {600, 601, 602} <= ids and 480 <= len(ids) <= 520


def test_scores_follow_the_share_of_toxic_labels_not_of_the_sample(spark):
    draw = random.Random(5)
    # Made-up texts: a third has the word "gruk", and three in ten of those are labelled toxic.
    rows = []
    for i in range(3000):
        words = draw.choices(["balo", "mine", "rusa", "tivo", "lomi", "saba"], k=30)
        rows.append((i, " ".join(words + ["gruk"] * (i % 3 == 0)), int(i % 3 == 0 and draw.random() < 0.3)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(table.drop("toxic"), table.drop("text"), toxic_rows=200, ordinary_rows=200, margin=0.1).collect()
    marked = [r.score for r in got if r.doc_id % 3 == 0]
    assert 0.2 < sum(marked) / len(marked) < 0.4
    assert not any(r.predicted for r in got)


def test_without_labels_nothing_is_toxic(tables):
    docs, labels = tables
    assert score_toxicity(docs, labels.where("false")).where("score > 0 or predicted = 1").count() == 0
    assert score_toxicity(docs, labels.where("toxic = 0")).where("score > 0").count() == 0
    assert score_toxicity(docs.where("false"), labels).count() == 0
