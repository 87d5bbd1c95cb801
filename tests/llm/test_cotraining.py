"""Held-out accuracy on made-up prose and junk, fits equal to a plain one, and tables without labels."""

from __future__ import annotations

import random

import numpy as np
import pytest

from comercia.llm.cotraining import score_quality
from comercia.llm.logistic import Logistic, fit_by_sums


@pytest.fixture(scope="module")
def tables(spark):
    draw = random.Random(2)
    # Made-up texts: prose has frequent words, junk repeats itself; one source holds mostly junk.
    rows = []
    for i in range(500):
        good = int(i % 5 != 0)
        rare = ["".join(draw.choices("aeioulnrst", k=6)) for _ in range(60)]
        words = [draw.choice(["the", "of", "and", draw.choice(rare)]) if good else rare[k // 9] for k in range(120)]
        rows.append((i, " ".join(words), "en", "good" if good or i % 3 else "bad", 700, good if i % 2 else None))
    rows += [(500, None, None, None, None, None), (501, "", None, None, -5, 0), (502, "the of " * 30_000, "en", "good", 1, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, quality int")
    return table.drop("quality"), table.select("doc_id", "quality")


def test_held_out_documents_are_told_apart(tables):
    rows = score_quality(*tables).collect()
    assert len(rows) == 503 and all(0 <= r.score <= 1 for r in rows)
    held = [r for r in rows if r.held_out and r.doc_id < 500]
    assert len(held) > 60 and sum(r.kept == (r.doc_id % 5 != 0) for r in held) >= 0.95 * len(held)


def test_without_labels_all_are_kept(tables):
    docs, labels = tables
    assert score_quality(docs, labels.where("false")).where("kept").count() == 503
    assert score_quality(docs.where("false"), labels).count() == 0


def test_sums_over_a_table_fit_like_all_rows_at_once(spark):
    draw = np.random.default_rng(3)
    x = draw.normal(size=(400, 3))
    y = (x @ [1.5, -1.0, 0.2] + draw.logistic(size=400) > 0.3).astype(float)
    plain = Logistic(x, y)
    rows = np.column_stack([(x - plain.mean) / plain.scale, np.ones(400), y]).tolist()
    table = spark.createDataFrame(rows, "a double, b double, c double, one double, y double").repartition(7)

    def examples(batch):
        columns = np.column_stack([c.to_numpy() for c in batch.columns])
        return [(columns[:, :4], columns[:, 4], np.ones(len(columns)))]

    (weights,) = fit_by_sums(table, examples, [np.zeros(4)], steps=25, close=1e-9)
    assert np.allclose(weights, plain.weights, atol=1e-6)
