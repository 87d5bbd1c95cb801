"""Base scores equal a plain computation; the model is normalised and beats the base on held-out texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from comercia.llm.language_model import fit_model, score_texts


def tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


@pytest.mark.parametrize("frequent", [10, 1000])
def test_base_scores_and_counts(spark, frequent):
    draw = random.Random(4)
    # Made-up texts in two languages of different endings, so that the word before tells much.
    stock = [[f"{draw.choice('abcdef')}{i}{end}" for i in range(60)] for end in ("ung", "eau")]
    rows = [(i, " ".join(draw.choices(stock[i % 2], k=draw.randint(0, 80))), "x") for i in range(300)]
    rows += [(300, None, "x"), (301, "", "x"), (302, "A É\xa0É é new" * 3, "x"), (None, "a b", "x"), (0, rows[0][1], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row string")
    held = lambda i: zlib.crc32(("" if i is None else str(i)).encode()) % 7 == 2
    count = Counter(t for i, text, _ in rows if not held(i) for t in tokens(text))
    n, v = sum(count.values()), len(count)
    want = sorted(
        (i or -1, held(i), len(t := tokens(text)), sum(count[w] > 0 for w in t), n, round(sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t), 6))
        for i, text, _ in rows
    )
    got = score_texts(docs, frequent=frequent, own=8).collect()
    assert sorted((r.doc_id or -1, *r[1:5], round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.held_out and r.n_tokens > 20]
    assert len(unseen) > 10 and sum(r.score for r in unseen) > sum(r.base_score for r in unseen) + 5 * len(unseen)


def test_model_learns_a_normalised_distribution(spark):
    pairs = np.array([[0, 900, 100], [500, 0, 500], [50, 50, 900]])
    before, after = np.indices((3, 3)).reshape(2, -1)
    rows = [(int(b), int(a), int(pairs[b, a])) for b, a in zip(before, after, strict=True) if pairs[b, a]]
    table = spark.createDataFrame(rows, "before int, after int, n long")
    found = 10 ** fit_model(table, np.arange(3), width=3, prior=0).score(before, after).reshape(3, 3)
    assert found.sum(axis=1) == pytest.approx([1, 1, 1])
    assert found == pytest.approx(pairs / 1000, abs=0.05)


def test_all_words_seen_often_have_vectors(spark):
    draw = random.Random(8)
    # Made-up texts of 40 subjects with 40 words each, all of one ending.
    rows = [(i, " ".join(f"s{i % 40}w{draw.randrange(40)}ing" for _ in range(150))) for i in range(1400)]
    got = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.held_out]
    gain = sum(r.score - r.base_score for r in got) / sum(r.n_tokens for r in got)
    assert gain > 0.8  # a word's subject tells 1.6 of the next word's 3.2


def test_tables_without_training_texts(spark):
    docs = spark.createDataFrame([(i, "a b") for i in range(60) if zlib.crc32(str(i).encode()) % 7 == 2], "doc_id long, text string")
    rows = score_texts(docs).collect()
    assert rows and all(r.held_out and r.n_known == 0 and r.train_tokens == 0 and r.base_score == 0 and r.score < 0 for r in rows)
    assert score_texts(docs.where("false")).count() == 0
