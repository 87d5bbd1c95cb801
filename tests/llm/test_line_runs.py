"""Deleted lines equal those of a search through all pairs of places."""

from __future__ import annotations

import random

import pytest

from comercia.llm.line_runs import drop_repeated_runs, remove_repeated_runs


def solid(text: str | None) -> list[str]:
    return ["null"] if text is None else [line for line in text.split("\n") if line.split()]


def plainly_removed(texts: list[str | None], min_words: int) -> list[str | None]:
    """For every place, the longest run that an earlier place holds too; deleted if long enough."""
    lines = [[(i, s) for i, s in enumerate(t.split("\n")) if s.split()] if t else [] for t in texts]
    places = [(d, i) for d, doc in enumerate(lines) for i in range(len(doc))]
    gone = [set() for _ in texts]
    for at, (d, i) in enumerate(places):
        longest = 0
        for e, j in places[:at]:
            n = 0
            while i + n < len(lines[d]) and j + n < len(lines[e]) and lines[d][i + n][1] == lines[e][j + n][1]:
                n += 1
            longest = max(longest, n)
        if longest and sum(len(s.split()) for _, s in lines[d][i : i + longest]) >= min_words:
            gone[d].update(range(lines[d][i][0], lines[d][i + longest - 1][0] + 1))
    return [None if t is None else "\n".join(s for k, s in enumerate(t.split("\n")) if k not in g) for t, g in zip(texts, gone, strict=True)]


@pytest.mark.parametrize("min_words", [1, 6, 9])
def test_same_lines_go_as_by_plain_search(spark, min_words):
    draw = random.Random(min_words)
    # Made-up texts of few different lines, so that runs repeat and overlap, some in one text.
    stock = ["a", "b c", "d e f", "g", "", "  ", "h i j k"]
    texts = ["\n".join(draw.choice(stock) for _ in range(draw.randint(0, 14))) for _ in range(50)] + [None, "", "a\n" * 30]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, run int")
    got = {r.doc_id: r.text for r in remove_repeated_runs(docs, min_words).collect()}
    # Lines without words may stay between two deleted runs.
    assert [solid(got[i]) for i in range(len(texts))] == [solid(t) for t in plainly_removed(texts, min_words)]


def test_copies_vanish_and_odd_rows_stay(spark):
    long = "\n".join(f"line {i} of a passage" for i in range(20))
    rows = [(1, long), (2, long), (3, "own words\n" + long), (4, "short"), (5, None), (5, None), (6, ""), (None, long), (7, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.text) for r in drop_repeated_runs(docs).where("text is not null").collect())
    assert got == [(0, long), (1, long), (3, "own words"), (4, "short"), (6, ""), (7, "short")]
    assert drop_repeated_runs(docs).where("text is null").count() == 2
    assert drop_repeated_runs(docs.where("false")).count() == 0


def test_very_long_copies_go_too(spark):
    long = "\n".join(f"{i} {i % 7}" for i in range(60_000))
    docs = spark.createDataFrame([(1, long), (2, "own\n\n" + long + "\nlast")], "doc_id long, text string")
    got = {r.doc_id: (r.text, r["__lines"], r["__removed"]) for r in remove_repeated_runs(docs).collect()}
    assert got == {1: (long, 60_000, 0), 2: ("own\n\nlast", 60_003, 60_000)}
