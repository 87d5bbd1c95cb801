"""Components equal those of comparing every pair of sets."""

from __future__ import annotations

import random

import pytest

from comercia.llm import ngram_join
from comercia.llm.components import connected_components
from comercia.llm.ngram_join import keep_one_of_each, near_duplicates


def plain_set(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_components(texts: dict[int, str | None]) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t) for i, t in texts.items()}
    part = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= 75 * len(sets[a] | sets[b]) and part[a] != part[b]:
                low, high = sorted((part[a], part[b]))
                part = {i: low if p == high else p for i, p in part.items()}
    return {i: (len(sets[i]), part[i]) for i in sets}


def edited(words: list[str], edits: int, draw: random.Random) -> list[str]:
    words = list(words)
    for _ in range(edits):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return words


@pytest.mark.parametrize("block", [400, 400_000])
def test_components_equal_plain_comparison(spark, monkeypatch, block):
    monkeypatch.setattr(ngram_join, "BLOCK", block)
    draw = random.Random(block)
    # Made-up texts: families of edited copies around the threshold, some with a passage all share.
    passage = [f"p{i}" for i in range(30)]
    texts = []
    for family in range(25):
        base = [f"w{draw.randrange(4000)}" for _ in range(draw.choice([3, 4, 5, 6, 12, 40, 90]))]
        for _ in range(draw.randint(1, 9)):
            texts.append(" ".join(edited(base, draw.randint(0, 1 + len(base) // 25), draw) + (passage if family % 3 == 0 else [])))
    base = [f"z{i}" for i in range(60)]
    texts += [" ".join(edited(base, draw.randint(0, 3), draw)) for _ in range(60)]
    texts += [None, "", " \n", "A b", "a B", "one two three four five", "é É", "é é"] + ["same text again and again"] * 5
    draw.shuffle(texts)
    docs = spark.createDataFrame([(7 * i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n int")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == plain_components({7 * i: t for i, t in enumerate(texts)})


def test_pairs_with_more_left_after_the_smaller_prefix_are_linked(spark):
    # Made-up pairs of 19 and 20 words: 15 and 16 shingles, 14 of them shared.
    rows = []
    for i in range(300):
        words = [f"v{i}x{k}" for k in range(18)]
        rows += [(2 * i, " ".join([*words, "a"])), (2 * i + 1, " ".join([*words, "b", "c"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (15 + i % 2, i - i % 2) for i in range(600)}


def test_one_of_each_stays(spark):
    rows = [(5, "a b c d e f"), (3, "a b c d e f"), (9, "a b c d e f"), (1, "x y"), (2, None), (4, ""), (None, "x y"), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id or 0 for r in keep_one_of_each(docs).collect()) == [0, 0, 1, 2, 3, 4]
    assert near_duplicates(docs.where("false")).count() == 0


def test_long_paths_become_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100), (101, 102), (102, 101), (200, 40)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(41)}, 200: 0, 101: 101, 102: 101}
