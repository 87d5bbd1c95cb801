"""Base measures equal a plain count; verdicts separate prose from junk."""

from __future__ import annotations

import random
import re
from collections import Counter

from comercia.llm.quality_rules import judge_documents


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(8)}
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_measures_equal_plain_counts(spark):
    draw = random.Random(5)
    # Made-up texts over a small vocabulary, so that windows and lines repeat.
    texts = [
        "".join(draw.choice(["ab", "c", "é#", "💥", "<|"]) + draw.choice([" ", "\n", "\t", "  ", "\x0b"]) for _ in range(n))
        for n in range(0, 60, 3)
        for _ in range(4)
    ]
    texts += [None, "", " \n ", "a b c d e f g h " * 300, "a b c d e f g h a b c d e f g h", "x\n\nx\n \n \nx"]
    docs = spark.createDataFrame([(i, t, None, 1) for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words int")
    for r in judge_documents(docs).collect():
        want = plain_measures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(texts[r.doc_id])
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        assert not (r.base_failed and r.kept)


def test_prose_stays_and_junk_goes(spark):
    draw = random.Random(1)
    # Made-up prose: frequent words among rare ones; junk loses the frequent words or shouts.
    rare = ["".join(draw.choice("aeioulnrst") for _ in range(6)) for _ in range(400)]
    def prose() -> str:
        return " ".join(draw.choice(["the", "of", "and", draw.choice(rare), draw.choice(rare)]) for _ in range(120)) + "."

    rows = [(i, prose(), "en") for i in range(40)]
    rows += [(100 + i, " | ".join(draw.choice(rare) for _ in range(90)), "en") for i in range(4)]
    rows += [(200 + i, prose().upper().replace(" ", "!! "), "en") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in judge_documents(docs).where("kept").collect()} == set(range(40))
    assert judge_documents(docs.where("false")).count() == 0
