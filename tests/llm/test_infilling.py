"""Fill-in-the-middle texts: cuts equal a plain count over the units, and texts come back."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np

from comercia.llm.infilling import SkipList, fill_in_middle, restore_text, unit_widths

# Made-up texts with odd characters, markers and broken markers.
TEXTS = [None, "", "a", "Hello, wörld! 💥💥 x1y2", "a <S> marker", "<P", "<S<M", "S>M>P>" * 9, "\n\t\x00é́ " * 50, "word " * 3000, "漢字" * 700, "<<<>>>"]


def expected(doc_id, text: str | None) -> tuple:
    text = text or ""
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:first], units[first:second], units[second:]))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return len(units), "plain", None, None, text
    if h4 % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(docs) -> set[str]:
    made = fill_in_middle(docs)
    texts = {r.doc_id: r.text for r in docs.collect()}
    rows = made.withColumn("restored", restore_text(made["output"], made["form"])).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == expected(r.doc_id, texts[r.doc_id]), r.doc_id
        assert r.restored == (texts[r.doc_id] or "")
    return {r.form for r in rows}


def test_descents_equal_plain_sums():
    draw = np.random.default_rng(5)
    for size in (0, 1, 2, 15, 16, 17, 500, 4000):
        widths = draw.integers(1, 30, size)
        units = SkipList(widths, draw)
        sums = np.concatenate([[0], np.cumsum(widths)])
        assert [units.code_points_before(k) for k in range(size + 1)] == sums.tolist()
    assert unit_widths("ab1 Cd\n").tolist() == [2, 1, 1, 2, 1]


def test_odd_texts_and_clashing_columns(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "clash", 1) for i in range(240)] + [(None, "no id here", "x", 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, cut int")
    assert check(docs) == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0
    assert fill_in_middle(docs.union(docs)).distinct().count() == docs.count()


def test_whole_corpus(spark, small):
    check(spark.read.parquet(os.path.join(small, "documents.parquet")))
