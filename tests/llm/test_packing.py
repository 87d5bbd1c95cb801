"""Packing: whole documents come back, sequences are as few as search by brute force finds."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from comercia.llm.bpe import VOCABULARY
from comercia.llm.common import tokenizer_file
from comercia.llm.packing import Plan, cut_into_pieces, join_sequences, pack

# Made-up texts with odd characters, special strings and lengths around a small capacity.
TEXTS = [None, "", " \t\n", "Hello wörld, it's 2024!", "they'LL<|endoftext|>see \x01\x1c… ΟΔΟΣ", "x y z w", "漢字" * 9, "a b " * 40, "x y z w", "don't 's --'s #$%"]


def fewest(lengths: list[int], capacity: int) -> int:
    """The least number of sequences, trying every place for each piece."""
    best = len(lengths)

    def place(at: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best and at < len(lengths):
            return
        if at == len(lengths):
            best = min(best, len(rooms))
            return
        for room in set(rooms):
            if room >= lengths[at]:
                rest = list(rooms)
                rest[rest.index(room)] -= lengths[at]
                place(at + 1, tuple(rest))
        place(at + 1, (*rooms, capacity - lengths[at]))

    place(0, ())
    return best


def test_dominant_sets_cost_no_sequence_and_best_fit_stays_near():
    draw = random.Random(3)
    worse = 0
    for _ in range(400):
        capacity = draw.choice([7, 12, 20])
        lengths = sorted((draw.randint(1, capacity) for _ in range(draw.randint(1, 8))), reverse=True)
        plan = Plan(Counter(lengths), capacity)
        plan.fix_dominant()
        fixed = sum(times for _, times in plan.fillings)
        rest = [n for n in range(capacity, 0, -1) for _ in range(plan.left[n])]
        assert fixed + fewest(rest, capacity) == fewest(lengths, capacity), lengths
        plan.fix_best()
        assert all(sum(filling) <= capacity for filling, _ in plan.fillings)
        assert Counter(n for filling, times in plan.fillings for n in filling * times) == Counter(lengths)
        worse += sum(times for _, times in plan.fillings) - fewest(lengths, capacity)
    assert worse <= 4


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(VOCABULARY)


def check_packing(rows, capacity: int) -> int:
    """Sequences are gapless and within capacity; returns how many there are."""
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_pieces_make_up_the_library_s_ids(spark, path):
    tokenizer = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 7, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, piece int, length string")
    pieces = cut_into_pieces(docs, path, capacity=16, remembered=3)
    packed = pack(pieces, ["doc_id", "piece"], capacity=16, rows_per_range=4)
    rows = packed.collect()
    check_packing(rows, 16)
    sequences = {r.sequence_id: np.frombuffer(r.ids, "<u4").tolist() for r in join_sequences(packed).collect()}
    for i, text in enumerate(TEXTS):
        own = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = [n for r in own for n in sequences[r.sequence_id][r.offset : r.offset + r.length]]
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], text
        assert [r.start for r in own] == list(range(0, len(ids), 16)) and [r.piece for r in own] == list(range(len(own)))


def test_whole_corpus(spark, small, path):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    tokenizer = Tokenizer.from_file(path)
    want = {r.doc_id: len(tokenizer.encode(r.text or "", add_special_tokens=False).ids) + 1 for r in docs.collect()}
    rows = pack(cut_into_pieces(docs, path).drop("ids"), ["doc_id", "piece"]).collect()
    found = Counter()
    for r in rows:
        found[r.doc_id] += r.length
    assert found == want
    assert check_packing(rows, 4096) <= -(-sum(want.values()) // 4096) + 1


def test_repeated_rows_and_empty_table(spark, path):
    pieces = spark.createDataFrame([(1, 0, 5)] * 7 + [(None, None, 16)], "doc_id long, piece int, length long")
    rows = pack(pieces, ["doc_id", "piece"], capacity=16, rows_per_range=3).collect()
    assert check_packing(rows, 16) == 4 and len(rows) == 8
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert pack(cut_into_pieces(docs, path), ["doc_id", "piece"]).where(F.lit(True)).count() == 0
