"""Token counts and byte-pair encoding agree with the tokenizers library on whole texts."""

from __future__ import annotations

import os

import pytest
from tokenizers import Tokenizer

from comercia.llm.bpe import VOCABULARY, encode_documents, with_digests
from comercia.llm.common import tokenizer_file
from comercia.llm.token_counts import count_tokens

# Made-up texts with odd characters, repeats, special strings and long runs.
TEXTS = [
    None,
    "",
    " \t\n\x0b",
    "Hello wörld, it's 2024 and they'LL see… ΟΔΟΣ ΣΑΣ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> x",
    "é ́combining İstanbul ＦＵＬＬ  nbsp wide \x1cfs\x85nel",
    "漢字かな交じり文" * 40,
    "aaaa" * 300 + " " + "ab" * 50,
    "!!!### $$$ | | 💥💥 🇫🇷x",
    "The same words the same words " * 500,
    "Hello wörld, it's 2024 and they'LL see… ΟΔΟΣ ΣΑΣ",
]


@pytest.fixture(scope="module")
def path():
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, ids int")


@pytest.fixture(scope="module")
def expected(path):
    tokenizer = Tokenizer.from_file(path)
    return [tokenizer.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def test_counts_equal_the_library(docs, path, expected):
    for batch_bytes in (50, 1 << 20):
        rows = count_tokens(docs, path, limit=30, batch_bytes=batch_bytes, remembered=3).collect()
        got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows}
        assert got == {i: (len((t or "").encode()), len(e), len(e) > 30) for i, (t, e) in enumerate(zip(TEXTS, expected))}


def test_ids_and_decoded_text_equal_the_library(docs, path, expected):
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: (r.ids, r.decoded) for r in encode_documents(docs, path, batch_bytes=100, remembered=3).collect()}
    for i, ids in enumerate(expected):
        assert got[i] == (ids, tokenizer.decode(ids, skip_special_tokens=False)), TEXTS[i]


def test_whole_corpus(spark, small, path):
    tokenizer = Tokenizer.from_file(path)
    table = spark.read.parquet(os.path.join(small, "documents.parquet"))
    texts = {r.doc_id: r.text for r in table.collect()}
    want = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}
    assert {r.doc_id: r.ids for r in encode_documents(table, path).collect()} == want
    assert {r.doc_id: r.n_tokens for r in count_tokens(table, path).collect()} == {i: len(e) for i, e in want.items()}


def test_empty_table(docs, path):
    assert with_digests(encode_documents(docs.where("false"), path)).count() == 0
    assert count_tokens(docs.where("false"), path).count() == 0
