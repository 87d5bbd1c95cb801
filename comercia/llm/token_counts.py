"""Token counts of whole texts with a public tokenizer, in batches balanced by bytes.

The tokenizer drops white space and no token spans it, so every blank is a safe place
to split a text. Texts are split into words there, each distinct word of a batch is
encoded once, and only lengths leave the Arrow function.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import WORD, read_corpus, tokenizer_file

VOCABULARY = "word_bpe_49k.json"


def byte_batches(sized: Iterator[tuple[str, int]], most: int) -> Iterator[list[str]]:
    """Group items, given with their sizes, into lists of about ``most`` bytes."""
    held, total = [], 0
    for item, size in sized:
        held.append(item)
        total += size
        if total >= most:
            yield held
            held, total = [], 0
    if held:
        yield held


def _counter(path: str, batch_bytes: int, remembered: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        split = re.compile(WORD).findall
        known: dict[str, int] = {}
        for rows in batches:
            counts = []
            texts = ((t.as_py() or "", n.as_py()) for t, n in zip(rows["text"], rows["n_bytes"], strict=True))
            for batch in byte_batches(texts, batch_bytes):
                if len(known) > remembered:
                    known.clear()
                split_texts = [split(text) for text in batch]
                new = {word for text in split_texts for word in text if word not in known}
                for part in byte_batches(((word, len(word)) for word in new), batch_bytes):
                    known.update(zip(part, map(len, tokenizer.encode_batch_fast(part, add_special_tokens=False)), strict=True))
                counts += [sum(map(known.__getitem__, text)) for text in split_texts]
            yield pa.RecordBatch.from_arrays(
                [rows["doc_id"], rows["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    return count


def count_tokens(
    docs: DataFrame, path: str, limit: int = 2048, batch_bytes: int = 1 << 21, remembered: int = 500_000
) -> DataFrame:
    """Return ``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs``.

    ``path`` is a ``tokenizers`` file that every executor can open, of a kind whose
    tokens never span white space. ``remembered`` bounds the words a task keeps the
    lengths of. A null text counts as empty, with no tokens. Repeated rows are counted
    each, and columns other than ``doc_id`` and ``text`` are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    counted = rows.mapInArrow(
        _counter(path, batch_bytes, remembered), "doc_id long, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def count_tokens_job(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents, and which exceed a context of 2048 tokens."""
    return count_tokens(read_corpus(spark, root), tokenizer_file(VOCABULARY))
