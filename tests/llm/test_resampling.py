"""Importance resampling against a plain calculation over all rows."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from comercia.llm.resampling import find_cutoff, resample

UPPER = {c: c + 32 for c in range(65, 91)}


def features(text: str | None, longest: int) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(UPPER))
    runs = [" ".join(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(docs: list[tuple], target: list[str | None], longest: int = 1) -> set[tuple]:
    found = [(doc_id, *features(text, longest)) for doc_id, text in docs]
    s = Counter(b for _, _, buckets in found for b in buckets)
    t = Counter(b for text in target for b in features(text, longest)[1])
    sizes = [sum(c.values()) + 10_000 for c in (s, t)]
    gain = {b: math.floor(1000 * math.log((t[b] + 1) * sizes[0] / ((s[b] + 1) * sizes[1]))) for b in s}
    rows = []
    for doc_id, n_words, buckets in found:
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain.__getitem__, buckets))
        rows.append((doc_id, n_words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(able[: len(able) // 10])}
    return {(r[0], *r[2:], rank.get(r[0])) for r in rows}


def test_whole_corpus(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet"))
    target = spark.read.parquet(os.path.join(small, "benchmark.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.collect()]
    texts = [r.text for r in target.collect()]
    for longest in (1, 2):
        got = resample(docs, target, longest=longest, rows_per_range=3).collect()
        assert {tuple(r) for r in got} == expected(rows, texts, longest) and len(got) == len(rows)


def test_odd_rows(spark):
    # Made-up rows: null and empty texts, odd characters, a long text, columns with clashing names.
    texts = [None, "", "É1 x_Y-z\x00" * 9, "short", "long words " * 20_000, "漢字   two"] * 20
    docs = spark.createDataFrame([(i, t, "rank") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    target = spark.createDataFrame([("long words",), (None,)], "text string")
    got = resample(docs, target, rows_per_range=5).collect()
    assert {tuple(r) for r in got} == expected(list(enumerate(texts)), ["long words", None])
    assert resample(docs.where("false"), target).count() == 0
    repeated = docs.where("doc_id in (2, 4)").withColumn("doc_id", F.lit(None).cast("long"))
    for _ in range(5):
        repeated = repeated.union(repeated)
    rows = resample(repeated, target.where("false"), rows_per_range=5).collect()
    assert len(rows) == 64 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3, 4, 5, 6]


def test_cutoff_among_many_equal_scores(spark):
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.col("id") % 50).otherwise(7).alias("__low"),
        F.col("id").alias("doc_id"), F.lit(0).alias("weight"), F.lit(0).alias("n_features"),
    )
    ordered = sorted((r["__low"], r["doc_id"]) for r in rows.collect())
    for wanted in (1, 50, 700, 2500, 4999, 5000):
        assert tuple(find_cutoff(rows, wanted, 5000, 100, width=1e-9))[:2] == ordered[wanted - 1]
