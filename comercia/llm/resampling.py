"""Drawing documents that look like a target collection, by importance resampling.

Words are hashed into buckets. A bucket's gain is how much likelier it is in the target than
in the documents, and a document weighs the sum of its words' gains, taken from one array.
Seeded noise makes the highest scores a weighted draw without replacement. Where the draw ends
is found without sorting all scores: a quantile sketch brackets the place, exact counts of what
lies outside confirm the bracket or widen it, and only what lies inside is sorted.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged
from comercia.operators.ids import with_dense_ids

BUCKETS = 10_000
# A-Z become small; other ASCII characters than letters and digits become blanks.
FOLDED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


class Buckets(dict):
    """Buckets of features, found when first asked for."""

    def __init__(self, size: int, remembered: int = 1_000_000):
        self.size, self.remembered = size, remembered

    def __missing__(self, feature: bytes) -> int:
        if len(self) > self.remembered:
            self.clear()
        self[feature] = found = zlib.crc32(feature) % self.size
        return found

    def of(self, text: bytes | None, longest: int) -> tuple[int, np.ndarray]:
        """Number of words of a text, and the buckets of all runs of 1 to ``longest`` words."""
        words = (text or b"").translate(FOLDED).split()
        features = words + [b" ".join(words[i : i + k]) for k in range(2, longest + 1) for i in range(len(words) - k + 1)]
        return len(words), np.fromiter(map(self.__getitem__, features), np.int64, len(features))


def count_buckets(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall in each bucket. Tasks add up first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(known.of(text.as_py(), longest)[1], minlength=buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    binary = texts.select(F.col("text").cast("binary").alias("text"))
    found = binary.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"]] = found["n"]
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and in the documents."""
    size, s_all, t_all = len(raw), float(raw.sum()), float(target.sum())
    ratios = (target + 1.0) * (s_all + size) / ((raw + 1.0) * (t_all + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def noise(doc_id: int | None, seed: int) -> int:
    """Thousandths of a Gumbel-distributed number, the same for an id in every run."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_documents(docs: DataFrame, gains: np.ndarray, longest: int, seed: int) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` of every whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Buckets(len(shared.value))
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                n_words, found = known.of(text.as_py(), longest)
                weight = int(shared.value[found].sum())
                rows.append((doc_id, n_words, len(found), weight, weight + noise(doc_id, seed)))
            columns = zip(*rows, strict=True) if rows else [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    names = ["doc_id", "n_words", "n_features", "weight", "score"]
    binary = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return binary.mapInArrow(score, ", ".join(f"{name} long" for name in names))


# The order of the draw: high scores first, then small ids. The rest only parts repeated ids.
ORDER = ["__low", "doc_id", "weight", "n_features"]


def place_of(columns: list[Column]) -> Column:
    return F.struct(*[c.alias(f"c{i}") for i, c in enumerate(columns)])


def find_cutoff(rows: DataFrame, wanted: int, total: int, rows_per_range: int, width: float = 0.001) -> tuple:
    """Values of ``ORDER`` in the ``wanted``-th of ``total`` rows, from 1 on."""
    low = F.col("__low")
    while True:
        shares = [max(0.0, wanted / total - width), min(1.0, wanted / total + width)]
        start, end = rows.agg(F.percentile_approx("__low", F.array(*map(F.lit, shares)), F.lit(10_000))).first()[0]
        outside = rows.agg(F.count_if(low < start).alias("before"), F.count_if(low <= end).alias("through")).first()
        if outside["before"] < wanted <= outside["through"]:
            break
        width *= 8
    bracket = with_dense_ids(rows.where(low.between(start, end)), ORDER, "__nth", rows_per_range=rows_per_range)
    return bracket.where(F.col("__nth") == wanted - outside["before"]).select(*ORDER).first()


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    least_words: int = 20,
    longest: int = 1,
    buckets: int = BUCKETS,
    seed: int = 2024,
    rows_per_range: int = 20_000,
) -> DataFrame:
    """Return ``doc_id, n_features, weight, score, rank`` for each row of ``docs``.

    ``rank`` numbers the drawn documents by falling score, ties by id, and is null for the
    others. Drawn are ``percent`` of those with at least ``least_words`` words, rounded down.
    Features are all runs of 1 to ``longest`` words in either table's ``text``. A null text has
    none and weighs 0; rows without an id share one draw of noise and come before others in a
    tie. Repeated rows count each. Other columns are ignored, and an empty table stays empty.
    """
    gains = bucket_gains(count_buckets(docs, longest, buckets), count_buckets(target, longest, buckets))
    scored = staged(score_documents(docs, gains, longest, seed), "importance-scores")
    rows = scored.withColumn("__low", -F.col("score"))
    total = rows.where(F.col("n_words") >= least_words).count()
    wanted = total * percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    enough = F.col("n_words") >= least_words
    last = find_cutoff(rows.where(enough), wanted, total, rows_per_range)
    reached = place_of([F.col(c) for c in ORDER]) <= place_of([F.lit(v).cast("long") for v in last])
    drawn = with_dense_ids(rows.where(enough & reached), ORDER, "rank", rows_per_range=rows_per_range)
    # Rows equal in all of the order can reach past the number wanted.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).alias("rank")
    left = rows.where(~(enough & reached)).select(*result, F.lit(None).cast("long").alias("rank"))
    return drawn.select(*result, rank).unionByName(left)


def resample_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents' weights towards the benchmark, and the tenth that is drawn."""
    return resample(read_corpus(spark, root), read_corpus(spark, root, "benchmark"))
