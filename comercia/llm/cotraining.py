"""A quality classifier co-trained on two views of a document.

One classifier sees what a text is made of, the other only its metadata: source,
language and stated length. Both start from the labelled documents. In each round each
view labels the unlabelled documents it is sure of, and the other view learns from them.
The two calibrated views are then combined, and score every document.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged, training_row
from comercia.llm.logistic import Examples, add_up, fit_by_sums, squash
from comercia.llm.quality_rules import CHAR_BINS, WORD_BINS, measure

FOLDS, HELD_OUT = 5, 0
SLOTS = 16
VIEWS = ("content", "metadata")


def with_views(docs: DataFrame) -> DataFrame:
    """``doc_id, content, metadata``: the two views of each document as arrays of numbers."""
    per_word = lambda c: F.col(c) / F.greatest("n_words", F.lit(1))
    content = [
        F.log1p("n_words"),
        per_word("word_chars"),
        per_word("n_symbols"),
        per_word("n_repeat_words"),
        F.log1p("n_dup_lines"),
        *[F.col(f"chars.{b}") for b in CHAR_BINS],
        *[F.col(f"kinds.{b}") for b in WORD_BINS],
    ]
    slot = {c: F.crc32(F.coalesce(F.col(c).cast("string"), F.lit("")).cast("binary")) % SLOTS for c in ("source", "lang")}
    metadata = [
        F.log1p(F.greatest(F.coalesce("n_chars", F.lit(0)), F.lit(0))),
        *[(slot[c] == i).cast("int") for c in slot for i in range(SLOTS)],
    ]
    numbers = lambda columns: F.array(*[c.cast("double") for c in columns])
    return measure(docs, "source", "n_chars").select("doc_id", numbers(content).alias("content"), numbers(metadata).alias("metadata"))


def _numbers(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """An array column of equal lengths as a matrix."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _moments(batch: pa.RecordBatch) -> np.ndarray:
    x = np.hstack([_numbers(batch, v) for v in VIEWS])
    return np.concatenate([[len(x)], x.sum(axis=0), (x * x).sum(axis=0)])


class CoTrained:
    """Two classifiers that taught each other, and the weights that combine them.

    ``rows`` has both views, ``quality`` (null for unlabelled documents) and ``calibrates``,
    which marks the labels that only the combination learns from. Every row takes part: all
    fits add up sums over the whole table in Spark.
    """

    def __init__(self, rows: DataFrame, rounds: int, sure: float):
        sums = add_up(rows, _moments)
        mean, square = np.split(sums[1:] / sums[0], 2)
        self.mean, self.scale = mean, np.sqrt(np.maximum(square - mean**2, 0)) + 1e-9
        sizes = [len(row) for row in rows.select(*VIEWS).first()]
        known = rows.where("quality is not null and not calibrates")
        lessons = rows.where("quality is null or not calibrates")
        self.models = fit_by_sums(known, self._lessons(None, sure), [np.zeros(n + 1) for n in sizes], steps=12)
        for _ in range(rounds):
            self.models = fit_by_sums(lessons, self._lessons(self.models, sure), self.models, steps=3)
        checks = rows.where("quality is not null and calibrates")
        labelled = lambda batch: [(self._logits(batch), _quality(batch), np.ones(batch.num_rows))]
        (self.combined,) = fit_by_sums(checks, labelled, [np.zeros(len(VIEWS) + 1)], steps=12)

    def _inputs(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        """Each view standardised, with a column of ones."""
        views, at = [], 0
        for v in VIEWS:
            x = _numbers(batch, v)
            part = slice(at, at := at + x.shape[1])
            x = np.clip((x - self.mean[part]) / self.scale[part], -20, 20)
            views.append(np.hstack([x, np.ones((len(x), 1))]))
        return views

    def _lessons(self, teachers: list[np.ndarray] | None, sure: float) -> Callable[[pa.RecordBatch], list[Examples]]:
        """What each view learns from: labels, and documents that the other view is sure of."""

        def examples(batch: pa.RecordBatch) -> list[Examples]:
            inputs, truth = self._inputs(batch), _quality(batch)
            found = []
            for view, x in enumerate(inputs):
                labels, counts = np.nan_to_num(truth), (~np.isnan(truth)).astype(float)
                if teachers:
                    other = squash(inputs[1 - view] @ teachers[1 - view])
                    taught = np.isnan(truth) & ((other >= sure) | (other <= 1 - sure))
                    labels[taught], counts[taught] = other[taught] >= 0.5, 1.0
                found.append((x, labels, counts))
            return found

        return examples

    def _logits(self, batch: pa.RecordBatch) -> np.ndarray:
        logits = [np.clip(x @ w, -12, 12) for x, w in zip(self._inputs(batch), self.models, strict=True)]
        return np.column_stack([*logits, np.ones(batch.num_rows)])

    def score(self, batch: pa.RecordBatch) -> np.ndarray:
        return squash(self._logits(batch) @ self.combined)


def _quality(batch: pa.RecordBatch) -> np.ndarray:
    """The labels of a batch, NaN where there is none."""
    return batch.column("quality").to_numpy(zero_copy_only=False).astype(float)


def score_quality(docs: DataFrame, labels: DataFrame, rounds: int = 4, sure: float = 0.98) -> DataFrame:
    """Return ``doc_id, held_out, score, kept`` for each row of ``docs``.

    ``score`` is the probability of quality 1, and documents of 0.5 or more are kept. The
    classifiers learn from all documents, labelled or not, but for the held-out fifth. A
    quarter of the labels is set aside to weigh the two views. A null text has no words.
    Without labels of both kinds in both parts there is nothing to learn: the score is null
    and every document is kept. Repeated rows are scored alike; other columns are ignored.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("quality").cast("double").alias("quality"))
    )
    viewed = staged(
        with_views(docs)
        .join(known, "doc_id", "left")
        .withColumn("held_out", ~training_row("doc_id", FOLDS, HELD_OUT))
        .withColumn("calibrates", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0),
        "quality-views",
    )
    fit = viewed.where("not held_out")
    kinds = fit.where("quality is not null").select("calibrates", "quality").distinct().count()
    if kinds < 4:
        return viewed.select("doc_id", "held_out", F.lit(None).cast("double").alias("score"), F.lit(True).alias("kept"))
    model = CoTrained(fit.select(*VIEWS, "quality", "calibrates"), rounds, sure)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = [batch.column("doc_id"), batch.column("held_out"), pa.array(model.score(batch))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "held_out", "score"])

    scored = viewed.select("doc_id", "held_out", *VIEWS).mapInArrow(score, "doc_id long, held_out boolean, score double")
    return scored.withColumn("kept", F.col("score") >= 0.5)


def score_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents by two co-trained views, learned from the labelled ones."""
    return score_quality(read_corpus(spark, root), read_corpus(spark, root, "labels"))
