"""Logistic regression: in numpy on a bounded number of rows, or by sums over a whole table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Inputs with a last column of ones, labels, and how many rows each row stands for.
Examples = tuple[np.ndarray, np.ndarray, np.ndarray]


def squash(z: np.ndarray) -> np.ndarray:
    """Probabilities from logits."""
    return 1 / (1 + np.exp(-np.clip(z, -35, 35)))


class Logistic:
    """Weights over standardised features; ``score`` gives the probability of label 1.

    ``counts`` tells how many rows each row stands for, by default one.
    """

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, ridge: float = 1e-3, steps: int = 25, counts: np.ndarray | None = None
    ):
        counts = np.ones(len(features)) if counts is None else counts / counts.mean()
        self.mean = features.mean(axis=0)
        self.scale = features.std(axis=0) + 1e-9
        x = self._inputs(features)
        self.weights = np.zeros(x.shape[1])
        keep_small = np.full(x.shape[1], ridge * len(x))
        keep_small[-1] = 1e-6
        for _ in range(steps):  # Newton's method; the ridge keeps it finite when a line parts the labels
            p = squash(x @ self.weights)
            slope = x.T @ (counts * (labels - p)) - keep_small * self.weights
            bend = (x * (counts * p * (1 - p))[:, None]).T @ x + np.diag(keep_small)
            self.weights += np.clip(np.linalg.solve(bend, slope), -4, 4)

    def _inputs(self, features: np.ndarray) -> np.ndarray:
        x = np.clip((features - self.mean) / self.scale, -20, 20)
        return np.hstack([x, np.ones((len(x), 1))])

    def logit(self, features: np.ndarray) -> np.ndarray:
        return self._inputs(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        return squash(self.logit(features))


def add_up(table: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum of ``measure`` over all batches of ``table``; empty for an empty table.

    Tasks send one partial sum each, and Spark adds those up slot by slot, so the driver
    gets one number a slot however many tasks there are.
    """

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(batch)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"slot": np.arange(len(total), dtype=np.int32), "value": total})

    sums = table.mapInArrow(partial, "slot int, value double").groupBy("slot").agg(F.sum("value").alias("value"))
    return sums.toPandas().sort_values("slot")["value"].to_numpy()


def fit_by_sums(
    table: DataFrame,
    examples: Callable[[pa.RecordBatch], list[Examples]],
    weights: list[np.ndarray],
    steps: int,
    ridge: float = 1e-3,
    close: float = 1e-2,
) -> list[np.ndarray]:
    """Weights of several logistic models, fitted to all rows of ``table`` at once.

    ``examples`` gives each model's rows of a batch. Newton's method starts from ``weights``
    and ends when no weight moves by more than ``close``, or after so many ``steps``. Each
    step is one pass that adds up slopes and curvatures in Spark.
    """
    for _ in range(steps):
        now = weights

        def measure(batch: pa.RecordBatch, now: list[np.ndarray] = now) -> np.ndarray:
            parts = []
            for (x, labels, counts), w in zip(examples(batch), now, strict=True):
                p = squash(x @ w)
                parts += [[counts.sum()], x.T @ (counts * (labels - p)), ((x * (counts * p * (1 - p))[:, None]).T @ x).ravel()]
            return np.concatenate(parts)

        sums, weights, at = add_up(table, measure), [], 0
        for w in now:
            size = len(w)
            keep_small = np.full(size, ridge * max(sums[at], 1.0))
            keep_small[-1] = 1e-6
            slope = sums[at + 1 : at + 1 + size] - keep_small * w
            bend = sums[at + 1 + size : (at := at + 1 + size + size * size)].reshape(size, size) + np.diag(keep_small)
            weights.append(w + np.clip(np.linalg.solve(bend, slope), -4, 4))
        if max(np.abs(new - old).max() for new, old in zip(weights, now, strict=True)) <= close:
            break
    return weights
