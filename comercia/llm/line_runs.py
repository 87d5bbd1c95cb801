"""Removing later copies of repeated runs of lines.

A suffix is what follows a line of a document, up to its end. Prefix doubling names the
first 1, 2, 4, ... lines of every suffix, each name made of two of the level before, so
that suffixes with equal beginnings have equal names. Spark brings suffixes together by
the name of their first ``min_words`` words, in whole lines: these groups are the
intervals of the suffix array whose common prefix is that long. In each, all but the
first suffix begin with a later copy. Overlapping copies unite to the maximal runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import WORD, read_corpus, staged

MIX = np.uint64(0x9E3779B97F4A7C15)


def double_names(names: np.ndarray) -> list[np.ndarray]:
    """Names of the runs of 1, 2, 4, ... lines at each place where such a run fits."""
    levels = [names]
    while len(levels[-1]) > (step := 1 << (len(levels) - 1)):
        last = levels[-1]
        pair = (last[:-step] ^ (last[:-step] >> np.uint64(29))) * MIX + (last[step:] ^ (last[step:] >> np.uint64(31)))
        levels.append(pair * MIX ^ (pair >> np.uint64(32)))
    return levels


def name_runs(levels: list[np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A name for the lines from ``start`` to before ``end``, from two overlapping doubled runs."""
    length = end - start
    level = np.frexp(length)[1] - 1
    names = np.empty(len(start), dtype=np.uint64)
    for k in np.unique(level):
        at = level == k
        names[at] = levels[k][start[at]] * MIX ^ levels[k][end[at] - (1 << k)] * np.uint64(0x2545F4914F6CDD1D)
    return (names + length.astype(np.uint64)) * MIX


def shortest_runs(words: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The shortest runs of at least ``min_words`` words that begin or end at each line.

    A longer run is the union of the shortest ones in it.
    """
    sums = np.concatenate([[0], np.cumsum(words)])
    first = np.arange(len(words))
    ends = np.searchsorted(sums, sums[:-1] + min_words)
    starts = np.searchsorted(sums, sums[1:] - min_words, side="right") - 1
    fits, reaches = ends <= len(words), sums[1:] >= min_words
    width = len(words) + 1  # start and end as one number, which is quick to sort
    runs = np.unique(np.concatenate([first[fits] * width + ends[fits], starts[reaches] * width + first[reaches] + 1]))
    return runs // width, runs % width


def _run_lister(min_words: int):
    is_word = re.compile(WORD)

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, version, text in batch.itertuples(index=False):
                # Only lines with words count; their numbers are kept to delete by.
                lines = [(i, line, n) for i, line in enumerate(text.split("\n")) if (n := len(is_word.findall(line)))]
                if sum(n for _, _, n in lines) < min_words:
                    continue
                numbers = np.array([i for i, _, _ in lines])
                names = np.array([xxhash.xxh3_64_intdigest(line.encode()) for _, line, _ in lines], dtype=np.uint64)
                start, end = shortest_runs(np.array([n for _, _, n in lines]), min_words)
                run = name_runs(double_names(names), start, end).view(np.int64)
                found.append((run, np.full(len(run), doc_id), np.full(len(run), version), numbers[start], numbers[end - 1]))
            if found:
                columns = ("run", "doc_id", "version", "first", "last")
                yield pd.DataFrame({c: np.concatenate(parts) for c, parts in zip(columns, zip(*found, strict=True), strict=True)})

    return list_runs


def _version():
    """Tells rows of the same id but another text apart."""
    return F.xxhash64("text")


def later_copies(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, version, copies``: for each document, the line ranges that an earlier place holds too."""
    rows = docs.where("text is not null and doc_id is not null")
    runs = staged(
        rows.select(F.col("doc_id").cast("long"), _version().alias("version"), "text").mapInPandas(
            _run_lister(min_words), "run long, doc_id long, version long, first int, last int"
        ),
        "line-runs",
    )
    place = F.struct("doc_id", "version", "first")
    repeated = runs.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin < latest")
    return (
        runs.join(repeated.select("run", "origin"), "run")
        .where(place > F.col("origin"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set(F.struct("first", "last")).alias("copies"))
    )


def _without_ranges(texts: pd.Series, firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
    """Each text without the lines that its ranges cover, and how many those are.

    Ranges may overlap: how many cover a line is a running sum over their ends.
    """
    left, removed = [], []
    for text, first, last in zip(texts, firsts, lasts, strict=True):
        if text is None:
            left.append(None)
            removed.append(0)
            continue
        lines = text.split("\n")
        ends = np.bincount(first, minlength=len(lines) + 1) - np.bincount(last + 1, minlength=len(lines) + 1)
        gone = np.cumsum(ends)[:-1] > 0
        left.append("\n".join([line for line, covered in zip(lines, gone.tolist(), strict=True) if not covered]))
        removed.append(int(gone.sum()))
    return pd.DataFrame({"text": pd.Series(left, dtype=object), "removed": removed})


def remove_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The rows of ``docs`` with later copies of repeated line runs deleted from ``text``.

    A run counts if its lines hold at least ``min_words`` words; lines without words
    neither count nor part a run. The copy that stays is the first by document id, then
    by line. Adds ``__lines`` and ``__removed``, the numbers of lines before and deleted.
    Null and short texts stay as they are, and so do rows without an id. Rows equal in id
    and text are one document and lose the same lines.
    """
    copies = later_copies(docs, min_words).select(
        F.col("doc_id").alias("__id"), F.col("version").alias("__version"), F.col("copies").alias("__copies")
    )
    joined = docs.join(copies, (F.col("doc_id") == F.col("__id")) & (_version() == F.col("__version")), "left")
    cut = F.col("__copies").isNotNull()
    left = F.pandas_udf(_without_ranges, "text string, removed int")
    # Texts without copies don't go through Python.
    joined = joined.withColumn("__left", left(F.when(cut, F.col("text")), F.col("__copies.first"), F.col("__copies.last")))
    return joined.select(
        *[(F.when(cut, F.col("__left.text")).otherwise(F.col("text")).alias("text") if c == "text" else F.col(f"`{c}`")) for c in docs.columns],
        F.size(F.split("text", "\n", -1)).alias("__lines"),
        F.when(cut, F.col("__left.removed")).otherwise(0).alias("__removed"),
    )


def drop_repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` without later copies of line runs, and without documents that were nothing else."""
    left = remove_repeated_runs(docs, min_words).where(~((F.col("__removed") > 0) & ~F.col("text").rlike(WORD)))
    return left.drop("__lines", "__removed")


def remove_repeated_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """All documents without later copies of line runs of 50 words or more, and how many lines each lost."""
    return remove_repeated_runs(read_corpus(spark, root)).select(
        "doc_id", "text", F.col("__lines").alias("n_lines"), F.col("__removed").alias("n_removed")
    )
