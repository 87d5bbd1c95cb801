"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary documents.

A model gives a word the share of distinct words that follow it in its class, so a
passage copied many times counts once. It backs off from words to their stems (first
letters), and spreads what discounting frees by counts shared between the classes: a
rare expression is as likely in both unless its stem says otherwise. A document is
judged by how much likelier its expressions are under the toxic model, over a margin and
normalised by length, and by the strongest two of them.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged, training_row
from comercia.llm.logistic import Logistic

FOLDS, HELD_OUT, CALIBRATION = 5, 0, 1
EXPRESSION = r"[^\W\d_]+"
EVIDENCE = "doc_id long, held_out boolean, evidence double, strongest double"


def fold(doc_id: str = "doc_id") -> Column:
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % FOLDS


def sample_labels(labels: DataFrame, toxic_rows: int, ordinary_rows: int) -> DataFrame:
    """Labelled ids for learning, at most so many of each class, the same in every run.

    ``stands_for`` is the number of labelled ids of its class for each one taken.
    """
    usable = (
        labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & training_row("doc_id", FOLDS, HELD_OUT))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sizes = {r["toxic"]: r["count"] for r in usable.groupBy("toxic").count().collect()}
    parts = [
        usable.where(F.col("toxic") == toxic)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
        .withColumn("stands_for", F.lit(max(1.0, sizes.get(toxic, 0) / rows)))
        for toxic, rows in ((1, toxic_rows), (0, ordinary_rows))
    ]
    return parts[0].unionByName(parts[1])


def continuation_counts(sample: DataFrame) -> DataFrame:
    """``word, ordinary, toxic``: distinct words that follow each word, by class."""
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.transform(F.col("t"), lambda w, i: F.struct(w.alias("word"), F.coalesce(F.get("t", i + 1), F.lit("")).alias("next")))
    return (
        sample.select("toxic", tokens.alias("t"))
        .select("toxic", F.explode(pairs).alias("p"))
        .groupBy("toxic", "p.word", "p.next")
        .agg(F.lit(1).alias("one"))
        .groupBy("word")
        .agg(F.count_if(F.col("toxic") == 0).alias("ordinary"), F.count_if(F.col("toxic") == 1).alias("toxic"))
    )


def likelihood_ratios(
    counts: DataFrame, stem: int, margin: float, discount: float = 0.75, shared: float = 4.0, least: int = 3
) -> tuple[dict[str, float], dict[str, float]] | None:
    """How much likelier words, and stems of words too rare to judge, are if toxic: log ratios over ``margin``.

    Words left out of the first table have the value of their stem, stems left out of
    the second have none. Only what is in the tables reaches the driver. None if a class has no
    words.
    """
    classes = ("ordinary", "toxic")
    words = counts.withColumn("stem", F.substring("word", 1, stem))
    stems = words.groupBy("stem").agg(*[F.sum(c).alias(f"stem_{c}") for c in classes])
    sums = [F.coalesce(F.sum(f"stem_{c}"), F.lit(0)).alias(c) for c in classes]
    total = stems.agg(*sums, *[F.count_if(F.col(f"stem_{c}") > 0).alias(f"kinds_{c}") for c in classes]).first()
    if not (total["ordinary"] and total["toxic"]):
        return None
    pool = F.col("stem_ordinary") + F.col("stem_toxic")

    def of_class(c: str) -> Column:
        freed = discount * total[f"kinds_{c}"] / total[c]
        return F.greatest(F.col(f"stem_{c}") - discount, F.lit(0.0)) / total[c] + freed * pool / (total["ordinary"] + total["toxic"])

    def inside_stem(c: str) -> Column:
        kept = F.greatest(F.col(c) - discount, F.lit(0.0))
        share = (F.col("ordinary") + F.col("toxic")) / pool
        return (kept + (F.col(c) - kept + shared) * share) / (F.col(f"stem_{c}") + shared)

    stems = stems.withColumn("of_stem", F.ln(of_class("toxic") / of_class("ordinary")))
    excess = F.greatest(F.col("of_stem") + F.ln(inside_stem("toxic") / inside_stem("ordinary")) - margin, F.lit(0.0))
    common = words.where(F.col("ordinary") + F.col("toxic") >= least).join(stems, "stem")
    judged = common.select("word", excess.alias("value"), "of_stem").where((F.col("value") > 0) | (F.col("of_stem") > margin)).toPandas()
    strong = stems.where(F.col("of_stem") > margin).select("stem", F.col("of_stem") - margin).toPandas()
    return dict(judged[["word", "value"]].itertuples(index=False, name=None)), dict(strong.itertuples(index=False, name=None))


def gather_evidence(docs: DataFrame, tables, stem: int) -> DataFrame:
    """``evidence`` and ``strongest`` of every whole text, from broadcast likelihood ratios."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        by_word, by_stem = tables.value
        expressions = re.compile(EXPRESSION).findall
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = expressions(text.lower())
                values = [v for w in words if (v := by_word.get(w, by_stem.get(w[:stem], 0.0)))]
                found.append((sum(values) / math.sqrt(len(words) or 1), sum(heapq.nlargest(2, values))))
            evidence, strongest = zip(*found, strict=True) if found else ((), ())
            yield batch[["doc_id", "held_out"]].assign(evidence=evidence, strongest=strongest)

    rows = docs.select(
        F.col("doc_id").cast("long"), (fold() == HELD_OUT).alias("held_out"), F.coalesce("text", F.lit("")).alias("text")
    )
    return rows.mapInPandas(measure, EVIDENCE)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    toxic_rows: int = 8_000,
    ordinary_rows: int = 16_000,
    stem: int = 4,
    margin: float = 1.0,
) -> DataFrame:
    """Return ``doc_id, held_out, score, predicted`` for each row of ``docs``.

    Only texts are scored; labels only teach. The models learn from at most ``toxic_rows``
    and ``ordinary_rows`` labelled documents outside the held-out fifth. A quarter of them
    is kept from the counts and calibrates the score, each class weighing as much as it does
    among all labels. Null and empty texts have no
    evidence and get the score of that. If either class has no labelled document, every
    score is 0. Repeated rows are scored alike; other columns are ignored.
    """
    spark = docs.sparkSession
    known = sample_labels(labels, toxic_rows, ordinary_rows)
    sample = staged(
        docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").where("text is not null"), "toxicity-sample"
    )
    counts = staged(continuation_counts(sample.where(fold() != CALIBRATION)), "continuation-counts")
    ratios = likelihood_ratios(counts, stem, margin)
    if ratios is None:
        return docs.select(
            F.col("doc_id").cast("long"), (fold() == HELD_OUT).alias("held_out"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted")
        )
    tables = spark.sparkContext.broadcast(ratios)
    # In tiny tables the calibration rows may lack a class; then all rows calibrate.
    seen = gather_evidence(sample, tables, stem).join(sample.select("doc_id", "toxic", "stands_for"), "doc_id")
    rows = seen.withColumn("calibrates", fold() == CALIBRATION).drop("doc_id", "held_out").toPandas()
    if rows[rows["calibrates"]]["toxic"].nunique() == 2:
        rows = rows[rows["calibrates"]]
    features = ["evidence", "strongest"]
    model = Logistic(rows[features].to_numpy(), rows["toxic"].to_numpy(), counts=rows["stands_for"].to_numpy())
    logit = F.lit(float(model.weights[-1]))
    for name, mean, scale, weight in zip(features, model.mean, model.scale, model.weights, strict=False):
        logit += (F.col(name) - float(mean)) / float(scale) * float(weight)
    return gather_evidence(docs, tables, stem).select(
        "doc_id", "held_out", (1 / (1 + F.exp(-logit))).alias("score"), (logit >= 0).cast("int").alias("predicted")
    )


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted toxic, with their columns."""
    toxic = score_toxicity(docs, labels).where("predicted = 1").select(F.col("doc_id").alias("__toxic")).distinct()
    return docs.join(toxic, F.col("doc_id") == F.col("__toxic"), "left_anti")


def score_toxicity_job(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of all documents, learned from the labelled ones."""
    return score_toxicity(read_corpus(spark, root), read_corpus(spark, root, "labels"))
