"""Mixing sources to target weights by weighted fair queueing.

Each source's documents are shuffled by a hash and queued, and the queue can be
played several times. A document's virtual finish time is the number of words its
source has served when it is through, divided by the source's weight. In the order
of these times the sources advance in proportion to their weights, and a source
that has played its last pass leaves its share to the others. The mix is this order
cut where the words served reach the budget. That point follows from the sources'
sizes alone, so the cut needs no global sort; only the emitted texts are sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comercia.llm.common import WORD, read_corpus, staged

WEIGHTS = (3.0, 1.0, 2.0)
# A source's queue is summed in 2^12 hash ranges, so no task ranks a whole source.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, passes: int) -> DataFrame:
    """Add ``weight``, ``target`` and ``level``, the virtual time of the cut, to (key, source_size).

    ``sizes`` has one row per source. Sources take the weights in turn, by code point
    and with null last. Together they get ``share`` times all words, by weight, but
    none more than ``passes`` times its own; what a source cannot use goes to the rest.
    """
    nth = F.row_number().over(Window.orderBy((F.col("key") == "").asc(), "key"))
    queue = Window.orderBy("used_up", "key")
    spent = F.coalesce(F.sum("most").over(queue.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(queue.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy(F.lit(1))
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (nth - 1) % len(weights) + 1))
        .withColumn("most", F.col("source_size") * float(passes))
        .withColumn("used_up", F.col("most") / F.col("weight"))
        .withColumn("reach", (F.sum("source_size").over(everything) * share - spent) / open_weight)
        # Words served by a time are the least of these lines, so the budget is met at the latest one.
        .withColumn("level", F.max("reach").over(everything))
        .withColumn("target", F.least("most", F.col("weight") * F.col("level")))
        .select("key", "source_size", "weight", "target", "level")
    )


def schedule(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    share: float = 1.5,
    passes: int = 2,
    seed: int = 17,
) -> DataFrame:
    """Decide how often the mix plays each document.

    Returns one row per document: ``doc_id, order_key, size, source_size, weight,
    target, finish`` (virtual finish time in the first pass) and ``plays``. Documents
    are taken whole; the one at the cut is taken if more than half of it lies before
    the cut. A null text has no words and is not played. A null source is a source of
    its own. Rows equal in all of id, source and text share one place in the queue and
    are taken together. An empty table gives an empty result.
    """
    sized = staged(
        docs.select(
            "doc_id",
            F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("key"),
            order_key(seed).alias("order_key"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    ).withColumn("range", F.shiftright("order_key", 64 - RANGE_BITS))
    ranges = sized.groupBy("key", "range").agg(F.sum("size").alias("words"))
    sources = source_targets(ranges.groupBy("key").agg(F.sum("words").alias("source_size")), weights, share, passes)
    before = Window.partitionBy("key").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranges.withColumn("start", F.coalesce(F.sum("words").over(before), F.lit(0)))
        .join(sources, "key")
        .drop("words")
    )
    # The default frame counts rows of the same place together.
    served = F.col("start") + F.sum("size").over(Window.partitionBy("key", "range").orderBy("order_key"))
    def middle(turn: int):
        return (F.col("source_size") * turn + F.col("served") - F.col("size") / 2) / F.col("weight")

    plays = sum(((middle(i) <= F.col("level")) & (F.col("size") > 0)).cast("int") for i in range(passes))
    return (
        sized.join(starts, ["key", "range"])
        .withColumn("served", served)
        .withColumn("finish", F.col("served") / F.col("weight"))
        .withColumn("plays", plays)
        .select("doc_id", "order_key", "size", "source_size", "weight", "target", "finish", "plays")
    )


def order_key(seed: int):
    """The hash that shuffles documents, the same in every run."""
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def mix_documents(
    docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, passes: int = 2, seed: int = 17
) -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each play, in order of virtual finish time."""
    plan = (
        schedule(docs, weights, share, passes, seed)
        .where("plays > 0")
        .groupBy(F.col("order_key").alias("__key"))
        .agg(
            F.max("plays").alias("__plays"),
            F.max("finish").alias("__finish"),
            F.max(F.col("source_size") / F.col("weight")).alias("__pass"),
        )
    )
    turns = F.explode(F.sequence(F.lit(0), F.col("__plays") - 1))
    return (
        docs.withColumn("__key", order_key(seed))
        .join(plan, "__key")
        .withColumn("__turn", turns)
        .withColumn("__finish", F.col("__finish") + F.col("__turn") * F.col("__pass"))
        .repartitionByRange("__finish", "__key")
        .sortWithinPartitions("__finish", "__key")
        .select(*[F.col(f"`{c}`") for c in docs.columns])
    )


def mix_sources_job(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    return schedule(read_corpus(spark, root)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("plays")).alias("taken"), "finish"
    )
