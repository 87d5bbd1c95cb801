"""Nearest vectors by inner product, found along shifted space-filling curves.

Vectors are projected to a few dimensions and ordered along a Hilbert curve, several
times with other projections and shifts. Spark range-partitions each order, and queries
are compared with the vectors in their window of neighbouring keys; the best of all
curves give each query a score to beat. Where neighbours in many dimensions are not
neighbours on any curve, that misses some. So the windows of the first curve are kept as
blocks with a centre and a radius, which bound every inner product with them, and a
query also visits each block whose bound reaches its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.llm.common import read_corpus, staged

DIMENSIONS, BITS = 6, 8
HIT = "query_id long, vec_id long, score double"


def hilbert_keys(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place along a Hilbert curve of each row of ``cells``, whole numbers under 2^bits."""
    x = cells.astype(np.int64).T.copy()
    # Undo the curve's turns from the coarsest bit on, then take the Gray code.
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        for row in x:
            turned = (row & bit) > 0
            swap = np.where(turned, 0, (x[0] ^ row) & (bit - 1))
            x[0] ^= np.where(turned, bit - 1, swap)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in (1 << b for b in range(bits - 1, 0, -1)):
        flip ^= np.where((x[-1] & bit) > 0, bit - 1, 0)
    keys = np.zeros_like(flip)
    for b in range(bits - 1, -1, -1):
        for row in x:
            keys = keys << 1 | ((row ^ flip) >> b & 1)
    return keys


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _key_maker(curves: int):
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            vectors = _matrix(batch["embedding"])
            ways = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) * np.sqrt(vectors.shape[1])
            for curve in range(curves):
                draw = np.random.default_rng(curve)
                # Coordinates of about unit spread; each curve is shifted by a part of a cell's parents.
                points = ways @ draw.normal(0, 1 / np.sqrt(vectors.shape[1]), (vectors.shape[1], DIMENSIONS)) + draw.uniform(-1, 1)
                cells = np.clip((points + 4) * (1 << BITS) / 8, 0, (1 << BITS) - 1)
                columns = [pa.array(np.full(len(vectors), curve, np.int32)), pa.array(hilbert_keys(cells))]
                yield pa.RecordBatch.from_arrays([*columns, batch["vec_id"], batch["embedding"]], ["curve", "key", "vec_id", "embedding"])

    return keys


def best_hits(
    queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray, nearest: int
) -> pa.RecordBatch:
    """The ``nearest`` best candidates of each query that reach its floor; equal scores by id."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ vectors.T
        q, v = np.nonzero(scores >= floors[at : at + 256, None] - 1e-9)
        q += at
        other = query_ids[q] != ids[v]
        q, v = q[other], v[other]
        # Row by row, so that equal vectors get equal scores.
        exact = np.einsum("ij,ij->i", queries[q], vectors[v])
        order = np.lexsort((ids[v], -exact, q))
        q, v, exact = q[order], v[order], exact[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        found.append((query_ids[q][rank < nearest], ids[v][rank < nearest], exact[rank < nearest]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 2 + [np.empty(0)]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])


def _windows(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of windows of neighbouring keys on one curve."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        curves = batch["curve"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(curves)) + 1), len(curves)]
        for start, end in zip(cuts, cuts[1:]):
            if held and end > start and held[0]["curve"][0] != batch["curve"][start]:
                yield _joined(held)
                held = []
            while start < end:
                part = batch.slice(start, min(end - start, rows - sum(b.num_rows for b in held)))
                held.append(part)
                start += part.num_rows
                if sum(b.num_rows for b in held) == rows:
                    yield _joined(held)
                    held = []
    if held:
        yield _joined(held)


def _joined(held: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    table = pa.Table.from_batches(held)
    return table["vec_id"].to_numpy(), _matrix(table["embedding"])


def search_nearest(
    vectors: DataFrame, every: int = 20, nearest: int = 20, curves: int = 4, window: int = 2048, pack: int = 512
) -> DataFrame:
    """The ``nearest`` best vectors for each query: ``query_id, rank, vec_id, score``.

    Queries are the rows whose ``vec_id`` is divisible by ``every``; a query never finds its
    own id. The measure is the inner product in double precision, equal scores rank by the
    smaller id. Vectors that are null or zero, or hold null or non-finite numbers, take no
    part, nor do those of another length than most. Fewer candidates give fewer rows.
    Repeated rows of one id are found once. Other columns are ignored.
    """
    numbers = F.col("embedding").cast("array<double>")
    usable = vectors.select(F.col("vec_id").cast("long"), numbers.alias("embedding")).where(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    width = usable.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("embedding") == width["n"]).dropDuplicates(["vec_id"])

    def search_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, block in _windows(batches, window):
            asks = ids % every == 0
            yield best_hits(block[asks], ids[asks], np.full(asks.sum(), -np.inf), block, ids, nearest)

    def make_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for n, (ids, block) in enumerate(_windows(batches, window)):
            centre = block.mean(axis=0)
            radius = np.linalg.norm(block - centre, axis=1).max()
            columns = [[(TaskContext.get().partitionId() << 32) + n], [ids], [block.ravel()], [centre], [radius]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "ids", "vectors", "centre", "radius"])

    order = ["curve", "key", "vec_id"]
    schema = "curve int, key long, vec_id long, embedding array<double>"
    keyed = staged(usable.mapInArrow(_key_maker(curves), schema), "curves")
    along = keyed.repartitionByRange(*order).sortWithinPartitions(*order)
    first_hits = staged(along.mapInArrow(search_windows, HIT), "window-hits")
    best = F.slice(F.sort_array(F.collect_set(F.struct("score", (-F.col("vec_id")).alias("after"))), False), 1, nearest)
    floors = first_hits.groupBy("query_id").agg(best.alias("found")).select(
        "query_id", F.when(F.size("found") == nearest, F.element_at("found", -1)["score"]).otherwise(float("-inf")).alias("floor")
    )
    blocks = staged(
        along.where("curve = 0").mapInArrow(make_blocks, "block long, ids array<long>, vectors array<double>, centre array<double>, radius double"),
        "vector-blocks",
    )
    asked = usable.where(F.col("vec_id") % every == 0).join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    packs = asked.groupBy(F.expr(f"vec_id div {every * pack}").alias("pack")).agg(
        F.collect_list(F.struct("vec_id", F.coalesce("floor", F.lit(float("-inf"))).alias("floor"), "embedding")).alias("queries")
    )

    def search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1)
                asks = block["queries"].flatten()
                ids, floors, queries = asks.field("vec_id").to_numpy(), asks.field("floor").to_numpy(), _matrix(asks.field("embedding"))
                bound = queries @ block["centre"].flatten().to_numpy() + np.linalg.norm(queries, axis=1) * block["radius"][0].as_py()
                open_ = bound >= floors - 1e-9
                if open_.any():
                    others = block["ids"].flatten().to_numpy()
                    vectors = block["vectors"].flatten().to_numpy().reshape(len(others), -1)
                    yield best_hits(queries[open_], ids[open_], floors[open_], vectors, others, nearest)

    # The stated queries meet all rows in blocks: as many pairs as packs times blocks.
    more = blocks.repartition("block").crossJoin(staged(packs, "query-packs")).mapInArrow(search_blocks, HIT)
    hits = first_hits.union(more)
    return (
        hits.groupBy("query_id")
        .agg(best.alias("found"))
        .select("query_id", F.posexplode("found").alias("rank", "hit"))
        .select("query_id", (F.col("rank") + 1).alias("rank"), (-F.col("hit.after")).alias("vec_id"), F.col("hit.score").alias("score"))
    )


def search_nearest_job(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, among all."""
    return search_nearest(read_corpus(spark, root, "embeddings"))
