"""Product recommendations: co-purchase counts and a learned implicit-feedback model."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comercia.operators.ids import with_dense_ids
from comercia.operators.partitions import dealt_by
from comercia.session import ensure_checkpoint_dir
from comercia.sources.tables import read_table

TOP_K = 5
# Candidate products are scored in so many blocks, each by one task.
BLOCKS = 64
# Scores are summed for as many customers at a time as give about this many terms.
TERMS = 400_000


def distinct_sale_products(receipt_line: DataFrame) -> DataFrame:
    """Distinct (sale_id, product_id), hash-partitioned on sale_id.

    Partitioning on sale_id alone satisfies both the distinct and the self-join
    on sale_id, so the lines are shuffled once.
    """
    lines = receipt_line.where(F.col("product_id").isNotNull()).select("sale_id", "product_id")
    return dealt_by(lines, "sale_id", receipt_line.count()).distinct()


def _baskets(sale_header: DataFrame, sale_products: DataFrame) -> DataFrame:
    """B(c): distinct (customer_id, product_id) over the customer's sales."""
    sales = sale_header.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id")
    return sale_products.join(sales, "sale_id").select("customer_id", "product_id").distinct()


def co_purchases(sale_products: DataFrame) -> DataFrame:
    """co(p, q): number of distinct sales holding both p and q, p != q.

    A sale's distinct products are paired inside the sale only, each pair once; the pair
    counts are combined map-side before the shuffle on (p, q), and then hold both ways.
    """
    a = sale_products.select("sale_id", F.col("product_id").alias("q"))
    b = sale_products.select("sale_id", F.col("product_id").alias("p"))
    pairs = a.join(b, "sale_id").where(F.col("q") < F.col("p")).groupBy("q", "p").agg(F.count(F.lit(1)).alias("co"))
    ways = [F.struct(F.col(x).alias("q"), F.col(y).alias("p"), "co") for x, y in (("q", "p"), ("p", "q"))]
    return pairs.select(F.inline(F.array(*ways)))


def _top_per_customer(scored: DataFrame, score: str, k: int) -> DataFrame:
    w = Window.partitionBy("customer_id").orderBy(F.col(score).desc(), F.col("product_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("customer_id", "rank", "product_id", score)
    )


def _find(values: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``values`` are in the sorted array ``among``, and where these are."""
    at = np.minimum(np.searchsorted(among, values), len(among) - 1)
    found = among[at] == values
    return found, at[found]


def _sum_by_key(keys: np.ndarray, terms: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``keys``, all below ``size``, in order, and the sum of each one's positive ``terms``."""
    if size <= 8 * len(keys):
        sums = np.bincount(keys, terms, size)
        found = np.flatnonzero(sums)
        return found, sums[found].astype(np.int64)
    order = np.argsort(keys)
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(terms[order], first)


class _Links:
    """co(p, q) of one block of candidates p, by q."""

    def __init__(self, parts: list[pa.RecordBatch]):
        q, p, co = (np.concatenate([part[name].to_numpy() for part in parts]) for name in ("q", "p", "co"))
        order = np.argsort(q)
        self.bought, self.first, self.count = np.unique(q[order], return_index=True, return_counts=True)
        self.candidates, column = np.unique(p[order], return_inverse=True)
        self.column, self.co = column, co[order]

    def best(self, customers: np.ndarray, baskets: pa.StringArray, k: int) -> Iterator[pa.RecordBatch]:
        """The k best unbought candidates of each customer, a bounded number of terms at a time."""
        products = np.fromstring(" ".join(baskets.to_pylist()), np.int64, sep=" ")
        owner = np.repeat(np.arange(len(customers)), pc.count_substring(baskets, " ").to_numpy() + 1)
        linked, at = _find(products, self.bought)
        terms = np.bincount(owner[linked], self.count[at], len(customers))
        turn = (np.cumsum(terms) // TERMS).astype(np.int64)
        known, column = _find(products, self.candidates)
        for start, end in pairwise([0, *(np.flatnonzero(np.diff(turn)) + 1), len(customers)]):
            mine = slice(*np.searchsorted(owner[linked], [start, end]))
            held = slice(*np.searchsorted(owner[known], [start, end]))
            if mine.start < mine.stop:
                bought = (owner[known][held] - start) * len(self.candidates) + column[held]
                row, p, score = self._top(owner[linked][mine] - start, at[mine], np.sort(bought), end - start, k)
                yield pa.record_batch([customers[start + row], self.candidates[p], score], ["customer_id", "product_id", "score"])

    def _top(self, row: np.ndarray, at: np.ndarray, bought: np.ndarray, rows: int, k: int) -> list[np.ndarray]:
        width, count = len(self.candidates), self.count[at]
        link = np.repeat(self.first[at] - np.cumsum(count) + count, count) + np.arange(count.sum())
        keys, score = _sum_by_key(np.repeat(row, count) * width + self.column[link], self.co[link], rows * width)
        if len(bought):
            new = ~_find(keys, bought)[0]
            keys, score = keys[new], score[new]
        row, column = np.divmod(keys, width)
        # Orders by score, then by lower product id; no two candidates of a customer are equal.
        order = score * width + (width - 1 - column)
        best = []
        while len(row) and len(best) < k:
            first = np.flatnonzero(np.diff(row, prepend=-1))
            top = order == np.repeat(np.maximum.reduceat(order, first), np.diff(first, append=len(row)))
            best.append((row[top], column[top], score[top]))
            row, column, score, order = (x[~top] for x in (row, column, score, order))
        return [np.concatenate(x) for x in zip(*best, strict=True)] or [np.empty(0, np.int64)] * 3


def _by_block(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        blocks = batch["block"].to_numpy()
        for start, end in pairwise(np.flatnonzero(np.diff(blocks, prepend=-1, append=-1))):
            yield blocks[start], batch.slice(start, end - start)


def _best_in_blocks(k: int):
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, parts in groupby(_by_block(batches), itemgetter(0)):
            pairs, links = [], None
            for _, part in parts:
                # The pairs, which have no customer, come before all baskets.
                n = part["customer_id"].null_count
                if n:
                    pairs.append(part.slice(0, n))
                if n < len(part) and pairs:
                    links = links or _Links(pairs)
                    baskets = part.slice(n)
                    yield from links.best(baskets["customer_id"].to_numpy(), baskets["basket"], k)

    return best


def recommend_products(sale_header: DataFrame, receipt_line: DataFrame, k: int = TOP_K, blocks: int = BLOCKS) -> DataFrame:
    """Per customer, the k unbought products that most often share a sale with the basket.

    score(c, p) = sum over q in B(c) of co(p, q), for p not in B(c) and score > 0;
    ties go to the lower product id.

    There are far more scores than lines, so none is stored or shuffled: every basket meets
    every block of candidates, where it leaves its k best. A task holds the pairs of one block
    and reads the baskets as a stream.
    """
    sp = distinct_sale_products(receipt_line)
    block = F.pmod(F.xxhash64("p"), F.lit(blocks)).cast("int").alias("block")
    # Baskets travel as text: Spark hands list columns to Python in time that grows with the square of a batch.
    basket = F.array_join(F.collect_list(F.col("product_id").cast("string")), " ").alias("basket")
    baskets = _baskets(sale_header, sp).groupBy("customer_id").agg(basket)
    everywhere = baskets.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "customer_id", "basket")
    best = (
        co_purchases(sp)
        .select(block, "q", "p", "co")
        .unionByName(everywhere, allowMissingColumns=True)
        .repartitionById(blocks, F.col("block"))
        .sortWithinPartitions("block", F.col("customer_id").asc_nulls_first())
        .mapInArrow(_best_in_blocks(k), "customer_id long, product_id long, score long")
    )
    return _top_per_customer(best, "score", k)


def _small_ids(df: DataFrame, key: str, name: str) -> DataFrame:
    """The distinct ``key`` values of ``df``, each with an int ``name``: the value itself if all fit, else its rank."""
    keys = df.select(key).distinct()
    lo, hi = keys.agg(F.min(key), F.max(key)).first()
    if lo is None or (lo >= -(1 << 31) and hi < 1 << 31):
        return keys.withColumn(name, F.col(key).cast("int"))
    return with_dense_ids(keys, [key], name).withColumn(name, F.col(name).cast("int"))


def recommend_products_learned(
    sale_header: DataFrame,
    receipt_line: DataFrame,
    k: int = TOP_K,
    rank: int = 1,
    max_iter: int = 10,
    reg: float = 0.1,
    alpha: float = 10.0,
    seed: int = 42,
    light_basket: int = 64,
) -> DataFrame:
    """Per customer, the k unbought products with the highest learned preference.

    An implicit-feedback ALS model learns from purchase counts (lines per
    customer and product). The default rank 1 scored best on held-out last
    purchases of the retail data (whose baskets carry popularity but no taste
    structure); raise ``rank`` for data with richer structure. Asking the model for k + |B(c)| items per customer
    is exact after removing the basket; customers with baskets up to
    ``light_basket`` are served together with k + light_basket items, and the
    few larger baskets in groups whose limit grows eightfold, so the number of items
    asked for stays in proportion to the baskets. The model takes ids of 32 bits only,
    so larger ones are replaced by their rank while it works.
    """
    from pyspark.ml.recommendation import ALS

    spark = sale_header.sparkSession
    ensure_checkpoint_dir(spark)
    sales = sale_header.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id")
    bought = (
        receipt_line.where(F.col("product_id").isNotNull())
        .select("sale_id", "product_id")
        .join(sales, "sale_id")
        .groupBy("customer_id", "product_id")
        .agg(F.count(F.lit(1)).cast("float").alias("n"))
    )
    users, items = _small_ids(bought, "customer_id", "user"), _small_ids(bought, "product_id", "item")
    counts = bought.join(users, "customer_id").join(items, "product_id").select("user", "item", "n")
    als = ALS(
        userCol="user",
        itemCol="item",
        ratingCol="n",
        implicitPrefs=True,
        rank=rank,
        maxIter=max_iter,
        regParam=reg,
        alpha=alpha,
        seed=seed,
        coldStartStrategy="drop",
        checkpointInterval=5,
    )
    model = als.fit(counts)
    sizes = counts.groupBy("user").agg(F.count(F.lit(1)).alias("basket"))
    largest = sizes.agg(F.max("basket")).first()[0] or 0
    recs = model.recommendForUserSubset(sizes.where(F.col("basket") <= light_basket).select("user"), k + light_basket)
    served = light_basket
    while served < largest:
        limit = min(8 * served, largest)
        group = sizes.where((F.col("basket") > served) & (F.col("basket") <= limit)).select("user")
        recs = recs.unionByName(model.recommendForUserSubset(group, k + limit))
        served = limit
    flat = recs.select("user", F.explode("recommendations").alias("r")).select(
        "user", F.col("r.item").alias("item"), F.col("r.rating").cast("double").alias("score")
    )
    unbought = flat.join(counts, ["user", "item"], "left_anti").join(users, "user").join(items, "item")
    return _top_per_customer(unbought, "score", k)


def recommend_products_job(spark, root: str) -> DataFrame:
    """Five co-purchase recommendations per customer."""
    return recommend_products(read_table(spark, root, "sale_header"), read_table(spark, root, "receipt_line"))


def recommend_products_learned_job(spark, root: str) -> DataFrame:
    """Five learned recommendations per customer."""
    return recommend_products_learned(
        read_table(spark, root, "sale_header"), read_table(spark, root, "receipt_line")
    )


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Co-purchase recommendations: top five unbought products per customer.
RECOMMEND_PRODUCTS_SQL = """
WITH sp AS (SELECT DISTINCT sale_id, product_id FROM receipt_line WHERE product_id IS NOT NULL),
b AS (SELECT DISTINCT h.customer_id, sp.product_id FROM sp JOIN sale_header h ON h.sale_id = sp.sale_id
      WHERE h.customer_id IS NOT NULL),
co AS (SELECT x.product_id AS q, y.product_id AS p, count(*) AS co FROM sp x JOIN sp y
       ON x.sale_id = y.sale_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (SELECT b.customer_id, co.p AS product_id, sum(co.co) AS score FROM b JOIN co ON co.q = b.product_id
      GROUP BY 1, 2),
c AS (SELECT s.* FROM s WHERE score > 0 AND NOT EXISTS (
        SELECT 1 FROM b WHERE b.customer_id = s.customer_id AND b.product_id = s.product_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_id) AS rank FROM c)
SELECT customer_id, CAST(rank AS INT) AS rank, product_id, CAST(score AS BIGINT) AS score FROM r WHERE rank <= 5
"""
