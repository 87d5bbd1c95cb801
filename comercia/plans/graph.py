"""Purchase graph: typed edges, k-hop reach and customer-to-category reach.

Nodes are (type, id) pairs; the edge list links customer to sale, sale to product
and product to category. Walks treat edges as undirected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.session import ensure_checkpoint_dir
from comercia.sources.tables import read_table

COUNTER_CUSTOMER = 1


# Types of the two ends, and a table of (src_id, dst_id).
Link = tuple[str, str, DataFrame]


def purchase_links(sale_header: DataFrame, receipt_line: DataFrame, product_catalog: DataFrame) -> list[Link]:
    """The three kinds of edges, each read straight from the table that holds it."""

    def pairs(df: DataFrame, src: str, dst: str) -> DataFrame:
        return df.select(F.col(src).alias("src_id"), F.col(dst).alias("dst_id")).where("src_id is not null and dst_id is not null")

    return [
        ("customer", "sale", pairs(sale_header, "customer_id", "sale_id")),
        ("sale", "product", pairs(receipt_line, "sale_id", "product_id")),
        ("product", "category", pairs(product_catalog, "product_id", "category_id")),
    ]


def purchase_graph(sale_header: DataFrame, receipt_line: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Distinct typed edges (src_type, src_id, dst_type, dst_id)."""
    edges = [
        pairs.select(F.lit(src).alias("src_type"), "src_id", F.lit(dst).alias("dst_type"), "dst_id")
        for src, dst, pairs in purchase_links(sale_header, receipt_line, product_catalog)
    ]
    return reduce(DataFrame.unionByName, edges).distinct()


def k_hop(links: list[Link], seeds: DataFrame, k: int) -> DataFrame:
    """Nodes within ``k`` undirected hops of the seeds (node_type, node_id), with the fewest hops.

    Breadth-first from the newest nodes: a hop reads only the tables that can have edges of
    their types, and keeps the rows that touch them. Only nodes that are reached for the first
    time are stored.
    """
    ensure_checkpoint_dir(seeds.sparkSession)
    node = ["node_type", "node_id"]
    newest = seeds.select(*node).distinct().withColumn("distance", F.lit(0)).checkpoint()
    visited = newest
    for hop in range(1, k + 1):
        types = {r["node_type"] for r in newest.select("node_type").distinct().collect()}
        reached = []
        for src, dst, pairs in links:
            for near, near_id, far, far_id in ((src, "src_id", dst, "dst_id"), (dst, "dst_id", src, "src_id")):
                if near in types:
                    start = newest.where(F.col("node_type") == near).select(F.col("node_id").alias(near_id))
                    touching = pairs.join(start, near_id, "left_semi")
                    reached.append(touching.select(F.lit(far).alias("node_type"), F.col(far_id).alias("node_id")))
        if not reached:
            break
        fresh = reduce(DataFrame.unionByName, reached).distinct().join(visited.select(*node), node, "left_anti")
        newest = fresh.withColumn("distance", F.lit(hop)).checkpoint()
        visited = visited.unionByName(newest)
    return visited.select(*node, F.col("distance").cast("int").alias("distance"))


def customer_category_reach(
    sale_header: DataFrame, receipt_line: DataFrame, product_catalog: DataFrame
) -> DataFrame:
    """Per (customer, category): distinct products and sales on customer-sale-product-category paths."""
    sales = sale_header.where(F.col("customer_id").isNotNull()).select("sale_id", "customer_id")
    prods = product_catalog.where(F.col("category_id").isNotNull()).select("product_id", "category_id")
    paths = (
        receipt_line.select("sale_id", "product_id")
        .join(sales, "sale_id")
        .join(prods, "product_id")
        .select("customer_id", "category_id", "product_id", "sale_id")
    )
    return paths.groupBy("customer_id", "category_id").agg(
        F.countDistinct("product_id").alias("products"), F.countDistinct("sale_id").alias("sales")
    )


# ------------------------------------------------------ jobs over a data folder


def _t(spark, root):
    return [read_table(spark, root, n) for n in ("sale_header", "receipt_line", "product_catalog")]


def purchase_graph_job(spark, root: str) -> DataFrame:
    """Typed purchase-graph edges."""
    return purchase_graph(*_t(spark, root))


def k_hop_job(spark, root: str) -> DataFrame:
    """Nodes within three hops of the counter customer."""
    links = purchase_links(*_t(spark, root))
    seed = spark.createDataFrame([("customer", COUNTER_CUSTOMER)], "node_type string, node_id bigint")
    return k_hop(links, seed, 3)


def customer_category_reach_job(spark, root: str) -> DataFrame:
    """Categories each customer reaches through purchases."""
    return customer_category_reach(*_t(spark, root))


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Distinct typed edges of the purchase graph.
PURCHASE_GRAPH_SQL = """
SELECT DISTINCT * FROM (
  SELECT 'customer' AS src_type, customer_id AS src_id, 'sale' AS dst_type, sale_id AS dst_id
  FROM sale_header WHERE customer_id IS NOT NULL
  UNION ALL
  SELECT 'sale', sale_id, 'product', product_id FROM receipt_line WHERE product_id IS NOT NULL
  UNION ALL
  SELECT 'product', product_id, 'category', category_id FROM product_catalog WHERE category_id IS NOT NULL
)
"""

# Distinct products and sales per (customer, category) path end.
CUSTOMER_CATEGORY_REACH_SQL = """
SELECT h.customer_id, p.category_id, count(DISTINCT l.product_id) AS products,
       count(DISTINCT l.sale_id) AS sales
FROM sale_header h JOIN receipt_line l ON l.sale_id = h.sale_id
JOIN product_catalog p ON p.product_id = l.product_id
WHERE h.customer_id IS NOT NULL AND p.category_id IS NOT NULL
GROUP BY 1, 2
"""

# Nodes within three undirected hops of customer 1, with the fewest hops.
K_HOP_SQL = """
WITH RECURSIVE e AS (
  SELECT src_type AS a_type, src_id AS a_id, dst_type AS b_type, dst_id AS b_id FROM (
    SELECT 'customer' AS src_type, customer_id AS src_id, 'sale' AS dst_type, sale_id AS dst_id
    FROM sale_header WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'sale', sale_id, 'product', product_id FROM receipt_line WHERE product_id IS NOT NULL
    UNION ALL SELECT 'product', product_id, 'category', category_id FROM product_catalog WHERE category_id IS NOT NULL)
  UNION
  SELECT dst_type, dst_id, src_type, src_id FROM (
    SELECT 'customer' AS src_type, customer_id AS src_id, 'sale' AS dst_type, sale_id AS dst_id
    FROM sale_header WHERE customer_id IS NOT NULL
    UNION ALL SELECT 'sale', sale_id, 'product', product_id FROM receipt_line WHERE product_id IS NOT NULL
    UNION ALL SELECT 'product', product_id, 'category', category_id FROM product_catalog WHERE category_id IS NOT NULL)
), walk(node_type, node_id, distance) AS (
  SELECT 'customer', CAST(1 AS BIGINT), 0
  UNION
  SELECT e.b_type, e.b_id, w.distance + 1 FROM walk w JOIN e ON e.a_type = w.node_type AND e.a_id = w.node_id
  WHERE w.distance < 3
)
SELECT node_type, node_id, CAST(min(distance) AS INT) AS distance FROM walk GROUP BY 1, 2
"""
