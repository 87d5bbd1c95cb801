"""The dashboard cube: revenue, units and sales by month, store and category, with every subtotal.

The lines are shuffled once, by sale, and reduced to one row per month, store and category.
All eight levels come from that small table. A sale can span categories, so numbers of
distinct sales don't add up over them. Each sale therefore has one of its categories marked:
levels without the category count marks, the others count a sale in each of its categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comercia.functions.timestamps import month_of
from comercia.operators.partitions import dealt_by
from comercia.sources.tables import read_table

DIMENSIONS = ["month", "store_id", "category_id"]


def sales_by_category(receipt_line: DataFrame, sale_header: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Revenue and units of each sale and category, with the sale's month and store.

    ``sale`` is 1 in all rows, and ``marked`` in one row of each sale; both are 0 without a
    sale id. What has no sale, product or value is null.
    """
    lines = receipt_line.select("sale_id", "product_id", "line_total", "quantity")
    products = product_catalog.select("product_id", "category_id")
    headers = sale_header.select("sale_id", month_of(F.col("sale_timestamp")).alias("month"), "store_id")
    has_id = F.col("sale_id").isNotNull()
    first = F.row_number().over(Window.partitionBy("sale_id").orderBy("category_id")) == 1
    return (
        dealt_by(lines, "sale_id", receipt_line.count())
        .join(products, "product_id", "left")
        .groupBy("sale_id", "category_id")
        .agg(F.sum("line_total").alias("revenue"), F.sum("quantity").alias("units"))
        .join(headers, "sale_id", "left")
        .withColumns({"sale": has_id.cast("long"), "marked": (has_id & first).cast("long")})
    )


def sales_cube(receipt_line: DataFrame, sale_header: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """One row per group of each subset of (month, store_id, category_id), named by ``level``."""
    measures = ["revenue", "units", "sale", "marked"]
    sums = [F.sum(m).alias(m) for m in measures]
    base = sales_by_category(receipt_line, sale_header, product_catalog).groupBy(*DIMENSIONS).agg(*sums)
    inside = [F.when(F.grouping(d) == 0, F.lit(d)) for d in DIMENSIONS]
    cube = base.cube(*DIMENSIONS).agg(F.concat_ws(",", *inside).alias("level"), F.grouping("category_id").alias("__all"), *sums)
    return cube.select(
        "level",
        *DIMENSIONS,
        F.col("revenue").cast("decimal(22,2)").alias("revenue"),
        F.col("units").cast("long").alias("units"),
        F.when(F.col("__all") == 1, F.col("marked")).otherwise(F.col("sale")).alias("sales"),
    )


def sales_cube_job(spark, root: str) -> DataFrame:
    """The cube of all receipt lines."""
    return sales_cube(*[read_table(spark, root, n) for n in ("receipt_line", "sale_header", "product_catalog")])


# ------------------------------------------- reference SQL (DuckDB, for tests)

# All eight levels with exact distinct sales.
SALES_CUBE_SQL = """
WITH l AS (
  SELECT strftime(h.sale_timestamp, '%Y-%m') AS month, h.store_id, p.category_id, r.line_total, r.quantity, r.sale_id
  FROM receipt_line r LEFT JOIN sale_header h ON h.sale_id = r.sale_id
  LEFT JOIN product_catalog p ON p.product_id = r.product_id)
SELECT concat_ws(',', CASE WHEN GROUPING(month) = 0 THEN 'month' END,
                 CASE WHEN GROUPING(store_id) = 0 THEN 'store_id' END,
                 CASE WHEN GROUPING(category_id) = 0 THEN 'category_id' END) AS level,
       month, store_id, category_id, CAST(sum(line_total) AS DECIMAL(22,2)) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units, count(DISTINCT sale_id) AS sales
FROM l GROUP BY CUBE (month, store_id, category_id)
"""
