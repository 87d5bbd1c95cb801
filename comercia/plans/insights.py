"""Reports for planning: customer retention, how long stock lasts, and what sells together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comercia.plans.recommend import distinct_sale_products
from comercia.sources.tables import read_table

RECENT_DAYS = 90


def customer_retention(sale_header: DataFrame) -> DataFrame:
    """Per cohort of customers and month since: how many bought, and what they spent.

    A cohort is the month of a customer's earliest sale. Sales are first summed up by customer
    and month, so a customer with many sales counts as a few rows from then on.
    """
    sold = F.year("sale_timestamp") * 12 + F.month("sale_timestamp") - 1
    monthly = (
        sale_header.where("customer_id is not null and sale_timestamp is not null")
        .groupBy("customer_id", sold.alias("month"))
        .agg(F.sum("total_amount").alias("revenue"))
        .withColumn("first", F.min("month").over(Window.partitionBy("customer_id")))
    )
    groups = monthly.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast("decimal(22,2)").alias("revenue")
    )
    # All customers of a cohort buy in its own month. This table has a row per pair of months.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12).cast("int"), F.col("first") % 12 + 1)
    return groups.select(cohort.alias("cohort"), "months_since", size.alias("cohort_size"), "active_customers", "revenue")


def stock_days_left(stock_level: DataFrame, sale_header: DataFrame, receipt_line: DataFrame, days: int = RECENT_DAYS) -> DataFrame:
    """Days that each stock row lasts if the store goes on selling as in the latest ``days``."""
    latest = sale_header.agg(F.max("sale_timestamp")).first()[0]
    recent = sale_header.where(F.col("sale_timestamp") > F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {int(days)} DAYS"))
    sold = (
        receipt_line.select("sale_id", "product_id", F.col("quantity").alias("sold"))
        .join(recent.select("sale_id", "store_id"), "sale_id")
        .groupBy("store_id", "product_id")
        .agg(F.sum("sold").alias("sold"))
    )
    units = F.coalesce("sold", F.lit(0)).cast("long")
    return stock_level.join(sold, ["store_id", "product_id"], "left").select(
        "store_id",
        "product_id",
        "quantity",
        units.alias("units_sold"),
        F.when(units != 0, (F.col("quantity").cast("long") * days).cast("double") / units).alias("days_left"),
    )


def product_affinity(receipt_line: DataFrame) -> DataFrame:
    """Every two products sold together: how often, and how far that exceeds chance.

    Products are paired inside each sale only, after repeats in it are gone, and pairs are counted
    before they are shuffled.
    """
    baskets = distinct_sale_products(receipt_line)
    total = baskets.select("sale_id").distinct().count()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    one, other = (baskets.select("sale_id", F.col("product_id").alias(name)) for name in ("product_a", "product_b"))
    pairs = one.join(other, "sale_id").where("product_a < product_b").groupBy("product_a", "product_b")
    together = F.col("sales_together").cast("double")
    return (
        pairs.agg(F.count(F.lit(1)).alias("sales_together"))
        .join(sizes.select(F.col("product_id").alias("product_a"), F.col("n").alias("n_a")), "product_a")
        .join(sizes.select(F.col("product_id").alias("product_b"), F.col("n").alias("n_b")), "product_b")
        .select(
            "product_a",
            "product_b",
            "sales_together",
            (together / F.col("n_a")).alias("confidence_a"),
            (together / F.col("n_b")).alias("confidence_b"),
            ((F.col("sales_together") * total).cast("double") / (F.col("n_a") * F.col("n_b"))).alias("lift"),
        )
    )


# ------------------------------------------------------ jobs over a data folder


def customer_retention_job(spark, root: str) -> DataFrame:
    """Retention of all cohorts."""
    return customer_retention(read_table(spark, root, "sale_header"))


def stock_days_left_job(spark, root: str) -> DataFrame:
    """Days that each store's stock lasts."""
    return stock_days_left(*[read_table(spark, root, n) for n in ("stock_level", "sale_header", "receipt_line")])


def product_affinity_job(spark, root: str) -> DataFrame:
    """All pairs of products that share a sale."""
    return product_affinity(read_table(spark, root, "receipt_line"))


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Customers and revenue by cohort month and months since.
CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT customer_id, year(sale_timestamp) * 12 + month(sale_timestamp) - 1 AS m, total_amount,
                  min(year(sale_timestamp) * 12 + month(sale_timestamp) - 1) OVER (PARTITION BY customer_id) AS c
           FROM sale_header WHERE customer_id IS NOT NULL AND sale_timestamp IS NOT NULL),
z AS (SELECT c, count(DISTINCT customer_id) AS cohort_size FROM s GROUP BY c)
SELECT printf('%04d-%02d', s.c // 12, s.c % 12 + 1) AS cohort, CAST(s.m - s.c AS INT) AS months_since, any_value(cohort_size) AS cohort_size,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM s JOIN z ON z.c = s.c GROUP BY s.c, s.m
"""

# Days that stock lasts at the pace of the latest 90 days.
STOCK_DAYS_LEFT_SQL = """
WITH r AS (SELECT sale_id, store_id FROM sale_header
           WHERE sale_timestamp > (SELECT max(sale_timestamp) FROM sale_header) - INTERVAL 90 DAY),
s AS (SELECT r.store_id, l.product_id, sum(l.quantity) AS sold FROM receipt_line l JOIN r ON r.sale_id = l.sale_id GROUP BY 1, 2)
SELECT k.store_id, k.product_id, k.quantity, CAST(coalesce(s.sold, 0) AS BIGINT) AS units_sold,
       CASE WHEN coalesce(s.sold, 0) <> 0 THEN CAST(k.quantity * 90 AS DOUBLE) / CAST(s.sold AS DOUBLE) END AS days_left
FROM stock_level k LEFT JOIN s ON s.store_id = k.store_id AND s.product_id = k.product_id
"""

# Pairs of products in one basket, with confidence both ways and lift.
PRODUCT_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT sale_id, product_id FROM receipt_line WHERE product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS sales_together
      FROM b x JOIN b y ON x.sale_id = y.sale_id AND x.product_id < y.product_id GROUP BY 1, 2)
SELECT product_a, product_b, sales_together, CAST(sales_together AS DOUBLE) / a.n AS confidence_a,
       CAST(sales_together AS DOUBLE) / c.n AS confidence_b,
       CAST(sales_together * (SELECT count(DISTINCT sale_id) FROM b) AS DOUBLE) / CAST(a.n * c.n AS DOUBLE) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b
"""
