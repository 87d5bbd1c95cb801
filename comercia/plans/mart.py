"""The sales mart: every receipt line with all that dashboards ask about it, in one wide table.

Sales get the names of their store and people first, as there are fewer sales than lines. Each line
then meets its sale once, by sale id. The other tables are joined by left joins that leave
it to adaptive execution whether a side is small enough to be broadcast. The mart is stored by
month, so a dashboard that shows some months reads only those. Its rows are several times as wide as
those of other tables, so each task sorts fewer of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.functions.timestamps import month_of
from comercia.operators.partitions import ROWS_PER_PART
from comercia.session import new_run_dir
from comercia.sources.loads import write_layout
from comercia.sources.tables import read_table

TABLES = ["receipt_line", "sale_header", "shop", "staff", "shopper", "product_catalog", "product_category", "product_cost"]
COLUMNS = [
    "sale_id", "line_number", "sale_timestamp", "sale_month", "store_id", "store_name", "employee_id", "employee_first_name",
    "employee_last_name", "customer_id", "customer_first_name", "customer_last_name", "product_id", "product_name", "category_id",
    "category_name", "quantity", "unit_price", "line_total", "cost", "margin",
]


def sales_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per receipt line; what an unknown id would give is null."""
    names = lambda who: [F.col(c).alias(f"{who}_{c}") for c in ("first_name", "last_name")]
    header = (
        tables["sale_header"]
        .select("sale_id", "sale_timestamp", "store_id", "employee_id", "customer_id")
        .join(tables["shop"].select("store_id", F.col("name").alias("store_name")), "store_id", "left")
        .join(tables["staff"].select("employee_id", *names("employee")), "employee_id", "left")
        .join(tables["shopper"].select("customer_id", *names("customer")), "customer_id", "left")
    )
    cost = (F.col("quantity") * F.col("unit_cost")).cast("decimal(22,2)")
    wide = (
        tables["receipt_line"]
        .join(header, "sale_id", "left")
        .join(tables["product_catalog"].select("product_id", F.col("name").alias("product_name"), "category_id"), "product_id", "left")
        .join(tables["product_category"].select("category_id", F.col("name").alias("category_name")), "category_id", "left")
        .join(tables["product_cost"].select("product_id", "unit_cost"), "product_id", "left")
    )
    return wide.withColumns(
        {
            "sale_month": month_of(F.col("sale_timestamp")),
            "cost": cost,
            "margin": (F.col("line_total") - cost).cast("decimal(22,2)"),
        }
    ).select(*COLUMNS)


def build_sales_mart(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Store the mart in one folder per month under ``path`` and return it."""
    mart = sales_mart(tables)
    order = ["sale_timestamp", "sale_id", "line_number"]
    write_layout(mart, path, "sale_month", order, rows_per_task=ROWS_PER_PART, rows=tables["receipt_line"].count())
    return mart.sparkSession.read.schema(mart.schema).parquet(path).select(*COLUMNS)


def build_sales_mart_job(spark, root: str) -> DataFrame:
    """The mart of all receipt lines."""
    return build_sales_mart({name: read_table(spark, root, name) for name in TABLES}, f"{new_run_dir(spark, 'sales-mart')}/lines")


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Every receipt line with its sale, people, product, cost and margin.
BUILD_SALES_MART_SQL = """
SELECT l.sale_id, l.line_number, h.sale_timestamp, strftime(h.sale_timestamp, '%Y-%m') AS sale_month, h.store_id, s.name AS store_name,
       h.employee_id, e.first_name AS employee_first_name, e.last_name AS employee_last_name, h.customer_id,
       c.first_name AS customer_first_name, c.last_name AS customer_last_name, l.product_id, p.name AS product_name, p.category_id,
       g.name AS category_name, l.quantity, l.unit_price, l.line_total, CAST(l.quantity * k.unit_cost AS DECIMAL(22,2)) AS cost,
       CAST(l.line_total - CAST(l.quantity * k.unit_cost AS DECIMAL(22,2)) AS DECIMAL(22,2)) AS margin
FROM receipt_line l LEFT JOIN sale_header h ON h.sale_id = l.sale_id LEFT JOIN shop s ON s.store_id = h.store_id
LEFT JOIN staff e ON e.employee_id = h.employee_id LEFT JOIN shopper c ON c.customer_id = h.customer_id
LEFT JOIN product_catalog p ON p.product_id = l.product_id LEFT JOIN product_category g ON g.category_id = p.category_id
LEFT JOIN product_cost k ON k.product_id = l.product_id
"""
