"""Merging customer records that belong to one person, and moving their sales.

Records are one customer if their emails are equal up to outer spaces and the case of A to Z.
The record with the lowest id survives. Sales are rewritten by a table that holds only the ids
that change, so the join stays small and a customer with a large share of the sales costs no
more than others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comercia.session import new_run_dir
from comercia.sources.tables import read_table
from comercia.sources.versions import commit_batch

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def email_key(email: Column) -> Column:
    """What equal customers share; null if the email is missing or blank."""
    return F.nullif(F.translate(F.trim(email), UPPER, LOWER), F.lit(""))


def map_to_survivors(shopper: DataFrame) -> DataFrame:
    """``customer_id, surviving_id`` for every record; one without an email survives by itself."""
    keyed = shopper.select("customer_id", email_key(F.col("email")).alias("key"))
    survivors = keyed.where("key is not null").groupBy("key").agg(F.min("customer_id").alias("surviving_id"))
    return keyed.join(survivors, "key", "left").select("customer_id", F.coalesce("surviving_id", "customer_id").alias("surviving_id"))


def move_sales(sale_header: DataFrame, mapping: DataFrame) -> DataFrame:
    """``sale_header`` with surviving customer ids; null and unknown ids stay."""
    moved = mapping.where("customer_id <> surviving_id").withColumnRenamed("customer_id", "__old")
    new_id = F.coalesce("surviving_id", "customer_id").alias("customer_id")
    columns = [new_id if c == "customer_id" else F.col(c) for c in sale_header.columns]
    return sale_header.join(moved, F.col("customer_id") == F.col("__old"), "left").select(*columns)


def consolidate_customers(shopper: DataFrame, sale_header: DataFrame, out_dir: str) -> DataFrame:
    """Write the merged customers, all sales with their new ids, and the mapping; sum up each survivor.

    The tables ``customer``, ``sale`` and ``customer_mapping`` (customer_id, surviving_id) appear
    under ``out_dir`` together. Returns ``customer_id, first_name, last_name, email, records,
    sales, spend``.
    """
    spark = shopper.sparkSession
    mapping = map_to_survivors(shopper)
    merged = shopper.join(mapping.where("customer_id = surviving_id").select("customer_id"), "customer_id", "left_semi")
    tables = {"customer_mapping": mapping, "customer": merged, "sale": move_sales(sale_header, mapping)}
    stored = commit_batch(spark, out_dir, "consolidation", tables)

    records = stored["customer_mapping"].groupBy(F.col("surviving_id").alias("customer_id")).agg(F.count(F.lit(1)).alias("records"))
    sales = stored["sale"].groupBy("customer_id").agg(F.count(F.lit(1)).alias("sales"), F.sum("total_amount").alias("spend"))
    return (
        stored["customer"]
        .join(records, "customer_id")
        .join(sales, "customer_id", "left")
        .select(
            "customer_id",
            "first_name",
            "last_name",
            "email",
            "records",
            F.coalesce("sales", F.lit(0)).cast("long").alias("sales"),
            F.coalesce("spend", F.lit(0)).cast("decimal(22,2)").alias("spend"),
        )
    )


def consolidate_customers_job(spark, root: str) -> DataFrame:
    """All customers after merging records with the same email."""
    shopper, sale_header = read_table(spark, root, "shopper"), read_table(spark, root, "sale_header")
    return consolidate_customers(shopper, sale_header, new_run_dir(spark, "consolidated-customers"))


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Surviving customers with the number of their records and sales, and what they spent.
CONSOLIDATE_CUSTOMERS_SQL = """
WITH k AS (SELECT *, nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS key
           FROM shopper),
m AS (SELECT customer_id, CASE WHEN key IS NULL THEN customer_id ELSE min(customer_id) OVER (PARTITION BY key) END AS survivor FROM k),
r AS (SELECT survivor, count(*) AS records FROM m GROUP BY 1),
s AS (SELECT m.survivor, count(*) AS sales, sum(h.total_amount) AS spend
      FROM sale_header h JOIN m ON m.customer_id = h.customer_id GROUP BY 1)
SELECT c.customer_id, c.first_name, c.last_name, c.email, r.records, coalesce(s.sales, 0) AS sales,
       CAST(coalesce(s.spend, 0) AS DECIMAL(22,2)) AS spend
FROM shopper c JOIN r ON r.survivor = c.customer_id LEFT JOIN s ON s.survivor = c.customer_id
"""
