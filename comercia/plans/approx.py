"""Approximate answers in one bounded-memory pass, with stated error bounds.

Each estimate is a mergeable sketch aggregate: partitions build partial
sketches, the shuffle carries only sketches, and memory does not grow with the
data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.functions.timestamps import month_of, parse_mixed_timestamp
from comercia.sources.tables import read_table

# HyperLogLog++ relative standard deviation for distinct counts (5% is 5 sigma).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
QUANTILES = [0.5, 0.9, 0.99]
# Heavy hitters: items tracked by the frequent-items sketch, and the share cut.
TRACKED_ITEMS = 65_536
HEAVY_K = 256
HEAVY_SHARE = 0.0095


def approx_distinct_customers_monthly(sale_doc: DataFrame) -> DataFrame:
    """Estimated distinct customer emails per document month."""
    month = month_of(parse_mixed_timestamp(F.col("timestamp")))
    return (
        sale_doc.select(month.alias("month"), F.col("customer.email").alias("email"))
        .groupBy("month")
        .agg(F.approx_count_distinct("email", DISTINCT_RSD).cast("double").alias("distinct_customers"))
    )


def approx_sale_amount_quantiles(sale_header: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of header totals; each an input value."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = sale_header.where(F.col("total_amount").isNotNull()).agg(
        F.percentile_approx("total_amount", qs, QUANTILE_ACCURACY).alias("v")
    )
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).cast("double").alias("q"),
        F.col("value").cast("decimal(12,2)").alias("value"),
    )


def approx_top_products(receipt_line: DataFrame) -> DataFrame:
    """Products on at least about 1% of lines, with estimated line counts.

    The frequent-items sketch bounds each count's error by a small multiple of
    N / TRACKED_ITEMS (far below 0.05% of N), so cutting at 0.95% keeps every
    product at 1% or more and none below 0.9%.
    """
    agg = receipt_line.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(product_id, {HEAVY_K}, {TRACKED_ITEMS})").alias("top"),
    )
    return (
        agg.select("n", F.explode("top").alias("t"))
        .select(F.col("t.item").cast("long").alias("product_id"), F.col("t.count").cast("long").alias("lines"), "n")
        .where(F.col("product_id").isNotNull() & (F.col("lines") >= F.col("n") * HEAVY_SHARE))
        .select("product_id", "lines")
    )


def approx_distinct_customers_monthly_job(spark, root: str) -> DataFrame:
    """Estimated distinct customers per month of the sale documents."""
    return approx_distinct_customers_monthly(read_table(spark, root, "sale_doc"))


def approx_sale_amount_quantiles_job(spark, root: str) -> DataFrame:
    """Estimated quantiles of sale totals."""
    return approx_sale_amount_quantiles(read_table(spark, root, "sale_header"))


def approx_top_products_job(spark, root: str) -> DataFrame:
    """Heavy-hitter products of the receipt lines."""
    return approx_top_products(read_table(spark, root, "receipt_line"))
