"""Recommendations: the work that they shuffle, and ids of any size."""

from __future__ import annotations

from pyspark.sql import functions as F

from comercia.plans.recommend import recommend_products, recommend_products_learned

SHIFT = 1 << 40


def shuffled_rows(df) -> int:
    """Rows that all shuffles of ``df`` write while it is computed."""
    df.collect()
    todo, rows = [df._jdf.queryExecution().executedPlan()], 0
    while todo:
        node = todo.pop()
        kind = node.getClass().getSimpleName()
        if node.metrics().contains("shuffleRecordsWritten"):
            rows += node.metrics().apply("shuffleRecordsWritten").value()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
        elif kind.endswith("QueryStageExec"):
            todo.append(node.plan())
        else:
            todo += [node.children().apply(i) for i in range(node.children().size())]
    return rows


def test_scores_are_not_shuffled(spark):
    # Made-up sales: one holds 150 products, and each of 2,000 customers buys three of these.
    sales = spark.range(2001).select(F.col("id").alias("sale_id"), F.expr("nullif(id, 0)").alias("customer_id"))
    large = spark.range(150).select(F.lit(0).cast("long").alias("sale_id"), F.col("id").alias("product_id"))
    small = spark.range(6000).select(F.expr("1 + id div 3").alias("sale_id"), F.expr("(id div 3 + 7 * (id % 3)) % 150").alias("product_id"))
    found = recommend_products(sales, large.union(small), blocks=2)
    rows = shuffled_rows(found)
    assert found.count() == 5 * 2000
    assert 0 < rows < 150_000  # There are 2,000 * 147 scores.


def test_learned_recommendations_take_ids_beyond_32_bits(spark):
    sales = spark.range(1, 41).select(F.col("id").alias("sale_id"), (F.col("id") % 9 + SHIFT).alias("customer_id"))
    lines = spark.range(160).select(F.expr("1 + id div 4").alias("sale_id"), (F.expr("id * id % 31") + SHIFT).alias("product_id"))
    found = recommend_products_learned(sales, lines, light_basket=2).collect()
    bought = {(r.customer_id, r.product_id) for r in lines.join(sales, "sale_id").collect()}
    known = {p for _, p in bought}
    assert {r.customer_id for r in found} == {c for c, _ in bought}
    assert all(r.product_id in known and (r.customer_id, r.product_id) not in bought for r in found)
