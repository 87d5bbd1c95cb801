"""Sketches within their stated error, layouts that prune, round trips that lose only what they must."""

from __future__ import annotations

from pyspark.sql import functions as F

from comercia.functions.timestamps import month_of, parse_mixed_timestamp
from comercia.plans import approx, loads, roundtrip
from comercia.plans.documents import normalize_documents
from comercia.plans.recommend import recommend_products_learned
from comercia.sources.tables import read_table


def test_distinct_customers_within_five_percent(spark, medium):
    docs = read_table(spark, medium, "sale_doc")
    est = {r.month: r.distinct_customers for r in approx.approx_distinct_customers_monthly(docs).collect()}
    exact = {
        r.month: r.n
        for r in docs.groupBy(month_of(parse_mixed_timestamp(F.col("timestamp"))).alias("month"))
        .agg(F.countDistinct("customer.email").alias("n"))
        .collect()
    }
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)


def test_quantiles_within_rank_error(spark, medium):
    sales = read_table(spark, medium, "sale_header")
    values = sorted(r.total_amount for r in sales.where("total_amount is not null").collect())
    n = len(values)
    for r in approx.approx_sale_amount_quantiles(sales).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert ranks and any(abs(k - r.q * n) <= 0.001 * n + 1 for k in ranks)


def test_heavy_products(spark, medium):
    lines = read_table(spark, medium, "receipt_line")
    n = lines.count()
    exact = {r.product_id: r["count"] for r in lines.groupBy("product_id").count().collect()}
    got = {r.product_id: r.lines for r in approx.approx_top_products(lines).collect()}
    assert {p for p, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[p] >= 0.009 * n and abs(got[p] - exact[p]) <= 0.001 * n for p in got)


def test_category_layout_reads_one_folder(spark, small):
    df = loads.layout_products_by_category_job(spark, small)
    one = df.where(F.col("category_id") == 3)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "category_id" in plan
    src = read_table(spark, small, "product_catalog")
    assert sorted(one.collect()) == sorted(src.where(F.col("category_id") == 3).collect())


def test_round_trip_loses_exactly_the_unstocked_lines(spark, small):
    names = ["shop", "staff", "stock_level", "product_catalog", "product_category", "sale_header", "receipt_line", "shopper"]
    t = {n: read_table(spark, small, n) for n in names}
    lost = roundtrip.round_trip_loss(*[t[n] for n in names])
    stocked = t["stock_level"].join(t["product_catalog"], "product_id").select("product_id").distinct()
    want = t["receipt_line"].join(stocked, "product_id", "left_anti")
    assert sorted(tuple(r) for r in lost.collect()) == sorted(
        tuple(r) for r in want.select("sale_id", "line_number", "product_id", "line_total").collect()
    )
    from comercia.plans.nesting import nest_sale_documents, nest_store_documents

    norm = normalize_documents(
        nest_store_documents(t["shop"], t["staff"], t["stock_level"], t["product_catalog"], t["product_category"]),
        nest_sale_documents(
            t["sale_header"], t["receipt_line"], t["shop"], t["staff"], t["shopper"],
            t["product_catalog"], t["product_category"],
        ),
    )
    assert norm.saleline.count() + lost.count() == t["receipt_line"].count()


def test_learned_recommendations_are_unbought_and_beat_chance(spark, medium):
    sales = read_table(spark, medium, "sale_header")
    lines = read_table(spark, medium, "receipt_line")
    # Hold out the last sale of every customer and train on the rest.
    last = sales.where("customer_id is not null").groupBy("customer_id").agg(F.max("sale_id").alias("sale_id"))
    train_sales = sales.join(last, "sale_id", "left_anti")
    recs = recommend_products_learned(train_sales, lines)
    bought = (
        lines.join(train_sales.where("customer_id is not null"), "sale_id")
        .select("customer_id", "product_id")
        .distinct()
    )
    assert recs.join(bought, ["customer_id", "product_id"]).count() == 0
    assert recs.groupBy("customer_id").agg(F.max("rank").alias("k")).where("k > 5").count() == 0
    trained = bought.select("customer_id").distinct()
    held = (
        lines.join(last, "sale_id")
        .select("customer_id", "product_id")
        .distinct()
        .join(bought, ["customer_id", "product_id"], "left_anti")
        .join(trained, "customer_id")
    )
    hits = recs.join(held, ["customer_id", "product_id"]).count()
    n_products = lines.select("product_id").distinct().count()
    per = (
        held.groupBy("customer_id").agg(F.count("*").alias("nh"))
        .join(bought.groupBy("customer_id").agg(F.count("*").alias("nb")), "customer_id")
        .select((F.least(F.lit(5), n_products - F.col("nb")) * F.col("nh") / (n_products - F.col("nb"))).alias("e"))
    )
    chance = per.agg(F.sum("e")).first()[0]
    assert hits > 1.3 * chance
