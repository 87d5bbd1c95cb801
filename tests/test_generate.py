"""Generated data has the stated distributions and does not depend on partitioning."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from comercia.plans.generate import (
    SPAN_SECONDS,
    Sizes,
    generate_relational_tables,
    pick_in_group,
    sample_k_per_group,
    uniform_timestamps,
    zipf_numbers,
)


def test_generated_tables_hold_their_properties(spark):
    sizes = Sizes(categories=7, products=60, stores=4, employees=13, customers=300, sales=2000)
    t = generate_relational_tables(spark, sizes, seed=3)
    prods = t["product_catalog"].collect()
    assert len({p.name for p in prods}) == 60
    assert all(5 <= p.price <= 1000 and 1 <= p.category_id <= 7 for p in prods)
    assert len({c.name for c in t["product_category"].collect()}) == 7
    staff = {e.employee_id: e.store_id for e in t["staff"].collect()}
    assert all(s == e % 4 + 1 for e, s in staff.items())
    stock = t["stock_level"].groupBy("store_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("d"))
    assert sorted((r.n, r.d) for r in stock.collect()) == [(30, 30)] * 4
    sales = t["sale_header"].collect()
    assert all(staff[s.employee_id] == s.store_id for s in sales)
    lines = t["receipt_line"].collect()
    per_sale = Counter(x.sale_id for x in lines)
    assert set(per_sale) == {s.sale_id for s in sales} and max(per_sale.values()) <= 10
    assert all(1 <= x.quantity <= 5 and x.line_total == x.unit_price * x.quantity for x in lines)
    distinct = {(x.sale_id, x.product_id) for x in lines}
    assert len(distinct) == len(lines)
    totals = Counter()
    for x in lines:
        totals[x.sale_id] += x.line_total
    assert all(totals[s.sale_id] == s.total_amount for s in sales)


def test_generation_does_not_depend_on_partitioning(spark):
    sizes = Sizes(categories=5, products=40, stores=3, employees=9, customers=100, sales=500)
    a = generate_relational_tables(spark, sizes, seed=9)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    b = generate_relational_tables(spark, sizes, seed=9)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    for name in a:
        assert sorted(a[name].collect()) == sorted(b[name].collect()), name


def test_zipf_shares(spark):
    n = 200_000
    df = spark.range(1, n + 1).select(zipf_numbers(42, F.col("id"), 1000).alias("c"))
    shares = {r.c: r["count"] / n for r in df.groupBy("c").count().collect()}
    assert abs(shares[2] - 0.608) < 0.01 and abs(shares[3] - 0.152) < 0.01 and abs(shares[4] - 0.068) < 0.01
    assert shares.get(1, 0) < 0.01


def test_uniform_timestamps_fill_the_span(spark):
    n = 200_000
    df = spark.range(n).select(uniform_timestamps(1, F.col("id")).alias("t"))
    lo, hi = df.agg(F.min("t"), F.max("t")).first()
    assert str(lo) >= "2023-05-23 00:00:00" and str(hi) <= "2025-05-22 00:00:00"
    months = dict(
        (r.m, r["count"]) for r in df.groupBy(F.date_format("t", "yyyy-MM").alias("m")).count().collect()
    )
    june = months["2023-06"] / n
    assert abs(june - 30 * 86400 / SPAN_SECONDS) / (30 * 86400 / SPAN_SECONDS) < 0.1


def test_sample_k_per_group_is_exact_and_even(spark):
    groups = spark.range(1, 401).withColumnRenamed("id", "g")
    items = spark.range(1, 51).withColumnRenamed("id", "item")
    picked = sample_k_per_group(groups, "g", items, "item", 25, seed=5)
    per = picked.groupBy("g").agg(F.count("*").alias("n"), F.countDistinct("item").alias("d")).collect()
    assert all(r.n == 25 and r.d == 25 for r in per) and len(per) == 400
    freq = [r["count"] for r in picked.groupBy("item").count().collect()]
    assert len(freq) == 50 and max(freq) < 280 and min(freq) > 120


def test_pick_in_group_picks_a_member_or_null(spark):
    rows = spark.createDataFrame([(i, i % 4) for i in range(1, 201)], "sale_id bigint, store_id bigint")
    members = spark.createDataFrame([(10, 1), (11, 1), (20, 2)], "employee_id bigint, store_id bigint")
    got = pick_in_group(rows, "store_id", members, "employee_id", seed=1).collect()
    assert len(got) == 200
    by_store = {}
    for r in got:
        by_store.setdefault(r.store_id, set()).add(r.employee_id)
    assert by_store[1] == {10, 11} and by_store[2] == {20} and by_store[0] == {None} and by_store[3] == {None}
