"""Generic operators against brute-force statements of the same results."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from comercia.operators.firstseen import first_seen, last_seen_lookup
from comercia.operators.ids import store_in_ranges, with_batches, with_dense_ids
from comercia.operators.nesting import collect_ordered


def test_dense_ids_match_a_global_rank_with_gaps_and_many_buckets(spark):
    rnd = random.Random(7)
    keys = sorted(rnd.sample(range(1, 10_000_000), 3000))
    rows = [(k, p) for k in keys for p in range(rnd.randint(0, 3))]
    df = spark.createDataFrame(rows, "doc_ord bigint, pos int").repartition(7)
    got = {(r.doc_ord, r.pos): r.rid for r in with_dense_ids(df, ["doc_ord", "pos"], "rid", rows_per_range=97).collect()}
    want = {k: i + 1 for i, k in enumerate(sorted(rows))}
    assert got == want


def test_dense_ids_shortcut_for_consecutive_unique_keys(spark):
    df = spark.range(5, 105).withColumnRenamed("id", "doc_ord")
    out = with_dense_ids(df, ["doc_ord"], "rid", unique_key=True)
    assert "Window" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert sorted((r.doc_ord, r.rid) for r in out.collect()) == [(k, k - 4) for k in range(5, 105)]


def test_unique_keys_with_gaps_are_ranked_without_moving_their_rows(spark):
    keys = random.Random(3).sample(range(-50_000, 150_000), 4000) + list(range(200_000, 201_000))
    df = spark.createDataFrame([(k, f"row {k}") for k in keys], "doc_ord long, wide string")
    out = with_dense_ids(df, ["doc_ord"], "rid", unique_key=True, rows_per_range=100)
    assert "parquet" not in out._jdf.queryExecution().optimizedPlan().toString()
    assert {(r.doc_ord, r.wide): r.rid for r in out.collect()} == {(k, f"row {k}"): i + 1 for i, k in enumerate(sorted(keys))}


def test_keys_that_repeat_or_lie_very_far_apart_still_get_ids_of_their_own(spark):
    for keys in ([1, 4, 4, 9], [-(1 << 62), 0, 5, 1 << 62]):
        out = with_dense_ids(spark.createDataFrame([(k,) for k in keys], "k long"), ["k"], "i", unique_key=True, rows_per_range=2)
        assert sorted(tuple(r) for r in out.collect()) == [(k, i + 1) for i, k in enumerate(keys)]


def test_dense_ids_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") * 3 + 11).alias("k"))
    a = sorted(with_dense_ids(df.repartition(1), ["k"], "i", rows_per_range=100).collect())
    b = sorted(with_dense_ids(df.repartition(13), ["k"], "i", rows_per_range=100).collect())
    assert a == b


def test_ranges_stay_even_with_outlying_and_frequent_leading_values(spark):
    # Half of the rows share one leading value and one row lies far from all others.
    rows = [(5 if i % 2 else i, i) for i in range(20_000)] + [(1 << 60, 0)]
    df = spark.createDataFrame(rows, "k long, p long")
    sizes = [r["count"] for r in store_in_ranges(df, ["k", "p"], 20).groupBy("__range").count().collect()]
    assert len(sizes) == 20 and sum(sizes) == len(rows) and max(sizes) <= 2 * len(rows) / 20
    want = {key: i + 1 for i, key in enumerate(sorted(rows))}
    for parts in (1, 9):
        ranked = with_dense_ids(df.repartition(parts), ["k", "p"], "i", rows_per_range=1000)
        assert {(r.k, r.p): r.i for r in ranked.collect()} == want


def test_dense_ids_on_empty_single_and_all_null_leading_columns(spark):
    import pytest

    empty = spark.createDataFrame([], "k long, p long")
    assert with_dense_ids(empty, ["k", "p"], "i").collect() == []
    one = spark.createDataFrame([(None, 7)], "k long, p long")
    assert [tuple(r) for r in with_dense_ids(one, ["k", "p"], "i").collect()] == [(None, 7, 1)]
    nulls = spark.createDataFrame([(None, p) for p in (30, 10, 20)], "k long, p long")
    got = sorted(tuple(r) for r in with_dense_ids(nulls, ["k", "p"], "i", rows_per_range=2).collect())
    assert got == [(None, 10, 1), (None, 20, 2), (None, 30, 3)]
    with pytest.raises(ValueError):
        with_dense_ids(nulls.select("k"), ["k"], "i")


def test_batches_cut_in_order(spark):
    df = spark.range(1, 2501).withColumnRenamed("id", "k")
    got = {r.k: r.batch for r in with_batches(df, ["k"], 1000).collect()}
    assert got[1] == 0 and got[1000] == 0 and got[1001] == 1 and got[2500] == 2


def test_first_seen_and_last_seen(spark):
    # Made-up rows for the test: repeated keys, a null key, conflicting values.
    rows = [(5, "b", "x"), (1, "a", "first"), (3, "a", "second"), (2, None, "n"), (4, "b", "y")]
    df = spark.createDataFrame(rows, "ord bigint, key string, val string")
    got = [tuple(r) for r in first_seen(df, ["key"], ["ord"], ["val"], "id").orderBy("id").collect()]
    assert [(g[0], g[1], g[3]) for g in got] == [("a", "first", 1), ("b", "y", 2)]
    last = {r.key: r.ord for r in last_seen_lookup(df, ["key"], "ord").collect()}
    assert last == {"a": 3, "b": 5, None: 2}


def test_collect_ordered_keeps_order_and_nulls(spark):
    rows = [(1, 3, "c"), (1, 1, None), (1, 2, "b"), (2, 1, "z")]
    df = spark.createDataFrame(rows, "g int, o int, v string")
    got = {r.g: [(x.o, x.v) for x in r.arr] for r in collect_ordered(df, ["g"], ["o"], ["o", "v"], "arr").collect()}
    assert got == {1: [(1, None), (2, "b"), (3, "c")], 2: [(1, "z")]}


def test_one_task_ranks_a_bounded_number_of_rows(spark):
    df = spark.range(500_000).select((F.col("id") * 3).alias("doc_ord"))
    ranked = with_dense_ids(df, ["doc_ord"], "rid", unique_key=True)
    sizes = [r["count"] for r in ranked.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 500_000 and max(sizes) < 250_000
    assert ranked.where("doc_ord <> 3 * (rid - 1)").count() == 0
