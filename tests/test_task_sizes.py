"""Steps that must not put more rows or columns into a task as tables grow."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from comercia.operators.partitions import dealt_by
from comercia.plans import mart
from comercia.plans.loads import sale_collection
from comercia.schema import ALL_TABLES
from comercia.sources.tables import read_table


def test_documents_get_their_batch_where_they_are(spark):
    docs = spark.range(0, 400, 1, 4).select((F.col("id") * 3).alias("doc_ord"), F.lit("x").alias("timestamp"))
    out = sale_collection(docs, 100).withColumn("part", F.spark_partition_id()).collect()
    assert {(r.doc_ord // 300, r.batch) for r in out} == {(i, i) for i in range(4)} and len(out) == 400
    assert len({r.part for r in out}) == 4


def test_large_tables_are_dealt_out_in_parts_of_bounded_size(spark):
    dealt = dealt_by(spark.range(20_000), "id", 20_000, rows_per_part=500).distinct()
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 20_000 and max(sizes) < 1000


def test_mart_lines_are_not_moved_for_the_names_of_people(spark, small, capsys):
    tables = {name: read_table(spark, small, name) for name in mart.TABLES}
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        mart.sales_mart(tables).explain("formatted")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    moves = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\((\w+)", capsys.readouterr().out)
    assert {"sale_id", "customer_id"} <= {key for _, key in moves}
    assert {key for columns, key in moves if "line_total" in columns} == {"sale_id", "product_id", "category_id"}


def test_mart_tasks_sort_a_bounded_number_of_lines(spark, tmp_path):
    # Made-up lines of a single month: a task writes its part of the month as one file.
    tables = {name: spark.createDataFrame([], ALL_TABLES[name]) for name in mart.TABLES}
    columns = {"sale_id": F.col("id"), "line_number": F.lit(1)}
    lines = spark.range(1_200_000).withColumns(columns).drop("id")
    tables["receipt_line"] = tables["receipt_line"].unionByName(lines, allowMissingColumns=True)
    built = mart.build_sales_mart(tables, str(tmp_path / "mart"))
    sizes = [r["count"] for r in built.groupBy(F.input_file_name()).count().collect()]
    assert sum(sizes) == 1_200_000 and max(sizes) < 600_000
