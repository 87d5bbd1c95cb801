"""JSON document files: written by the exporters and read back in collection order."""

from __future__ import annotations

import glob

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comercia.schema import SALE_DOC_JSON, STORE_DOC_JSON
from comercia.sources import exports
from comercia.sources.documents import _split_lines, read_json_documents
from comercia.sources.tables import read_table
from tests.compare import canon_rows

SMALL_DOC = T.StructType([T.StructField("name", T.StringType()), T.StructField("qty", T.LongType())])


def _dense(docs):
    """The documents with doc_ord replaced by its 1-based rank."""
    rank = F.row_number().over(Window.orderBy("doc_ord")).cast("long")
    return docs.withColumn("doc_ord", rank)


@pytest.mark.parametrize("table,schema", [("store_doc", STORE_DOC_JSON), ("sale_doc", SALE_DOC_JSON)])
def test_json_lines_round_trip(spark, small, tmp_path, table, schema):
    docs = read_table(spark, small, table)
    out = str(tmp_path / table)
    exports.write_json_lines(exports.json_lines(docs, table), out)
    back = read_json_documents(spark, out, schema, layout="lines")
    assert back.columns == docs.columns
    assert canon_rows(back.collect()) == canon_rows(_dense(docs).collect())


def test_json_arrays_round_trip_across_many_files(spark, small, tmp_path):
    docs = read_table(spark, small, "sale_doc")
    out = str(tmp_path / "sale_arrays")
    exports.write_json_arrays(exports.json_lines(docs, "sale"), out, docs_per_file=7)
    files = glob.glob(f"{out}/batch=*/part-*")
    assert len(files) == -(-docs.count() // 7)
    back = read_json_documents(spark, out, SALE_DOC_JSON, layout="array")
    assert canon_rows(back.collect()) == canon_rows(_dense(docs).collect())


def test_order_follows_file_path_then_position(spark, tmp_path):
    # Made-up documents for the test; the second file sorts first by path.
    (tmp_path / "b.jsonl").write_text('{"name": "c", "qty": 3}\n', encoding="utf-8")
    (tmp_path / "a.jsonl").write_text('{"name": "a", "qty": 1}\n\n   \n{"name": "b", "qty": 2}\n', encoding="utf-8")
    back = read_json_documents(spark, str(tmp_path), SMALL_DOC)
    assert [tuple(r) for r in back.orderBy("doc_ord").collect()] == [(1, "a", 1), (2, "b", 2), (3, "c", 3)]


def test_several_tasks_read_one_large_file(spark, tmp_path):
    # Made-up documents: one file that is cut at many places, with blank lines and both line ends.
    names = [f"item {i} " + "ñ" * (i % 40) for i in range(3000)]
    text = "".join(f'{{"name": "{n}", "qty": {i}}}' + ("\r\n \n" if i % 7 == 0 else "\n") for i, n in enumerate(names))
    (tmp_path / "b.jsonl").write_bytes(text.encode())
    (tmp_path / "a.jsonl").write_text('{"name": "first", "qty": -1}', encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5k")
    try:
        back = read_json_documents(spark, str(tmp_path), SMALL_DOC)
        assert back.count() == 3001 and _split_lines(spark, str(tmp_path / "b.jsonl")).select("split").distinct().count() > 10
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [tuple(r) for r in back.orderBy("doc_ord").collect()] == [(1, "first", -1), *((i + 2, n, i) for i, n in enumerate(names))]


def test_bad_document_keeps_its_place_and_spares_its_neighbours(spark, tmp_path):
    # Deliberately broken JSON, made up for the test.
    (tmp_path / "docs.json").write_text(
        '[{"name": "ok1", "qty": 1}, "not an object", {"name": "Ñandú", "qty": 3}]', encoding="utf-8"
    )
    back = read_json_documents(spark, str(tmp_path), SMALL_DOC, layout="array")
    rows = [tuple(r) for r in back.orderBy("doc_ord").collect()]
    assert rows == [(1, "ok1", 1), (2, None, None), (3, "Ñandú", 3)]


def test_truncated_array_is_reported(spark, tmp_path):
    # A deliberately truncated file, made up for the test.
    (tmp_path / "cut.json").write_text('[{"name": "a", "qty": 1}, {"name": "b"', encoding="utf-8")
    with pytest.raises(Exception, match="not a JSON array: .*cut.json"):
        read_json_documents(spark, str(tmp_path), SMALL_DOC, layout="array").collect()


def test_unknown_layout_is_refused(spark, tmp_path):
    (tmp_path / "x.jsonl").write_text("{}\n", encoding="utf-8")
    with pytest.raises(ValueError):
        read_json_documents(spark, str(tmp_path), SMALL_DOC, layout="xml")
