"""Streaming jobs over a landing folder: stops, restarts and repeated files change nothing.

All documents are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest

from comercia.schema import SALE_DOC_TEXT
from comercia.streaming import landing
from tests import fixtures

DAY = dt.datetime(2024, 2, 11, 6)
NOWHERE = fixtures.SALES[0].replace('"name": "Norte"', '"name": "Este"')
STRANGER = fixtures.SALES[1].replace("Luis", "Ana")
FILES = {
    "1.jsonl": [fixtures.SALES[0], fixtures.SALES[1], "{broken", fixtures.SALES[0]],
    "2.jsonl": [NOWHERE, STRANGER, fixtures.SALES[2]],
    "3.jsonl": [fixtures.SALES[0], fixtures.SALES[1] + " ", fixtures.SALES[2]],
}


def land(spark, folder, name):
    rows = [(name, i + 1, DAY + dt.timedelta(hours=int(name[0])), text) for i, text in enumerate(FILES[name])]
    spark.createDataFrame(rows, SALE_DOC_TEXT).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture(params=[["1.jsonl", "2.jsonl", "3.jsonl"], ["1.jsonl", "1.jsonl", "2.jsonl", "3.jsonl", "2.jsonl"]])
def replay(request, spark, tmp_path):
    """Run a job to its end after each delivery, starting it anew from its checkpoint."""

    def run(start):
        for name in request.param:
            land(spark, str(tmp_path / "landing"), name)
            start(str(tmp_path / "landing"), str(tmp_path / "checkpoint")).awaitTermination()

    return run


def test_catalog_is_worked_out_once(spark, tmp_path, replay, monkeypatch):
    work_out, calls = landing.normalize_catalog, []
    monkeypatch.setattr(landing, "normalize_catalog", lambda docs: calls.append(docs) or work_out(docs))
    out, stores = str(tmp_path / "out"), fixtures.store_docs(spark)
    replay(lambda folder, checkpoint: landing.start_normalize_sales(spark, folder, stores, out, checkpoint))
    assert len(calls) == 1


def test_empty_and_null_lines_of_landed_sales(spark):
    # Made-up documents: one without lines, one with a null line and a nameless product, one without a store.
    texts = ['{"lines": []}', '{"lines": [null, {"product": {"name": null}}, {"product": {"name": "Taza"}}]}', '{"lines": [null]}']
    rows = [("1.jsonl", i + 1, DAY, text, True, [], None if i == 2 else "Norte", None, "Paz") for i, text in enumerate(texts)]
    columns = "file_name string, line_no int, arrived_at timestamp_ntz, value string, accepted boolean, problems array<string>, "
    names = "store_name string, employee_first_name string, employee_last_name string"
    lookups = {
        "stores": spark.createDataFrame([("Norte", 1)], "store_name string, store_id int"),
        "employees": spark.createDataFrame([(None, "Paz", 1, 7)], "first_name string, last_name string, store_id int, employee_id int"),
        "products": spark.createDataFrame([("Taza", 3)], "name string, product_id int"),
    }
    tables = landing.normalize_landed(spark.createDataFrame(rows, columns + names), lookups)
    assert [tuple(r)[:6] for r in tables["sale_lines"].collect()] == [("1.jsonl", 2, 1, 1, 7, 3)]
    assert sorted(tuple(r)[:4] for r in tables["dropped_lines"].collect()) == [("1.jsonl", 2, 1, None), ("1.jsonl", 2, 2, None)]
    assert [(r.line_no, r.reasons, r.value) for r in tables["quarantine"].collect()] == [(3, ["unknown_store"], texts[2])]


def test_late_documents(spark, tmp_path, replay):
    out = str(tmp_path / "out")
    replay(lambda folder, checkpoint: landing.start_late_documents(spark, folder, out, checkpoint))
    late = {(r.file_name, r.line_no): r.lateness_seconds for r in spark.read.parquet(out).collect()}
    hours = lambda sold, landed: int((landed - sold).total_seconds())
    assert late[("1.jsonl", 2)] == hours(dt.datetime(2024, 2, 1), DAY + dt.timedelta(hours=1))
    # Sold at 8:00:00.25 on the 10th: landed a day and minutes later only by the third file.
    assert set(late) == {("1.jsonl", 1), ("1.jsonl", 2), ("1.jsonl", 4), ("2.jsonl", 1), ("2.jsonl", 2), ("3.jsonl", 1), ("3.jsonl", 2), ("3.jsonl", 3)}


def test_lines_are_not_parsed_again_by_filters(spark, tmp_path, capsys):
    land(spark, str(tmp_path), "1.jsonl")
    landing.landed_stream(spark, str(tmp_path), ["sale_timestamp"]).where("accepted").explain(True)
    filters = [line for line in capsys.readouterr().out.splitlines() if "Filter" in line]
    assert filters and not any("parse_json" in line.lower() or "variant" in line.lower() for line in filters)


@pytest.mark.parametrize("start", [landing.start_ingest, landing.start_dedup_documents])
def test_state_has_few_parts(spark, tmp_path, start):
    land(spark, str(tmp_path / "landing"), "1.jsonl")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        query = start(spark, str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
        query.awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = {operator["numShufflePartitions"] for operator in query.lastProgress["stateOperators"]}
    assert parts == {landing.STATE_PARTITIONS}
