"""Landed-line checks against a plain-Python statement of the same rules."""

from __future__ import annotations

import pytest

from comercia.plans.landing import accepted_rows, check_doc_shape, classify_landed, once_per_location
from comercia.sources.tables import read_table
from tests import landing_model


@pytest.fixture(scope="module")
def landed_small(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.01", "sale_doc_text")


def test_shape_reasons_match_model(landed_small):
    got = {(r.file_name, r.line_no, r.reason) for r in check_doc_shape(landed_small).collect()}
    rows = landed_small.select("file_name", "line_no", "value").distinct().collect()
    want = {(r.file_name, r.line_no, x) for r in rows for x in landing_model.shape_reasons(r.value)}
    assert got == want
    assert any(x[2] == "bad_json" for x in want)


def test_acceptance_matches_model(landed_small):
    got = {(r.file_name, r.line_no) for r in accepted_rows(classify_landed(once_per_location(landed_small))).collect()}
    rows = landed_small.select("file_name", "line_no", "value").distinct().collect()
    want = {(r.file_name, r.line_no) for r in rows if landing_model.accepted(r.value)}
    assert got == want


def test_odd_rows(spark):
    # Made-up landed lines for the test: truncated text, a numeric $date, a string
    # quantity, an over-size price, a missing customer and a clean document.
    good = (
        '{"timestamp":{"$date":"2024-01-31T23:59:59.5Z"},"store":{"name":"Norte"},'
        '"employee":{"first_name":"Ana","last_name":"Ruiz"},'
        '"customer":{"first_name":"Zoe","last_name":"Paz","email":"z@example.com"},'
        '"lines":[{"product":{"name":"Taza","category":"Hogar","price":10.5},"quantity":2,"line_total":21.0}],'
        '"total_amount":21.0}'
    )
    values = [
        good,
        good[:40],
        good.replace('"2024-01-31T23:59:59.5Z"', "1706745599000"),
        good.replace('"quantity":2', '"quantity":"2"'),
        good.replace('"price":10.5', '"price":100000000.00'),
        good.replace('"customer":{"first_name":"Zoe","last_name":"Paz","email":"z@example.com"},', ""),
        good + " " + good,
        "[1,2]",
    ]
    rows = [("f.jsonl", i + 1, None, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "file_name string, line_no int, arrived_at timestamp_ntz, value string")
    got = {}
    for r in check_doc_shape(df).collect():
        got.setdefault(r.line_no, set()).add(r.reason)
    for i, v in enumerate(values):
        assert got.get(i + 1, set()) == set(landing_model.shape_reasons(v)), (i, v[:60])
    acc = [r.line_no for r in accepted_rows(classify_landed(df)).collect()]
    assert acc == [1]
    ts = accepted_rows(classify_landed(df)).collect()[0].sale_timestamp
    assert ts.isoformat() == "2024-01-31T23:59:59.500000"
