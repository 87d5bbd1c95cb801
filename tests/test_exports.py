"""Exports read back to exactly what they were made from."""

from __future__ import annotations

import glob
import json
from decimal import Decimal

import duckdb
import pytest

from comercia.plans.loads import clean_labels, sql_literals
from comercia.schema import PRIMARY_KEYS, RELATIONAL_ORDER, SALE_DOC_JSON, STORE_DOC_JSON
from comercia.sources import exports
from comercia.sources.tables import read_table, read_tables
from tests.compare import canon_rows


@pytest.fixture(scope="module")
def tables(spark, small):
    return read_tables(spark, small, *RELATIONAL_ORDER)


def test_insert_batches_hold_at_most_the_batch_size(tables):
    stmts = exports.insert_statements(tables["receipt_line"], "saleline", PRIMARY_KEYS["receipt_line"], 1000)
    counts = sorted(s.statement.count("),(") + 1 for s in stmts.collect())
    assert counts[-1] == 1000 and sum(counts) == tables["receipt_line"].count()


def _unescape(field: str):
    if field == "\\N":
        return None
    out, i = [], 0
    while i < len(field):
        c = field[i]
        if c == "\\":
            nxt = field[i + 1]
            out.append({"\\": "\\", "t": "\t", "n": "\n", "r": "\r"}[nxt])
            i += 2
        else:
            out.append(c)
            i += 1
    return "".join(out)


def test_copy_text_parses_back(spark, tables):
    for name in RELATIONAL_ORDER:
        df = tables[name]
        lines = exports.copy_lines(df, name, PRIMARY_KEYS[name]).collect()
        parsed = [tuple(_unescape(f) for f in r.line.split("\t")) for r in lines]
        want = [tuple(None if v is None else str(v) for v in row) for row in df.collect()]
        norm = [tuple(v.replace("T", " ") if v and name == "sale_header" else v for v in r) for r in want]
        assert sorted(parsed, key=repr) == sorted(norm, key=repr), name


def test_copy_text_escapes_odd_text(spark):
    # Made-up row for the test: tab, newline, carriage return, backslash and null.
    df = spark.createDataFrame([(1, "a\tb\nc\rd\\e", None)], "store_id bigint, name string, address string")
    line = exports.copy_lines(df, "shop", ["store_id"]).collect()[0].line
    assert line == "1\ta\\tb\\nc\\rd\\\\e\t\\N"
    assert [_unescape(f) for f in line.split("\t")] == ["1", "a\tb\nc\rd\\e", None]


def test_sql_literals_quote_and_null(spark):
    # Made-up customers for the test: an apostrophe, a backslash and nulls.
    df = spark.createDataFrame(
        [(1, "D'Arcy", "O\\Neil", None), (2, None, "Ñú", "x@example.com")],
        "customer_id bigint, first_name string, last_name string, email string",
    )
    got = {r.customer_id: r.tuple for r in sql_literals(df).collect()}
    assert got == {1: "(1, 'D''Arcy', 'O\\Neil', NULL)", 2: "(2, NULL, 'Ñú', 'x@example.com')"}


def test_clean_labels(spark):
    # Made-up stores for the test.
    df = spark.createDataFrame(
        [(1, "tienda ÉLAN  sur", "Calle 1\r\nCol. Centro\nCP 1\rMX"), (2, None, None)],
        "store_id bigint, name string, address string",
    )
    got = {r.store_id: (r.name, r.address) for r in clean_labels(df).collect()}
    assert got == {1: ("Tienda Élan  Sur", "Calle 1, Col. Centro, CP 1, MX"), 2: (None, None)}


@pytest.mark.parametrize("table,schema,name", [("store_doc", STORE_DOC_JSON, "store"), ("sale_doc", SALE_DOC_JSON, "sale")])
def test_json_lines_parse_back(spark, small, tmp_path, table, schema, name):
    from pyspark.sql import functions as F

    docs = read_table(spark, small, table)
    lines = exports.json_lines(docs, name)
    exports.write_json_lines(lines, str(tmp_path / name))
    files = sorted(glob.glob(str(tmp_path / name / "part-*")))
    ords = [r.doc_ord for r in docs.select("doc_ord").orderBy("doc_ord").collect()]
    texts = [ln for f in files for ln in open(f, encoding="utf-8").read().splitlines()]
    assert len(texts) == len(ords)
    first = json.loads(texts[0], parse_float=Decimal)
    assert "doc_ord" not in first and list(first) == [f.name for f in schema.fields]
    back = lines.select("doc_ord", F.from_json("line", schema).alias("d")).select("doc_ord", "d.*")
    assert canon_rows(back.collect()) == canon_rows(docs.collect())
    assert any(ord(c) > 127 for t in texts for c in t)


def test_copy_text_job_writes_exactly_the_lines_it_returns(spark, small):
    from collections import Counter

    from comercia.plans.loads import export_copy_text_job
    from comercia.session import shared_root

    runs = f"{shared_root(spark).removeprefix('file:')}/comercia-runs/copy-text-*"
    before = set(glob.glob(runs))
    result = export_copy_text_job(spark, small)
    (run,) = set(glob.glob(runs)) - before
    for name in RELATIONAL_ORDER:
        files = glob.glob(f"{run}/text/{name}/part-*")
        written = Counter(ln for f in files for ln in open(f, encoding="utf-8").read().split("\n") if ln != "")
        returned = Counter(r.line for r in result.where(f"table_name = '{name}'").collect())
        assert written == returned and written, name


def test_json_documents_job_writes_exactly_the_lines_it_returns(spark, small):
    from collections import Counter

    from comercia.plans.loads import write_json_documents_job
    from comercia.session import shared_root

    runs = f"{shared_root(spark).removeprefix('file:')}/comercia-runs/json-docs-*"
    before = set(glob.glob(runs))
    result = write_json_documents_job(spark, small)
    (run,) = set(glob.glob(runs)) - before
    for collection in ("store", "sale"):
        files = sorted(glob.glob(f"{run}/{collection}/part-*"))
        written = [ln for f in files for ln in open(f, encoding="utf-8").read().split("\n") if ln != ""]
        rows = result.where(f"collection = '{collection}'").orderBy("doc_ord").collect()
        assert written == [r.line for r in rows] and written, collection
