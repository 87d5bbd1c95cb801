"""Checks, comparisons and merges on hand-made rows, whose results follow from the rules by hand.

All names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import glob
from decimal import Decimal as D

from comercia.plans.documents import fill_doc_defaults
from comercia.plans.loads import load_audit
from comercia.plans.nesting import nest_sale_documents
from comercia.schema import DOCUMENTS, RELATIONAL

WHEN = dt.datetime(2024, 3, 1, 12)
ROWS = {
    "product_category": [(1, "Hogar")],
    "product_catalog": [(1, "Taza", D("10.50"), 1), (2, "Cable", D("5.00"), 9), (3, "Vela", D("2.00"), None)],
    "shop": [(1, "Norte", "Av. 1")],
    "staff": [(1, "Ana", "Ruiz", "Cajero", 1), (2, "Leo", "Paz", None, 7)],
    "shopper": [(1, "Zoe", "Sol", "z@example.com")],
    "stock_level": [(1, 1, 5), (8, 1, 5), (1, 6, 5)],
    "sale_header": [(1, WHEN, 1, 1, 1, D("31.50")), (2, WHEN, 5, 4, 3, D("0.00")), (3, WHEN, 5, None, None, D("0.00"))],
    "receipt_line": [
        (1, 1, 1, 3, D("10.50"), D("31.50")),
        (1, 2, 2, 1, D("5.00"), D("5.00")),
        (9, 1, None, 1, D("1.00"), D("1.00")),
        (9, 2, 77, 2, D("1.00"), D("2.00")),
    ],
}


def tables(spark):
    return {name: spark.createDataFrame(rows, RELATIONAL[name]) for name, rows in ROWS.items()}


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_defaults_fill_only_what_is_missing(spark):
    docs = [
        (1, "Norte", None, None, None),
        (2, None, " Av. 2 ", [("Ana", None, None), (None, "Paz", "Gerente")], [(("Taza", None, None), None)]),
        (3, "Sur", "", [], []),
    ]
    filled = fill_doc_defaults(spark.createDataFrame(docs, DOCUMENTS["store_doc"]))
    assert filled.columns == ["doc_ord", "store_name", "address", "employees", "inventory"]
    plain = lambda r: (r.doc_ord, r.store_name, r.address, [tuple(e) for e in r.employees], [(tuple(i.product), i.quantity) for i in r.inventory])
    assert sorted(plain(r) for r in filled.collect()) == [
        (1, "Norte", "", [], []),
        (2, None, " Av. 2 ", [("Ana", None, ""), (None, "Paz", "Gerente")], [(("Taza", None, None), None)]),
        (3, "Sur", "", [], []),
    ]


def test_nested_sales_embed_what_their_ids_name(spark):
    given = tables(spark)
    docs = {r.doc_ord: r for r in nest_sale_documents(*[given[n] for n in ("sale_header", "receipt_line", "shop", "staff", "shopper", "product_catalog", "product_category")]).collect()}
    assert len(docs) == 3
    first = docs[min(docs)]
    assert first.store.name == "Norte" and tuple(first.employee) == ("Ana", "Ruiz") and first.customer.email == "z@example.com"
    assert [(tuple(line.product), line.quantity, line.line_total) for line in first.lines] == [
        (("Taza", "Hogar", D("10.50")), 3, D("31.50")),
        (("Cable", None, D("5.00")), 1, D("5.00")),
    ]


def test_audit_reports_four_loads_in_order(spark, small, tmp_path):
    audit = load_audit(spark, small, str(tmp_path / "audit")).collect()
    assert [r.step for r in audit] == ["load_relational_tables", "normalize_documents", "load_store_collection", "load_sale_collection"]
    count = lambda name: spark.read.parquet(f"{small}/{name}.parquet").count()
    assert audit[0].rows == sum(map(count, ROWS)) and [r.rows for r in audit[2:]] == [count("store_doc"), count("sale_doc")]
    assert all(r.seconds > 0 for r in audit) and glob.glob(str(tmp_path / "audit" / "audit" / "*.csv"))


def test_audit_stops_at_a_failed_load(spark, tmp_path):
    for name, df in tables(spark).items():  # these tables have orphans, so the first load is rejected
        df.write.parquet(str(tmp_path / "data" / f"{name}.parquet"))
    audit = load_audit(spark, str(tmp_path / "data"), str(tmp_path / "audit")).collect()
    assert [(r.step, r.rows) for r in audit] == [("load_relational_tables", None)]
