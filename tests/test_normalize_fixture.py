"""Normalization of the hand-made fixture gives exactly the hand-derived tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from comercia.plans.documents import document_monthly_sales, normalize_documents
from comercia.plans.loads import write_normalized
from tests import fixtures


def rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def norm(spark):
    return normalize_documents(fixtures.store_docs(spark), fixtures.sale_docs(spark))


def test_store_ids_follow_document_position(norm):
    assert rows(norm.store) == [(1, "Norte", "Av. Juárez 1"), (2, "Sur", ""), (3, "Sur", "")]


def test_employees_are_never_merged(norm):
    assert rows(norm.employee) == [
        (1, "Ana", "Ruiz", "Cajero", 1),
        (2, "Ana", "Ruiz", "Gerente", 1),
        (3, "Luis", "O'Brien", "", 3),
    ]


def test_categories_in_first_appearance_order(norm):
    assert rows(norm.category) == [(1, "Hogar"), (2, "Audio"), (3, "Cocina")]


def test_first_product_occurrence_wins(norm):
    assert rows(norm.tables()["product"]) == [(1, "Taza", D("10.50"), 1), (2, "Cable", D("5.00"), 2)]


def test_inventory_keeps_zero_stock(norm):
    assert rows(norm.inventory) == [(1, 1, 3), (1, 2, 0), (2, 1, 7)]


def test_customers_first_email_wins(norm):
    assert rows(norm.customer) == [(1, "Zoe", "Paz", "z@example.com"), (2, "Eva", "Sol", "e@example.com")]


def test_sales_resolve_last_namesake_and_last_store(norm):
    assert rows(norm.sale) == [
        (1, dt.datetime(2024, 1, 31, 23, 59, 59), 1, 1, 2, D("31.00")),
        (2, dt.datetime(2024, 2, 1, 0, 0, 0), 2, 3, 3, D("8.00")),
        (3, dt.datetime(2024, 2, 10, 8, 0, 0, 250000), 1, 1, 2, D("0.00")),
    ]


def test_lines_of_unknown_products_drop_and_renumber(norm):
    assert rows(norm.saleline) == [
        (1, 1, 1, 2, D("10.50"), D("21.00")),
        (1, 2, 2, 1, D("6.00"), D("6.00")),
    ]
    assert rows(norm.dropped_lines) == [(1, 2, "Globo", D("4.00")), (2, 1, "Globo", D("8.00"))]


def test_monthly_sales_from_documents(spark):
    got = rows(document_monthly_sales(fixtures.sale_docs(spark)))
    assert got == [("2024-01", 1, D("31.00")), ("2024-02", 2, D("8.00"))]


def test_nothing_unresolved(norm):
    assert norm.unresolved.count() == 0


def _replace(text: str, old: str, new: str) -> str:
    assert old in text
    return text.replace(old, new, 1)


FAILURES = {
    "unknown store": (None, (1, _replace(fixtures.SALES[1], '"name": "Sur"', '"name": "Este"'))),
    "employee of another store": (
        None,
        (1, _replace(fixtures.SALES[1], '"first_name": "Luis", "last_name": "O\'Brien"',
                     '"first_name": "Ana", "last_name": "Ruiz"')),
    ),
    "missing customer": (
        None,
        (1, _replace(fixtures.SALES[1], '"customer": {"first_name": "Eva", "last_name": "Sol", '
                     '"email": "e@example.com"},', "")),
    ),
    "missing lines": (None, (2, _replace(fixtures.SALES[2], '"lines": [], ', ""))),
    "product twice in one store": (
        (1, _replace(fixtures.STORES[1], '"quantity": 7}]',
                     '"quantity": 7}, {"product": {"name": "Taza", "category": "Cocina", "price": 99.00}, "quantity": 1}]')),
        None,
    ),
    "first name over 50 letters": (
        None,
        (0, _replace(fixtures.SALES[0], '"first_name": "Zoe"', '"first_name": "' + "Z" * 51 + '"')),
    ),
    "numeric $date": (
        None,
        (0, _replace(fixtures.SALES[0], '{"$date": "2024-01-31T23:59:59Z"}', '{"$date": 1706745599000}')),
    ),
}


def test_clean_fixture_loads(spark, tmp_path, norm):
    counts = dict(tuple(r) for r in write_normalized(norm, str(tmp_path / "ok")).collect())
    assert counts == {
        "category": 3, "product": 2, "store": 3, "employee": 3, "customer": 2,
        "inventory": 3, "sale": 3, "saleline": 2, "dropped_lines": 2,
    }
