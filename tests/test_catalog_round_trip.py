"""Catalog round trip through store documents, on a small hand-made catalog."""

from __future__ import annotations

from decimal import Decimal

from comercia.plans.roundtrip import ROUND_TRIP_COLUMNS, store_documents_round_trip
from comercia.schema import RELATIONAL


def test_round_trip_reports_what_the_documents_lose(spark):
    def t(name, rows):
        return spark.createDataFrame(rows, RELATIONAL[name])

    shop = t("shop", [(1, "Tienda Norte", None), (2, "Tienda Sur", "Av. 1")])
    staff = t(
        "staff",
        [
            (1, "Ana", "Ruiz", None, 1),  # null position comes back as ''
            (2, "Luis", "Paz", "Cajero", 2),
            (3, "Eva", "Sol", "Gerente", None),  # no store: in no document
        ],
    )
    category = t("product_category", [(1, "Ropa"), (2, "Hogar"), (3, "Solo fuera")])
    product = t(
        "product_catalog",
        [
            (1, "Camisa", Decimal("10.00"), 1),
            (2, "Mesa", Decimal("50.00"), 2),
            (3, "Camisa", Decimal("12.00"), 1),  # namesake: collapses into product 1
            (4, "Fantasma", Decimal("1.00"), 3),  # stocked nowhere, nor is its category
        ],
    )
    stock = t("stock_level", [(1, 1, 5), (1, 2, 1), (2, 3, 7)])

    out = store_documents_round_trip(shop, staff, stock, product, category)
    assert out.columns == ROUND_TRIP_COLUMNS
    got = {r.table_name: tuple(r)[1:] for r in out.collect()}
    # (relational, round trip, matched, only relational, only round trip)
    assert got == {
        "category": (3, 2, 2, 1, 0),
        "product": (4, 2, 2, 2, 0),
        "store": (2, 2, 1, 1, 1),
        "employee": (3, 2, 1, 2, 1),
        "inventory": (3, 3, 3, 0, 0),
    }
