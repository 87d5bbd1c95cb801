"""Schemas of the retail tables, the document collections and the load targets.

Every reader in the package uses these explicit schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

LONG = T.LongType()
INT = T.IntegerType()
STR = T.StringType()
PRICE = T.DecimalType(10, 2)
MONEY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Relational form, as a constrained database exports it.
RELATIONAL: dict[str, T.StructType] = {
    "product_category": _struct(("category_id", LONG), ("name", STR)),
    "product_catalog": _struct(
        ("product_id", LONG), ("name", STR), ("price", PRICE), ("category_id", LONG)
    ),
    "shop": _struct(("store_id", LONG), ("name", STR), ("address", STR)),
    "staff": _struct(
        ("employee_id", LONG),
        ("first_name", STR),
        ("last_name", STR),
        ("position", STR),
        ("store_id", LONG),
    ),
    "shopper": _struct(
        ("customer_id", LONG), ("first_name", STR), ("last_name", STR), ("email", STR)
    ),
    "stock_level": _struct(("store_id", LONG), ("product_id", LONG), ("quantity", INT)),
    "sale_header": _struct(
        ("sale_id", LONG),
        ("sale_timestamp", TS),
        ("customer_id", LONG),
        ("store_id", LONG),
        ("employee_id", LONG),
        ("total_amount", MONEY),
    ),
    "receipt_line": _struct(
        ("sale_id", LONG),
        ("line_number", INT),
        ("product_id", LONG),
        ("quantity", INT),
        ("unit_price", PRICE),
        ("line_total", MONEY),
    ),
}

# What the chain pays for one unit of each product.
PRODUCT_COST = _struct(("product_id", LONG), ("unit_cost", PRICE))

# Parent-first order of the relational tables.
RELATIONAL_ORDER = [
    "product_category",
    "product_catalog",
    "shop",
    "staff",
    "shopper",
    "stock_level",
    "sale_header",
    "receipt_line",
]

# Primary key columns of each relational table.
PRIMARY_KEYS: dict[str, list[str]] = {
    "product_category": ["category_id"],
    "product_catalog": ["product_id"],
    "shop": ["store_id"],
    "staff": ["employee_id"],
    "shopper": ["customer_id"],
    "stock_level": ["store_id", "product_id"],
    "sale_header": ["sale_id"],
    "receipt_line": ["sale_id", "line_number"],
}

# The nine foreign-key links: (child table, child column, parent table, parent key).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("product_catalog", "category_id", "product_category", "category_id"),
    ("staff", "store_id", "shop", "store_id"),
    ("stock_level", "store_id", "shop", "store_id"),
    ("stock_level", "product_id", "product_catalog", "product_id"),
    ("sale_header", "customer_id", "shopper", "customer_id"),
    ("sale_header", "store_id", "shop", "store_id"),
    ("sale_header", "employee_id", "staff", "employee_id"),
    ("receipt_line", "sale_id", "sale_header", "sale_id"),
    ("receipt_line", "product_id", "product_catalog", "product_id"),
]

# Character limits of text columns in the target schema (after trailing blanks).
TEXT_LIMITS: dict[str, dict[str, int]] = {
    "product_category": {"name": 100},
    "product_catalog": {"name": 100},
    "shop": {"name": 100, "address": 200},
    "staff": {"first_name": 50, "last_name": 50, "position": 50},
    "shopper": {"first_name": 50, "last_name": 50, "email": 100},
}

# Decimal precision of money columns in the target schema.
DECIMAL_LIMITS: dict[str, dict[str, tuple[int, int]]] = {
    "product_catalog": {"price": (10, 2)},
    "sale_header": {"total_amount": (12, 2)},
    "receipt_line": {"unit_price": (10, 2), "line_total": (12, 2)},
}

PRODUCT = _struct(("name", STR), ("category", STR), ("price", PRICE))
EMPLOYEE_DOC = _struct(("first_name", STR), ("last_name", STR), ("position", STR))
STOCK_DOC = _struct(("product", PRODUCT), ("quantity", INT))
LINE_DOC = _struct(("product", PRODUCT), ("quantity", INT), ("line_total", MONEY))

STORE_DOC = _struct(
    ("doc_ord", LONG),
    ("store_name", STR),
    ("address", STR),
    ("employees", T.ArrayType(EMPLOYEE_DOC, True)),
    ("inventory", T.ArrayType(STOCK_DOC, True)),
)

SALE_DOC = _struct(
    ("doc_ord", LONG),
    ("timestamp", STR),
    ("store", _struct(("name", STR))),
    ("employee", _struct(("first_name", STR), ("last_name", STR))),
    ("customer", _struct(("first_name", STR), ("last_name", STR), ("email", STR))),
    ("lines", T.ArrayType(LINE_DOC, True)),
    ("total_amount", MONEY),
)

SALE_DOC_TEXT = _struct(
    ("file_name", STR), ("line_no", INT), ("arrived_at", TS), ("value", STR)
)

DOCUMENTS: dict[str, T.StructType] = {
    "store_doc": STORE_DOC,
    "sale_doc": SALE_DOC,
    "sale_doc_text": SALE_DOC_TEXT,
}

# Read schema of one sale document as JSON (no doc_ord; timestamp kept as raw text).
SALE_DOC_JSON = T.StructType([f for f in SALE_DOC.fields if f.name != "doc_ord"])
STORE_DOC_JSON = T.StructType([f for f in STORE_DOC.fields if f.name != "doc_ord"])

ALL_TABLES: dict[str, T.StructType] = {**RELATIONAL, **DOCUMENTS, "product_cost": PRODUCT_COST}


def sales_by_month_schema() -> T.StructType:
    """Sale headers plus their 'YYYY-MM' month partition column (a new schema object)."""
    return T.StructType(list(RELATIONAL["sale_header"].fields) + [T.StructField("sale_month", STR, True)])
