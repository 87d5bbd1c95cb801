"""A small pair of document collections whose normalized tables are known by hand.

The names, emails and amounts are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.schema import SALE_DOC_JSON, STORE_DOC_JSON

STORES = [
    '{"store_name": "Norte", "address": "Av. Juárez 1",'
    ' "employees": [{"first_name": "Ana", "last_name": "Ruiz", "position": "Cajero"},'
    ' {"first_name": "Ana", "last_name": "Ruiz", "position": "Gerente"}],'
    ' "inventory": [{"product": {"name": "Taza", "category": "Hogar", "price": 10.50}, "quantity": 3},'
    ' {"product": {"name": "Cable", "category": "Audio", "price": 5.00}, "quantity": 0}]}',
    '{"store_name": "Sur",'
    ' "inventory": [{"product": {"name": "Taza", "category": "Cocina", "price": 99.00}, "quantity": 7}]}',
    '{"store_name": "Sur", "address": null,'
    ' "employees": [{"first_name": "Luis", "last_name": "O\'Brien"}]}',
]

SALES = [
    '{"timestamp": {"$date": "2024-01-31T23:59:59Z"}, "store": {"name": "Norte"},'
    ' "employee": {"first_name": "Ana", "last_name": "Ruiz"},'
    ' "customer": {"first_name": "Zoe", "last_name": "Paz", "email": "z@example.com"},'
    ' "lines": ['
    '{"product": {"name": "Taza", "category": "Hogar", "price": 10.50}, "quantity": 2, "line_total": 21.00},'
    '{"product": {"name": "Globo", "category": "Fiesta", "price": 4.00}, "quantity": 1, "line_total": 4.00},'
    '{"product": {"name": "Cable", "category": "Audio", "price": 6.00}, "quantity": 1, "line_total": 6.00}],'
    ' "total_amount": 31.00}',
    '{"timestamp": "2024-02-01 00:00:00", "store": {"name": "Sur"},'
    ' "employee": {"first_name": "Luis", "last_name": "O\'Brien"},'
    ' "customer": {"first_name": "Eva", "last_name": "Sol", "email": "e@example.com"},'
    ' "lines": [{"product": {"name": "Globo", "category": "Fiesta", "price": 4.00}, "quantity": 2,'
    ' "line_total": 8.00}], "total_amount": 8.00}',
    '{"timestamp": {"$date": "2024-02-10T08:00:00.250Z"}, "store": {"name": "Norte"},'
    ' "employee": {"first_name": "Ana", "last_name": "Ruiz"},'
    ' "customer": {"first_name": "Otro", "last_name": "Nombre", "email": "z@example.com"},'
    ' "lines": [], "total_amount": 0.00}',
]


def docs(spark: SparkSession, texts: list[str], schema, gap: int = 10) -> DataFrame:
    """Parse JSON texts into a collection with doc_ord 10, 20, 30, ... (gaps on purpose)."""
    rows = [((i + 1) * gap, t) for i, t in enumerate(texts)]
    raw = spark.createDataFrame(rows, "doc_ord bigint, value string")
    return raw.select("doc_ord", F.from_json("value", schema).alias("d")).select("doc_ord", "d.*")


def store_docs(spark, texts=None):
    return docs(spark, texts or STORES, STORE_DOC_JSON)


def sale_docs(spark, texts=None):
    return docs(spark, texts or SALES, SALE_DOC_JSON)
