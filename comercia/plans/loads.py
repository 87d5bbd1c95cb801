"""Validated loads, document collections, storage layouts and exports.

Each ``*_job`` writes into a fresh folder or catalog namespace under the
cluster's shared root and returns what it stored, read back.
"""

from __future__ import annotations

import re
import time
from datetime import datetime, timedelta
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from comercia.functions.text import one_line, title_words
from comercia.operators import keys
from comercia.operators.ids import with_batches
from comercia.plans import quality
from comercia.plans.documents import Normalized, normalize_catalog, normalize_sales, rank_sale_docs
from comercia.schema import (
    DECIMAL_LIMITS,
    FOREIGN_KEYS,
    PRIMARY_KEYS,
    RELATIONAL,
    RELATIONAL_ORDER,
    SALE_DOC_JSON,
    STORE_DOC_JSON,
    TEXT_LIMITS,
    sales_by_month_schema,
)
from comercia.session import new_namespace, new_run_dir
from comercia.sources import exports
from comercia.sources import loads as L
from comercia.sources.documents import read_json_documents
from comercia.sources.tables import read_table, read_tables
from comercia.sources.versions import commit_batch, committed

SALE_COLLECTION_BATCH = 2000
# The database whose views show the newest version of each document collection.
COLLECTIONS = "retail_documents"
FIRST_BATCH = "first-load"

# Key, text limits and decimal limits of the tables the document route writes.
NORMALIZED_KEYS: dict[str, list[str]] = {
    "category": ["category_id"],
    "product": ["product_id"],
    "store": ["store_id"],
    "employee": ["employee_id"],
    "customer": ["customer_id"],
    "inventory": ["store_id", "product_id"],
    "sale": ["sale_id"],
    "saleline": ["sale_id", "line_number"],
}
NORMALIZED_REQUIRED: dict[str, tuple[str, ...]] = {
    "store": ("name",),
    "employee": ("first_name", "last_name"),
    "customer": ("first_name", "last_name"),
    "sale": ("sale_timestamp", "total_amount"),
}
NORMALIZED_TEXT_LIMITS = {
    "category": TEXT_LIMITS["product_category"],
    "product": TEXT_LIMITS["product_catalog"],
    "store": TEXT_LIMITS["shop"],
    "employee": TEXT_LIMITS["staff"],
    "customer": TEXT_LIMITS["shopper"],
}
NORMALIZED_DECIMAL_LIMITS = {
    "product": DECIMAL_LIMITS["product_catalog"],
    "sale": DECIMAL_LIMITS["sale_header"],
    "saleline": DECIMAL_LIMITS["receipt_line"],
}


def _as_target(df: DataFrame, ddl: str) -> DataFrame:
    """Cast columns position by position to the target's declared types."""
    spark = df.sparkSession
    target = spark.createDataFrame([], re.sub(r"VARCHAR\(\d+\)", "STRING", ddl)).schema
    return df.select(
        *[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, target.fields, strict=True)]
    )


def load_relational_tables(spark: SparkSession, tables: dict[str, DataFrame], namespace: str) -> DataFrame:
    """Check keys, links and column limits, then create and fill the eight typed tables.

    Nothing is written if a check finds a violation or a target table exists. The tables appear
    when all are filled, and a load that fails leaves none of them.
    Returns (table_name, row_count) of the stored tables.
    """
    L.raise_if_any(
        {
            "primary keys": quality.check_primary_keys(tables),
            "foreign keys": quality.check_foreign_keys(tables),
            "column limits": quality.check_column_types(tables),
        }
    )
    frames = {name: _as_target(tables[L.SOURCE_OF[name]], ddl) for name, ddl in L.TARGET_DDL}
    return L.load_typed_tables(spark, namespace, L.TARGET_DDL, frames)


def document_checks(
    tables: dict[str, DataFrame], unresolved: DataFrame, unreadable_times: DataFrame
) -> dict[str, DataFrame]:
    """The checks of normalized tables that are about to be written, a whole load or a batch.

    Ids the route assigns itself (dense ranks and renumbered lines) are unique by
    construction; the one key taken from the data is (store_id, product_id) of
    the inventory, which repeats when a store lists a product twice.
    """
    checks = {
        "unresolved sales": unresolved,
        "unreadable sale times": unreadable_times,
        "column values": keys.check_column_types(
            tables, NORMALIZED_KEYS, NORMALIZED_TEXT_LIMITS, NORMALIZED_DECIMAL_LIMITS, NORMALIZED_REQUIRED
        ),
    }
    if "inventory" in tables:
        checks["primary keys"] = keys.primary_key_violations(tables["inventory"], "inventory", NORMALIZED_KEYS["inventory"])
    return checks


def write_normalized(norm: Normalized, out_dir: str) -> DataFrame:
    """Validate, then write the eight tables parents first and the dropped lines.

    They appear under ``out_dir`` together, for ``read_committed``. Returns (table_name,
    row_count) of the written tables.
    """
    L.raise_if_any(document_checks(norm.tables(), norm.unresolved, norm.unreadable_times))
    spark = norm.sale.sparkSession
    if committed(spark, out_dir):
        raise L.LoadRejected(f"{out_dir} holds tables already")
    stored = commit_batch(spark, out_dir, FIRST_BATCH, norm.tables() | {"dropped_lines": norm.dropped_lines})
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count") for name, df in stored.items()]
    return reduce(DataFrame.unionByName, counts)


def sale_collection(sale_doc: DataFrame, batch: int = SALE_COLLECTION_BATCH) -> DataFrame:
    """Sale documents with their load batch: (rank of doc_ord - 1) div ``batch``."""
    cols = [c for c in sale_doc.columns if c != "doc_ord"]
    return with_batches(sale_doc, ["doc_ord"], batch, unique_key=True).select("doc_ord", "batch", *cols)


def load_sale_collection(sale_doc: DataFrame, table: str, batch: int = SALE_COLLECTION_BATCH) -> DataFrame:
    """Replace the sale collection, written batch by batch in doc_ord order."""
    docs = (
        sale_collection(sale_doc, batch)
        .repartitionByRange("batch")
        .sortWithinPartitions("batch", "doc_ord")
    )
    return L.replace_collection(docs, table, records_per_file=batch)


def clean_labels(shop: DataFrame) -> DataFrame:
    """Store labels with title-cased names and one-line addresses."""
    return shop.select(
        "store_id", title_words(F.col("name")).alias("name"), one_line(F.col("address")).alias("address")
    )


def sql_literals(shopper: DataFrame) -> DataFrame:
    """Each customer row rendered as one SQL value tuple."""
    return shopper.select("customer_id", exports.sql_tuple(shopper).alias("tuple"))


# ------------------------------------------------------ jobs over a data folder


def _relational(spark, root):
    return read_tables(spark, root, *RELATIONAL_ORDER)


def export_insert_script_job(spark, root: str) -> DataFrame:
    """Script that creates and fills the eight tables, written as text files; its INSERT statements."""
    tables = _relational(spark, root)
    plan = [
        (L.SOURCE_OF[name], name, tables[L.SOURCE_OF[name]], PRIMARY_KEYS[L.SOURCE_OF[name]])
        for name, _ in L.TARGET_DDL
    ]
    out_dir = new_run_dir(spark, "insert-script")
    script = exports.insert_script(plan)
    stored = f"{out_dir}/statements"
    script.write.mode("errorifexists").parquet(stored)
    schema = exports.create_statements(L.TARGET_DDL, L.SOURCE_OF, PRIMARY_KEYS, FOREIGN_KEYS)
    exports.write_insert_script(spark.read.parquet(stored), f"{out_dir}/script", schema)
    return spark.read.parquet(stored).select("table_name", "batch", "seq", "statement")


def export_copy_text_job(spark, root: str) -> DataFrame:
    """Tab-separated bulk-load text of the eight tables, one folder per table.

    A line is a projection of one table row, so the returned lines are rendered
    again from the table scan rather than staged: that costs no more than
    reading a stored copy back.
    """
    tables = _relational(spark, root)
    out_dir = new_run_dir(spark, "copy-text")
    frames = []
    for name in RELATIONAL_ORDER:
        lines = exports.copy_lines(tables[name], name, PRIMARY_KEYS[name])
        exports.write_copy_text(lines, f"{out_dir}/text/{name}")
        frames.append(lines)
    out = frames[0]
    for k in frames[1:]:
        out = out.unionByName(k)
    return out


def sql_literals_job(spark, root: str) -> DataFrame:
    """Customer rows as SQL value tuples."""
    return sql_literals(read_table(spark, root, "shopper"))


def clean_labels_job(spark, root: str) -> DataFrame:
    """Store names title-cased and addresses on one line."""
    return clean_labels(read_table(spark, root, "shop"))


def assign_batches_job(spark, root: str) -> DataFrame:
    """Receipt lines cut into load batches of 1000 in key order."""
    lines = read_table(spark, root, "receipt_line").select("sale_id", "line_number")
    return with_batches(lines, ["sale_id", "line_number"], 1000)


def layout_sales_by_month_job(spark, root: str) -> DataFrame:
    """Sale headers stored one folder per month, read back."""
    path = f"{new_run_dir(spark, 'sales-by-month')}/sale_header"
    L.layout_by_month(read_table(spark, root, "sale_header"), path)
    schema = sales_by_month_schema()
    return spark.read.schema(schema).parquet(path)


RECENT_DAYS = 90


def sales_by_time_range_job(spark, root: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Sale headers with start <= sale_timestamp < end, read from the month layout.

    The headers are stored one folder per month and the range read lists only
    the folders of the months it spans. Without an end, the window reaches up to and
    including the latest sale second; without a start, it has ``RECENT_DAYS`` days.
    """
    path = f"{new_run_dir(spark, 'sales-by-month')}/sale_header"
    L.layout_by_month(read_table(spark, root, "sale_header"), path)
    if end is None:
        stored = spark.read.schema(sales_by_month_schema()).parquet(path)
        after_last = F.max("sale_timestamp") + F.expr("INTERVAL 1 SECOND")
        end = stored.agg(after_last.cast("string").alias("end")).first()["end"]
        if end is None:
            return stored.limit(0)
    if start is None:
        start = str(datetime.fromisoformat(end) - timedelta(days=RECENT_DAYS))
    return L.read_sales_between(spark, path, start, end)


# Sales of the 90 days up to and including the latest sale second (DuckDB, for tests).
SALES_BY_TIME_RANGE_SQL = """
WITH b AS (SELECT max(sale_timestamp) + INTERVAL 1 SECOND AS e FROM sale_header)
SELECT h.sale_id, h.sale_timestamp, h.customer_id, h.store_id, h.employee_id, h.total_amount,
       strftime(h.sale_timestamp, '%Y-%m') AS sale_month
FROM sale_header h JOIN b ON h.sale_timestamp >= b.e - INTERVAL 90 DAY AND h.sale_timestamp < b.e
"""


def layout_products_by_category_job(spark, root: str) -> DataFrame:
    """Products stored one folder per category, read back."""
    path = f"{new_run_dir(spark, 'products-by-category')}/product"
    L.layout_by_category(read_table(spark, root, "product_catalog"), path)
    return spark.read.schema(RELATIONAL["product_catalog"]).parquet(path)


def load_relational_tables_job(spark, root: str) -> DataFrame:
    """Load the eight tables into a fresh namespace after checking them."""
    return load_relational_tables(spark, _relational(spark, root), new_namespace("retail"))


def normalize_and_write(spark: SparkSession, store_doc: DataFrame, sale_doc: DataFrame, out_dir: str) -> DataFrame:
    """Normalize the collections into ``out_dir``, validating before any table is written.

    The ranked sale documents feed six outputs, so they are written once to a
    staging folder (a lineage cut in shared storage) and read back; the catalog
    side is small and kept in memory, and the customer table is kept between
    the checks and the writes so that it is aggregated once.
    """
    staged = f"{out_dir}/_staging/ranked_sale_docs"
    rank_sale_docs(sale_doc).write.mode("errorifexists").parquet(staged)
    catalog = normalize_catalog(store_doc).cached()
    norm = normalize_sales(catalog, spark.read.parquet(staged))
    # The customer table (one aggregation over every sale document) is read by
    # the checks, by the sale key resolution and by its own write: keep it.
    norm.customer.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return write_normalized(norm, out_dir)
    finally:
        norm.customer.unpersist()


def normalize_json_files(
    spark: SparkSession, store_path: str, sale_path: str, out_dir: str, layout: str = "lines"
) -> DataFrame:
    """Normalize store and sale documents read from JSON files into ``out_dir``.

    ``layout`` is "lines" or "array" (see ``read_json_documents``); file path and
    position give the collection order that decides the ids.
    """
    store_doc = read_json_documents(spark, store_path, STORE_DOC_JSON, layout)
    sale_doc = read_json_documents(spark, sale_path, SALE_DOC_JSON, layout)
    return normalize_and_write(spark, store_doc, sale_doc, out_dir)


def normalize_documents_job(spark, root: str) -> DataFrame:
    """Normalize the two collections into a fresh folder; row count per written table."""
    return normalize_and_write(
        spark, read_table(spark, root, "store_doc"), read_table(spark, root, "sale_doc"),
        new_run_dir(spark, "normalized"),
    )


def load_store_collection_job(spark, root: str) -> DataFrame:
    """Replace the store collection with the current store documents."""
    return L.replace_collection(read_table(spark, root, "store_doc"), f"{COLLECTIONS}.store_collection")


def load_sale_collection_job(spark, root: str) -> DataFrame:
    """Replace the sale collection, in batches of 2000 documents."""
    return load_sale_collection(read_table(spark, root, "sale_doc"), f"{COLLECTIONS}.sale_collection")


def write_json_documents_job(spark, root: str) -> DataFrame:
    """Store and sale documents written as JSON Lines, returned line by line.

    A line is a projection of one document row, so the returned lines are
    rendered again from the table scan rather than staged.
    """
    out_dir = new_run_dir(spark, "json-docs")
    frames = []
    for collection, table in (("store", "store_doc"), ("sale", "sale_doc")):
        lines = exports.json_lines(read_table(spark, root, table), collection)
        exports.write_json_lines(lines, f"{out_dir}/{collection}")
        frames.append(lines)
    return frames[0].unionByName(frames[1])


def load_audit(spark: SparkSession, root: str, report_dir: str) -> DataFrame:
    """Run the four loads in order and report rows written and seconds per step.

    A failed step reports null rows and stops the run. The audit rows are also
    written as a CSV report into ``report_dir``.
    """

    def relational():
        out = load_relational_tables(spark, _relational(spark, root), new_namespace("retail"))
        return out.agg(F.sum("row_count")).first()[0]

    def documents():
        out = normalize_and_write(
            spark, read_table(spark, root, "store_doc"), read_table(spark, root, "sale_doc"),
            f"{report_dir}/normalized",
        )
        return out.where(F.col("table_name") != "dropped_lines").agg(F.sum("row_count")).first()[0]

    def stores():
        return load_store_collection_job(spark, root).count()

    def sales():
        return load_sale_collection_job(spark, root).count()

    steps = [
        ("load_relational_tables", relational),
        ("normalize_documents", documents),
        ("load_store_collection", stores),
        ("load_sale_collection", sales),
    ]
    audit = []
    for name, run in steps:
        start = time.perf_counter()
        try:
            rows = int(run())
        except Exception:
            audit.append((name, None, time.perf_counter() - start))
            break
        audit.append((name, rows, time.perf_counter() - start))
    report = spark.createDataFrame(audit, "step string, rows bigint, seconds double")
    report.coalesce(1).write.mode("errorifexists").option("header", "true").csv(f"{report_dir}/audit")
    return spark.read.schema("step string, rows bigint, seconds double").option("header", "true").csv(
        f"{report_dir}/audit"
    )


def load_audit_job(spark, root: str) -> DataFrame:
    """The four timed loads over the tables of ``root``."""
    return load_audit(spark, root, new_run_dir(spark, "load-audit"))
