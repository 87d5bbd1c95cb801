"""Round trip from relational tables to documents and back, and what it loses.

Sales draw from all products while stores stock only part of the catalog, so a
line whose product no store stocks has no inventory entry naming it; the document
route cannot resolve its product and drops it. This job nests the tables, runs
the document route's line resolution on the nested documents, and maps every
dropped line back to the receipt line it came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.operators.ids import renumber_within
from comercia.plans.documents import dropped_lines, normalize_catalog, rank_sale_docs, unnest_sale_lines
from comercia.plans.nesting import nest_sale_documents, nest_store_documents
from comercia.sources.tables import read_table


def round_trip_loss(
    shop: DataFrame,
    staff: DataFrame,
    stock_level: DataFrame,
    product_catalog: DataFrame,
    product_category: DataFrame,
    sale_header: DataFrame,
    receipt_line: DataFrame,
    shopper: DataFrame,
) -> DataFrame:
    """Receipt lines lost by nesting then normalizing: sale_id, line_number, product_id, line_total."""
    store_docs = nest_store_documents(shop, staff, stock_level, product_catalog, product_category)
    sale_docs = nest_sale_documents(
        sale_header, receipt_line, shop, staff, shopper, product_catalog, product_category
    )
    catalog = normalize_catalog(store_docs)
    ranked = rank_sale_docs(sale_docs)
    lost = dropped_lines(unnest_sale_lines(ranked), catalog.products)
    # Document sale_id is the rank of doc_ord, and doc_ord is the original sale_id.
    doc_keys = ranked.select(F.col("sale_id").cast("int").alias("__rank"), F.col("doc_ord").alias("__orig"))
    lost = lost.join(doc_keys, lost["sale_id"] == doc_keys["__rank"]).select(
        F.col("__orig").alias("sale_id"), "pos"
    )
    # A document's lines are the sale's lines with a known product, in line order.
    known = receipt_line.join(product_catalog.select("product_id"), "product_id", "left_semi")
    positioned = renumber_within(known, ["sale_id"], ["line_number"], "pos")
    columns = ["sale_id", "line_number", "product_id", "line_total"]
    # Lines without a product never reach a document, so they are lost as well.
    never_nested = receipt_line.join(product_catalog.select("product_id"), "product_id", "left_anti")
    return positioned.join(lost, ["sale_id", "pos"]).select(columns).union(never_nested.select(columns))


def round_trip_loss_job(spark, root: str) -> DataFrame:
    """Lines lost by the round trip over the tables of ``root``."""
    names = [
        "shop",
        "staff",
        "stock_level",
        "product_catalog",
        "product_category",
        "sale_header",
        "receipt_line",
        "shopper",
    ]
    return round_trip_loss(*[read_table(spark, root, n) for n in names])


# --------------------------------------------------- store documents round trip

ROUND_TRIP_COLUMNS = [
    "table_name", "relational_rows", "round_trip_rows", "matched_rows", "only_relational", "only_round_trip"
]


def _compare_multisets(table: str, relational: DataFrame, round_trip: DataFrame) -> DataFrame:
    """Compare two row multisets over the same columns (nulls equal to each other).

    Both sides are tagged, unioned and counted per distinct row in one
    aggregation, so a repeated row costs one partial count, not a join fan-out.
    """
    cols = relational.columns
    tagged = relational.select(*cols, F.lit(1).alias("__rel"), F.lit(0).alias("__rt")).unionByName(
        round_trip.select(*cols, F.lit(0).alias("__rel"), F.lit(1).alias("__rt"))
    )
    per_row = tagged.groupBy(*cols).agg(F.sum("__rel").alias("r"), F.sum("__rt").alias("t"))
    both = F.least("r", "t")
    return per_row.agg(
        F.sum("r").cast("long").alias("relational_rows"),
        F.sum("t").cast("long").alias("round_trip_rows"),
        F.sum(both).cast("long").alias("matched_rows"),
        F.sum(F.col("r") - both).cast("long").alias("only_relational"),
        F.sum(F.col("t") - both).cast("long").alias("only_round_trip"),
    ).select(F.lit(table).alias("table_name"), "*")


def store_documents_round_trip(
    shop: DataFrame,
    staff: DataFrame,
    stock_level: DataFrame,
    product_catalog: DataFrame,
    product_category: DataFrame,
) -> DataFrame:
    """How much of the relational catalog survives nesting into store documents and back.

    The catalog is nested into store documents, normalized back with the
    document route's rules, and each table is compared with its relational
    source over natural keys, since ids differ between the routes: categories
    by name; products by (name, price, category name); stores by (name,
    address); employees by (first name, last name, position, store name); stock
    by (store name, product name, quantity). Products no store stocks, and the
    categories only they use, do not reach the documents; namesake products
    collapse to their first occurrence; null address and position come back as
    empty text. One row per table.
    """
    docs = nest_store_documents(shop, staff, stock_level, product_catalog, product_category)
    cat = normalize_catalog(docs)

    rel_cat = product_category.select(F.col("category_id").alias("__cid"), F.col("name").alias("category"))
    rel_products = product_catalog.join(rel_cat, product_catalog["category_id"] == rel_cat["__cid"], "left")
    rel_store = shop.select(F.col("store_id").alias("__sid"), F.col("name").alias("store"))
    rel_product_names = product_catalog.select(F.col("product_id").alias("__pid"), F.col("name").alias("product"))

    rt_store = cat.stores.select(F.col("store_id").alias("__sid"), F.col("name").alias("store"))
    rt_product_names = cat.products.select(F.col("product_id").alias("__pid"), F.col("name").alias("product"))

    def staff_by_store(employees: DataFrame, stores: DataFrame) -> DataFrame:
        return employees.join(stores, employees["store_id"] == stores["__sid"], "left").select(
            "first_name", "last_name", "position", "store"
        )

    def stock_by_name(stock: DataFrame, stores: DataFrame, products: DataFrame) -> DataFrame:
        with_store = stock.join(stores, stock["store_id"] == stores["__sid"], "left")
        return with_store.join(products, with_store["product_id"] == products["__pid"], "left").select(
            "store", "product", "quantity"
        )

    parts = [
        _compare_multisets("category", product_category.select("name"), cat.categories.select("name")),
        _compare_multisets(
            "product",
            rel_products.select("name", "price", "category"),
            cat.products.select("name", "price", "category"),
        ),
        _compare_multisets("store", shop.select("name", "address"), cat.stores.select("name", "address")),
        _compare_multisets(
            "employee", staff_by_store(staff, rel_store), staff_by_store(cat.employees, rt_store)
        ),
        _compare_multisets(
            "inventory",
            stock_by_name(stock_level, rel_store, rel_product_names),
            stock_by_name(cat.inventory, rt_store, rt_product_names),
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*ROUND_TRIP_COLUMNS)


def store_documents_round_trip_job(spark, root: str) -> DataFrame:
    """Catalog round trip through store documents over the tables of ``root``."""
    names = ["shop", "staff", "stock_level", "product_catalog", "product_category"]
    return store_documents_round_trip(*[read_table(spark, root, n) for n in names])
