"""From document collections to the eight keyed retail tables.

Order is ``doc_ord`` and then array position. Ids follow that order:

* store id = rank of the store document; a repeated store name resolves to its
  last document;
* employee ids run over all stores in (document, array) order; namesakes are never
  merged, and a lookup by name within a store picks the last of them;
* category and product ids follow first appearance in inventories; products match
  on exact name and the first occurrence fixes price and category;
* customers come only from sales, keyed by exact email, first occurrence wins;
* sale id = rank of the sale document;
* lines whose product name is in no inventory are dropped, the rest renumbered
  from 1; ``unit_price`` is the embedded product price, ``line_total`` is copied
  and the sale keeps its total.

Null address or position becomes empty text and null arrays count as empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.functions.timestamps import month_of, parse_mixed_timestamp, timestamp_form
from comercia.operators.firstseen import first_seen, last_seen_lookup
from comercia.operators.ids import renumber_within, with_dense_ids
from comercia.schema import EMPLOYEE_DOC, STOCK_DOC

# ---------------------------------------------------------------- store documents


def rank_store_docs(store_doc: DataFrame) -> DataFrame:
    """Store documents with ``store_id`` = rank of ``doc_ord`` (1..n)."""
    return with_dense_ids(store_doc, ["doc_ord"], "store_id", unique_key=True)


def fill_doc_defaults(store_doc: DataFrame) -> DataFrame:
    """Fill missing store-document fields: '' address and position, [] arrays."""
    employees = F.transform(
        F.coalesce(F.col("employees"), F.array().cast(f"array<{EMPLOYEE_DOC.simpleString()}>")),
        lambda e: F.when(e.isNull(), e).otherwise(
            e.withField("position", F.coalesce(e["position"], F.lit("")))
        ),
    )
    inventory = F.coalesce(F.col("inventory"), F.array().cast(f"array<{STOCK_DOC.simpleString()}>"))
    return store_doc.select(
        "doc_ord",
        "store_name",
        F.coalesce("address", F.lit("")).alias("address"),
        employees.alias("employees"),
        inventory.alias("inventory"),
    )


def extract_stores(ranked_stores: DataFrame) -> DataFrame:
    """The store table: one row per document, id by position, null address as ''."""
    return ranked_stores.select(
        F.col("store_id").cast("int").alias("store_id"),
        F.col("store_name").alias("name"),
        F.coalesce("address", F.lit("")).alias("address"),
    )


def unnest_employees(ranked_stores: DataFrame) -> DataFrame:
    """The employee table: ids continue across stores in (document, array) order."""
    flat = ranked_stores.select(
        "doc_ord", "store_id", F.posexplode("employees").alias("pos", "e")
    )
    ranked = with_dense_ids(flat, ["doc_ord", "pos"], "employee_id")
    return ranked.select(
        F.col("employee_id").cast("int").alias("employee_id"),
        F.col("e.first_name").alias("first_name"),
        F.col("e.last_name").alias("last_name"),
        F.coalesce(F.col("e.position"), F.lit("")).alias("position"),
        F.col("store_id").cast("int").alias("store_id"),
    )


def unnest_inventory(ranked_stores: DataFrame) -> DataFrame:
    """One row per stock entry: store_id, 1-based pos and the embedded product."""
    flat = ranked_stores.select(
        "doc_ord", "store_id", F.posexplode("inventory").alias("pos0", "i")
    )
    return flat.select(
        "doc_ord",
        F.col("store_id").cast("int").alias("store_id"),
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("i.product.name").alias("product_name"),
        F.col("i.product.category").alias("category"),
        F.col("i.product.price").alias("price"),
        F.col("i.quantity").alias("quantity"),
    )


def distinct_categories(items: DataFrame) -> DataFrame:
    """The category table: each distinct category text ranked by first appearance."""
    firsts = first_seen(items, ["category"], ["doc_ord", "pos"], [], "category_id")
    return firsts.select(
        F.col("category_id").cast("int").alias("category_id"), F.col("category").alias("name")
    )


def first_seen_products(items: DataFrame, categories: DataFrame) -> DataFrame:
    """The product table: one product per exact name; the first occurrence wins.

    Returns product_id, name, price, category_id and the category text.
    """
    firsts = first_seen(items, ["product_name"], ["doc_ord", "pos"], ["price", "category"], "product_id")
    cats = categories.select(F.col("name").alias("category"), "category_id")
    return firsts.join(cats, "category", "left").select(
        F.col("product_id").cast("int").alias("product_id"),
        F.col("product_name").alias("name"),
        "price",
        F.col("category_id").cast("int").alias("category_id"),
        "category",
    )


def resolve_inventory(items: DataFrame, products: DataFrame) -> DataFrame:
    """The inventory table: each stock entry with the product id of its exact name.

    Every entry gives one row; an entry without a product name has no product id.
    """
    ids = products.select(F.col("name").alias("product_name"), "product_id")
    return items.join(ids, "product_name", "left").select(
        "store_id", F.col("product_id").cast("int").alias("product_id"), "quantity"
    )


def last_seen_store_lookup(stores: DataFrame) -> DataFrame:
    """Store name to id: the last document carrying the name wins; null names left out."""
    named = stores.where(F.col("name").isNotNull()).select(
        F.col("name").alias("store_name"), "store_id"
    )
    return last_seen_lookup(named, ["store_name"], "store_id")


def last_seen_employee_lookup(employees: DataFrame) -> DataFrame:
    """(first_name, last_name, store_id) to the largest employee id with that key."""
    return last_seen_lookup(employees, ["first_name", "last_name", "store_id"], "employee_id")


# ----------------------------------------------------------------- sale documents


def rank_sale_docs(sale_doc: DataFrame) -> DataFrame:
    """Sale documents with ``sale_id`` = rank of ``doc_ord`` (1..n)."""
    return with_dense_ids(sale_doc, ["doc_ord"], "sale_id", unique_key=True)


def assign_dense_ids(sale_doc: DataFrame) -> DataFrame:
    """doc_ord and its gap-free rank as sale_id."""
    return rank_sale_docs(sale_doc.select("doc_ord")).select("doc_ord", "sale_id")


def parse_mixed_timestamps(sale_doc: DataFrame) -> DataFrame:
    """doc_ord, the time's form ('wrapped' or 'plain') and the parsed time."""
    return sale_doc.select(
        "doc_ord",
        timestamp_form(F.col("timestamp")).alias("form"),
        parse_mixed_timestamp(F.col("timestamp")).alias("sale_timestamp"),
    )


def document_monthly_sales(sale_doc: DataFrame) -> DataFrame:
    """Monthly document count and exact revenue straight from the sale documents."""
    month = month_of(parse_mixed_timestamp(F.col("timestamp")))
    return (
        sale_doc.select(month.alias("month"), "total_amount")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").alias("revenue"))
    )


def extract_sale_headers(ranked_sales: DataFrame) -> DataFrame:
    """One header per sale document: parsed time, natural keys and copied total."""
    return ranked_sales.select(
        F.col("sale_id").cast("int").alias("sale_id"),
        parse_mixed_timestamp(F.col("timestamp")).alias("sale_timestamp"),
        F.col("store.name").alias("store_name"),
        F.col("employee.first_name").alias("employee_first_name"),
        F.col("employee.last_name").alias("employee_last_name"),
        F.col("customer.email").alias("customer_email"),
        "total_amount",
    )


def unnest_sale_lines(ranked_sales: DataFrame) -> DataFrame:
    """One row per sale line: sale_id, 1-based pos, embedded product, quantity, total."""
    flat = ranked_sales.select("sale_id", F.posexplode("lines").alias("pos0", "l"))
    return flat.select(
        F.col("sale_id").cast("int").alias("sale_id"),
        (F.col("pos0") + 1).cast("int").alias("pos"),
        F.col("l.product.name").alias("product_name"),
        F.col("l.product.category").alias("category"),
        F.col("l.product.price").alias("price"),
        F.col("l.quantity").alias("quantity"),
        F.col("l.line_total").alias("line_total"),
    )


def first_seen_customers(ranked_sales: DataFrame) -> DataFrame:
    """The customer table: one row per exact email, names from its first document."""
    flat = ranked_sales.select(
        "doc_ord",
        F.col("customer.email").alias("email"),
        F.col("customer.first_name").alias("first_name"),
        F.col("customer.last_name").alias("last_name"),
    )
    firsts = first_seen(flat, ["email"], ["doc_ord"], ["first_name", "last_name"], "customer_id")
    return firsts.select(
        F.col("customer_id").cast("int").alias("customer_id"), "first_name", "last_name", "email"
    )


def with_store_and_employee(
    headers: DataFrame, store_lookup: DataFrame, employee_lookup: DataFrame
) -> DataFrame:
    """Add ``store_id`` and ``employee_id`` by name; null where a name is unknown."""
    stores = store_lookup.select(F.col("store_name").alias("__sn"), F.col("store_id"))
    emps = employee_lookup.select(
        F.col("first_name").alias("__fn"),
        F.col("last_name").alias("__ln"),
        F.col("store_id").alias("__sid"),
        "employee_id",
    )
    with_store = headers.join(stores, headers["store_name"] == stores["__sn"], "left").drop("__sn")
    cond = (
        with_store["employee_first_name"].eqNullSafe(emps["__fn"])
        & with_store["employee_last_name"].eqNullSafe(emps["__ln"])
        & (with_store["store_id"] == emps["__sid"])
    )
    return with_store.join(emps, cond, "left").drop("__fn", "__ln", "__sid")


def resolve_sale_keys(
    headers: DataFrame, store_lookup: DataFrame, employee_lookup: DataFrame, customers: DataFrame
) -> DataFrame:
    """The sale table: store by name, employee by name within it, customer by email."""
    keyed = with_store_and_employee(headers, store_lookup, employee_lookup)
    cust = customers.select(F.col("email").alias("customer_email"), "customer_id")
    return keyed.join(cust, "customer_email", "left").select(
        "sale_id",
        "sale_timestamp",
        F.col("customer_id").cast("int").alias("customer_id"),
        F.col("store_id").cast("int").alias("store_id"),
        F.col("employee_id").cast("int").alias("employee_id"),
        "total_amount",
    )


def unresolved_sales(
    ranked_sales: DataFrame, store_lookup: DataFrame, employee_lookup: DataFrame
) -> DataFrame:
    """Sale documents that abort a strict load, one row per (sale, reason)."""
    headers = ranked_sales.select(
        F.col("sale_id").cast("int").alias("sale_id"),
        F.col("store.name").alias("store_name"),
        F.col("employee.first_name").alias("employee_first_name"),
        F.col("employee.last_name").alias("employee_last_name"),
        (F.col("customer").isNull() | F.col("customer.email").isNull()).alias("__no_cust"),
        F.col("lines").isNull().alias("__no_lines"),
    )
    keyed = with_store_and_employee(headers, store_lookup, employee_lookup)
    reasons = F.array(
        F.when(F.col("__no_cust"), F.lit("missing_customer")),
        F.when(F.col("__no_lines"), F.lit("missing_lines")),
        F.when(F.col("store_id").isNull(), F.lit("unknown_store")),
        F.when(
            F.col("store_id").isNotNull() & F.col("employee_id").isNull(), F.lit("unknown_employee")
        ),
    )
    return keyed.select("sale_id", F.explode(F.array_compact(reasons)).alias("reason"))


def unreadable_times(ranked_sales: DataFrame) -> DataFrame:
    """Sale documents whose time is given but cannot be read."""
    unread = F.col("timestamp").isNotNull() & parse_mixed_timestamp(F.col("timestamp")).isNull()
    return ranked_sales.where(unread).select("sale_id", "timestamp")


def _known_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    ids = products.select(F.col("name").alias("product_name"), "product_id")
    return lines.join(ids, "product_name")


def renumber_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Surviving lines of each sale numbered 1..k in array order."""
    kept = _known_lines(lines, products)
    return renumber_within(kept, ["sale_id"], ["pos"], "line_number").select(
        "sale_id", "pos", F.col("line_number").cast("int").alias("line_number")
    )


def resolve_line_products(lines: DataFrame, products: DataFrame) -> DataFrame:
    """The sale line table: known products only, renumbered, embedded price as unit price."""
    kept = renumber_within(_known_lines(lines, products), ["sale_id"], ["pos"], "line_number")
    return kept.select(
        "sale_id",
        F.col("line_number").cast("int").alias("line_number"),
        F.col("product_id").cast("int").alias("product_id"),
        "quantity",
        F.col("price").alias("unit_price"),
        "line_total",
    )


def dropped_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines whose product name (null included) is not exactly a known product."""
    ids = products.select(F.col("name").alias("product_name"))
    return lines.join(ids, "product_name", "left_anti").select(
        "sale_id", "pos", "product_name", "line_total"
    )


# ------------------------------------------------------------------ whole route


@dataclass
class Normalized:
    """The eight keyed tables of the document route, plus the lines it drops."""

    category: DataFrame
    product: DataFrame
    store: DataFrame
    employee: DataFrame
    customer: DataFrame
    inventory: DataFrame
    sale: DataFrame
    saleline: DataFrame
    dropped_lines: DataFrame
    unresolved: DataFrame
    unreadable_times: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        """The eight tables in parent-first order."""
        return {
            "category": self.category,
            "product": self.product.drop("category"),
            "store": self.store,
            "employee": self.employee,
            "customer": self.customer,
            "inventory": self.inventory,
            "sale": self.sale,
            "saleline": self.saleline,
        }


@dataclass
class Catalog:
    """Catalog side of the route: stores, staff, categories, products, stock.

    Its size is that of the store collection, which does not grow with sales.
    """

    ranked_stores: DataFrame
    items: DataFrame
    stores: DataFrame
    employees: DataFrame
    categories: DataFrame
    products: DataFrame
    inventory: DataFrame
    store_lookup: DataFrame
    employee_lookup: DataFrame

    def cached(self) -> Catalog:
        """The same catalog with its small tables kept in memory for reuse."""
        return Catalog(**{k: v.cache() for k, v in self.__dict__.items()})


def normalize_catalog(store_doc: DataFrame) -> Catalog:
    """Normalize the store documents."""
    ranked = rank_store_docs(store_doc)
    items = unnest_inventory(ranked)
    stores = extract_stores(ranked)
    employees = unnest_employees(ranked)
    categories = distinct_categories(items)
    products = first_seen_products(items, categories)
    return Catalog(
        ranked_stores=ranked,
        items=items,
        stores=stores,
        employees=employees,
        categories=categories,
        products=products,
        inventory=resolve_inventory(items, products),
        store_lookup=last_seen_store_lookup(stores),
        employee_lookup=last_seen_employee_lookup(employees),
    )


def normalize_sales(cat: Catalog, ranked_sales: DataFrame) -> Normalized:
    """The sale side of the route over ranked sale documents and a normalized catalog."""
    customers = first_seen_customers(ranked_sales)
    headers = extract_sale_headers(ranked_sales)
    lines = unnest_sale_lines(ranked_sales)
    return Normalized(
        category=cat.categories,
        product=cat.products,
        store=cat.stores,
        employee=cat.employees,
        customer=customers,
        inventory=cat.inventory,
        sale=resolve_sale_keys(headers, cat.store_lookup, cat.employee_lookup, customers),
        saleline=resolve_line_products(lines, cat.products),
        dropped_lines=dropped_lines(lines, cat.products),
        unresolved=unresolved_sales(ranked_sales, cat.store_lookup, cat.employee_lookup),
        unreadable_times=unreadable_times(ranked_sales),
    )


def normalize_documents(store_doc: DataFrame, sale_doc: DataFrame) -> Normalized:
    """The whole route from the two collections to the eight tables (lazy)."""
    return normalize_sales(normalize_catalog(store_doc), rank_sale_docs(sale_doc))


# ------------------------------------------------------ jobs over a data folder
# Each job reads the collections of ``root`` and returns the result DataFrame.


def _docs(spark, root):
    from comercia.sources.tables import read_table

    return read_table(spark, root, "store_doc"), read_table(spark, root, "sale_doc")


def _products(store_doc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Flattened stock entries, and the products first seen in them."""
    items = unnest_inventory(rank_store_docs(store_doc))
    return items, first_seen_products(items, distinct_categories(items))


def _lookups(store_doc: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Store ids by name, and employee ids by name and store."""
    ranked = rank_store_docs(store_doc)
    return last_seen_store_lookup(extract_stores(ranked)), last_seen_employee_lookup(unnest_employees(ranked))


def document_monthly_sales_job(spark, root: str) -> DataFrame:
    """Monthly sale count and revenue from the sale documents."""
    return document_monthly_sales(_docs(spark, root)[1])


def parse_mixed_timestamps_job(spark, root: str) -> DataFrame:
    """Form and parsed time of every sale document."""
    return parse_mixed_timestamps(_docs(spark, root)[1])


def assign_dense_ids_job(spark, root: str) -> DataFrame:
    """Gap-free sale ids in collection order."""
    return assign_dense_ids(_docs(spark, root)[1])


def fill_doc_defaults_job(spark, root: str) -> DataFrame:
    """Store documents with their defaults filled in."""
    return fill_doc_defaults(_docs(spark, root)[0])


def extract_stores_job(spark, root: str) -> DataFrame:
    """The store table of the document route."""
    return extract_stores(rank_store_docs(_docs(spark, root)[0]))


def unnest_employees_job(spark, root: str) -> DataFrame:
    """The employee table of the document route."""
    return unnest_employees(rank_store_docs(_docs(spark, root)[0]))


def unnest_inventory_job(spark, root: str) -> DataFrame:
    """Flattened stock entries of the store documents."""
    return unnest_inventory(rank_store_docs(_docs(spark, root)[0])).drop("doc_ord")


def distinct_categories_job(spark, root: str) -> DataFrame:
    """The category table of the document route."""
    return distinct_categories(unnest_inventory(rank_store_docs(_docs(spark, root)[0])))


def first_seen_products_job(spark, root: str) -> DataFrame:
    """The product table of the document route."""
    return _products(_docs(spark, root)[0])[1].drop("category")


def resolve_product_category_job(spark, root: str) -> DataFrame:
    """Each first-seen product with its category text and that text's id."""
    return _products(_docs(spark, root)[0])[1].select("product_id", "name", "category", "category_id")


def resolve_inventory_job(spark, root: str) -> DataFrame:
    """The inventory table of the document route."""
    return resolve_inventory(*_products(_docs(spark, root)[0]))


def last_seen_store_lookup_job(spark, root: str) -> DataFrame:
    """Store name to store id, the last document winning."""
    return last_seen_store_lookup(extract_stores(rank_store_docs(_docs(spark, root)[0])))


def last_seen_employee_lookup_job(spark, root: str) -> DataFrame:
    """Employee natural key to employee id, the last namesake winning."""
    employees = unnest_employees(rank_store_docs(_docs(spark, root)[0]))
    return last_seen_employee_lookup(employees).select(
        "first_name", "last_name", "store_id", "employee_id"
    )


def extract_sale_headers_job(spark, root: str) -> DataFrame:
    """One parsed header per sale document."""
    return extract_sale_headers(rank_sale_docs(_docs(spark, root)[1].drop("lines")))


def unnest_sale_lines_job(spark, root: str) -> DataFrame:
    """Flattened lines of the sale documents."""
    return unnest_sale_lines(rank_sale_docs(_docs(spark, root)[1].select("doc_ord", "lines")))


def first_seen_customers_job(spark, root: str) -> DataFrame:
    """The customer table of the document route."""
    return first_seen_customers(rank_sale_docs(_docs(spark, root)[1].select("doc_ord", "customer")))


def resolve_sale_keys_job(spark, root: str) -> DataFrame:
    """The sale table of the document route."""
    store_doc, sale_doc = _docs(spark, root)
    ranked = rank_sale_docs(sale_doc.drop("lines"))
    return resolve_sale_keys(extract_sale_headers(ranked), *_lookups(store_doc), first_seen_customers(ranked))


def unresolved_sales_job(spark, root: str) -> DataFrame:
    """Sale documents that would abort a strict load, with the reason."""
    store_doc, sale_doc = _docs(spark, root)
    return unresolved_sales(rank_sale_docs(sale_doc), *_lookups(store_doc))


def resolve_line_products_job(spark, root: str) -> DataFrame:
    """The sale line table of the document route."""
    store_doc, sale_doc = _docs(spark, root)
    return resolve_line_products(unnest_sale_lines(rank_sale_docs(sale_doc.select("doc_ord", "lines"))), _products(store_doc)[1])


def dropped_lines_job(spark, root: str) -> DataFrame:
    """Sale lines that the document route drops."""
    store_doc, sale_doc = _docs(spark, root)
    return dropped_lines(unnest_sale_lines(rank_sale_docs(sale_doc.select("doc_ord", "lines"))), _products(store_doc)[1])


def renumber_lines_job(spark, root: str) -> DataFrame:
    """Surviving lines of each sale document, renumbered from 1."""
    store_doc, sale_doc = _docs(spark, root)
    return renumber_lines(unnest_sale_lines(rank_sale_docs(sale_doc.select("doc_ord", "lines"))), _products(store_doc)[1])


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Monthly document count and revenue from sale documents.
DOCUMENT_MONTHLY_SALES_SQL = """
WITH t AS (
  SELECT CASE WHEN json_type(try_cast(timestamp AS JSON), '$."$date"') = 'VARCHAR'
              THEN replace(json_extract_string(timestamp, '$."$date"'), 'Z', '')
              ELSE timestamp END AS v, total_amount
  FROM sale_doc
)
SELECT strftime(try_cast(replace(v, 'T', ' ') AS TIMESTAMP), '%Y-%m') AS month, count(*) AS sale_count,
       CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM t GROUP BY 1
"""

# Gap-free sale ids in collection order.
ASSIGN_DENSE_IDS_SQL = """
SELECT doc_ord, row_number() OVER (ORDER BY doc_ord) AS sale_id FROM sale_doc
"""

# Store name to the id of its last document.
LAST_SEEN_STORE_LOOKUP_SQL = """
WITH s AS (SELECT store_name, row_number() OVER (ORDER BY doc_ord) AS store_id FROM store_doc)
SELECT store_name, CAST(max(store_id) AS INT) AS store_id FROM s
WHERE store_name IS NOT NULL GROUP BY store_name
"""

# Customers keyed by exact email; names from the first document.
FIRST_SEEN_CUSTOMERS_SQL = """
WITH flat AS (
  SELECT doc_ord, struct_extract(customer, 'email') AS email,
         struct_extract(customer, 'first_name') AS first_name,
         struct_extract(customer, 'last_name') AS last_name
  FROM sale_doc
), firsts AS (
  SELECT email, min(doc_ord) AS first_ord FROM flat WHERE email IS NOT NULL GROUP BY email
)
SELECT CAST(row_number() OVER (ORDER BY f.first_ord) AS INT) AS customer_id, c.first_name, c.last_name, f.email
FROM firsts f JOIN flat c ON c.doc_ord = f.first_ord
"""
