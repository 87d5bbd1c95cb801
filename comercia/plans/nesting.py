"""From relational tables to store and sale documents.

Documents carry no ids. Each array is gathered per key with its sort key carried
inside the elements (``operators.nesting.collect_ordered``), and staff and stock
are gathered separately before they meet their store, so neither multiplies the
other. The large side (receipt lines) is shuffled once, on ``sale_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.functions.timestamps import to_extended_date
from comercia.operators.nesting import collect_ordered
from comercia.schema import EMPLOYEE_DOC, LINE_DOC, STOCK_DOC
from comercia.sources.tables import read_table


def _array_type(struct) -> str:
    return f"array<{struct.simpleString()}>"


def embed_product(rows: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Replace ``product_id`` by ``product = {name, category, price}``; unknown products drop.

    The category is the category name, null when the product's category is null
    or unknown.
    """
    cats = category.select("category_id", F.col("name").alias("__cat"))
    prods = product.join(cats, "category_id", "left").select(
        "product_id",
        F.struct(
            F.col("name").alias("name"), F.col("__cat").alias("category"), F.col("price").alias("price")
        ).alias("product"),
    )
    return rows.join(prods, "product_id")


def embed_product_in_stock(stock_level: DataFrame, product: DataFrame, category: DataFrame) -> DataFrame:
    """Stock rows with their embedded product."""
    return embed_product(stock_level, product, category).select(
        "store_id", "product_id", "product", "quantity"
    )


def enrich_sales(sale_header: DataFrame, shop: DataFrame, staff: DataFrame, shopper: DataFrame) -> DataFrame:
    """Each sale header with its store name, employee names and customer names and email.

    Left joins on unique keys, so no header is lost or repeated; a null or unknown
    id gives nulls for that entity.
    """
    stores = shop.select(F.col("store_id").alias("__sid"), F.col("name").alias("store_name"))
    emps = staff.select(
        F.col("employee_id").alias("__eid"),
        F.col("first_name").alias("employee_first_name"),
        F.col("last_name").alias("employee_last_name"),
    )
    custs = shopper.select(
        F.col("customer_id").alias("__cid"),
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
    )
    return (
        sale_header.join(stores, sale_header["store_id"] == stores["__sid"], "left")
        .join(emps, sale_header["employee_id"] == emps["__eid"], "left")
        .join(custs, sale_header["customer_id"] == custs["__cid"], "left")
        .select(
            "sale_id",
            "sale_timestamp",
            "store_name",
            "employee_first_name",
            "employee_last_name",
            "customer_first_name",
            "customer_last_name",
            "customer_email",
            "total_amount",
            F.col("__sid").isNotNull().alias("__has_store"),
            F.col("__eid").isNotNull().alias("__has_employee"),
            F.col("__cid").isNotNull().alias("__has_customer"),
        )
    )


def sale_totals(receipt_line: DataFrame) -> DataFrame:
    """Per sale: number of lines and the exact sum of their totals."""
    return receipt_line.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum("line_total").alias("lines_total")
    )


def collect_sale_lines(receipt_line: DataFrame) -> DataFrame:
    """Each sale's lines in one array ordered by line number."""
    return collect_ordered(
        receipt_line,
        ["sale_id"],
        ["line_number"],
        ["line_number", "product_id", "quantity", "unit_price", "line_total"],
        "lines",
    )


def collect_store_employees(shop: DataFrame, staff: DataFrame) -> DataFrame:
    """Each store's staff as {first_name, last_name, position} in employee id order."""
    staffed = staff.where(F.col("store_id").isNotNull())
    arrays = collect_ordered(
        staffed, ["store_id"], ["employee_id"], ["first_name", "last_name", "position"], "employees"
    )
    return shop.select("store_id").join(arrays, "store_id", "left").select(
        "store_id",
        F.coalesce("employees", F.array().cast(_array_type(EMPLOYEE_DOC))).alias("employees"),
    )


def collect_store_inventory(shop: DataFrame, stock_level: DataFrame) -> DataFrame:
    """Each store's stock as {product_id, quantity} in product id order."""
    arrays = collect_ordered(stock_level, ["store_id"], ["product_id"], ["product_id", "quantity"], "inventory")
    return shop.select("store_id").join(arrays, "store_id", "left").select(
        "store_id",
        F.coalesce("inventory", F.array().cast("array<struct<product_id:bigint,quantity:int>>")).alias(
            "inventory"
        ),
    )


def nest_store_documents(
    shop: DataFrame, staff: DataFrame, stock_level: DataFrame, product: DataFrame, category: DataFrame
) -> DataFrame:
    """One store document per shop row, doc_ord = store_id."""
    staffed = staff.where(F.col("store_id").isNotNull())
    employees = collect_ordered(
        staffed, ["store_id"], ["employee_id"], ["first_name", "last_name", "position"], "employees"
    )
    stock = embed_product(stock_level, product, category)
    inventory = collect_ordered(stock, ["store_id"], ["product_id"], ["product", "quantity"], "inventory")
    return (
        shop.join(employees, "store_id", "left")
        .join(inventory, "store_id", "left")
        .select(
            F.col("store_id").alias("doc_ord"),
            F.col("name").alias("store_name"),
            "address",
            F.coalesce("employees", F.array().cast(_array_type(EMPLOYEE_DOC))).alias("employees"),
            F.coalesce("inventory", F.array().cast(_array_type(STOCK_DOC))).alias("inventory"),
        )
    )


def nest_sale_documents(
    sale_header: DataFrame,
    receipt_line: DataFrame,
    shop: DataFrame,
    staff: DataFrame,
    shopper: DataFrame,
    product: DataFrame,
    category: DataFrame,
) -> DataFrame:
    """One sale document per header, doc_ord = sale_id, lines embedding the catalog product."""
    lines = embed_product(receipt_line, product, category)
    arrays = collect_ordered(lines, ["sale_id"], ["line_number"], ["product", "quantity", "line_total"], "lines")
    enriched = enrich_sales(sale_header, shop, staff, shopper)
    return enriched.join(arrays, "sale_id", "left").select(
        F.col("sale_id").alias("doc_ord"),
        to_extended_date(F.col("sale_timestamp")).alias("timestamp"),
        F.when(F.col("__has_store"), F.struct(F.col("store_name").alias("name"))).alias("store"),
        F.when(
            F.col("__has_employee"),
            F.struct(
                F.col("employee_first_name").alias("first_name"),
                F.col("employee_last_name").alias("last_name"),
            ),
        ).alias("employee"),
        F.when(
            F.col("__has_customer"),
            F.struct(
                F.col("customer_first_name").alias("first_name"),
                F.col("customer_last_name").alias("last_name"),
                F.col("customer_email").alias("email"),
            ),
        ).alias("customer"),
        F.coalesce("lines", F.array().cast(_array_type(LINE_DOC))).alias("lines"),
        "total_amount",
    )


# ------------------------------------------------------ jobs over a data folder


def _t(spark, root, *names):
    return [read_table(spark, root, n) for n in names]


def embed_product_job(spark, root: str) -> DataFrame:
    """Stock rows with the embedded product."""
    stock, prod, cat = _t(spark, root, "stock_level", "product_catalog", "product_category")
    return embed_product_in_stock(stock, prod, cat)


def enrich_sales_job(spark, root: str) -> DataFrame:
    """Sale headers joined to their store, employee and customer."""
    sale, shop, staff, shopper = _t(spark, root, "sale_header", "shop", "staff", "shopper")
    return enrich_sales(sale, shop, staff, shopper).drop("__has_store", "__has_employee", "__has_customer")


def sale_totals_job(spark, root: str) -> DataFrame:
    """Line count and exact line total per sale."""
    return sale_totals(read_table(spark, root, "receipt_line"))


def collect_sale_lines_job(spark, root: str) -> DataFrame:
    """Each sale's lines as one ordered array."""
    return collect_sale_lines(read_table(spark, root, "receipt_line"))


def collect_store_employees_job(spark, root: str) -> DataFrame:
    """Each store's staff as one ordered array."""
    shop, staff = _t(spark, root, "shop", "staff")
    return collect_store_employees(shop, staff)


def collect_store_inventory_job(spark, root: str) -> DataFrame:
    """Each store's stock as one ordered array."""
    shop, stock = _t(spark, root, "shop", "stock_level")
    return collect_store_inventory(shop, stock)


def nest_store_documents_job(spark, root: str) -> DataFrame:
    """Store documents built from the relational tables."""
    return nest_store_documents(
        *_t(spark, root, "shop", "staff", "stock_level", "product_catalog", "product_category")
    )


def nest_sale_documents_job(spark, root: str) -> DataFrame:
    """Sale documents built from the relational tables."""
    return nest_sale_documents(
        *_t(
            spark,
            root,
            "sale_header",
            "receipt_line",
            "shop",
            "staff",
            "shopper",
            "product_catalog",
            "product_category",
        )
    )


def to_extended_date_job(spark, root: str) -> DataFrame:
    """Each sale time as extended-JSON date text."""
    sale = read_table(spark, root, "sale_header")
    return sale.select("sale_id", to_extended_date(F.col("sale_timestamp")).alias("extended"))


# ------------------------------------------- reference SQL (DuckDB, for tests)

# Line count and exact line total per sale.
SALE_TOTALS_SQL = """
SELECT sale_id, count(*) AS line_count, CAST(sum(line_total) AS DECIMAL(22,2)) AS lines_total
FROM receipt_line GROUP BY sale_id
"""

# Each sale header with its store, employee and customer.
ENRICH_SALES_SQL = """
SELECT h.sale_id, h.sale_timestamp, s.name AS store_name, e.first_name AS employee_first_name,
       e.last_name AS employee_last_name, c.first_name AS customer_first_name,
       c.last_name AS customer_last_name, c.email AS customer_email, h.total_amount
FROM sale_header h LEFT JOIN shop s ON s.store_id = h.store_id
LEFT JOIN staff e ON e.employee_id = h.employee_id
LEFT JOIN shopper c ON c.customer_id = h.customer_id
"""

# Each sale time as extended-JSON date text.
TO_EXTENDED_DATE_SQL = """
SELECT sale_id, '{"$date":"' || strftime(sale_timestamp, '%Y-%m-%dT%H:%M:%S') || 'Z"}' AS extended
FROM sale_header
"""
