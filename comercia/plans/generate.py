"""Seeded generation of the retail tables and documents at any size.

Every value is a function of (seed, tag, row key) through ``functions.hashing``,
so the rows do not depend on partitioning or on the order tasks run in. Each
table starts from ``spark.range`` and grows linearly with its row count; the
only shuffles are the joins to the catalog and the per-sale total.

Distributions:

* product prices uniform in 5.00..1000.00, categories uniform;
* employees round-robin over stores (employee n works at store n mod S + 1),
  positions uniform over Cajero, Vendedor and Gerente;
* each store stocks exactly half of the catalog, quantity 0..200;
* a sale's store is uniform, its employee uniform among that store's staff, its
  customer Zipf(2) modulo the customer count plus one, its time uniform over
  whole seconds from 2023-05-23 00:00:00 to 2025-05-22 00:00:00;
* a sale has 1..10 distinct products, quantity 1..5, line total = price *
  quantity and the header total is the sum of its lines.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from comercia.functions.hashing import TWO_32, h32, uniform_int
from comercia.operators.ids import with_dense_ids
from comercia.schema import RELATIONAL
from comercia.sources.tables import read_table

SPAN_START = "2023-05-23 00:00:00"
SPAN_SECONDS = 63_072_000  # 2023-05-23 00:00:00 .. 2025-05-22 00:00:00
ZIPF_TRIES = 16

# Positions of store staff.
POSITIONS = ["Cajero", "Vendedor", "Gerente"]
# Syllables of invented Spanish-like names.
SYLLABLES = [
    "ba", "ca", "da", "fe", "ga", "li", "lo", "ma", "ne", "ño",
    "pa", "qui", "ra", "ro", "sa", "te", "to", "va", "zu", "ré",
]
# Product nouns and qualities for invented product names.
PRODUCT_NOUNS = ["Taza", "Cable", "Lámpara", "Mochila", "Termo", "Silla", "Toalla", "Reloj", "Espejo", "Manta"]
PRODUCT_QUALITIES = ["Básica", "Premium", "Mini", "Doble", "Térmica", "Plegable", "Clásica", "Ultra"]
# Street kinds and email domains of invented addresses.
STREET_KINDS = ["Calle", "Avenida", "Privada", "Calzada", "Boulevard"]
EMAIL_DOMAINS = ["example.com", "example.net", "example.org"]


def _pick(words: list[str], index: Column) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]), (index % len(words) + 1).cast("int"))


def _word(seed: int, tag: str, key: Column, syllables: int = 3) -> Column:
    """An invented title-cased word of ``syllables`` hash-chosen syllables."""
    parts = [_pick(SYLLABLES, h32(seed, f"{tag}:{i}", key)) for i in range(syllables)]
    return F.initcap(F.concat(*parts))


def _unique_word(key: Column, syllables: int) -> Column:
    """A word unique per key: the key's digits in base len(SYLLABLES), as syllables."""
    n = len(SYLLABLES)
    parts = [_pick(SYLLABLES, F.floor(key / (n**i)).cast("long")) for i in range(syllables - 1, -1, -1)]
    return F.initcap(F.concat(*parts))


@dataclass
class Sizes:
    """Row counts of a generated data set."""

    categories: int = 10
    products: int = 100
    stores: int = 5
    employees: int = 25
    customers: int = 1000
    sales: int = 20000
    min_lines: int = 1
    max_lines: int = 10


def gen_categories(spark: SparkSession, n: int) -> DataFrame:
    """Unique one-word category names."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "category_id")
    return ids.select("category_id", _unique_word(F.col("category_id") - 1, 4).alias("name"))


def gen_products(spark: SparkSession, n: int, n_categories: int, seed: int) -> DataFrame:
    """Unique names, price uniform in 5.00..1000.00 and a uniform category."""
    pid = F.col("product_id")
    name = F.concat_ws(
        " ",
        _pick(PRODUCT_NOUNS, h32(seed, "noun", pid)),
        _pick(PRODUCT_QUALITIES, h32(seed, "quality", pid)),
        _word(seed, "brand", pid),
        F.concat(F.upper(_pick(SYLLABLES, h32(seed, "code", pid))), F.lit("-"), pid.cast("string")),
    )
    cents = F.lit(500) + uniform_int(seed, "price", 99_501, pid)
    return spark.range(1, n + 1).withColumnRenamed("id", "product_id").select(
        "product_id",
        name.alias("name"),
        (cents / 100).cast("decimal(10,2)").alias("price"),
        (uniform_int(seed, "category", n_categories, pid) + 1).alias("category_id"),
    )


def gen_stores(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Store names and one-line addresses."""
    sid = F.col("store_id")
    address = F.concat(
        _pick(STREET_KINDS, h32(seed, "street", sid)),
        F.lit(" "),
        _word(seed, "street-name", sid),
        F.lit(" "),
        (uniform_int(seed, "number", 2000, sid) + 1).cast("string"),
        F.lit(", Col. "),
        _word(seed, "colony", sid),
        F.lit(", "),
        F.lpad((uniform_int(seed, "zip", 99_000, sid) + 1000).cast("string"), 5, "0"),
        F.lit(" "),
        _word(seed, "city", sid),
    )
    return spark.range(1, n + 1).withColumnRenamed("id", "store_id").select(
        "store_id", F.concat(F.lit("Tienda "), _word(seed, "store", sid, 2)).alias("name"), address.alias("address")
    )


def gen_employees(spark: SparkSession, n: int, n_stores: int, seed: int) -> DataFrame:
    """Names, a uniform position and store ``employee_id mod stores + 1``."""
    eid = F.col("employee_id")
    return spark.range(1, n + 1).withColumnRenamed("id", "employee_id").select(
        "employee_id",
        _word(seed, "first", eid).alias("first_name"),
        _word(seed, "last", eid).alias("last_name"),
        _pick(POSITIONS, h32(seed, "position", eid)).alias("position"),
        (F.pmod(eid, F.lit(n_stores)) + 1).alias("store_id"),
    )


def gen_customers(spark: SparkSession, n: int, seed: int) -> DataFrame:
    """Names and an email built from them, which may repeat."""
    cid = F.col("customer_id")
    first = _word(seed, "cfirst", cid, 2)
    last = _word(seed, "clast", cid, 2)
    email = F.lower(
        F.concat(
            first,
            F.lit("."),
            last,
            uniform_int(seed, "mail", 100, cid).cast("string"),
            F.lit("@"),
            _pick(EMAIL_DOMAINS, h32(seed, "domain", cid)),
        )
    )
    return spark.range(1, n + 1).withColumnRenamed("id", "customer_id").select(
        "customer_id", first.alias("first_name"), last.alias("last_name"), email.alias("email")
    )


def _coprime_step(n: int) -> int:
    for prime in (1_000_003, 998_244_353, 1_000_000_007, 2_147_483_647):
        if n % prime:
            return prime % n if n > 1 else 1
    return 1


def sample_k_per_group(
    groups: DataFrame, group: str, items: DataFrame, item: str, k: int, seed: int
) -> DataFrame:
    """Exactly ``k`` distinct items per group, without replacement, repeatable for a seed.

    Items are put in a seeded order (index 0..P-1). Group g takes the indexes
    (a * i + b_g) mod P for i < k, where a is coprime with P and b_g is a seeded
    offset: a bijection, so the k indexes are distinct, and each item is chosen
    with probability k / P. Output size is groups * k; no groups-by-items product
    is formed.
    """
    p = items.count()
    k = min(k, p)
    if k <= 0:
        return groups.select(group).withColumn(item, F.lit(None).cast("long")).limit(0)
    step = _coprime_step(p)
    ordered = with_dense_ids(
        items.select(item).withColumn("__h", h32(seed, "item-order", item)), ["__h", item], "__idx"
    ).select(item, (F.col("__idx") - 1).alias("__idx"))
    offset = uniform_int(seed, "group-offset", p, group)
    picks = groups.select(group, offset.alias("__b")).select(
        group, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(k - 1).cast("long"))).alias("__i"), "__b"
    )
    picks = picks.select(group, F.pmod(F.lit(step) * F.col("__i") + F.col("__b"), F.lit(p)).alias("__idx"))
    return picks.join(ordered, "__idx").select(group, item)


def gen_inventory(stores: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Half of the catalog per store, quantity 0..200."""
    n = products.count()
    picked = sample_k_per_group(stores, "store_id", products, "product_id", n // 2, seed)
    return picked.select(
        "store_id", "product_id", uniform_int(seed, "stock", 201, "store_id", "product_id").cast("int").alias("quantity")
    )


def pick_in_group(
    rows: DataFrame, group: str, members: DataFrame, member: str, seed: int, name: str | None = None
) -> DataFrame:
    """Give each row one member of its group, uniformly, repeatable for a seed.

    Members are numbered 1..size inside each group; each row draws a number from
    a seeded hash of its key and takes that member through an equi-join on
    (group, number). A group without members gives null.
    """
    name = name or member
    w = Window.partitionBy(group).orderBy(member)
    numbered = members.where(F.col(group).isNotNull()).select(
        F.col(group).alias("__g"), F.col(member).alias(name), F.row_number().over(w).alias("__n")
    )
    sizes = numbered.groupBy("__g").agg(F.max("__n").alias("__size"))
    keyed = rows.join(sizes, rows[group] == sizes["__g"], "left").drop("__g")
    key_cols = [c for c in rows.columns]
    drawn = keyed.withColumn("__draw", uniform_int(seed, "pick", F.col("__size"), *key_cols) + 1)
    return drawn.join(
        numbered, (drawn[group] == numbered["__g"]) & (drawn["__draw"] == numbered["__n"]), "left"
    ).drop("__g", "__n", "__size", "__draw")


def zipf_numbers(seed: int, key: Column | str, n: Column | int) -> Column:
    """(Z mod n) + 1 with Z drawn from the zeta distribution with exponent 2.

    Rejection sampling (Devroye, Non-Uniform Random Variate Generation, 1986):
    X = floor(1/U) is accepted when V <= (1 + 1/X) / 2; in integers,
    X = 2^32 div (u + 1) and accept when v < 2^31 + 2^31 div X. Sixteen tries
    fail about once in 10^12 draws; then Z = 1.
    """
    key = F.col(key) if isinstance(key, str) else key
    n = F.lit(n) if isinstance(n, int) else n
    tries = F.sequence(F.lit(1), F.lit(ZIPF_TRIES))
    drawn = F.transform(
        tries,
        lambda t: F.struct(
            F.floor(F.lit(TWO_32) / (F.pmod(F.xxhash64(F.lit(seed), F.lit("zipf-u"), key, t), F.lit(TWO_32)) + 1))
            .cast("long")
            .alias("x"),
            F.pmod(F.xxhash64(F.lit(seed), F.lit("zipf-v"), key, t), F.lit(TWO_32)).alias("v"),
        ),
    )
    accepted = F.filter(
        drawn, lambda s: s["v"] < F.lit(1 << 31) + F.floor(F.lit(1 << 31) / s["x"])
    )
    z = F.coalesce(F.element_at(accepted, 1)["x"], F.lit(1).cast("long"))
    return F.pmod(z, n.cast("long")) + 1


def uniform_timestamps(seed: int, key: Column | str, start: str = SPAN_START, span: int = SPAN_SECONDS) -> Column:
    """A whole-second time uniform over [start, start + span], both ends included."""
    offset = uniform_int(seed, "time", span + 1, key)
    return F.timestamp_add("SECOND", offset, F.lit(start).cast("timestamp_ntz"))


def floyd_sample(seed: int, key: Column, m: Column, n: int) -> Column:
    """m distinct numbers from 1..n (Floyd's algorithm, Bentley and Floyd 1987).

    For j in n-m+1..n: draw t uniform in 1..j; add j if t is already taken,
    else t. The loop runs m times per row, so no row meets the whole catalog.
    """
    js = F.sequence(F.lit(n) - m + 1, F.lit(n))
    init = F.array().cast("array<long>")

    def step(acc, j):
        t = F.pmod(F.xxhash64(F.lit(seed), F.lit("floyd"), key, j), j.cast("long")) + 1
        return F.concat(acc, F.array(F.when(F.array_contains(acc, t), j.cast("long")).otherwise(t)))

    return F.aggregate(js, init, step)


def gen_sales(
    spark: SparkSession,
    sizes: Sizes,
    employees: DataFrame,
    products: DataFrame,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Sale headers and receipt lines; the header total is the sum of its lines."""
    sid = F.col("sale_id")
    heads = spark.range(1, sizes.sales + 1).withColumnRenamed("id", "sale_id").select(
        "sale_id",
        uniform_timestamps(seed, sid).alias("sale_timestamp"),
        zipf_numbers(seed, sid, sizes.customers).alias("customer_id"),
        (uniform_int(seed, "store", sizes.stores, sid) + 1).alias("store_id"),
    )
    heads = pick_in_group(heads, "store_id", employees.select("employee_id", "store_id"), "employee_id", seed)
    span = sizes.max_lines - sizes.min_lines + 1
    n_lines = F.least(
        F.lit(sizes.products).cast("long"), uniform_int(seed, "n-lines", span, sid) + sizes.min_lines
    )
    picked = spark.range(1, sizes.sales + 1).withColumnRenamed("id", "sale_id").select(
        "sale_id", F.posexplode(floyd_sample(seed, sid, n_lines, sizes.products)).alias("pos", "product_id")
    )
    prices = products.select("product_id", "price")
    lines = picked.join(prices, "product_id").select(
        "sale_id",
        (F.col("pos") + 1).cast("int").alias("line_number"),
        "product_id",
        (uniform_int(seed, "qty", 5, "sale_id", "product_id") + 1).cast("int").alias("quantity"),
        F.col("price").alias("unit_price"),
    )
    lines = lines.withColumn("line_total", (F.col("unit_price") * F.col("quantity")).cast("decimal(12,2)"))
    totals = lines.groupBy("sale_id").agg(F.sum("line_total").cast("decimal(12,2)").alias("total_amount"))
    heads = heads.join(totals, "sale_id", "left").select(
        "sale_id", "sale_timestamp", "customer_id", "store_id", "employee_id", "total_amount"
    )
    return heads, lines


def generate_relational_tables(spark: SparkSession, sizes: Sizes, seed: int = 42) -> dict[str, DataFrame]:
    """The eight relational tables, under their relational names, with their schemas."""
    categories = gen_categories(spark, sizes.categories)
    products = gen_products(spark, sizes.products, sizes.categories, seed)
    stores = gen_stores(spark, sizes.stores, seed)
    employees = gen_employees(spark, sizes.employees, sizes.stores, seed)
    customers = gen_customers(spark, sizes.customers, seed)
    inventory = gen_inventory(stores, products, seed)
    sales, lines = gen_sales(spark, sizes, employees, products, seed)
    out = {
        "product_category": categories,
        "product_catalog": products,
        "shop": stores,
        "staff": employees,
        "shopper": customers,
        "stock_level": inventory,
        "sale_header": sales,
        "receipt_line": lines,
    }
    return {
        name: df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RELATIONAL[name].fields])
        for name, df in out.items()
    }


def sizes_like(spark: SparkSession, root: str) -> Sizes:
    """Sizes matching the relational tables of ``root`` (one count per table)."""
    def n(t):
        return read_table(spark, root, t).count()

    return Sizes(
        categories=n("product_category"),
        products=n("product_catalog"),
        stores=n("shop"),
        employees=n("staff"),
        customers=n("shopper"),
        sales=n("sale_header"),
    )


def _write_and_count(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    rows = []
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir}/{name}.parquet")
        rows.append(
            spark.read.parquet(f"{out_dir}/{name}.parquet")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(name).alias("table_name"), "row_count")
        )
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def generate_relational_tables_job(spark, root: str) -> DataFrame:
    """Generate tables as large as those of ``root`` into a fresh folder; row counts."""
    from comercia.session import new_run_dir

    tables = generate_relational_tables(spark, sizes_like(spark, root))
    return _write_and_count(spark, tables, new_run_dir(spark, "generated"))


def generate_documents_job(spark, root: str) -> DataFrame:
    """Generate tables as large as those of ``root`` and nest them into the two collections."""
    from comercia.plans.nesting import nest_sale_documents, nest_store_documents
    from comercia.session import new_run_dir

    out_dir = new_run_dir(spark, "generated-docs")
    t = generate_relational_tables(spark, sizes_like(spark, root))
    tables_dir = f"{out_dir}/tables"
    _write_and_count(spark, t, tables_dir).collect()
    g = {name: read_table(spark, tables_dir, name) for name in t}
    docs = {
        "store_doc": nest_store_documents(
            g["shop"], g["staff"], g["stock_level"], g["product_catalog"], g["product_category"]
        ),
        "sale_doc": nest_sale_documents(
            g["sale_header"],
            g["receipt_line"],
            g["shop"],
            g["staff"],
            g["shopper"],
            g["product_catalog"],
            g["product_category"],
        ),
    }
    return _write_and_count(spark, docs, f"{out_dir}/documents")


def sample_k_per_group_job(spark, root: str, seed: int = 42) -> DataFrame:
    """Half of the catalog stocked per shop row."""
    shop = read_table(spark, root, "shop")
    products = read_table(spark, root, "product_catalog")
    return gen_inventory(shop.select("store_id"), products.select("product_id"), seed)


def pick_in_group_job(spark, root: str, seed: int = 42) -> DataFrame:
    """One random employee of the sale's store for every sale."""
    sales = read_table(spark, root, "sale_header").select("sale_id", "store_id")
    staff = read_table(spark, root, "staff").select("employee_id", "store_id")
    return pick_in_group(sales, "store_id", staff, "employee_id", seed).select("sale_id", "employee_id")


def zipf_customer_keys_job(spark, root: str, seed: int = 42) -> DataFrame:
    """A Zipf(2) customer number for every sale."""
    n = read_table(spark, root, "shopper").count()
    sales = read_table(spark, root, "sale_header").select("sale_id")
    return sales.select("sale_id", zipf_numbers(seed, "sale_id", max(n, 1)).alias("customer_no"))


def uniform_sale_timestamps_job(spark, root: str, seed: int = 42) -> DataFrame:
    """A uniform whole-second time in the sales span for every sale."""
    sales = read_table(spark, root, "sale_header").select("sale_id")
    return sales.select("sale_id", uniform_timestamps(seed, "sale_id").alias("sale_timestamp"))
