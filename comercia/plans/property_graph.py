"""The retail tables as a property graph: files of nodes and relationships for a graph database to import."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comercia.schema import RELATIONAL_ORDER
from comercia.session import new_run_dir
from comercia.sources.tables import read_tables

# Node type: its table, its key and its properties.
NODES = {
    "category": ("product_category", "category_id", ["name"]),
    "product": ("product_catalog", "product_id", ["name", "price"]),
    "store": ("shop", "store_id", ["name", "address"]),
    "employee": ("staff", "employee_id", ["first_name", "last_name", "position"]),
    "customer": ("shopper", "customer_id", ["first_name", "last_name", "email"]),
    "sale": ("sale_header", "sale_id", ["sale_timestamp", "total_amount"]),
}
# Relationships: from and to which node type, the table that holds them, and their properties.
RELATIONSHIPS = [
    ("product", "category", "product_catalog", []),
    ("store", "employee", "staff", []),
    ("customer", "sale", "sale_header", []),
    ("store", "sale", "sale_header", []),
    ("employee", "sale", "sale_header", []),
    ("store", "product", "stock_level", ["quantity"]),
    ("sale", "product", "receipt_line", ["quantity", "unit_price", "line_total"]),
]


def _properties(table: DataFrame, names: list[str]):
    """A JSON object of the columns that aren't null; times in ISO form."""
    if not names:
        return F.lit("{}")
    iso = lambda c: F.translate(F.col(c).cast("string"), " ", "T").alias(c)
    return F.to_json(F.struct(*[iso(c) if isinstance(table.schema[c].dataType, T.TimestampNTZType) else F.col(c) for c in names]))


def graph_nodes(tables: dict[str, DataFrame], node: str) -> DataFrame:
    """One node for each row of the type's table."""
    table, key, names = NODES[node]
    return tables[table].select(
        F.lit("nodes").alias("part"),
        F.lit(node).alias("kind"),
        F.lit(node).alias("src_type"),
        F.col(key).alias("src_id"),
        F.lit(None).cast("string").alias("dst_type"),
        F.lit(None).cast("long").alias("dst_id"),
        F.lit(None).cast("int").alias("line_number"),
        _properties(tables[table], names).alias("properties"),
    )


def graph_relationships(tables: dict[str, DataFrame], src: str, dst: str, table: str, names: list[str]) -> DataFrame:
    """One relationship for each row of ``table`` that names both ends.

    Those with an end that has no node are in the part ``left_out``.
    """
    rows = tables[table]
    ends = {"src": NODES[src][:2], "dst": NODES[dst][:2]}
    line = F.col("line_number") if "line_number" in rows.columns else F.lit(None).cast("int")
    found = rows.select(
        *[F.col(key).alias(f"{end}_id") for end, (_, key) in ends.items()], line.alias("line_number"), _properties(rows, names).alias("properties")
    ).where("src_id is not null and dst_id is not null")
    complete = F.lit(True)
    for end, (parent, key) in ends.items():
        if parent != table:  # a node's own row needs no check
            known = tables[parent].select(F.col(key).alias(f"{end}_id")).distinct().withColumn(f"has_{end}", F.lit(True))
            found = found.join(known, f"{end}_id", "left")
            complete &= F.col(f"has_{end}").isNotNull()
    return found.select(
        F.when(complete, "relationships").otherwise("left_out").alias("part"),
        F.lit(f"{src}-{dst}").alias("kind"),
        F.lit(src).alias("src_type"),
        "src_id",
        F.lit(dst).alias("dst_type"),
        "dst_id",
        "line_number",
        "properties",
    )


def export_property_graph(tables: dict[str, DataFrame], path: str) -> DataFrame:
    """Write the graph below ``path`` and return its nodes and relationships.

    Files lie in ``part=nodes/kind=product``, ``part=relationships/kind=customer-sale`` and so
    on. Relationships with an end that has no node lie in ``part=left_out``. All are written in
    one pass, so a failed export leaves no folder that looks complete.
    """
    parts = [graph_nodes(tables, node) for node in NODES] + [graph_relationships(tables, *r) for r in RELATIONSHIPS]
    graph = reduce(DataFrame.unionByName, parts)
    graph.write.partitionBy("part", "kind").parquet(path)
    return graph.sparkSession.read.schema(graph.schema).parquet(path).where("part <> 'left_out'").drop("part", "kind")


def export_property_graph_job(spark, root: str) -> DataFrame:
    """The whole retail database as a graph, written to a new folder."""
    return export_property_graph(read_tables(spark, root, *RELATIONAL_ORDER), new_run_dir(spark, "property-graph"))
