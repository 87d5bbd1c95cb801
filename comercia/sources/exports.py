"""Text exports: multi-row INSERT scripts, tab-separated bulk-load text, JSON Lines.

All rendering is column expressions; statements and lines are built per batch
or per row on the executors, and written as text files whose paths sort in the
order a loader must replay them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comercia.functions.text import copy_field, key_text, sql_literal
from comercia.operators.ids import with_batches
from comercia.operators.nesting import collect_ordered

INSERT_BATCH_ROWS = 1000


def sql_tuple(df: DataFrame, columns: list[str] | None = None) -> Column:
    """'(v1, v2, ...)' with each value rendered as a standard SQL literal."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    cols = columns or list(fields)
    parts = [sql_literal(F.col(c), fields[c]) for c in cols]
    return F.concat(F.lit("("), F.concat_ws(", ", *parts), F.lit(")"))


def insert_statements(
    df: DataFrame, target: str, key: list[str], batch_rows: int = INSERT_BATCH_ROWS
) -> DataFrame:
    """Multi-row INSERT statements, ``batch_rows`` rows each, in key order.

    Returns (batch, statement); the last batch may be short. Each batch holds a
    bounded number of rows, so gathering it into one statement is safe at any
    table size.
    """
    columns = df.columns
    head = f"INSERT INTO {target} ({', '.join(columns)}) VALUES "
    rows = with_batches(df.select(*columns, sql_tuple(df).alias("__tuple")), key, batch_rows)
    grouped = collect_ordered(rows, ["batch"], key, ["__tuple"], "__tuples")
    stmt = F.concat(
        F.lit(head), F.array_join(F.transform("__tuples", lambda x: x["__tuple"]), ","), F.lit(";")
    )
    return grouped.select("batch", stmt.alias("statement"))


def insert_script(
    tables: list[tuple[str, str, DataFrame, list[str]]], batch_rows: int = INSERT_BATCH_ROWS
) -> DataFrame:
    """Statements of several tables, given in load order as (name, target, df, key).

    Returns (table_name, batch, seq, statement) with ``seq`` the 1-based position
    of the statement in the whole script: its batch, after the batches of the tables before.
    """
    counts = reduce(
        DataFrame.unionByName,
        [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(i).alias("at"), "n") for i, (_, _, df, _) in enumerate(tables)],
    )
    batches = {r["at"]: -(-r["n"] // batch_rows) for r in counts.collect()}
    frames = [
        insert_statements(df, target, key, batch_rows).select(
            F.lit(target).alias("table_name"),
            "batch",
            (F.col("batch") + sum(batches[k] for k in range(i)) + 1).alias("seq"),
            "statement",
            F.lit(i).alias("__table_ord"),
        )
        for i, (_, target, df, key) in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, frames)


def create_statements(
    ddl: list[tuple[str, str]],
    source_of: dict[str, str],
    keys: dict[str, list[str]],
    links: list[tuple[str, str, str, str]],
) -> list[str]:
    """CREATE TABLE statements in standard SQL, with primary and foreign keys, in the order of ``ddl``.

    ``ddl`` has (table, columns); ``keys`` and ``links`` (child, column, parent, parent key)
    name tables as ``source_of`` maps them.
    """
    target_of = {source: name for name, source in source_of.items()}
    statements = []
    for name, columns in ddl:
        parts = [columns.replace("TIMESTAMP_NTZ", "TIMESTAMP"), f"PRIMARY KEY ({', '.join(keys[source_of[name]])})"]
        for child, column, parent, parent_key in links:
            if child == source_of[name]:
                parts.append(f"FOREIGN KEY ({column}) REFERENCES {target_of[parent]} ({parent_key})")
        statements.append(f"CREATE TABLE {name} ({', '.join(parts)});")
    return statements


FIRST_FOLDER, LAST_FOLDER = "0000_schema", "zzzz_commit"


def write_insert_script(script: DataFrame, out_dir: str, schema: list[str]) -> None:
    """Write ``BEGIN;`` and the ``schema`` statements, one folder per table with its batches in order, then ``COMMIT;``.

    One write for all tables: rows are range-partitioned on (folder, batch), so
    each task writes a contiguous, increasing run of batches and part numbers
    follow the ranges. Folder names and part files sort in replay order, and the
    closing folder ``table=zzzz_commit`` sorts after every table folder, so
    concatenating every file under ``out_dir`` in path order gives the whole
    script, which builds and fills the tables in an empty database.
    """
    folder = F.format_string("%04d_%s", F.col("__table_ord") + 1, F.col("table_name"))
    (
        script.select(folder.alias("table"), "batch", "statement")
        .repartitionByRange("table", "batch")
        .sortWithinPartitions("table", "batch")
        .select("table", "statement")
        .write.mode("errorifexists")
        .partitionBy("table")
        .text(out_dir)
    )
    for name, text in ((FIRST_FOLDER, "\n".join(["BEGIN;", *schema])), (LAST_FOLDER, "COMMIT;")):
        one_row = script.sparkSession.createDataFrame([(text,)], "statement string")
        one_row.coalesce(1).write.mode("errorifexists").text(f"{out_dir}/table={name}")


def copy_lines(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """One tab-separated bulk-load line per row: (table_name, row_key, line)."""
    fields = [copy_field(F.col(f.name), f.dataType) for f in df.schema.fields]
    return df.select(
        F.lit(table).alias("table_name"),
        key_text(*[F.col(c) for c in key]).alias("row_key"),
        F.concat_ws("\t", *fields).alias("line"),
    )


def write_copy_text(lines: DataFrame, out_dir: str) -> None:
    """Write the lines of one table as text files into ``out_dir``."""
    lines.select("line").write.mode("errorifexists").text(out_dir)


def timestamp_as_json(raw: Column) -> Column:
    """A document time as JSON: an object if the text is one with a ``$date``, else a string."""
    parsed = F.try_parse_json(raw)
    is_date = F.try_variant_get(parsed, "$['$date']", "string").isNotNull()
    return F.when(is_date, parsed).otherwise(raw.cast("variant"))


def json_lines(docs: DataFrame, collection: str) -> DataFrame:
    """One JSON object per document (doc_ord left out): (collection, doc_ord, line).

    Keys follow the schema order, nulls are written as null, decimals keep their
    two places and non-ASCII text is written as itself.
    """
    fields = []
    for f in docs.schema.fields:
        if f.name == "doc_ord":
            continue
        if f.name == "timestamp" and isinstance(f.dataType, T.StringType):
            fields.append(timestamp_as_json(F.col(f.name)).alias(f.name))
        else:
            fields.append(F.col(f.name))
    line = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return docs.select(F.lit(collection).alias("collection"), "doc_ord", line.alias("line"))


def write_json_lines(lines: DataFrame, out_dir: str) -> None:
    """Write lines as JSON Lines files whose paths sort in doc_ord order.

    Range partitioning on doc_ord gives each part file a contiguous, increasing
    run of documents, and part numbers follow the ranges.
    """
    (
        lines.repartitionByRange("doc_ord")
        .sortWithinPartitions("doc_ord")
        .select("line")
        .write.mode("errorifexists")
        .text(out_dir)
    )


ARRAY_FILE_DOCS = 2000


def write_json_arrays(lines: DataFrame, out_dir: str, docs_per_file: int = ARRAY_FILE_DOCS) -> None:
    """Write documents as JSON array files of ``docs_per_file`` documents each.

    Documents are cut into batches in doc_ord order; each batch becomes one file
    ``batch=NNNNNNNNNN/part-*`` holding one JSON array, so path order is document
    order. A batch holds a bounded number of documents, so gathering it into one
    row is safe at any collection size.
    """
    batched = with_batches(lines.select("doc_ord", "line"), ["doc_ord"], docs_per_file, unique_key=True)
    grouped = collect_ordered(batched, ["batch"], ["doc_ord"], ["line"], "__lines")
    text = F.concat(
        F.lit("["), F.array_join(F.transform("__lines", lambda x: x["line"]), ",\n"), F.lit("]")
    )
    (
        grouped.select(F.lpad(F.col("batch").cast("string"), 10, "0").alias("batch"), text.alias("value"))
        .repartition("batch")
        .write.partitionBy("batch")
        .mode("errorifexists")
        .text(out_dir)
    )
