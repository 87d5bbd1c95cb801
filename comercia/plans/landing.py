"""Landed JSON-lines sale files: shape checks, acceptance and quarantine.

A landed row is (file_name, line_no, arrived_at, value), ``value`` holding one
sale document as JSON text. A file delivered twice gives identical rows, so rows
count once per (file_name, line_no). Each line is parsed once into a VARIANT and
every check reads typed paths out of it, all inside the JVM.

Shape reasons (``check_doc_shape``):

* ``bad_json``: the line is not exactly one JSON object (no other reason then);
* ``missing:F`` for each absent or null required field F among timestamp,
  store.name, employee.first_name, employee.last_name, customer, customer.email,
  lines and total_amount; an absent or null parent (store, employee, customer) is
  reported once under its own name and its children are not;
* ``bad_type:timestamp`` when the time is neither a string nor an object with a
  string ``$date``; ``bad_type:lines`` when lines is not an array;
  ``bad_type:lines.quantity`` when some line has a non-integer quantity;
  ``bad_type:lines.price`` / ``bad_type:lines.line_total`` for non-numbers.

A line is accepted when it has no shape reason, every price fits decimal(10,2),
every line total and the sale total fit decimal(12,2), and its time is readable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comercia.functions.timestamps import parse_mixed_timestamp
from comercia.schema import SALE_DOC_JSON
from comercia.sources.tables import read_table

INTEGER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT)$"
NUMBER_TYPES = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

ACCEPTED_COLUMNS = [
    "file_name",
    "line_no",
    "sale_timestamp",
    "store_name",
    "employee_first_name",
    "employee_last_name",
    "customer_email",
    "n_lines",
    "total_amount",
]


def _get(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "variant")


def _missing(x: Column) -> Column:
    return x.isNull() | F.is_variant_null(x)


def _type(x: Column) -> Column:
    return F.schema_of_variant(x)


def _reason(cond: Column, text: str) -> Column:
    return F.when(cond, F.lit(text))


def once_per_location(landed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): re-delivered files add nothing."""
    return landed.dropDuplicates(["file_name", "line_no"])


def classify_landed(landed: DataFrame) -> DataFrame:
    """Add ``shape`` (shape reasons), ``problems`` (all reasons) and parsed fields.

    Classification is per row; de-duplicate by (file_name, line_no) before or
    after it (``once_per_location``).
    """
    value = F.col("value")
    v = F.try_parse_json(value)
    as_array = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    bad_json = (
        v.isNull()
        | ~value.rlike(r"^\s*\{")
        | as_array.isNull()
        | F.try_variant_get(as_array, "$[1]", "variant").isNotNull()
    )

    ts = _get(F.col("__v"), "$.timestamp")
    store = _get(F.col("__v"), "$.store")
    employee = _get(F.col("__v"), "$.employee")
    customer = _get(F.col("__v"), "$.customer")
    lines = _get(F.col("__v"), "$.lines")
    total = _get(F.col("__v"), "$.total_amount")
    elems = F.try_variant_get(F.col("__v"), "$.lines", "array<variant>")

    ts_type = _type(ts)
    ts_ok = (ts_type == "STRING") | (
        ts_type.startswith("OBJECT") & (_type(_get(ts, "$['$date']")) == "STRING")
    )

    def some_line(path: str, pattern: str) -> Column:
        return F.exists(
            F.coalesce(elems, F.array().cast("array<variant>")),
            lambda e: ~_missing(_get(e, path)) & ~_type(_get(e, path)).rlike(pattern),
        )

    shape = F.array_compact(
        F.array(
            _reason(_missing(ts), "missing:timestamp"),
            _reason(_missing(store), "missing:store"),
            _reason(~_missing(store) & _missing(_get(store, "$.name")), "missing:store.name"),
            _reason(_missing(employee), "missing:employee"),
            _reason(
                ~_missing(employee) & _missing(_get(employee, "$.first_name")),
                "missing:employee.first_name",
            ),
            _reason(
                ~_missing(employee) & _missing(_get(employee, "$.last_name")),
                "missing:employee.last_name",
            ),
            _reason(_missing(customer), "missing:customer"),
            _reason(~_missing(customer) & _missing(_get(customer, "$.email")), "missing:customer.email"),
            _reason(_missing(lines), "missing:lines"),
            _reason(_missing(total), "missing:total_amount"),
            _reason(~_missing(ts) & ~ts_ok, "bad_type:timestamp"),
            _reason(~_missing(lines) & ~_type(lines).startswith("ARRAY"), "bad_type:lines"),
            _reason(some_line("$.quantity", INTEGER_TYPES), "bad_type:lines.quantity"),
            _reason(some_line("$.product.price", NUMBER_TYPES), "bad_type:lines.price"),
            _reason(some_line("$.line_total", NUMBER_TYPES), "bad_type:lines.line_total"),
        )
    )

    def some_overflow(path: str, dtype: str) -> Column:
        return F.exists(
            F.coalesce(elems, F.array().cast("array<variant>")),
            lambda e: ~_missing(_get(e, path)) & F.try_variant_get(e, path, dtype).isNull(),
        )

    ts_text = F.when(ts_type == "STRING", ts.cast("string")).otherwise(F.to_json(ts))
    sale_ts = parse_mixed_timestamp(ts_text)
    total_amount = F.try_variant_get(F.col("__v"), "$.total_amount", "decimal(12,2)")
    extra = F.array_compact(
        F.array(
            _reason(some_overflow("$.product.price", "decimal(10,2)"), "overflow:lines.price"),
            _reason(some_overflow("$.line_total", "decimal(12,2)"), "overflow:lines.line_total"),
            _reason(~_missing(total) & total_amount.isNull(), "overflow:total_amount"),
            _reason(~_missing(ts) & ts_ok & sale_ts.isNull(), "bad_time:timestamp"),
        )
    )
    staged = landed.withColumn("__bad", bad_json).withColumn("__v", F.when(~F.col("__bad"), v))
    return (
        staged.withColumn(
            "shape", F.when(F.col("__bad"), F.array(F.lit("bad_json"))).otherwise(shape)
        )
        .withColumn(
            "problems",
            F.when(F.col("__bad"), F.col("shape")).otherwise(F.concat(F.col("shape"), extra)),
        )
        .withColumn("accepted", F.size("problems") == 0)
        .withColumn("sale_timestamp", sale_ts)
        .withColumn("store_name", F.try_variant_get(F.col("__v"), "$.store.name", "string"))
        .withColumn("employee_first_name", F.try_variant_get(F.col("__v"), "$.employee.first_name", "string"))
        .withColumn("employee_last_name", F.try_variant_get(F.col("__v"), "$.employee.last_name", "string"))
        .withColumn("customer_email", F.try_variant_get(F.col("__v"), "$.customer.email", "string"))
        .withColumn("n_lines", F.size(elems).cast("int"))
        .withColumn("total_amount", total_amount)
        .drop("__v", "__bad")
    )


def check_doc_shape(landed: DataFrame) -> DataFrame:
    """One row per (landed line, shape reason).

    Lines are classified before the de-duplicating shuffle, so the reasons reach
    ``explode`` as a stored column rather than as an expression it re-evaluates.
    """
    checked = once_per_location(classify_landed(landed).select("file_name", "line_no", "shape"))
    return checked.select("file_name", "line_no", F.explode("shape").alias("reason"))


def accepted_rows(classified: DataFrame) -> DataFrame:
    """Accepted lines as flat sale rows."""
    return classified.where("accepted").select(*ACCEPTED_COLUMNS)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Rejected lines with every reason, for the quarantine table."""
    return classified.where(~F.col("accepted")).select(
        "file_name", "line_no", "arrived_at", F.explode("problems").alias("reason"), "value"
    )


def accepted_documents(classified: DataFrame) -> DataFrame:
    """Accepted lines parsed into nested sale documents with the read schema."""
    return classified.where("accepted").select(
        "file_name",
        "line_no",
        "arrived_at",
        F.from_json("value", SALE_DOC_JSON).alias("doc"),
    ).select("file_name", "line_no", "arrived_at", "doc.*")


def ingest_sale_doc_text(landed: DataFrame, out_dir: str) -> DataFrame:
    """Validate landed lines; write accepted documents and a quarantine table.

    Writes ``{out_dir}/sale_documents`` (nested, accepted) and
    ``{out_dir}/quarantine`` (file_name, line_no, arrived_at, reason, value), then
    returns the accepted flat rows read back from the written documents.
    """
    classified = once_per_location(classify_landed(landed))
    spark = landed.sparkSession
    staged = f"{out_dir}/classified"
    classified.write.mode("errorifexists").parquet(staged)
    stored = spark.read.parquet(staged)
    accepted_documents(stored).write.mode("errorifexists").parquet(f"{out_dir}/sale_documents")
    rejected_rows(stored).write.mode("errorifexists").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(staged).where("accepted").select(*ACCEPTED_COLUMNS)


# ------------------------------------------------------ jobs over a data folder


def check_doc_shape_job(spark, root: str) -> DataFrame:
    """Shape problems of every landed sale line."""
    return check_doc_shape(read_table(spark, root, "sale_doc_text"))


def ingest_sale_doc_text_job(spark, root: str) -> DataFrame:
    """Ingest the landed sale lines into a fresh run folder."""
    from comercia.session import new_run_dir

    return ingest_sale_doc_text(read_table(spark, root, "sale_doc_text"), new_run_dir(spark, "ingest"))
