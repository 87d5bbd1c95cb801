"""Structured Streaming over a landing folder of sale lines.

The landing folder receives files of landed rows (file_name, line_no, arrived_at,
value) as they arrive; the stream reads them with a fixed schema, oldest first.
Every query below keeps its progress and its state in a checkpoint folder, so a
stopped query resumes where it left off, and Spark's state store remembers every
(file_name, line_no) already seen, so a re-delivered file emits nothing again.

* ``start_ingest``         accepted rows to a sink table, rejects (with their
  reasons) to a quarantine table
* ``start_monthly_sales``  running monthly count and revenue, late rows included
* ``start_late_documents`` side table of documents landing over a day late
* ``start_dedup_documents`` identical document text passed on once, first arrival kept
* ``start_normalize_sales`` sale lines with store, employee and product ids

The file sink is exactly-once through its own commit log. The monthly totals write each
micro-batch's updated groups, tagged with the batch id, to an append-only changes table;
the current result is the newest row per group (``latest_per_key``), which a replayed batch
does not change. Queries that fill several tables add a micro-batch to all of them whole and
once (``comercia.sources.versions``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from comercia.functions.timestamps import month_of
from comercia.operators.ids import renumber_within
from comercia.plans.documents import normalize_catalog, with_store_and_employee
from comercia.plans.landing import ACCEPTED_COLUMNS, classify_landed
from comercia.schema import SALE_DOC_JSON, SALE_DOC_TEXT
from comercia.sources.versions import commit_batch, committed, read_committed

LATE_AFTER_SECONDS = 86_400
# Each micro-batch writes a file for every part of the state. A checkpoint keeps its first number.
STATE_PARTITIONS = 32


def landed_stream(
    spark: SparkSession, landing_dir: str, columns: list[str | Column], files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of classified rows, one row per (file_name, line_no) ever seen.

    Each row has its location, ``accepted`` and the given columns of ``classify_landed``.
    ``dropDuplicates`` keeps the seen keys in checkpointed state, so a row is
    passed on once however often its file is delivered, across restarts too.

    Lines are dealt out by location first, so that a few large files keep all tasks busy, and are
    classified before de-duplication. Filters on ``accepted`` then read its result. Spark would
    otherwise put the whole classification into the filter and parse each line many times over.
    """
    place = ["file_name", "line_no"]
    reader = spark.readStream.schema(SALE_DOC_TEXT)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    classified = classify_landed(reader.parquet(landing_dir).repartition(*place))
    return classified.select(*place, "accepted", *columns).dropDuplicates(place)


def _start(
    spark: SparkSession, writer: DataStreamWriter, checkpoint: str, available_now: bool, path: str | None = None
) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    # A query copies the session's settings when it starts, so the session gets its own back at once.
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", min(int(before), STATE_PARTITIONS))
    try:
        return writer.start(path)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def start_ingest(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append accepted rows to the table ``accepted`` under ``out_dir``, rejected ones to ``quarantine``."""
    # Only rejected lines need their text.
    text = F.when(~F.col("accepted"), F.col("value")).alias("value")
    columns = ["arrived_at", F.col("problems").alias("reasons"), text, *ACCEPTED_COLUMNS[2:]]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tables = {
            "accepted": batch.where("accepted").select(*ACCEPTED_COLUMNS),
            "quarantine": batch.where("not accepted").select("file_name", "line_no", "arrived_at", "reasons", "value"),
        }
        commit_batch(batch.sparkSession, out_dir, f"batch-{batch_id}", tables)
        batch.unpersist()

    landed = landed_stream(spark, landing_dir, columns, files_per_trigger)
    return _start(spark, landed.writeStream.foreachBatch(write), checkpoint_dir, available_now)


def _append_changes(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_per_key(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Current value of each group: its row from the newest batch."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (
        changes.withColumn("__n", F.row_number().over(w))
        .where("__n = 1")
        .drop("__n", "batch_id")
    )


def start_monthly_sales(
    spark: SparkSession,
    landing_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running monthly count and exact revenue of accepted rows; nothing is dropped as late."""
    landed = landed_stream(spark, landing_dir, ["sale_timestamp", "total_amount"], files_per_trigger)
    monthly = (
        landed.where("accepted")
        .select(month_of(F.col("sale_timestamp")).alias("month"), "total_amount")
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("sale_count"), F.sum("total_amount").alias("revenue"))
    )
    writer = monthly.writeStream.outputMode("update").foreachBatch(_append_changes(changes_dir))
    return _start(spark, writer, checkpoint_dir, available_now)


def monthly_sales_result(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The current monthly table kept by ``start_monthly_sales``."""
    return latest_per_key(spark.read.parquet(changes_dir), ["month"]).select(
        "month", "sale_count", "revenue"
    )


def start_late_documents(
    spark: SparkSession,
    landing_dir: str,
    side_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append accepted rows landing more than a day after their sale time to ``side_dir``."""
    landed = landed_stream(spark, landing_dir, ["sale_timestamp", "arrived_at"], files_per_trigger)
    lateness = F.timestamp_diff("SECOND", F.col("sale_timestamp"), F.col("arrived_at"))
    late = landed.where("accepted").select(
        "file_name", "line_no", "sale_timestamp", "arrived_at", lateness.alias("lateness_seconds")
    ).where(F.col("lateness_seconds") > LATE_AFTER_SECONDS)
    return _start(spark, late.writeStream.format("parquet"), checkpoint_dir, available_now, side_dir)


def start_dedup_documents(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Pass each distinct document text on once, from the first place where it arrived.

    Fills two tables under ``out_dir``: ``documents`` receives each document in the micro-batch
    that first holds it, and never again; ``copies`` receives how many locations of it there are
    so far, whenever that changes. The state has one row per SHA-256 of a text. Files that are landed
    late, after one with a copy, don't change which place counts as the first.
    """
    # All rows of a micro-batch have the same current time, also when it is repeated after a stop.
    columns = [F.sha2("value", 256).alias("doc_key"), "arrived_at", F.current_timestamp().alias("batch_time")]
    place = F.struct("arrived_at", "file_name", "line_no")
    seen = (
        landed_stream(spark, landing_dir, columns, files_per_trigger)
        .where("accepted")
        .groupBy("doc_key")
        .agg(
            F.min(place).alias("place"),
            F.count(F.lit(1)).alias("copies"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        documents = batch.where("is_new").select("doc_key", "place.*")
        tables = {"documents": documents, "copies": batch.select("doc_key", "copies")}
        commit_batch(batch.sparkSession, out_dir, f"batch-{batch_id}", tables)
        batch.unpersist()

    return _start(spark, seen.writeStream.outputMode("update").foreachBatch(write), checkpoint_dir, available_now)


def dedup_documents_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """First location and number of locations, so far, of every distinct document."""
    copies = read_committed(spark, out_dir, "copies").groupBy("doc_key").agg(F.max("copies").alias("copies"))
    return read_committed(spark, out_dir, "documents").join(copies, "doc_key").select("file_name", "line_no", "copies")


def resolve_landed(classified: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Landed documents with the ids of their store and employee, and the ``reasons`` that stop them, if any.

    Documents without such reasons have their parsed ``lines``, the others their text.
    """
    keyed = with_store_and_employee(classified, lookups["stores"], lookups["employees"])
    unknown = F.when(F.col("store_id").isNull(), "unknown_store").when(F.col("employee_id").isNull(), "unknown_employee")
    reasons = F.when(~F.col("accepted"), F.col("problems")).otherwise(F.array_compact(F.array(unknown)))
    passed = F.size("reasons") == 0
    return keyed.withColumn("reasons", reasons).select(
        "file_name",
        "line_no",
        "arrived_at",
        "store_id",
        "employee_id",
        "reasons",
        F.when(passed, F.from_json("value", SALE_DOC_JSON)["lines"]).alias("lines"),
        F.when(~passed, F.col("value")).alias("value"),
    )


def split_landed(resolved: DataFrame, products: DataFrame) -> dict[str, DataFrame]:
    """The three tables of ``normalize_landed``, from the documents of ``resolve_landed``."""
    place = ["file_name", "line_no"]
    lines = (
        resolved.where(F.size("reasons") == 0)
        .select(*place, "store_id", "employee_id", F.posexplode("lines").alias("pos", "line"))
        .withColumn("product_name", F.col("line.product.name"))
        .join(products.select(F.col("name").alias("product_name"), "product_id"), "product_name", "left")
    )
    kept = renumber_within(lines.where("product_id is not null"), place, ["pos"], "line_number")
    return {
        "sale_lines": kept.select(
            *place,
            F.col("line_number").cast("int").alias("line_number"),
            *[F.col(c).cast("long").alias(c) for c in ("store_id", "employee_id", "product_id")],
            "line.quantity",
            F.col("line.product.price").alias("unit_price"),
            "line.line_total",
        ),
        "dropped_lines": lines.where("product_id is null").select(*place, (F.col("pos") + 1).alias("pos"), "product_name", "line.line_total"),
        "quarantine": resolved.where(F.size("reasons") > 0).select(*place, "arrived_at", "reasons", "value"),
    }


def normalize_landed(classified: DataFrame, lookups: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Resolve landed sales against the catalog; ``classified`` has one row per location.

    Returns three tables. ``sale_lines`` has the lines of known products, numbered from 1 in each
    document. ``dropped_lines`` has the others of the same documents. ``quarantine`` has the
    documents that gave no line at all, with the reasons: those that were rejected, and those
    whose store, or employee in that store, is unknown.
    """
    return split_landed(resolve_landed(classified, lookups), lookups["products"])


def stored_catalog(spark: SparkSession, store_doc: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Ids of stores, employees and products by name, worked out when a stream first starts and read from then on."""
    if "catalog" in committed(spark, out_dir):
        return {name: read_committed(spark, out_dir, name) for name in ("stores", "employees", "products")}
    catalog = normalize_catalog(store_doc)
    products = catalog.products.select("name", "product_id")
    tables = {"stores": catalog.store_lookup, "employees": catalog.employee_lookup, "products": products}
    return commit_batch(spark, out_dir, "catalog", tables)


def start_normalize_sales(
    spark: SparkSession,
    landing_dir: str,
    store_doc: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    *,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Add the tables of ``normalize_landed`` for all landed files to those under ``out_dir``.

    The three tables get a micro-batch together, and once, whatever stops and repeats occur. The
    ids are those of a whole load of ``store_doc``; they are worked out once and stored.
    """
    lookups = stored_catalog(spark, store_doc, out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        # All three tables read the resolved documents.
        resolved = resolve_landed(batch, lookups).persist()
        commit_batch(batch.sparkSession, out_dir, f"batch-{batch_id}", split_landed(resolved, lookups["products"]))
        resolved.unpersist()

    columns = [
        "arrived_at", "value", "problems", "store_name", "employee_first_name", "employee_last_name",
    ]
    classified = landed_stream(spark, landing_dir, columns, files_per_trigger)
    return _start(spark, classified.writeStream.foreachBatch(write), checkpoint_dir, available_now)
