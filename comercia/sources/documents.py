"""Readers of JSON document files that keep the collection's order.

A document's position decides ids downstream, so readers return ``doc_ord``: the rank of (file
path, position in file). JSON Lines files are read in splits, several tasks to a large file. The
parsed documents are stored once, with their split and their place in it; a document's rank is
that place after the sizes of all earlier splits, so no document is shuffled. A JSON array has no
safe place to be cut, so its file is read whole by one task and should be of a bounded size.

Every document is parsed on its own with an explicit schema, so one bad document does not mark
its neighbours as corrupt. A file whose array cannot be parsed fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comercia.session import new_run_dir


def _split_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, split, pos, text`` of every line that isn't blank; ``pos`` rises inside a split."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return (
        lines.select(
            F.col("_metadata.file_path").alias("file_path"),
            F.col("_metadata.file_block_start").alias("split"),
            F.regexp_replace("value", "\r$", "").alias("text"),
        )
        .where(F.trim("text") != "")
        .withColumn("pos", F.monotonically_increasing_id())
    )


def _array_elements(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, split, pos, text`` of every element; a file is one split."""
    files = spark.read.text(path, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), "value")
    # A file that is not a JSON array fails the job, in the same pass.
    parsed = F.from_json(F.col("value"), "array<string>")
    problem = F.raise_error(F.concat(F.lit("not a JSON array: "), F.col("file_path")))
    elements = F.posexplode(F.when(parsed.isNull(), problem).otherwise(parsed)).alias("pos", "text")
    return files.select("file_path", F.lit(0).cast("long").alias("split"), elements)


def read_json_documents(
    spark: SparkSession, path: str, schema: T.StructType, layout: str = "lines"
) -> DataFrame:
    """Documents of ``path`` parsed with ``schema``, plus ``doc_ord`` in file and position order.

    ``layout`` is "lines" (one JSON object per line) or "array" (each file one
    JSON array of objects). Blank lines are skipped. An element that does not
    parse gives a row of nulls with its position kept; a file that is not a JSON
    array fails the job that reads it, naming the file.
    """
    if layout not in ("lines", "array"):
        raise ValueError(f"unknown layout {layout!r}")
    read = _split_lines if layout == "lines" else _array_elements
    parsed = read(spark, path).select("file_path", "split", "pos", F.from_json("text", schema).alias("d"))
    folder = new_run_dir(spark, "json-documents")
    parsed.write.parquet(folder)
    stored = spark.read.schema(parsed.schema).parquet(folder)

    # One row per split, so the single window is bounded by the number of splits.
    earlier = Window.orderBy("file_path", "split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        stored.groupBy("file_path", "split")
        .agg(F.count(F.lit(1)).alias("n"), F.min("pos").alias("first"))
        .select("file_path", "split", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    )
    doc_ord = (F.col("before") + F.col("pos") - F.col("first") + 1).cast("long").alias("doc_ord")
    return stored.join(splits, ["file_path", "split"]).select(doc_ord, *[F.col("d")[f.name].alias(f.name) for f in schema.fields])
