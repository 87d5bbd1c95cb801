"""Rows dealt out by a key, in parts that suit a task's memory."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A task may expand its rows several times over and hold the result in a hash table.
ROWS_PER_PART = 500_000


def dealt_by(df: DataFrame, key: str, rows: int, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """``df`` hash-partitioned on ``key``, in parts of about ``rows_per_part`` rows at most.

    ``rows`` is the number of rows. Spark joins small partitions by their compressed size, which says
    little of the memory that their rows take, so a large table gets a fixed number of parts.
    """
    spark = df.sparkSession
    if rows <= rows_per_part * spark.sparkContext.defaultParallelism:
        return df.repartition(key)
    return df.repartition(max(-(-rows // rows_per_part), int(spark.conf.get("spark.sql.shuffle.partitions"))), key)
