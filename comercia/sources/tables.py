"""Read the retail tables of a data folder with their explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from comercia.schema import ALL_TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``{root}/{name}.parquet`` with the package's schema for ``name``.

    Parquet keeps filters and column pruning at the scan, so callers select and
    filter freely on the returned DataFrame.
    """
    return spark.read.schema(ALL_TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_tables(spark: SparkSession, root: str, *names: str) -> dict[str, DataFrame]:
    """Read several tables of one folder; returns a dict keyed by table name."""
    return {n: read_table(spark, root, n) for n in names}
