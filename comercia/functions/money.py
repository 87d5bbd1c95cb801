"""Exact money arithmetic on decimals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(price: Column, quantity: Column) -> Column:
    """price * quantity as exact decimal(12,2); null if either is null or it overflows."""
    return (price * quantity).try_cast("decimal(12,2)")


def fits_decimal(col: Column, precision: int, scale: int) -> Column:
    """True when a non-null decimal fits decimal(precision, scale) without loss."""
    return col.try_cast(f"decimal({precision},{scale})").isNotNull() | col.isNull()
