"""Ordered nesting: gather rows of a group into one array in a given order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_ordered(
    df: DataFrame,
    group: list[str],
    order_by: list[str],
    values: list[str | Column],
    name: str,
) -> DataFrame:
    """One row per group with ``name`` = array of struct(values) ascending by ``order_by``.

    ``collect_list`` keeps no order, so the sort key travels inside each element and
    ``array_sort`` orders the elements before the key is projected away.
    """
    keys = [F.col(c).alias(f"__k{i}") for i, c in enumerate(order_by)]
    vals = [F.col(v) if isinstance(v, str) else v for v in values]
    elem = F.struct(*keys, *vals)
    fields = df.select(*vals).columns
    collected = df.groupBy(*group).agg(F.array_sort(F.collect_list(elem)).alias("__arr"))
    strip = F.transform("__arr", lambda x: F.struct(*[x[f].alias(f) for f in fields]))
    return collected.select(*group, strip.alias(name))


def empty_if_null(col: Column, dtype: str) -> Column:
    """An array column with null replaced by an empty array of type ``dtype``."""
    return F.coalesce(col, F.array().cast(dtype))
