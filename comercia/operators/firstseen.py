"""First-seen and last-seen lookups keyed by natural keys.

Both are plain aggregations (``min``/``min_by``/``max``), so Spark combines
partial results before the shuffle and a key that holds a large share of the rows
costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comercia.operators.ids import with_dense_ids


def first_seen(
    df: DataFrame,
    keys: list[str],
    order_by: list[str],
    values: list[str],
    id_name: str,
) -> DataFrame:
    """One row per distinct non-null key; ``values`` come from its first occurrence.

    ``id_name`` is the rank of the key's first occurrence in ``order_by`` order,
    from 1. The columns of the first occurrence are returned as ``first_<col>``.
    """
    order = F.struct(*[F.col(c).alias(c) for c in order_by])
    agg = [F.min(order).alias("__first")]
    if values:
        agg.append(F.min_by(F.struct(*[F.col(v).alias(v) for v in values]), order).alias("__v"))
    not_null = None
    for k in keys:
        cond = F.col(k).isNotNull()
        not_null = cond if not_null is None else not_null & cond
    grouped = df.where(not_null).groupBy(*keys).agg(*agg)
    firsts = [F.col("__first")[c].alias(f"first_{c}") for c in order_by]
    vals = [F.col("__v")[v].alias(v) for v in values]
    flat = grouped.select(*keys, *vals, *firsts)
    ranked = with_dense_ids(flat, [f"first_{c}" for c in order_by], id_name)
    return ranked


def last_seen_lookup(df: DataFrame, keys: list[str], id_col: str) -> DataFrame:
    """One row per distinct key (nulls equal to each other) with the largest id."""
    return df.groupBy(*keys).agg(F.max(id_col).alias(id_col))
