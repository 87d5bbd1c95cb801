"""Gap-free ids in a given order, and load batches cut from them.

A global ``row_number()`` without ``partitionBy`` runs in one task, so only tables of a
bounded size are numbered that way. Larger ones are cut into ranges at quantiles of the
whole order key, which Spark samples, so a few far-off or frequent leading values don't fill
one range. The sorted ranges are written once; a row's id is its place in its range plus the
number of rows in the ranges before. These counts are the only table that is broadcast, and
there are never more than ``MAX_RANGES``.

Rows with an integral key of their own, such as nested documents, needn't move at all. Bitmaps of
the keys in use say how many are smaller than a row's own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from comercia.session import new_run_dir

# A task reads and sorts one range, so this many of the widest rows, nested documents, must suit it.
ROWS_PER_RANGE = 200_000
MAX_RANGES = 10_000
# monotonically_increasing_id() has the partition's number above this bit, the row's place below.
PLACE_BITS = 33
# bitmap_construct_agg() makes 4 KB for so many keys in a row, so all bitmaps together have 16 MB at most.
KEYS_PER_BITMAP = 32_768
MAX_BITMAPS = 4_096


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def store_in_ranges(df: DataFrame, order_by: list[str], ranges: int) -> DataFrame:
    """``df`` cut into ``ranges`` parts by quantiles of ``order_by``, written and read back.

    Adds ``__range``, which rises with the order, and ``__place``, the row's place in its range
    from 0.
    """
    at = F.monotonically_increasing_id()
    placed = (
        df.repartitionByRange(ranges, *map(_q, order_by))
        .sortWithinPartitions(*map(_q, order_by))
        .withColumns({"__range": F.shiftright(at, PLACE_BITS), "__place": at.bitwiseAND((1 << PLACE_BITS) - 1)})
    )
    path = new_run_dir(df.sparkSession, "ranked")
    placed.write.parquet(path)
    return df.sparkSession.read.schema(placed.schema).parquet(path)


def key_bitmaps(df: DataFrame, key: str, lowest: int) -> DataFrame:
    """The values of ``key`` in use, as one bitmap ``__keys`` per ``__block`` of ``KEYS_PER_BITMAP`` values."""
    at = F.col(_q(key)).cast("long") - lowest
    placed = df.select(F.floor(at / KEYS_PER_BITMAP).alias("__block"), (at % KEYS_PER_BITMAP).alias("__bit"))
    return placed.groupBy("__block").agg(F.bitmap_construct_agg("__bit").alias("__keys"))


def rank_by_bitmaps(df: DataFrame, key: str, lowest: int, bitmaps: DataFrame, name: str) -> DataFrame:
    """Add ``name`` = number of values in ``bitmaps`` up to the row's own; only the bitmaps are moved."""
    earlier = Window.orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = bitmaps.withColumn("__start", F.coalesce(F.sum(F.bitmap_count("__keys")).over(earlier), F.lit(0)))
    at = F.col(_q(key)).cast("long") - lowest
    byte = F.floor(at % KEYS_PER_BITMAP / 8).cast("int")
    before = F.bitmap_count(F.substring("__keys", F.lit(1), byte))
    own = F.conv(F.hex(F.substring("__keys", byte + 1, F.lit(1))), 16, 10).cast("int")
    # The bits of the own byte up to the row's own bit.
    upto = F.bit_count(own.bitwiseAND((F.pow(F.lit(2), at % 8 + 1) - 1).cast("int")))
    return (
        df.withColumn("__block", F.floor(at / KEYS_PER_BITMAP))
        .join(F.broadcast(starts), "__block")
        .withColumn(name, (F.col("__start") + before + upto).cast("long"))
        .drop("__block", "__keys", "__start")
    )


def with_dense_ids(
    df: DataFrame,
    order_by: list[str],
    name: str,
    *,
    unique_key: bool = False,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add ``name`` = 1-based rank of each row in ``order_by`` order, without gaps, nulls first.

    The order columns together must be unique so that the ranking is deterministic. With
    ``unique_key=True`` the table has one order column, an integral one without repeats, and
    unless its values are spread very widely the rows are ranked where they are, without a shuffle.
    """
    lead = F.col(_q(order_by[0]))
    wanted = [F.count(F.lit(1)).alias("n"), F.count(lead).alias("filled")]
    if unique_key:
        wanted += [F.min(lead).alias("lo"), F.max(lead).alias("hi")]
    stats = df.agg(*wanted).first()
    n = stats["n"]
    if len(order_by) == 1 and n - stats["filled"] > 1:
        raise ValueError(f"{n - stats['filled']} rows share a null {order_by[0]}; the order is not unique")
    if unique_key and n and stats["filled"] == n and stats["hi"] - stats["lo"] + 1 == n:
        return df.withColumn(name, (lead - F.lit(stats["lo"]) + F.lit(1)).cast("long"))
    if unique_key and n and stats["filled"] == n and stats["hi"] - stats["lo"] < MAX_BITMAPS * KEYS_PER_BITMAP:
        bitmaps = key_bitmaps(df, order_by[0], stats["lo"])
        if bitmaps.agg(F.sum(F.bitmap_count("__keys"))).first()[0] == n:
            return rank_by_bitmaps(df, order_by[0], stats["lo"], bitmaps, name)
    if n <= rows_per_range:
        return df.withColumn(name, F.row_number().over(Window.orderBy(*map(_q, order_by))).cast("long"))

    stored = store_in_ranges(df, order_by, min(MAX_RANGES, -(-n // rows_per_range)))
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored.groupBy("__range").count().select("__range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("__start"))
    return (
        stored.join(F.broadcast(starts), "__range")
        .withColumn(name, (F.col("__start") + F.col("__place") + 1).cast("long"))
        .drop("__range", "__place", "__start")
    )


def with_batches(
    df: DataFrame, order_by: list[str], size: int, name: str = "batch", *, unique_key: bool = False
) -> DataFrame:
    """Add ``name`` = (rank in ``order_by`` order - 1) div ``size``; the last batch may be short.

    ``unique_key`` is that of ``with_dense_ids``.
    """
    ranked = with_dense_ids(df, order_by, "__rank", unique_key=unique_key)
    return ranked.withColumn(name, F.expr(f"(__rank - 1) div {int(size)}")).drop("__rank")


def renumber_within(
    df: DataFrame, group: list[str], order_by: list[str], name: str
) -> DataFrame:
    """Number rows 1..k inside each group in ``order_by`` order, without gaps."""
    w = Window.partitionBy(*group).orderBy(*order_by)
    return df.withColumn(name, F.row_number().over(w))
