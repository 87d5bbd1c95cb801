"""Weekly demand of each product: a forecast for the coming weeks, and how well it would have done."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from comercia.sources.tables import read_table

HORIZON = 4
WINDOWS = [13, 26, 52]


def _week(timestamp: str) -> Column:
    """The Monday of a time's week."""
    return F.trunc(F.to_date(timestamp), "week")


def forecast_product_demand(product_catalog: DataFrame, sale_header: DataFrame, receipt_line: DataFrame) -> DataFrame:
    """``product_id, week_start, units, forecast`` for four past and four coming weeks of each product.

    A forecast is the product's mean weekly units over the latest 13, 26 or 52 weeks. Which of
    them is learned: the one that would have predicted the four weeks before best, by squared
    error over all products. Forecasts of past weeks know only the sales before those weeks,
    so their errors are those to expect. Weeks before the first sale of all don't count as
    weeks without demand. Without any sale time there are no weeks, and no rows.
    """
    first, last = sale_header.agg(F.min(_week("sale_timestamp")), F.max(_week("sale_timestamp"))).first()
    if last is None:
        return product_catalog.where("false").select(
            "product_id", F.lit(None).cast("date").alias("week_start"), F.lit(0).cast("long").alias("units"), F.lit(0.0).alias("forecast")
        )
    age = (last - first).days // 7  # full weeks on record
    reach = max(WINDOWS) + 2 * HORIZON
    # Week -1 is the last full one. Lines are added up by week before anything else happens to them.
    weekly = (
        sale_header.select("sale_id", (F.datediff(_week("sale_timestamp"), F.lit(last)) / 7).cast("int").alias("week"))
        .where(F.col("week").between(-reach, -1))
        .join(receipt_line.where("product_id is not null").select("sale_id", "product_id", "quantity"), "sale_id")
        .groupBy("product_id", "week")
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"))
    )

    def units_between(start: int, end: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("week").between(start, end - 1), F.col("units"))), F.lit(0)).cast("long")

    # What was known at each week that a forecast, or a trial of one, starts from.
    starts = [0, -HORIZON, -2 * HORIZON]
    mean = {
        (s, w): (units_between(s - w, s) / F.lit(float(max(1, min(w, age + s))))).alias(f"mean_{-s}_{w}") for s in starts for w in WINDOWS
    }
    past = [units_between(-k, -k + 1).alias(f"units_{k}") for k in range(1, 2 * HORIZON + 1)]
    products = product_catalog.select("product_id").join(weekly.groupBy("product_id").agg(*mean.values(), *past), "product_id", "left").na.fill(0)

    def error(start: int, window: int) -> Column:
        misses = [F.col(f"units_{k}") - F.col(f"mean_{-start}_{window}") for k in range(-start - HORIZON + 1, -start + 1)]
        return F.sum(sum(m * m for m in misses))

    trials = {s: [error(s - HORIZON, w).alias(f"error_{-s}_{w}") for w in WINDOWS] for s in starts[:2]}
    errors = products.agg(*[e for s in trials for e in trials[s]]).first()
    best = {s: max(WINDOWS, key=lambda w: (-(errors[f"error_{-s}_{w}"] or 0.0), w)) for s in trials}
    weeks = [
        F.struct(
            F.date_add(F.lit(last), 7 * week).alias("week_start"),
            (F.col(f"units_{-week}") if week < 0 else F.lit(None)).cast("long").alias("units"),
            F.col(f"mean_{HORIZON if week < 0 else 0}_{best[-HORIZON if week < 0 else 0]}").alias("forecast"),
        )
        for week in range(-HORIZON, HORIZON)
    ]
    return products.select("product_id", F.inline(F.array(*weeks)))


def forecast_product_demand_job(spark, root: str) -> DataFrame:
    """Expected units of all products, week by week."""
    return forecast_product_demand(*[read_table(spark, root, n) for n in ("product_catalog", "sale_header", "receipt_line")])
