"""Forecasts keep to the sales they may know, and err no more than a plain yearly mean."""

from __future__ import annotations

import datetime as dt

import pytest

from comercia.plans.forecast import forecast_product_demand, forecast_product_demand_job
from comercia.schema import RELATIONAL
from tests.compare import duckdb_rows

MONDAY = dt.date(2024, 6, 3)

# Units of the four weeks before the last Monday, and each product's mean of the 52 weeks before those.
PAST_WEEKS_SQL = """
WITH l AS (SELECT date_trunc('week', max(sale_timestamp)) AS l FROM sale_header),
s AS (SELECT r.product_id, h.sale_timestamp AS t, r.quantity AS q FROM receipt_line r JOIN sale_header h ON h.sale_id = r.sale_id),
w AS (SELECT l - to_days(7 * CAST(k AS INT)) AS w FROM l, range(1, 5) x(k)),
m AS (SELECT product_id, sum(q) / 52.0 AS m FROM s, l WHERE t >= l - INTERVAL 392 DAY AND t < l - INTERVAL 28 DAY GROUP BY 1)
SELECT p.product_id, CAST(w AS DATE) AS week_start,
       coalesce((SELECT sum(q) FROM s WHERE s.product_id = p.product_id AND t >= w AND t < w + INTERVAL 7 DAY), 0) AS units,
       coalesce(m, 0) AS mean
FROM product_catalog p CROSS JOIN w LEFT JOIN m ON m.product_id = p.product_id
"""


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_past_weeks_and_their_error(spark, data_dir, scale):
    got = {(r.product_id, r.week_start): r for r in forecast_product_demand_job(spark, f"{data_dir}/{scale}").collect()}
    rows = duckdb_rows(f"{data_dir}/{scale}", PAST_WEEKS_SQL)[1]
    assert len(got) == 2 * len(rows) and all(r.forecast >= 0 for r in got.values())
    assert all(got[p, week].units == units for p, week, units, _ in rows)
    plain = sum((float(units) - float(mean)) ** 2 for _, _, units, mean in rows)
    assert sum((r.units - r.forecast) ** 2 for r in got.values() if r.units is not None) <= 1.1 * plain


def sales(spark, weekly):
    """Made-up sales: ``weekly(week)`` units of product 1, for 70 weeks before the Monday; one sale on it."""
    days = [(w, MONDAY + dt.timedelta(weeks=w)) for w in range(-70, 1)]
    headers = [(100 + w, dt.datetime.combine(day, dt.time()), None, None, None, None) for w, day in days]
    lines = [(100 + w, 1, 1, weekly(w), None, None) for w, _ in days] + [(100, 2, None, 9, None, None), (999, 1, 1, 9, None, None)]
    catalog = [(1, "a", None, None), (2, "never sold", None, None)]
    names = {"product_catalog": catalog, "sale_header": headers, "receipt_line": lines}
    return [spark.createDataFrame(rows, RELATIONAL[n]) for n, rows in names.items()]


def test_window_follows_a_change_and_no_later_sales_are_known(spark):
    # Demand rises from 2 to 6 units 20 weeks before the end, so the shortest window predicts best.
    rows = forecast_product_demand(*sales(spark, lambda w: 6 if w >= -20 else 2)).where("product_id = 1").collect()
    assert [r.week_start for r in sorted(rows)] == [MONDAY + dt.timedelta(weeks=w) for w in range(-4, 4)]
    assert {(r.units, r.forecast) for r in rows} == {(6, 6.0), (None, 6.0)}
    # A jump in the four latest weeks doesn't reach the forecasts made before them.
    rows = forecast_product_demand(*sales(spark, lambda w: 50 if w >= -4 else 2)).where("product_id = 1").collect()
    assert {(r.units, r.forecast) for r in rows if r.units is not None} == {(50, 2.0)}
    assert all(r.forecast > 2 for r in rows if r.units is None)


def test_unsold_products_and_no_sales(spark):
    catalog, headers, lines = sales(spark, lambda w: None)
    rows = forecast_product_demand(catalog, headers, lines).collect()
    assert len(rows) == 16 and {(r.units, r.forecast) for r in rows} == {(0, 0.0), (None, 0.0)}
    assert forecast_product_demand(catalog, headers.where("false"), lines).count() == 0
