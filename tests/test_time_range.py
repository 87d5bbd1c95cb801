"""Time-range reads from the month layout: same rows as a plain filter, fewer folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from comercia.plans.loads import RECENT_DAYS, sales_by_time_range_job
from comercia.schema import RELATIONAL
from comercia.sources.tables import read_table
from tests.compare import canon_rows


def _headers(spark, tmp_path):
    ts = dt.datetime
    rows = [
        (1, ts(2024, 1, 31, 23, 59, 59), 1, 1, 1, Decimal("1.00")),
        (2, ts(2024, 2, 1, 0, 0, 0), 1, 1, 1, Decimal("2.00")),  # exactly the start: kept
        (3, ts(2024, 2, 15, 12, 0, 0), None, 1, None, None),
        (4, ts(2024, 3, 1, 0, 0, 0), 2, 1, 1, Decimal("4.00")),  # exactly the end: left out
        (5, None, 2, 1, 1, Decimal("5.00")),  # no time: in no range
        (6, ts(2024, 2, 29, 23, 59, 59), 2, 2, 2, Decimal("6.00")),
        (7, ts(2024, 6, 30, 8, 0, 0), 3, 2, 2, Decimal("7.00")),
    ]
    root = str(tmp_path / "data")
    spark.createDataFrame(rows, RELATIONAL["sale_header"]).write.parquet(f"{root}/sale_header.parquet")
    return root


def test_explicit_range_matches_a_plain_filter_and_prunes_months(spark, tmp_path, capsys):
    root = _headers(spark, tmp_path)
    got = sales_by_time_range_job(spark, root, "2024-02-01 00:00:00", "2024-03-01 00:00:00")
    got.explain("formatted")
    plan = capsys.readouterr().out
    pruning = next(ln for ln in plan.splitlines() if ln.startswith("PartitionFilters:"))
    assert "sale_month" in pruning and ">= 2024-02" in pruning and "<= 2024-03" in pruning
    assert sorted(r.sale_id for r in got.collect()) == [2, 3, 6]
    raw = read_table(spark, root, "sale_header")
    want = raw.where(
        (F.col("sale_timestamp") >= F.lit("2024-02-01 00:00:00").cast("timestamp_ntz"))
        & (F.col("sale_timestamp") < F.lit("2024-03-01 00:00:00").cast("timestamp_ntz"))
    )
    assert canon_rows(got.drop("sale_month").collect()) == canon_rows(want.collect())


def test_default_range_is_the_recent_days_up_to_the_latest_sale(spark, tmp_path):
    root = _headers(spark, tmp_path)
    got = sales_by_time_range_job(spark, root)
    latest = dt.datetime(2024, 6, 30, 8, 0, 1)
    start = latest - dt.timedelta(days=RECENT_DAYS)
    raw = [r for r in read_table(spark, root, "sale_header").collect() if r.sale_timestamp is not None]
    want = sorted(r.sale_id for r in raw if start <= r.sale_timestamp < latest)
    assert sorted(r.sale_id for r in got.collect()) == want == [7]
