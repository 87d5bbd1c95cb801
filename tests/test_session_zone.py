"""Times keep their digits in any session zone; other JSON text stays text."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from comercia.functions.timestamps import text_timestamp, to_extended_date
from comercia.plans.loads import sales_by_time_range_job
from comercia.sources.exports import json_lines


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_an_hour_skipped_by_the_zone_is_written_as_it_is(new_york):
    times = new_york.sql("SELECT timestamp_ntz'2024-03-10 02:30:00' AS t UNION ALL SELECT timestamp_ntz'2024-03-10 02:30:01.5' UNION ALL SELECT null")
    rows = times.select(to_extended_date(F.col("t")), text_timestamp(F.col("t"))).collect()
    assert [tuple(r) for r in rows] == [
        ('{"$date":"2024-03-10T02:30:00Z"}', "2024-03-10 02:30:00"),
        ('{"$date":"2024-03-10T02:30:01Z"}', "2024-03-10 02:30:01.5"),
        (None, None),
    ]


def test_only_extended_dates_become_objects(spark):
    raw = ['{"$date":"2024-01-02T03:04:05Z"}', '{"a":1}', "2024-01-02 03:04:05"]
    docs = spark.createDataFrame(list(enumerate(raw)), "doc_ord long, timestamp string")
    got = {r.doc_ord: json.loads(r.line)["timestamp"] for r in json_lines(docs, "sales").collect()}
    assert got == {0: {"$date": "2024-01-02T03:04:05Z"}, 1: raw[1], 2: raw[2]}


def test_one_sided_time_ranges_are_kept(spark, small):
    low, high = sales_by_time_range_job(spark, small, start="2023-06-01").agg(F.min("sale_timestamp"), F.max("sale_timestamp")).first()
    assert str(low) < "2023-06-15" and str(high) > "2025-05-01"
    low, high = sales_by_time_range_job(spark, small, end="2024-01-01").agg(F.min("sale_timestamp"), F.max("sale_timestamp")).first()
    assert "2023-10-03" <= str(low) and str(high) < "2024-01-01"
