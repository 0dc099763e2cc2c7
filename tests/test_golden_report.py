"""Worked cases of the hourly report, scheduled and corrected, on a hand-built catalog.

The catalog and orders below are made up for the test.  Prices are exact in
binary, so totals compare without tolerance.
"""

from decimal import Decimal

import pytest
from pyspark.sql import Row

from pyspark.sql import functions as F

from tallyhouse.operators.hours import stage_hour_orders
from tallyhouse.operators.revenue import category_revenue_staged
from tallyhouse.plans import report
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.schemas import ORDER_SCHEMA, PRODUCT_SCHEMA

CATALOG = [
    (1, "Kettle", "Steel, 1.7 l", Decimal("20.00"), "Kitchen"),
    (2, "Pan", 'The "daily" pan', Decimal("12.50"), "Kitchen"),
    (3, "Ball", None, Decimal("8.25"), "Sports"),
    (4, "Saw", "Hand saw", Decimal("30.00"), "Tools"),
    (5, "Atlas", "Road atlas", Decimal("15.00"), "Books"),
]

ORDERS = [
    (1, 2, 20.0, "2024-06-14-17-00-00"),   # first second of the hour, earlier day
    (2, 1, 12.5, "2024-06-14-17-59-59"),   # last second of the hour
    (3, 4, 8.25, "2024-06-14-17-30-00"),   # Sports on its weaker day
    (1, 1, 20.0, "2024-05-14-17-15-00"),   # same day of month, another month
    (1, 1, 20.0, "2024-06-15-17-10-00"),   # Kitchen on its weaker day
    (3, 5, 8.0, "2024-06-15-17-20-00"),    # event price differs from the catalog
    (99, 1, 5.0, "2024-06-15-17-40-00"),   # unknown product
    (5, 1, 15.0, "2024-06-15-17-45-00"),   # unlisted category
    (4, -1, 30.0, "2024-06-15-17-50-00"),  # negative total
    (1, 1, 20.0, "2024-06-15-18-00-00"),   # first second of the next hour
    (4, 1, 30.0, "2024-06-15-23-30-00"),   # hour 23
    (None, None, None, None),              # what a malformed message becomes
]


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame(CATALOG, PRODUCT_SCHEMA)


@pytest.fixture
def orders(spark):
    return spark.createDataFrame(ORDERS, ORDER_SCHEMA)


def kst(spark_time: str) -> str:
    """Shanghai wall-clock text to a UTC instant (Shanghai is UTC+8 all year)."""
    from datetime import datetime, timedelta, timezone
    local = datetime.fromisoformat(spark_time)
    return (local - timedelta(hours=8)).replace(tzinfo=timezone.utc).isoformat()


def test_long_revenue_of_hour_17(spark, orders, catalog):
    staged = stage_hour_orders(orders, kst("2024-06-15 18:00:05"))
    got = {(r.Category, r.Total_Revenue, r.day_of_month, r.hour_of_day)
           for r in category_revenue_staged(staged, catalog).collect()}
    assert got == {("Books", 15.0, 15, 17), ("Kitchen", 72.5, 14, 17), ("Kitchen", 20.0, 15, 17),
                   ("Sports", 33.0, 14, 17), ("Sports", 40.0, 15, 17), ("Tools", -30.0, 15, 17)}


@pytest.mark.parametrize("local_as_of, expected", [
    ("2024-06-15 18:00:05", (17, 72.5, 40.0, 0.0)),
    ("2024-06-15 19:00:05", (18, 20.0, 0.0, 0.0)),
    ("2024-06-16 00:00:05", None),
    ("2024-06-15 04:00:05", None),
])
def test_scheduled_report(spark, orders, catalog, local_as_of, expected):
    rows = report.hourly_report(orders, catalog, kst(local_as_of)).collect()
    if expected is None:
        assert rows == []
    else:
        (row,) = rows
        assert (row.hour_of_day, row.Kitchen, row.Sports, row.Tools) == expected
        assert all(row[c] == 0.0 for c in ("Fashion", "Widgets", "Electronics", "Gadgets", "Home", "Office"))


@pytest.mark.parametrize("local_as_of, expected", [
    ("2024-06-15 18:00:05", ("2024-06-15 17:00:00", "20.00", "40.00", "-30.00")),
    ("2024-06-15 19:00:05", ("2024-06-15 18:00:00", "20.00", "0.00", "0.00")),
    ("2024-06-16 00:00:05", ("2024-06-15 23:00:00", "0.00", "0.00", "30.00")),
    ("2024-06-15 04:00:05", None),
])
def test_corrected_report(spark, orders, catalog, local_as_of, expected):
    rows = report.corrected_hourly_report(orders, catalog, kst(local_as_of)).collect()
    if expected is None:
        assert rows == []
    else:
        (row,) = rows
        assert (str(row.hour_start), str(row.Kitchen), str(row.Sports), str(row.Tools)) == expected


def test_report_for_runs_uses_each_runs_hour(spark, orders, catalog):
    from datetime import datetime, timezone
    runs = spark.createDataFrame([
        Row(run_id=1, logical_time=datetime(2024, 6, 15, 10, tzinfo=timezone.utc),
            started_at=datetime(2024, 6, 15, 10, 0, 5, tzinfo=timezone.utc), state="success"),
        Row(run_id=2, logical_time=datetime(2024, 6, 15, 16, tzinfo=timezone.utc),
            started_at=datetime(2024, 6, 15, 16, 0, 5, tzinfo=timezone.utc), state="success"),
        Row(run_id=3, logical_time=datetime(2024, 6, 15, 11, tzinfo=timezone.utc),
            started_at=None, state="skipped"),
    ])
    got = {(r.run_id, r.hour_of_day, r.Kitchen) for r in report.report_for_runs(runs, orders, catalog).collect()}
    assert got == {(1, 17, 72.5)}


def test_rerun_replaces_the_hour(spark, orders, catalog, scratch):
    history = spark.createDataFrame(
        [(17, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0), (17, 1.0, 1.0, 1.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0),
         (5, 2.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0)],
        "hour_of_day int, Kitchen float, Sports float, Tools float, Fashion float, Widgets float, "
        "Electronics float, Gadgets float, Home float, Office float")
    table = VersionedTable(spark, scratch)
    table.replace(history)
    for _ in range(2):
        table.replace_where(F.col("hour_of_day") == 17, report.hourly_report(orders, catalog, kst("2024-06-15 18:00:05")))
        got = sorted((r.hour_of_day, r.Kitchen) for r in table.read().collect())
        assert got == [(5, 2.0), (17, 72.5)]
