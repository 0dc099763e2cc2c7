"""Properties of the corrected report and the writes around reruns."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tallyhouse.functions.money import exact_revenue
from tallyhouse.operators.hours import calendar_hour_filter
from tallyhouse.operators.revenue import dated_category_report
from tallyhouse.plans import jobs
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.schemas import DEFAULT_CATEGORIES
from tallyhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def small(spark):
    path = f"{data_root()}/odd"
    if not os.path.exists(f"{path}/order_items.parquet"):
        pytest.skip("no odd tables")
    return path


def test_consecutive_windows_cover_each_order_once(spark, small):
    orders = read_table(spark, small, "order_items").withColumn("row_id", F.monotonically_increasing_id())
    start = datetime(2024, 6, 14, 16, 0, 5, tzinfo=timezone.utc)  # 00:00:05 Shanghai time
    hours = 30
    seen = []
    for k in range(hours):
        seen += [r.row_id for r in calendar_hour_filter(orders, start + timedelta(hours=k)).select("row_id").collect()]
    wide = calendar_hour_filter(orders, start + timedelta(hours=hours - 1), hours=hours)
    assert len(seen) == len(set(seen))
    assert sorted(seen) == sorted(r.row_id for r in wide.select("row_id").collect())


def test_dated_cells_add_up_to_joined_listed_revenue(spark, small):
    orders, products = read_table(spark, small, "order_items"), read_table(spark, small, "products")
    report = dated_category_report(orders, products)
    cells = report.agg(*[F.sum(c).alias(c) for c in DEFAULT_CATEGORIES]).first()
    listed = products.where(F.col("Category").isin(*DEFAULT_CATEGORIES))
    from tallyhouse.functions.timeparse import local_event_time
    joined = (orders.where(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
                           & local_event_time("timestamp").isNotNull())
              .join(listed, F.col("product_id") == F.col("ProductID")))
    total = joined.agg(F.sum(exact_revenue()).alias("t")).first()["t"]
    assert sum(cells[c] for c in DEFAULT_CATEGORIES) == total


def test_reruns_append_twice_but_replace_once(spark, small, scratch):
    for _ in range(2):
        jobs.hourly_report(spark, small, warehouse=scratch).collect()
        jobs.corrected_hourly_report(spark, small, warehouse=scratch).collect()
    appended = VersionedTable(spark, f"{scratch}/hourly_sales_data").read().collect()
    assert len(appended) == 2 and appended[0] == appended[1]
    dated = spark.read.parquet(f"{scratch}/dated_hourly_sales").collect()
    assert len(dated) == 1


def test_upsert_twice_gives_the_same_table(spark, small, scratch):
    first = sorted(map(tuple, jobs.report_upsert(spark, small, warehouse=scratch).collect()), key=str)
    table_once = sorted(map(tuple, VersionedTable(spark, f"{scratch}/hourly_sales_data").read()
                            .select("hour_of_day", *DEFAULT_CATEGORIES).collect()), key=str)
    jobs.report_upsert(spark, small, warehouse=scratch).collect()
    table_twice = sorted(map(tuple, VersionedTable(spark, f"{scratch}/hourly_sales_data").read()
                             .select("hour_of_day", *DEFAULT_CATEGORIES).collect()), key=str)
    assert table_once == table_twice == first
