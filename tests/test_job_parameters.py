"""Job parameters: category lists, other run times and backfill windows."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from tests.conftest import data_root
from tallyhouse.plans import jobs


@pytest.fixture(scope="module")
def small():
    path = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{path}/order_items.parquet"):
        pytest.skip("no sf0.001 tables")
    return path


def test_report_columns_follow_the_category_list(spark, small, scratch):
    row = jobs.hourly_report(spark, small, categories=("Kitchen", "Books"), warehouse=scratch)
    assert row.columns == ["hour_of_day", "Kitchen", "Books"]
    wide = jobs.category_pivot(spark, small, categories=("Home",))
    assert wide.columns == ["hour_of_day", "Home"]


def test_midnight_run_reports_nothing(spark, small, scratch):
    midnight = datetime(2024, 6, 20, 16, 0, 5, tzinfo=timezone.utc)  # 00:00:05 Shanghai time
    assert jobs.hourly_report(spark, small, as_of=midnight, warehouse=scratch).collect() == []


def test_backfill_window_is_the_union_of_its_hours(spark, small):
    end = datetime(2024, 6, 20, 4, 0, 5, tzinfo=timezone.utc)
    wide = sorted(map(tuple, jobs.calendar_hour_filter(spark, small, as_of=end, hours_back=3).collect()), key=str)
    parts = []
    for k in range(3):
        parts += map(tuple, jobs.calendar_hour_filter(spark, small, as_of=end - timedelta(hours=k)).collect())
    assert wide == sorted(parts, key=str)
