"""Plan shape: broadcast catalog joins, pre-aggregation before joins, no Python in the plan."""

import contextlib
import io
import os
import re

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tallyhouse.operators.catalog import catalog_join
from tallyhouse.operators.revenue import category_revenue, dated_category_report
from tallyhouse.plans import jobs, report
from tallyhouse.schemas import DEFAULT_AS_OF
from tallyhouse.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark):
    path = f"{data_root()}/sf0.001"
    if not os.path.exists(f"{path}/order_items.parquet"):
        pytest.skip("no sf0.001 tables")
    return read_table(spark, path, "order_items"), read_table(spark, path, "products")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_catalog_join_broadcasts_the_catalog(tables):
    orders, products = tables
    plan = plan_text(catalog_join(orders, products))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_orders_are_aggregated_before_the_join(tables):
    orders, products = tables
    plan = plan_text(category_revenue(orders, products))
    # partial aggregate of orders, then the join, then the final aggregate
    join_at = plan.index("BroadcastHashJoin")
    assert "HashAggregate" in plan[join_at:]
    assert "HashAggregate" in plan[:join_at]


def test_no_python_in_any_report_plan(tables):
    orders, products = tables
    for df in (report.hourly_report(orders, products, DEFAULT_AS_OF),
               dated_category_report(orders, products),
               report.corrected_hourly_report(orders, products, DEFAULT_AS_OF)):
        plan = plan_text(df)
        assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(tables):
    orders, products = tables
    plan = plan_text(report.hourly_report(orders, products, DEFAULT_AS_OF))
    assert "ReadSchema: struct<product_id:int,quantity:int,price_per_unit:float,timestamp:string>" in plan
    assert "ReadSchema: struct<ProductID:int,Category:string>" in plan
    assert "PushedFilters: [IsNotNull(ProductID)]" in plan


def test_result_does_not_depend_on_partitioning(tables):
    orders, products = tables
    a = sorted(map(tuple, category_revenue(orders, products).collect()), key=str)
    b = sorted(map(tuple, category_revenue(orders.repartition(13, F.rand(5)), products).collect()), key=str)
    assert [r[0] for r in a] == [r[0] for r in b]
    assert all(abs((x[1] or 0) - (y[1] or 0)) <= 1e-3 * max(1.0, abs(x[1] or 0)) for x, y in zip(a, b))


def test_hour_partitioned_orders_are_pruned(spark, tables, scratch):
    from tallyhouse.functions.timeparse import local_event_time

    orders, products = tables
    local = local_event_time("timestamp")
    laid_out = f"{scratch}/by_hour"
    (orders.select("*", F.to_date(local).alias("event_date"), F.hour(local).alias("event_hour"))
     .write.partitionBy("event_date", "event_hour").parquet(laid_out))
    by_hour = spark.read.parquet(laid_out)
    pruned = report.hourly_report(by_hour, products, DEFAULT_AS_OF)
    assert "PartitionFilters: [isnotnull(event_hour" in plan_text(pruned)
    assert sorted(map(tuple, pruned.collect())) == \
        sorted(map(tuple, report.hourly_report(orders, products, DEFAULT_AS_OF).collect()))
    window = report.corrected_hourly_report(by_hour, products, DEFAULT_AS_OF)
    assert "PartitionFilters: [isnotnull(event_date" in plan_text(window)
    assert window.collect() == report.corrected_hourly_report(orders, products, DEFAULT_AS_OF).collect()


@pytest.mark.parametrize("job, table", [(jobs.price_drift, "order_items"), (jobs.offset_gaps, "order_messages")])
def test_the_large_table_is_read_once(spark, tables, job, table):
    result = job(spark, f"{data_root()}/sf0.001")
    result.collect()  # shows in the final plan which scans and shuffles are shared
    plan = result._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert len([line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]) == 1


def test_reconciled_orders_are_dealt_once_and_then_counted(spark, tables):
    # Counting each file's orders first would hold all of them in memory, as most differ.
    plan = plan_text(jobs.landing_reconciliation(spark, f"{data_root()}/sf0.001"))
    assert re.findall("HashAggregate|Exchange", plan[:plan.index("Union")]) == ["HashAggregate", "HashAggregate", "Exchange"]
