"""Queries whose result is not fixed by SQL, checked against brute force or a round trip."""

import json
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tallyhouse.plans import jobs
from tallyhouse.sources.tables import read_table

FOLDERS = ("sf0.001", "odd")


def folder(name):
    path = f"{data_root()}/{name}"
    if not os.path.exists(f"{path}/order_items.parquet"):
        pytest.skip(f"no tables in {path}")
    return path


@pytest.mark.parametrize("name", FOLDERS)
def test_revenue_quantiles_are_within_rank_error(spark, name):
    d = folder(name)
    got = {r.Category: r for r in jobs.approx_revenue_quantiles(spark, d).collect()}
    orders = read_table(spark, d, "order_items").where(
        F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull())
    products = read_table(spark, d, "products").where(F.col("ProductID").isNotNull())
    lines = (orders.join(products, orders.product_id == products.ProductID)
             .select("Category", (F.col("quantity").cast("double") * F.col("price_per_unit").cast("double"))
                     .alias("rev")).collect())
    by_cat = defaultdict(list)
    for r in lines:
        by_cat[r.Category].append(r.rev)
    assert set(got) == set(by_cat)
    for cat, values in by_cat.items():
        values.sort()
        n = len(values)
        assert got[cat].lines == n
        for q, est in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("name", FOLDERS)
def test_distinct_products_estimate_bounds(spark, name):
    d = folder(name)
    got = {r.hour_start: r for r in jobs.approx_distinct_products_per_hour(spark, d).collect()}
    exact = {r.hour_start: r for r in jobs.hourly_order_counts(spark, d).collect()}
    orders = read_table(spark, d, "order_items")
    timed_lines = {k: v.lines for k, v in exact.items()}
    null_ids = (jobs.revenue.hourly_order_counts(orders.where(F.col("product_id").isNull()))
                .collect())
    for r in null_ids:
        timed_lines[r.hour_start] -= r.lines
    assert set(got) == {k for k, v in timed_lines.items() if v > 0}
    for hour, row in got.items():
        true = exact[hour].distinct_products
        assert row.lines == timed_lines[hour]
        if true <= 20:
            assert row.distinct_products == true
        else:
            assert abs(row.distinct_products - true) <= 0.05 * true


def test_dynamic_pivot_matches_per_category_sums(spark):
    d = folder("odd")
    wide = jobs.dynamic_category_pivot(spark, d)
    categories = [c for c in wide.columns if c != "hour_start"]
    expected = {r.Category for r in read_table(spark, d, "products").where(F.col("Category").isNotNull())
                .select("Category").distinct().collect()}
    assert set(categories) == expected
    long = jobs.revenue.exact_revenue_by(read_table(spark, d, "order_items"), read_table(spark, d, "products"),
                                         jobs.revenue.hour_start_of(), "hour_start").collect()
    sums = defaultdict(lambda: Decimal("0.00"))
    for r in long:
        if r.Category is not None:
            sums[(r.hour_start, r.Category)] += r.revenue
    hours = {r.hour_start for r in long}
    rows = wide.collect()
    assert {r.hour_start for r in rows} == hours
    for r in rows:
        for c in categories:
            assert r[c] == sums.get((r.hour_start, c), Decimal("0.00"))


def test_published_messages_round_trip(spark):
    d = folder("odd")
    messages = jobs.publish_orders(spark, d).collect()
    orders = read_table(spark, d, "order_items").where(F.col("quantity").isNotNull() & F.col("timestamp").isNotNull())
    prices = {r.ProductID: r.Price for r in jobs.price_map(spark, d).collect()}
    expected = sorted((o.product_id, o.quantity, None if prices[o.product_id] is None else float(prices[o.product_id]),
                       o.timestamp) for o in orders.collect() if o.product_id in prices)
    got = []
    for m in messages:
        assert m.key is None
        obj = json.loads(bytes(m.value).decode("utf-8"))
        assert set(obj) == {"product_id", "quantity", "price_per_unit", "timestamp"}
        got.append((obj["product_id"], obj["quantity"], obj["price_per_unit"], obj["timestamp"]))
    assert sorted(got, key=str) == sorted(expected, key=str)
