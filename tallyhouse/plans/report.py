"""The hourly category report, as scheduled and in its corrected, dated form.

The scheduled report, for a run at ``as_of``, takes every order whose local
hour of day is the zone's hour of ``as_of`` minus one -- on any date -- sums
revenue per category, day of month and hour, and keeps per category the best
day's total.  The dated report instead sums one calendar hour exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.money import exact_revenue
from tallyhouse.functions.timeparse import (
    instant_to_local, last_complete_hour_start, zoned_hour_before)
from tallyhouse.operators.hours import calendar_hour_filter, stage_hour_orders
from tallyhouse.operators.revenue import (
    _category_cells, _join_categories, category_pivot, category_revenue,
    category_revenue_staged)
from tallyhouse.functions.money import line_revenue_sql
from tallyhouse.operators.revenue import CATEGORY_PIVOT_SQL, DATED_CATEGORY_REPORT_SQL, EXACT_ORDERS_SQL
from tallyhouse.schemas import DEFAULT_CATEGORIES, DEFAULT_ZONE, MONEY
from tallyhouse.sql_text import (
    LOCAL_TIME, exact_cells, max_case_cells, target_hour_sql, window_start_sql)


def hourly_report(orders: DataFrame, products: DataFrame, as_of,
                  zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """One scheduled run's report row: the previous hour of day, best day per category.

    Empty when no order joins, which is always the case in the local midnight hour.
    """
    staged = stage_hour_orders(orders, as_of, zone)
    return category_pivot(category_revenue_staged(staged, products), categories)


def report_for_runs(runs: DataFrame, orders: DataFrame, products: DataFrame,
                    zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Replay every successful run: one report row per run, over the whole order table.

    A run's row depends only on its target hour of day, so the wide report is
    built once for all 24 hours and each run is joined to its hour; the hour
    table has at most 24 rows and is broadcast.
    """
    by_hour = F.broadcast(category_pivot(category_revenue(orders, products), categories))
    targets = (runs.where((F.col("state") == "success") & F.col("started_at").isNotNull())
               .select("run_id", (F.hour(instant_to_local("started_at", zone)) - 1).alias("hour_of_day")))
    return (targets.join(by_hour, "hour_of_day", "inner")
            .select("run_id", "hour_of_day", *categories))


def corrected_hourly_report(orders: DataFrame, products: DataFrame, as_of,
                            zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact revenue per category for the last complete local calendar hour before ``as_of``.

    One row keyed by ``hour_start``, or none when no order of that hour joins.
    """
    window = calendar_hour_filter(orders, as_of, zone, 1)
    priced = (window.where(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
                           & F.col("product_id").isNotNull())
              .withColumn("revenue", exact_revenue()))
    per_product = priced.groupBy("product_id").agg(F.sum("revenue").alias("revenue"))
    joined = _join_categories(per_product, products)
    start = last_complete_hour_start(as_of, zone, 1).alias("hour_start")
    return joined.groupBy(start).agg(*_category_cells(categories))


def report_drift(runs: DataFrame, orders: DataFrame, products: DataFrame,
                 zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """How far each scheduled run's cells are from the exact revenue of the hour it meant.

    Per successful run whose scheduled report produced a row, and per listed
    category: ``reported`` (the scheduled cell: best day of the previous hour
    of day), ``exact`` (the exact revenue of the calendar hour before the
    scheduled hour, 0 when none) and ``drift = reported - exact``.

    Both reports come from per-(product, dated hour) sums of the orders, double
    for one and exact for the other, each with its own scan of the columns it
    needs.  The 24-row hour table is broadcast.
    """
    from tallyhouse.functions.money import line_revenue
    from tallyhouse.functions.timeparse import with_local_time
    from tallyhouse.operators.revenue import hour_start_of, wide_exact_report

    timed = with_local_time(orders).where(F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
    priced = F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
    per_product = (timed.groupBy("product_id", hour_start_of().alias("hour_start"))
                   .agg(F.sum(line_revenue()).alias("rev_double"),
                        F.sum(F.when(priced, exact_revenue())).alias("rev_exact"),
                        F.count(F.when(priced, 1)).alias("n_exact")))
    joined = _join_categories(per_product, products)
    long = (joined.groupBy("Category", F.dayofmonth("hour_start").alias("day_of_month"),
                           F.hour("hour_start").alias("hour_of_day"))
            .agg(F.sum("rev_double").cast("float").alias("Total_Revenue")))
    by_hour = F.broadcast(category_pivot(long, categories))
    exact_rows = (joined.where(F.col("n_exact") > 0)
                  .select("hour_start", "Category", F.col("rev_exact").alias("revenue")))
    dated = wide_exact_report(exact_rows, "hour_start", categories)
    one_hour = F.expr("INTERVAL 1 HOUR")
    targets = (runs.where((F.col("state") == "success") & F.col("started_at").isNotNull())
               .select("run_id",
                       (F.hour(instant_to_local("started_at", zone)) - 1).alias("hour_of_day"),
                       (instant_to_local("logical_time", zone) - one_hour).alias("hour_start")))
    reported = targets.join(by_hour, "hour_of_day", "inner")
    exact_cols = dated.select("hour_start", *[F.col(c).alias(f"__exact_{c}") for c in categories])
    joined_runs = reported.join(exact_cols, "hour_start", "left")
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("Category"), F.col(c).alias("reported"),
                 F.coalesce(F.col(f"__exact_{c}"), F.lit(0).cast(MONEY)).alias("exact"))
        for c in categories]))
    long_cells = joined_runs.select("run_id", cells.alias("cell")).select("run_id", "cell.*")
    return long_cells.withColumn("drift", F.col("reported").cast("double") - F.col("exact").cast("double"))


# Result SQL (DuckDB) for the default run: 18:00:05 Shanghai time on 15 June 2024.

HOURLY_REPORT_SQL = f"""
WITH t AS (SELECT *, {LOCAL_TIME} AS event_time FROM order_items),
long AS (
  SELECT p.Category, CAST(SUM({line_revenue_sql('t.quantity', 't.price_per_unit')}) AS FLOAT) AS Total_Revenue,
    day(t.event_time) AS day_of_month, hour(t.event_time) AS hour_of_day
  FROM t JOIN products p ON p.ProductID = t.product_id
  WHERE hour(t.event_time) = {target_hour_sql()}
  GROUP BY p.Category, day(t.event_time), hour(t.event_time))
SELECT CAST(hour_of_day AS INTEGER) AS hour_of_day,
  {max_case_cells()}
FROM long GROUP BY hour_of_day
"""

REPORT_BACKFILL_SQL = f"""
WITH by_hour AS ({CATEGORY_PIVOT_SQL})
SELECT r.run_id, b.*
FROM report_runs r
JOIN by_hour b ON b.hour_of_day = hour(timezone('{DEFAULT_ZONE}', r.started_at)) - 1
WHERE r.state = 'success' AND r.started_at IS NOT NULL
"""

REPORT_UPSERT_SQL = f"""
SELECT hour_of_day, Kitchen, Sports, Tools, Fashion, Widgets, Electronics, Gadgets, Home, Office
FROM hourly_sales_data WHERE hour_of_day <> {target_hour_sql()}
UNION ALL
SELECT * FROM ({HOURLY_REPORT_SQL})
"""

CORRECTED_HOURLY_REPORT_SQL = f"""
WITH w AS (
  SELECT * FROM ({EXACT_ORDERS_SQL})
  WHERE event_time >= {window_start_sql()} AND event_time < {window_start_sql()} + INTERVAL 1 HOUR),
j AS (SELECT p.Category, w.revenue FROM w JOIN products p ON p.ProductID = w.product_id)
SELECT CAST({window_start_sql()} AS TIMESTAMP) AS hour_start,
  {exact_cells()}
FROM j HAVING COUNT(*) > 0
"""

REPORT_DRIFT_SQL = f"""
WITH by_hour AS ({CATEGORY_PIVOT_SQL}),
dated AS ({DATED_CATEGORY_REPORT_SQL}),
t AS (SELECT run_id, hour(timezone('{DEFAULT_ZONE}', started_at)) - 1 AS hour_of_day,
        timezone('{DEFAULT_ZONE}', logical_time) - INTERVAL 1 HOUR AS hour_start
      FROM report_runs WHERE state = 'success' AND started_at IS NOT NULL),
j AS (SELECT t.run_id, {", ".join(f'b."{c}" AS "r_{c}", d."{c}" AS "e_{c}"' for c in DEFAULT_CATEGORIES)}
      FROM t JOIN by_hour b ON b.hour_of_day = t.hour_of_day LEFT JOIN dated d ON d.hour_start = t.hour_start)
{" UNION ALL ".join(
    f"""SELECT run_id, '{c}' AS Category, "r_{c}" AS reported,
  CAST(COALESCE("e_{c}", 0) AS DECIMAL(38,2)) AS exact,
  CAST("r_{c}" AS DOUBLE) - CAST(COALESCE("e_{c}", 0) AS DOUBLE) AS drift FROM j"""
    for c in DEFAULT_CATEGORIES)}
"""
