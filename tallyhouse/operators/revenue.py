"""Revenue aggregations and report pivots.

Orders are always aggregated per product (and time bucket) *before* the
catalog join: the partial aggregate runs map-side, so a product that carries
a large share of all orders shrinks to one row per bucket before any shuffle,
and the join sees a table the size of the catalog, not of the order history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import (
    exact_revenue, exact_revenue_sql, line_revenue, line_revenue_sql, money_sum,
    to_report_float, zero_money)
from tallyhouse.functions.timeparse import with_local_time
from tallyhouse.operators.catalog import catalog_side
from tallyhouse.schemas import DEFAULT_CATEGORIES, MONEY
from tallyhouse.sql_text import LOCAL_TIME, category_list_sql, exact_cells, max_case_cells


def _timed(orders: DataFrame) -> DataFrame:
    if "event_time" in orders.columns:
        return orders
    return with_local_time(orders)


def _join_categories(per_product: DataFrame, products: DataFrame) -> DataFrame:
    side = catalog_side(products, "Category")
    joined = per_product.join(side, per_product["product_id"] == side["ProductID"], "inner")
    return joined.drop("ProductID")


# ---------------------------------------------------------------------------
# The scheduled report: FLOAT totals per category, day of month and hour.


def category_revenue_staged(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Long revenue table from staged orders (``day_of_month`` and ``hour_of_day`` set).

    Per (Category, day_of_month, hour_of_day): the sum of quantity ×
    price_per_unit in double (NULL terms skipped, all-NULL gives NULL),
    rounded to FLOAT.  Each catalog listing of an id counts once.
    """
    per_product = (staged.where(F.col("product_id").isNotNull())
                   .groupBy("product_id", "day_of_month", "hour_of_day")
                   .agg(F.sum(line_revenue()).alias("revenue")))
    joined = _join_categories(per_product, products)
    return (joined.groupBy("Category", "day_of_month", "hour_of_day")
            .agg(to_report_float(F.sum("revenue")).alias("Total_Revenue"))
            .select("Category", "Total_Revenue", "day_of_month", "hour_of_day"))


def category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Long revenue table over the whole order history.

    Days of different months share a day_of_month and are added together;
    orders with a NULL or unreadable time drop out.
    """
    timed = _timed(orders).where(F.col("event_time").isNotNull())
    staged = (timed.withColumn("day_of_month", F.dayofmonth("event_time"))
              .withColumn("hour_of_day", F.hour("event_time")))
    return category_revenue_staged(staged, products)


def category_pivot(long_revenue: DataFrame, categories=DEFAULT_CATEGORIES, by=("hour_of_day",)) -> DataFrame:
    """Wide report: one row per hour, or other ``by`` columns, per category the MAX over that hour's groups.

    Each group contributes its total to its own category's column and 0 to the
    others, so a negative total is hidden by any other group of the hour and
    categories outside the list add only zeros.  Conditional aggregates are
    used instead of ``pivot`` to keep exactly these semantics.
    """
    zero = F.lit(0).cast("float")
    cells = [F.max(F.when(F.col("Category") == c, F.col("Total_Revenue")).otherwise(zero)).alias(c)
             for c in categories]
    return long_revenue.groupBy(*by).agg(*cells)


# ---------------------------------------------------------------------------
# Exact dated reports: DECIMAL sums with the unit price rounded to cents.


def _exact_orders(orders: DataFrame) -> DataFrame:
    timed = _timed(orders)
    return (timed.where(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
                        & F.col("event_time").isNotNull() & F.col("product_id").isNotNull())
            .withColumn("revenue", exact_revenue()))


def _category_cells(categories, value="revenue", zero=None):
    zero = zero_money() if zero is None else zero
    return [F.coalesce(F.sum(F.when(F.col("Category") == c, F.col(value))), zero).cast(MONEY).alias(c)
            for c in categories]


def exact_revenue_by(orders: DataFrame, products: DataFrame, bucket, name: str) -> DataFrame:
    """Exact revenue, units and lines per (bucket, Category) of joined orders."""
    per_product = (_exact_orders(orders)
                   .groupBy("product_id", bucket.alias(name))
                   .agg(F.sum("revenue").alias("revenue"),
                        F.sum(F.col("quantity").cast("bigint")).alias("units"),
                        F.count(F.lit(1)).alias("lines")))
    joined = _join_categories(per_product, products)
    return (joined.groupBy(name, "Category")
            .agg(money_sum("revenue").alias("revenue"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.sum("lines").cast("bigint").alias("lines")))


def wide_exact_report(per_bucket: DataFrame, name: str, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Pivot per-(bucket, Category) exact revenue into one row per bucket."""
    return per_bucket.groupBy(name).agg(*_category_cells(categories))


def hour_start_of(event_time="event_time"):
    return F.date_trunc("hour", F.col(event_time)).cast("timestamp_ntz")


def dated_category_report(orders: DataFrame, products: DataFrame,
                          categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact revenue per listed category for every dated local hour with a joined order."""
    per_bucket = exact_revenue_by(orders, products, hour_start_of(), "hour_start")
    return wide_exact_report(per_bucket, "hour_start", categories)


def hour_of_day_totals(orders: DataFrame, products: DataFrame,
                       categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact revenue per listed category for each hour of day 0-23, over all dates."""
    per_bucket = exact_revenue_by(orders, products, F.hour("event_time"), "hour_of_day")
    return wide_exact_report(per_bucket, "hour_of_day", categories)


def daily_category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Exact revenue, units and order lines per local date and catalog category."""
    return (exact_revenue_by(orders, products, F.to_date("event_time"), "order_date")
            .select("order_date", "Category", "revenue", "units", "lines"))


def unlisted_category_revenue(orders: DataFrame, products: DataFrame,
                              categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Revenue per dated hour and category that falls outside the report's columns.

    Case and space variants (``kitchen``, ``Home ``) and NULL categories count as unlisted.
    """
    per_bucket = exact_revenue_by(orders, products, hour_start_of(), "hour_start")
    unlisted = F.col("Category").isNull() | ~F.col("Category").isin(*categories)
    return per_bucket.where(unlisted).select("hour_start", "Category", "revenue", "lines")


def revenue_against_usual(orders: DataFrame, products: DataFrame, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact ``revenue`` of each dated hour and listed category, and ``usual``, the median of that hour of day over all days.

    Days are the dates with an order of a listed category.  Each has all 24 hours
    and all categories, also those without sales, which count as 0 in the median.
    """
    hourly = exact_revenue_by(orders, products, hour_start_of(), "hour_start").where(F.col("Category").isin(*categories))
    # A day has at most one entry for each hour and category.
    sold = F.map_from_entries(F.collect_list(F.struct(F.struct(F.hour("hour_start").alias("hour"), "Category"), "revenue")))
    days = hourly.groupBy(F.date_trunc("day", "hour_start").cast("timestamp_ntz").alias("day")).agg(sold.alias("sold"))
    grid = days.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn(
        "Category", F.explode(F.array(*[F.lit(c) for c in categories])))
    revenue = F.coalesce(F.try_element_at("sold", F.struct("hour", "Category")), zero_money()).cast(MONEY)
    usual = F.median("revenue").over(Window.partitionBy("hour", "Category"))  # one row for each day
    return grid.withColumn("revenue", revenue).select(
        (F.col("day") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("hour_start"), "Category", "revenue", usual.cast("double").alias("usual"))


def dynamic_category_pivot(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Dated hourly report with one exact revenue column per catalog category.

    The columns are the catalog's distinct non-NULL categories, exactly as
    written and sorted.  Tables take no two names that differ only in case, so
    the second and later of such categories get a number, as ``kitchen (2)``.
    The names become the result's schema, so they are read on the driver.
    """
    names = products.where(F.col("Category").isNotNull()).select("Category").distinct().collect()
    categories = sorted(r["Category"] for r in names)
    per_bucket = exact_revenue_by(orders, products, hour_start_of(), "hour_start")
    columns, taken = [], {"hour_start"}
    for category in categories:
        name, number = category, 2
        while name.lower() in taken:
            name, number = f"{category} ({number})", number + 1
        taken.add(name.lower())
        columns.append(name)
    return wide_exact_report(per_bucket, "hour_start", categories).toDF("hour_start", *columns)


def hourly_order_counts(orders: DataFrame) -> DataFrame:
    """Per dated local hour: order lines, units and the exact number of distinct products.

    Distinct products are counted from (hour, product) pairs reduced map-side,
    so a hot product adds one pair per hour and task, not one per order.
    """
    timed = _timed(orders).where(F.col("event_time").isNotNull())
    per_product = (timed.groupBy(hour_start_of().alias("hour_start"), "product_id")
                   .agg(F.count(F.lit(1)).alias("lines"),
                        F.sum(F.col("quantity").cast("bigint")).alias("units")))
    return (per_product.groupBy("hour_start")
            .agg(F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("units").cast("bigint").alias("units"),
                 F.count("product_id").alias("distinct_products")))


def category_share_by_day(orders: DataFrame, products: DataFrame,
                          categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Each listed category's exact revenue per local date and its share of the day's revenue.

    The day's revenue counts every joined order, listed category or not; the
    share is a DOUBLE (NULL when the day's revenue is 0).  Day totals are a
    window over the small per-(date, category) table, which holds at most one
    row per category and day, so no second pass over the orders is needed.
    """
    per_day = exact_revenue_by(orders, products, F.to_date("event_time"), "order_date")
    day_total = F.sum("revenue").over(Window.partitionBy("order_date")).cast(MONEY)
    with_total = per_day.select("order_date", "Category", "revenue", day_total.alias("day_revenue"))
    share = F.when(F.col("day_revenue") != 0,
                   F.col("revenue").cast("double") / F.col("day_revenue").cast("double"))
    return (with_total.where(F.col("Category").isin(*categories))
            .select("order_date", "Category", "revenue", "day_revenue", share.alias("share")))


def product_revenue_top_k(orders: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The k listed products with the highest exact revenue per local date.

    Ties go to the smaller product id.  Revenue is summed per (date, product)
    first; the ``row_number() <= k`` filter lets Spark keep only k rows per
    date in each partition before the window's shuffle.
    """
    known = catalog_side(products).select("ProductID").distinct()
    per_product = (_exact_orders(orders)
                   .groupBy(F.to_date("event_time").alias("order_date"), "product_id")
                   .agg(F.sum("revenue").cast(MONEY).alias("revenue")))
    listed = per_product.join(known, per_product["product_id"] == known["ProductID"], "left_semi")
    rank = F.row_number().over(Window.partitionBy("order_date")
                               .orderBy(F.col("revenue").desc(), F.col("product_id")))
    return (listed.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("order_date", "rank", "product_id", "revenue"))


# ---------------------------------------------------------------------------
# Orders the report loses, and price checks.


def unknown_product_orders(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per product id that the catalog join drops (NULL or unlisted), lines, units and revenue."""
    per_id = (orders.groupBy("product_id")
              .agg(F.count(F.lit(1)).alias("lines"),
                   F.sum(F.col("quantity").cast("bigint")).alias("units"),
                   F.sum(line_revenue()).alias("revenue")))
    known = products.where(F.col("ProductID").isNotNull()).select("ProductID").distinct()
    return per_id.join(known, per_id["product_id"] == known["ProductID"], "left_anti")


def price_drift(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Per listed product, order lines charged at a price matching none of its catalog prices.

    Orders are first reduced to (product, unit price) counts, then joined to
    the catalog's (id, Price) pairs, so no list of prices is ever gathered per
    product, and the orders are read once.
    """
    listed = products.where(F.col("ProductID").isNotNull())
    known = listed.select("ProductID").distinct()
    per_price = (orders.where(F.col("price_per_unit").isNotNull() & F.col("product_id").isNotNull())
                 .groupBy("product_id", "price_per_unit").agg(F.count(F.lit(1)).alias("n")))
    per_price = per_price.join(known, per_price["product_id"] == known["ProductID"], "left_semi")
    prices = (listed.where(F.col("Price").isNotNull())
              .select(F.col("ProductID").alias("__id"), F.col("Price").alias("__price")).distinct())
    cents = F.round(F.col("price_per_unit").cast("double").try_cast("decimal(38,12)"), 2)
    checked = per_price.withColumn("__cents", cents).join(
        prices, (F.col("product_id") == F.col("__id")) & (F.col("__cents") == F.col("__price")), "left")
    off = F.col("__id").isNull()
    return (checked.groupBy("product_id")
            .agg(F.sum("n").cast("bigint").alias("lines"),
                 F.sum(F.when(off, F.col("n"))).cast("bigint").alias("off_lines"),
                 F.min(F.when(off, F.col("price_per_unit"))).alias("min_off_price"),
                 F.max(F.when(off, F.col("price_per_unit"))).alias("max_off_price"))
            .where(F.col("off_lines") > 0))


# ---------------------------------------------------------------------------
# Approximate statistics: mergeable sketches, so no group is gathered in one task.


def approx_revenue_quantiles(orders: DataFrame, products: DataFrame,
                             accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of line revenue per category, with exact line counts.

    ``percentile_approx`` keeps a mergeable quantile summary with rank error
    at most n / accuracy, built partially on each task.
    """
    lines = orders.where(F.col("quantity").isNotNull() & F.col("price_per_unit").isNotNull()
                         & F.col("product_id").isNotNull())
    side = catalog_side(products, "Category")
    joined = lines.join(side, lines["product_id"] == side["ProductID"], "inner")
    q = F.percentile_approx(line_revenue(), [0.5, 0.9, 0.99], accuracy)
    return (joined.groupBy("Category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select("Category", "lines",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def approx_distinct_products_per_hour(orders: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per dated local hour, exact line count and an HLL estimate of distinct products.

    The HLL sketch keeps exact coupons while a group is small, so small counts
    come out exact; with ``lg_config_k`` 14 the relative standard error of large
    counts is under 1%.
    """
    timed = _timed(orders).where(F.col("product_id").isNotNull() & F.col("event_time").isNotNull())
    return (timed.groupBy(hour_start_of().alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("product_id", lg_config_k))
                 .alias("distinct_products")))


def report_history_dedupe(report_rows: DataFrame) -> DataFrame:
    """Distinct report rows with the number of copies, NULLs equal and floats by value."""
    return report_rows.groupBy(*report_rows.columns).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB, tables as views under their names) stating what the
# queries above return over the whole tables; tests compare the two.


CATEGORY_REVENUE_SQL = f"""
WITH t AS (SELECT *, {LOCAL_TIME} AS event_time FROM order_items)
SELECT p.Category,
  CAST(SUM({line_revenue_sql('t.quantity', 't.price_per_unit')}) AS FLOAT) AS Total_Revenue,
  CAST(day(t.event_time) AS INTEGER) AS day_of_month,
  CAST(hour(t.event_time) AS INTEGER) AS hour_of_day
FROM t JOIN products p ON p.ProductID = t.product_id
WHERE t.event_time IS NOT NULL
GROUP BY p.Category, day(t.event_time), hour(t.event_time)
"""

CATEGORY_PIVOT_SQL = f"""
WITH long AS ({CATEGORY_REVENUE_SQL})
SELECT hour_of_day,
  {max_case_cells()}
FROM long GROUP BY hour_of_day
"""

EXACT_ORDERS_SQL = f"""
SELECT *, {exact_revenue_sql()} AS revenue
FROM (SELECT *, {LOCAL_TIME} AS event_time FROM order_items)
WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND event_time IS NOT NULL
"""

DATED_CATEGORY_REPORT_SQL = f"""
WITH j AS (SELECT date_trunc('hour', o.event_time) AS hour_start, p.Category, o.revenue
           FROM ({EXACT_ORDERS_SQL}) o JOIN products p ON p.ProductID = o.product_id)
SELECT hour_start,
  {exact_cells()}
FROM j GROUP BY hour_start
"""

HOUR_OF_DAY_TOTALS_SQL = f"""
WITH j AS (SELECT CAST(hour(o.event_time) AS INTEGER) AS hour_of_day, p.Category, o.revenue
           FROM ({EXACT_ORDERS_SQL}) o JOIN products p ON p.ProductID = o.product_id)
SELECT hour_of_day,
  {exact_cells()}
FROM j GROUP BY hour_of_day
"""

DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT CAST(o.event_time AS DATE) AS order_date, p.Category,
  CAST(SUM(o.revenue) AS DECIMAL(38,2)) AS revenue,
  CAST(SUM(o.quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM ({EXACT_ORDERS_SQL}) o JOIN products p ON p.ProductID = o.product_id
GROUP BY CAST(o.event_time AS DATE), p.Category
"""

REVENUE_AGAINST_USUAL_SQL = f"""
WITH o AS (SELECT date_trunc('hour', {LOCAL_TIME}) AS h, product_id, {exact_revenue_sql()} AS revenue FROM order_items
  WHERE quantity IS NOT NULL AND price_per_unit IS NOT NULL AND {LOCAL_TIME} IS NOT NULL),
j AS (SELECT h, Category, SUM(revenue) AS revenue FROM o JOIN products ON ProductID = product_id
  WHERE Category IN ({category_list_sql()}) GROUP BY h, Category),
g AS (
  SELECT d + to_hours(k) AS h, k, c AS Category FROM (SELECT DISTINCT date_trunc('day', h) AS d FROM j), range(24) AS r(k),
    (SELECT unnest([{category_list_sql()}]) AS c)),
r AS (SELECT g.h, k, g.Category, CAST(coalesce(revenue, 0) AS DECIMAL(38,2)) AS revenue FROM g LEFT JOIN j ON j.h = g.h AND j.Category = g.Category)
SELECT CAST(h AS TIMESTAMP) AS hour_start, Category, revenue, median(CAST(revenue AS DOUBLE)) OVER (PARTITION BY k, Category) AS usual FROM r
"""

UNLISTED_CATEGORY_REVENUE_SQL = f"""
SELECT date_trunc('hour', o.event_time) AS hour_start, p.Category,
  CAST(SUM(o.revenue) AS DECIMAL(38,2)) AS revenue, COUNT(*) AS lines
FROM ({EXACT_ORDERS_SQL}) o JOIN products p ON p.ProductID = o.product_id
WHERE p.Category IS NULL OR p.Category NOT IN ({category_list_sql()})
GROUP BY date_trunc('hour', o.event_time), p.Category
"""

UNKNOWN_PRODUCT_ORDERS_SQL = f"""
SELECT product_id, COUNT(*) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
  SUM({line_revenue_sql()}) AS revenue
FROM order_items
WHERE product_id IS NULL
   OR product_id NOT IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)
GROUP BY product_id
"""

PRICE_DRIFT_SQL = """
WITH o AS (
  SELECT product_id, price_per_unit,
    round(CAST(CAST(price_per_unit AS DOUBLE) AS DECIMAL(38,12)), 2) AS cents
  FROM order_items
  WHERE price_per_unit IS NOT NULL
    AND product_id IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)),
f AS (
  SELECT o.*, NOT EXISTS (SELECT 1 FROM products p WHERE p.ProductID = o.product_id
                          AND p.Price IS NOT NULL AND p.Price = o.cents) AS off
  FROM o)
SELECT product_id, COUNT(*) AS lines, COUNT(*) FILTER (WHERE off) AS off_lines,
  MIN(price_per_unit) FILTER (WHERE off) AS min_off_price,
  MAX(price_per_unit) FILTER (WHERE off) AS max_off_price
FROM f GROUP BY product_id HAVING COUNT(*) FILTER (WHERE off) > 0
"""

REPORT_HISTORY_DEDUPE_SQL = """
SELECT hour_of_day, Kitchen, Sports, Tools, Fashion, Widgets, Electronics, Gadgets, Home, Office,
  COUNT(*) AS copies
FROM hourly_sales_data
GROUP BY hour_of_day, Kitchen, Sports, Tools, Fashion, Widgets, Electronics, Gadgets, Home, Office
"""

HOURLY_ORDER_COUNTS_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, COUNT(*) AS lines,
  CAST(SUM(quantity) AS BIGINT) AS units, COUNT(DISTINCT product_id) AS distinct_products
FROM (SELECT *, {LOCAL_TIME} AS event_time FROM order_items)
WHERE event_time IS NOT NULL
GROUP BY date_trunc('hour', event_time)
"""

PRODUCT_REVENUE_TOP_K_SQL = f"""
WITH r AS (
  SELECT CAST(event_time AS DATE) AS order_date, product_id, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue
  FROM ({EXACT_ORDERS_SQL}) o
  WHERE product_id IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)
  GROUP BY CAST(event_time AS DATE), product_id),
k AS (SELECT *, row_number() OVER (PARTITION BY order_date ORDER BY revenue DESC, product_id) AS rank FROM r)
SELECT order_date, rank, product_id, revenue FROM k WHERE rank <= 5
"""

CATEGORY_SHARE_BY_DAY_SQL = f"""
WITH j AS (SELECT CAST(o.event_time AS DATE) AS order_date, p.Category, o.revenue
           FROM ({EXACT_ORDERS_SQL}) o JOIN products p ON p.ProductID = o.product_id),
c AS (SELECT order_date, Category, CAST(SUM(revenue) AS DECIMAL(38,2)) AS revenue FROM j GROUP BY ALL),
d AS (SELECT order_date, CAST(SUM(revenue) AS DECIMAL(38,2)) AS day_revenue FROM j GROUP BY ALL)
SELECT c.order_date, c.Category, c.revenue, d.day_revenue,
  CASE WHEN d.day_revenue <> 0 THEN CAST(c.revenue AS DOUBLE) / CAST(d.day_revenue AS DOUBLE) END AS share
FROM c JOIN d USING (order_date)
WHERE c.Category IN ({category_list_sql()})
"""
