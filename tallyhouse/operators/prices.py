"""Which catalog price an order was charged at: the one of its time, or one already replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.money import price_cents, price_cents_sql
from tallyhouse.functions.timeparse import local_to_instant, with_local_time
from tallyhouse.schemas import DEFAULT_ZONE, MONEY
from tallyhouse.sql_text import LOCAL_TIME


def with_export(rows: DataFrame, exports: DataFrame, at: str) -> DataFrame:
    """Add ``export``, the number of the latest of ``exports`` (export, exported_at) at or before the time ``at``; null before the first.

    Between two exports, each hour has a row that tells which export it belongs to, or
    two where one falls into it.  So rows find their export by their hour, in an equal
    join, and the table they are joined with has no more rows than hours and exports.
    """
    following = F.lead("exported_at").over(Window.orderBy("exported_at"))  # one row for each export
    spans = exports.select("export", "exported_at", following.alias("until"))
    # The last export holds for all later times, whatever their hour.
    last = F.broadcast(spans.where("until is null").select(F.col("export").alias("_last"), F.col("exported_at").alias("_since")))
    hours = F.sequence(F.date_trunc("hour", "exported_at"), F.date_trunc("hour", "until"), F.expr("INTERVAL 1 HOUR"))
    spans = spans.where("until is not null").select("export", "exported_at", "until", F.explode(hours).alias("_hour"))
    rows = rows.join(last, F.col(at) >= F.col("_since"), "left")  # a single row
    within = (F.date_trunc("hour", at) == F.col("_hour")) & (F.col(at) >= F.col("exported_at")) & (F.col(at) < F.col("until"))
    return (rows.join(F.broadcast(spans), within, "left").withColumn("export", F.coalesce("_last", "export"))
            .drop("_last", "_since", "exported_at", "until", "_hour"))


def outdated_price_orders(orders: DataFrame, history: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per local date: ``lines``, the orders, of which ``current_lines`` were charged a price of the latest catalog export
    before them, ``outdated_lines`` only one of an earlier export, and ``other_lines`` neither.

    Orders without a product, a price or a readable time are left out.  They are
    counted for each product, price, date and export before prices are looked up, so
    a product with most of the orders is as few rows as any other.
    """
    exports = history.select("exported_at").distinct()
    exports = exports.select("exported_at", F.row_number().over(Window.orderBy("exported_at")).alias("export"))
    timed = with_local_time(orders.where("product_id is not null and price_per_unit is not null")).where("event_time is not null")
    timed = timed.select("product_id", price_cents().cast(MONEY).alias("cents"), F.to_date("event_time").alias("order_date"),
                         local_to_instant("event_time", zone).alias("at"))
    counted = with_export(timed, exports, "at").groupBy("product_id", "cents", "order_date", "export").agg(F.count("*").alias("n"))

    listed = (history.where("ProductID is not null and Price is not null").join(F.broadcast(exports), "exported_at")
              .select(F.col("ProductID").alias("_product"), F.col("Price").cast(MONEY).alias("_price"), F.col("export").alias("_export")))
    # All exports that list a price, in one row for each product and price.
    listed = listed.groupBy("_product", "_price").agg(F.collect_set("_export").alias("_exports"), F.min("_export").alias("_first"))
    found = counted.join(listed, (F.col("product_id") == F.col("_product")) & (F.col("cents") == F.col("_price")), "left")
    current = F.coalesce(F.array_contains("_exports", F.col("export")), F.lit(False))
    outdated = ~current & F.coalesce(F.col("_first") < F.col("export"), F.lit(False))

    def lines(of):
        return F.coalesce(F.sum(F.when(of, F.col("n"))), F.lit(0)).cast("bigint")

    return found.groupBy("order_date").agg(
        lines(F.lit(True)).alias("lines"), lines(current).alias("current_lines"), lines(outdated).alias("outdated_lines"),
        lines(~current & ~outdated).alias("other_lines"))


# Result SQL (DuckDB) over the whole tables.

OUTDATED_PRICE_ORDERS_SQL = f"""
WITH o AS (
  SELECT product_id, {price_cents_sql()} AS cents, {LOCAL_TIME} AS t FROM order_items
  WHERE product_id IS NOT NULL AND price_per_unit IS NOT NULL AND {LOCAL_TIME} IS NOT NULL),
e AS (SELECT DISTINCT exported_at FROM catalog_history),
d AS (SELECT o.*, e.exported_at FROM o ASOF LEFT JOIN e ON timezone('{DEFAULT_ZONE}', o.t) >= e.exported_at),
l AS (SELECT DISTINCT ProductID, Price, exported_at FROM catalog_history WHERE ProductID IS NOT NULL AND Price IS NOT NULL),
f AS (SELECT ProductID, Price, min(exported_at) AS first FROM l GROUP BY ALL),
k AS (
  SELECT CAST(t AS DATE) AS order_date, l.ProductID IS NOT NULL AS current, coalesce(f.first < d.exported_at, false) AS earlier
  FROM d LEFT JOIN l ON l.ProductID = d.product_id AND l.Price = d.cents AND l.exported_at = d.exported_at
  LEFT JOIN f ON f.ProductID = d.product_id AND f.Price = d.cents)
SELECT order_date, count(*), count(*) FILTER (current), count(*) FILTER (NOT current AND earlier),
  count(*) FILTER (NOT current AND NOT earlier)
FROM k GROUP BY order_date
"""
