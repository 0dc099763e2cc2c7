"""Hour selection and staging of orders.

The scheduled report selects the previous *hour of day* on any date; the
calendar filter selects the previous complete *dated* hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.timeparse import (
    hour_field, last_complete_hour_end, last_complete_hour_start, local_hour, with_local_time,
    zoned_hour_before)
from tallyhouse.schemas import DEFAULT_ZONE
from tallyhouse.sql_text import LOCAL_TIME, target_hour_sql, window_start_sql


# Partition columns of the order table when it is laid out by event date and hour.
PARTITION_DATE, PARTITION_HOUR = "event_date", "event_hour"


def with_event_time(orders: DataFrame, text_col: str = "timestamp",
                    name: str = "event_time") -> DataFrame:
    """Add the local date-time parsed from the event text (fields padded or not)."""
    return with_local_time(orders, text_col, name)


def previous_hour_filter(orders: DataFrame, as_of, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Orders whose event hour of day is the zone's hour of ``as_of`` minus one, on any date.

    Adds ``event_time``.  On an order table partitioned by ``event_hour`` only
    that hour's partitions are read.  At local midnight the target hour is -1, so nothing
    is selected; NULL or unreadable times drop out.
    """
    target = zoned_hour_before(as_of, zone)
    if PARTITION_HOUR in orders.columns:
        # Orders laid out by event hour: prune to the target hour's partitions.
        orders = orders.where(F.col(PARTITION_HOUR) == target)
    # The hour of a readable time is its fourth field, so rows whose fourth
    # field is another number can be skipped before the full parse.
    timed = with_event_time(orders.where(hour_field("timestamp") == target))
    return timed.where(F.hour("event_time") == target)


def add_day_hour(orders: DataFrame) -> DataFrame:
    """Replace the event text with integer ``day_of_month`` and ``hour_of_day``."""
    if "event_time" not in orders.columns:
        orders = with_event_time(orders)
    return (orders
            .withColumn("day_of_month", F.dayofmonth("event_time"))
            .withColumn("hour_of_day", F.hour("event_time"))
            .drop("timestamp", "event_time"))


def stage_hour_orders(orders: DataFrame, as_of, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The report's staging table: previous hour-of-day orders with day and hour columns."""
    staged = add_day_hour(previous_hour_filter(orders, as_of, zone))
    return staged.select("product_id", "quantity", "price_per_unit", "day_of_month", "hour_of_day")


def calendar_hour_filter(orders: DataFrame, as_of, zone: str = DEFAULT_ZONE,
                         hours: int = 1) -> DataFrame:
    """Orders of the ``hours`` complete local hours before ``as_of``: [end - n h, end).

    Adds ``event_time``.  Consecutive windows cover each order exactly once,
    and at local midnight the window is hour 23 of the previous day.
    """
    if hours < 1:
        raise ValueError("hours must be at least 1")
    start = last_complete_hour_start(as_of, zone, hours)
    end = last_complete_hour_end(as_of, zone)
    if PARTITION_DATE in orders.columns:
        # Orders laid out by event date: prune to the window's dates.
        orders = orders.where(F.col(PARTITION_DATE).between(F.to_date(start), F.to_date(end)))
    if hours < 24:
        # Only the window's hours of day can match: an exact, cheap prefilter.
        end_hour = local_hour(as_of, zone)
        orders = orders.where(hour_field("timestamp").isin(*sorted({(end_hour - 1 - i) % 24
                                                                     for i in range(hours)})))
    timed = with_event_time(orders)
    return timed.where((F.col("event_time") >= start) & (F.col("event_time") < end))


# Result SQL (DuckDB) for the default run: 18:00:05 Shanghai time on 15 June 2024.

STAGE_HOUR_ORDERS_SQL = f"""
SELECT product_id, quantity, price_per_unit,
  CAST(day(event_time) AS INTEGER) AS day_of_month, CAST(hour(event_time) AS INTEGER) AS hour_of_day
FROM (SELECT *, {LOCAL_TIME} AS event_time FROM order_items)
WHERE hour(event_time) = {target_hour_sql()}
"""

CALENDAR_HOUR_FILTER_SQL = f"""
SELECT product_id, quantity, price_per_unit, timestamp, event_time
FROM (SELECT *, {LOCAL_TIME} AS event_time FROM order_items)
WHERE event_time >= {window_start_sql()} AND event_time < {window_start_sql()} + INTERVAL 1 HOUR
"""
