"""Schemas, formats and defaults shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# The nine report categories, in report column order.
DEFAULT_CATEGORIES: tuple[str, ...] = (
    "Kitchen", "Sports", "Tools", "Fashion", "Widgets",
    "Electronics", "Gadgets", "Home", "Office",
)

# The zone whose wall clock the order event text and the report schedule use.
DEFAULT_ZONE = "Asia/Shanghai"

# The producer writes event times with this pattern (Spark datetime pattern).
EVENT_TIME_FORMAT = "yyyy-MM-dd-HH-mm-ss"

ORDER_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", T.FloatType()),
    T.StructField("timestamp", T.StringType()),
])

PRODUCT_SCHEMA = T.StructType([
    T.StructField("ProductID", T.IntegerType()),
    T.StructField("Name", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Price", T.DecimalType(10, 2)),
    T.StructField("Category", T.StringType()),
])

PRODUCT_COLUMNS = tuple(f.name for f in PRODUCT_SCHEMA.fields)

# Raw stream records, as a Kafka source yields them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

STAGED_ORDER_SCHEMA = T.StructType([
    T.StructField("product_id", T.IntegerType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("price_per_unit", T.FloatType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("hour_of_day", T.IntegerType()),
])

LONG_REVENUE_SCHEMA = T.StructType([
    T.StructField("Category", T.StringType()),
    T.StructField("Total_Revenue", T.FloatType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("hour_of_day", T.IntegerType()),
])


def report_schema(categories=DEFAULT_CATEGORIES) -> T.StructType:
    """The wide hourly report: hour of day, then one FLOAT column per category."""
    return T.StructType(
        [T.StructField("hour_of_day", T.IntegerType())]
        + [T.StructField(c, T.FloatType()) for c in categories]
    )


# Exact money type of the dated reports.
MONEY = T.DecimalType(38, 2)

# Consumer group whose commits the order landing job writes.
DEFAULT_GROUP = "order-landing"

ORDER_TOPIC = "orders"

# The report run jobs use when no as_of is given: 18:00:05 in Shanghai on
# 15 June 2024, which reports hour 17.
DEFAULT_AS_OF = "2024-06-15T10:00:05+00:00"
