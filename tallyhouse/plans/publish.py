"""Publishing landed orders as priced JSON order messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import encode_order
from tallyhouse.functions.timeparse import format_event_time
from tallyhouse.operators.catalog import price_map


def priced_orders(orders: DataFrame, products: DataFrame, on_unknown: str = "drop") -> DataFrame:
    """Orders of listed products with quantity and time, stamped with the catalog price.

    The price is that of the id's last catalog row in stored order, so each
    order gets exactly one price; repeated orders stay repeated.  With
    ``on_unknown="raise"`` an order whose id is not listed fails the job
    instead of being dropped.
    """
    prices = price_map(products).select("ProductID", "Price")
    built = orders.where(F.col("quantity").isNotNull() & F.col("timestamp").isNotNull())
    if on_unknown == "drop":
        return built.join(prices, built["product_id"] == prices["ProductID"], "inner")
    if on_unknown != "raise":
        raise ValueError("on_unknown is 'drop' or 'raise'")
    joined = built.join(prices, built["product_id"] == prices["ProductID"], "left")
    missing = F.raise_error(F.concat(F.lit("no catalog price for product "),
                                     F.col("product_id").cast("string")))
    return joined.withColumn("ProductID", F.when(F.col("ProductID").isNull(), missing)
                             .otherwise(F.col("ProductID")))


def order_messages(orders: DataFrame, products: DataFrame, sent_at: Column | None = None) -> DataFrame:
    """Keyless messages: ``value`` is UTF-8 JSON of product_id, quantity, price_per_unit, timestamp.

    With ``sent_at``, a local date-time, the messages carry that time instead of
    the orders' own, as a shop stamps orders when it sends them.
    """
    if sent_at is not None:
        orders = orders.withColumn("timestamp", format_event_time(sent_at))
    priced = priced_orders(orders, products)
    return priced.select(F.lit(None).cast("binary").alias("key"),
                         encode_order("product_id", "quantity", "Price", "timestamp").alias("value"))
