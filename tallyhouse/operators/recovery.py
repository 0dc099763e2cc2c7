"""Finding orders that landing lost or repeated, and repairing records that could not become orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import classify_messages, encode_order, record_fields_sql, with_order_fields
from tallyhouse.functions.timeparse import format_event_time, instant_to_local, local_event_time, local_time_sql
from tallyhouse.operators.catalog import PRICE_MAP_SQL, price_map
from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.schemas import DEFAULT_ZONE

ORDER_COLUMNS = ("product_id", "quantity", "price_per_unit", "timestamp")
# Event text that lacks nothing but leading zeros.
_UNPADDED = r"^[0-9]{1,4}(-[0-9]{1,2}){5}\z"


def landing_reconciliation(records: DataFrame, orders: DataFrame) -> DataFrame:
    """Each distinct order that ``records`` and the landed ``orders`` don't hold equally often.

    ``in_stream`` counts its records, each offset once, and ``landed`` its rows.
    Orders have no id, so they are told apart by their four fields; nulls are
    equal to each other, and so are NaNs.  Both counts come from one aggregation.
    Most orders differ, so rows are dealt to tasks before they are counted: a
    count of each file's orders beforehand would take memory for all of them.
    """
    expected = with_order_fields(records, keep=RECORD_KEY).dropDuplicates(list(RECORD_KEY))
    both = (expected.select(*ORDER_COLUMNS, F.lit(1).alias("in_stream"), F.lit(0).alias("landed"))
            .unionByName(orders.select(*ORDER_COLUMNS, F.lit(0).alias("in_stream"), F.lit(1).alias("landed"))))
    # Not by price: Spark groups floats by a changed value, and would deal the rows again.
    both = both.repartition("product_id", "quantity", "timestamp")
    return (both.groupBy(*ORDER_COLUMNS).agg(F.sum("in_stream").alias("in_stream"), F.sum("landed").alias("landed"))
            .where("in_stream != landed"))


def repaired_orders(records: DataFrame, products: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Records with a usable product and quantity but no usable price or time, repaired field by field.

    A missing price is the catalog's, from the id's last row.  A time without its
    leading zeros gets them; any other unusable one becomes the record's arrival
    on the zone's clock.  Products that the catalog doesn't list, or only without a
    price where one is needed, can't be repaired.  Each offset counts once.
    """
    parsed = classify_messages(records, keep=(*RECORD_KEY, F.col("timestamp").alias("arrival"))).dropDuplicates(list(RECORD_KEY))
    broken = parsed.where("product_id is not null and quantity is not null and (price_per_unit is null or event_time is null)")
    prices = price_map(products).select("ProductID", "Price")
    padded = F.when(F.col("timestamp").rlike(_UNPADDED), format_event_time(local_event_time("timestamp")))
    time = F.when(F.col("event_time").isNotNull(), F.col("timestamp")).otherwise(
        F.coalesce(padded, format_event_time(instant_to_local("arrival", zone))))
    return (broken.join(prices, F.col("product_id") == F.col("ProductID"))
            .select(*RECORD_KEY, "product_id", "quantity", F.coalesce("price_per_unit", F.col("Price").cast("float")).alias("price_per_unit"),
                    time.alias("timestamp"))
            .where("price_per_unit is not null"))


def with_message(orders: DataFrame) -> DataFrame:
    """Orders with ``value``, the JSON message that publishes each."""
    return orders.withColumn("value", encode_order(*ORDER_COLUMNS))


# Result SQL (DuckDB) over the whole tables.

_RECORDS_SQL = '(SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)'

LANDING_RECONCILIATION_SQL = f"""
WITH b AS (
  SELECT product_id, quantity, price_per_unit, ts_text AS timestamp, 1 AS s, 0 AS l FROM {record_fields_sql(_RECORDS_SQL)}
  UNION ALL SELECT product_id, quantity, price_per_unit, timestamp, 0, 1 FROM order_items)
SELECT product_id, quantity, price_per_unit, timestamp, sum(s) AS in_stream, sum(l) AS landed
FROM b GROUP BY ALL HAVING sum(s) <> sum(l)
"""

RECOVER_REJECTED_ORDERS_SQL = f"""
WITH r AS (SELECT * FROM {record_fields_sql(_RECORDS_SQL)}
  WHERE product_id IS NOT NULL AND quantity IS NOT NULL AND (price_per_unit IS NULL OR event_time IS NULL)),
p AS ({PRICE_MAP_SQL})
SELECT topic, "partition", "offset", product_id, quantity, coalesce(price_per_unit, CAST(p.Price AS FLOAT)) AS price,
  CASE WHEN event_time IS NOT NULL THEN ts_text ELSE strftime(coalesce(
    CASE WHEN regexp_full_match(ts_text, '[0-9]{{1,4}}(-[0-9]{{1,2}}){{5}}') THEN {local_time_sql('ts_text')} END,
    timezone('{DEFAULT_ZONE}', "timestamp")), '%Y-%m-%d-%H-%M-%S') END AS ts
FROM r JOIN p ON p.ProductID = r.product_id WHERE coalesce(price_per_unit, p.Price) IS NOT NULL
"""
