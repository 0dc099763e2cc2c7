"""Checks over raw stream records: rejects, redeliveries, lateness and parse health.

A record is identified by (topic, partition, offset); the same record can be
listed more than once when a consumer replays without a checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import classify_messages, record_fields_sql
from tallyhouse.functions.timeparse import local_to_instant
from tallyhouse.schemas import DEFAULT_ZONE

RECORD_KEY = ("topic", "partition", "offset")


def validate_records(messages: DataFrame, products: DataFrame, keep=()) -> DataFrame:
    """Classify every record row and check its product against the catalog.

    Adds the typed order fields, ``event_time`` and ``reason``: NULL for a
    valid order, else the first of ``not_json``, ``bad_field``,
    ``bad_timestamp`` and ``unknown_product`` that applies.
    """
    classified = classify_messages(messages, keep=keep)
    known = products.where(F.col("ProductID").isNotNull()).select(F.col("ProductID").alias("__known_id")).distinct()
    checked = classified.join(known, classified["product_id"] == known["__known_id"], "left")
    reason = (F.when(F.col("status") != "parsed", F.col("status"))
              .when(F.col("__known_id").isNull(), F.lit("unknown_product")))
    return checked.withColumn("reason", reason).drop("__known_id", "status")


def rejected_orders(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Every record row that cannot become a valid order, with its raw value and reason."""
    checked = validate_records(messages, products, keep=(*RECORD_KEY, "value"))
    return checked.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason")


def valid_orders(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Record rows that are well-formed orders for listed products, with ``event_time``."""
    checked = validate_records(messages, products)
    return (checked.where(F.col("reason").isNull())
            .select("product_id", "quantity", "price_per_unit", "timestamp", "event_time"))


def message_health_by_hour(messages: DataFrame) -> DataFrame:
    """Per UTC arrival hour: records, distinct records and counts per parse class.

    Distinct records are counted exactly: record keys are first reduced per
    (hour, key), a map-side combine, and then counted per hour.
    """
    hour = F.date_trunc("hour", F.col("timestamp")).alias("arrival_hour")
    classified = classify_messages(messages, keep=(*RECORD_KEY, hour))
    per_record = (classified.groupBy("arrival_hour", *RECORD_KEY)
                  .agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count(F.when(F.col("status") == s, 1)).alias(s)
                         for s in ("not_json", "bad_field", "bad_timestamp", "parsed")]))
    return (per_record.groupBy("arrival_hour")
            .agg(F.sum("rows").cast("bigint").alias("records"),
                 F.count(F.lit(1)).alias("distinct_records"),
                 *[F.sum(s).cast("bigint").alias(s)
                   for s in ("not_json", "bad_field", "bad_timestamp", "parsed")]))


def redelivered_records(messages: DataFrame) -> DataFrame:
    """Records listed on more than one row, with the number of copies."""
    return (messages.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def late_arrivals(messages: DataFrame, lateness_seconds: int = 3600,
                  zone: str = DEFAULT_ZONE) -> DataFrame:
    """Distinct records that reached the stream more than ``lateness`` after their event."""
    # Parse first, then drop copies on the small parsed rows: copies of a
    # record are identical, and the shuffle then carries no message payload.
    classified = classify_messages(messages, keep=(*RECORD_KEY, F.col("timestamp").alias("arrival")))
    timed = (classified.select(*RECORD_KEY, "arrival", "event_time").dropDuplicates(list(RECORD_KEY))
             .where(F.col("event_time").isNotNull())
             .withColumn("event_utc", local_to_instant("event_time", zone)))
    delay_us = F.unix_micros("arrival") - F.unix_micros("event_utc")
    return (timed.where(delay_us > F.lit(lateness_seconds * 1_000_000))
            .select(*RECORD_KEY, "event_utc", "arrival",
                    F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


# Result SQL (DuckDB) over the whole record table.

CHECKED_RECORDS_SQL = f"""
SELECT *,
  CASE WHEN status <> 'parsed' THEN status
       WHEN product_id NOT IN (SELECT ProductID FROM products WHERE ProductID IS NOT NULL)
       THEN 'unknown_product' END AS reason
FROM {record_fields_sql('order_messages')}
"""

REJECTED_ORDERS_SQL = f"""
SELECT topic, "partition", "offset", value, reason FROM ({CHECKED_RECORDS_SQL}) WHERE reason IS NOT NULL
"""

MESSAGE_HEALTH_BY_HOUR_SQL = f"""
SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS arrival_hour, COUNT(*) AS records,
  COUNT(DISTINCT (topic, "partition", "offset")) AS distinct_records,
  COUNT(*) FILTER (WHERE status = 'not_json') AS not_json,
  COUNT(*) FILTER (WHERE status = 'bad_field') AS bad_field,
  COUNT(*) FILTER (WHERE status = 'bad_timestamp') AS bad_timestamp,
  COUNT(*) FILTER (WHERE status = 'parsed') AS parsed
FROM {record_fields_sql('order_messages')}
GROUP BY date_trunc('hour', timezone('UTC', "timestamp"))
"""

REDELIVERED_RECORDS_SQL = """
SELECT topic, "partition", "offset", COUNT(*) AS copies FROM order_messages
GROUP BY topic, "partition", "offset" HAVING COUNT(*) > 1
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages),
t AS (SELECT topic, "partition", "offset", timezone('{DEFAULT_ZONE}', event_time) AS event_utc,
        "timestamp" AS arrival
      FROM {record_fields_sql('d')} WHERE event_time IS NOT NULL)
SELECT topic, "partition", "offset", timezone('UTC', event_utc) AS event_utc, timezone('UTC', arrival) AS arrival,
  CAST(floor((epoch_us(arrival) - epoch_us(event_utc)) / 1000000) AS BIGINT) AS delay_seconds
FROM t WHERE epoch_us(arrival) - epoch_us(event_utc) > CAST(3600 AS BIGINT) * 1000000
"""
