"""What the scheduled report missed because records arrived after it ran."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.messages import record_fields_sql
from tallyhouse.functions.money import exact_revenue_sql
from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.schemas import DEFAULT_CATEGORIES, DEFAULT_ZONE, MONEY
from tallyhouse.streaming.revenue import priced_valid_records


def late_revenue_by_hour(messages: DataFrame, runs: DataFrame, products: DataFrame, zone: str = DEFAULT_ZONE,
                         categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Per dated local hour, the exact revenue of records that arrived after the hour's report ran.

    An hour's report is the successful run scheduled for the end of the hour, the
    latest start if it ran again.  Records are counted once each and summed per
    product before the catalog join.
    """
    ran = (runs.where("state = 'success' and started_at is not null").groupBy("logical_time")
           .agg(F.max("started_at").alias("ran_at")))
    records = priced_valid_records(messages, zone).dropDuplicates(list(RECORD_KEY))
    end = F.col("hour_utc") + F.expr("INTERVAL 1 HOUR")
    late = records.join(ran, end == F.col("logical_time")).where(F.col("arrival") > F.col("ran_at"))
    sums = late.groupBy("hour_start", "ran_at", "product_id").agg(F.count(F.lit(1)).alias("n"), F.sum("revenue").alias("revenue"))
    listed = (products.where(F.col("ProductID").isNotNull() & F.col("Category").isin(*categories))
              .groupBy("ProductID").agg(F.count(F.lit(1)).alias("rows")))
    joined = sums.join(listed, F.col("product_id") == F.col("ProductID"))
    revenue = F.sum(F.col("revenue").cast("decimal(28,2)") * F.col("rows").cast("decimal(9,0)")).cast(MONEY)
    return joined.groupBy("hour_start", "ran_at").agg(
        F.sum("n").cast("bigint").alias("late_records"), revenue.alias("late_revenue"))


# Result SQL (DuckDB) over the whole tables.

LATE_REVENUE_BY_HOUR_SQL = f"""
WITH v AS (
  SELECT *, date_trunc('hour', event_time) AS hour_start, {exact_revenue_sql('quantity', 'price_cents')} AS revenue
  FROM {record_fields_sql('(SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)')} WHERE status = 'parsed'),
r AS (SELECT logical_time, max(started_at) AS ran_at FROM report_runs WHERE state = 'success' GROUP BY logical_time)
SELECT v.hour_start, timezone('UTC', r.ran_at) AS ran_at, count(DISTINCT (v.topic, v."partition", v."offset")) AS late_records,
  CAST(sum(v.revenue) AS DECIMAL(38,2)) AS late_revenue
FROM v JOIN r ON r.logical_time = timezone('{DEFAULT_ZONE}', v.hour_start) + INTERVAL 1 HOUR
JOIN products p ON p.ProductID = v.product_id AND p.Category IN {tuple(DEFAULT_CATEGORIES)}
WHERE v."timestamp" > r.ran_at
GROUP BY v.hour_start, r.ran_at
"""
