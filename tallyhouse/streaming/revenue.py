"""Dated hourly category revenue kept current from the order stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.messages import classify_messages, record_fields_sql
from tallyhouse.functions.money import exact_revenue_sql
from tallyhouse.sql_text import exact_cells
from tallyhouse.functions.timeparse import local_to_instant
from tallyhouse.operators.catalog import catalog_side
from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.operators.revenue import _category_cells
from tallyhouse.schemas import DEFAULT_CATEGORIES, DEFAULT_ZONE, MONEY
from tallyhouse.sources.tables import table_exists
from tallyhouse.streaming.ledger import LEDGER_PARTITIONS, batch_name, unseen_records, write_batch

REPORT_DATE = "report_date"


def priced_valid_records(records: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Valid order records with their local ``hour_start``, its instant and exact revenue.

    ``revenue`` is quantity × the JSON price rounded half up to cents.  The
    record key and ``arrival`` (the record timestamp) are kept.
    """
    return _priced(_classified(records), zone)


def _classified(records: DataFrame) -> DataFrame:
    return classify_messages(records, keep=(*RECORD_KEY, F.col("timestamp").alias("arrival")))


def _priced(classified: DataFrame, zone: str) -> DataFrame:
    valid = classified.where(F.col("status") == "parsed")
    hour_start = F.date_trunc("hour", F.col("event_time")).cast("timestamp_ntz")
    return (valid.withColumn("hour_start", hour_start)
            .withColumn("hour_utc", local_to_instant("hour_start", zone))
            .withColumn("revenue", (F.col("quantity").cast("decimal(10,0)") * F.col("price_cents")).cast(MONEY))
            .select(*RECORD_KEY, "arrival", "product_id", "hour_start", "hour_utc", "revenue"))


def _deadline(allowance_hours: int) -> Column:
    return F.col("hour_utc") + F.make_dt_interval(F.lit(0), F.lit(1 + allowance_hours))


def on_time(priced: DataFrame, allowance_hours: int = 2) -> DataFrame:
    """Records whose arrival is at most ``allowance_hours`` after the end of their hour."""
    return priced.where(F.col("arrival") <= _deadline(allowance_hours))


def _land_revenue(spark: SparkSession, priced: DataFrame, products: DataFrame, state_folder: str, name: str,
                  categories) -> DataFrame:
    """Store what a micro-batch adds to each hour, counting each record once over all batches; returns it."""
    ledger, deltas = f"{state_folder}/records", f"{state_folder}/deltas"
    fresh = unseen_records(spark, priced, ledger, name).persist()
    try:
        write_batch(fresh.select(*RECORD_KEY, "offset_block"), ledger, name, LEDGER_PARTITIONS)
        # Summed per product first, so a product with many orders is one row an hour in the join.
        sums = fresh.groupBy("hour_start", "hour_utc", "product_id").agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        side = catalog_side(products, "Category")
        joined = sums.join(side, sums["product_id"] == side["ProductID"], "inner")
        delta = (joined.groupBy("hour_start", "hour_utc").agg(*_category_cells(categories))
                 .withColumn(REPORT_DATE, F.to_date("hour_start")))
        write_batch(delta, deltas, name, (REPORT_DATE, "batch"))
    finally:
        fresh.unpersist()
    return _read_or_none(spark, deltas, F.col("batch") == name)


def _read_or_none(spark: SparkSession, path: str, condition: Column) -> DataFrame | None:
    return spark.read.parquet(path).where(condition) if table_exists(spark, path) else None


def stream_hourly_revenue(spark: SparkSession, records: DataFrame, products: DataFrame, report_table: str,
                          state_folder: str, checkpoint: str, allowance_hours: int = 2, zone: str = DEFAULT_ZONE,
                          categories=DEFAULT_CATEGORIES, partitions: int | None = None, available_now: bool = False):
    """Write each dated hour's row once, when no more records can count for it.

    A record counts if it arrives at most ``allowance_hours`` after its hour
    ends.  Arrival times only rise within a stream partition, so an hour closes
    when all ``partitions`` of the stream have passed that deadline.  Event times
    don't matter for this: an order dated in the future closes nothing.  Without
    ``partitions``, or at the end of a finite stream, :func:`close_hours` closes
    the hours that are left.
    """
    progress = f"{state_folder}/progress"

    def land(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        classified = _classified(batch).persist()
        try:
            _land_revenue(spark, on_time(_priced(classified, zone), allowance_hours), products, state_folder, name, categories)
            write_batch(classified.groupBy("topic", "partition").agg(F.max("arrival").alias("arrival")), progress, name)
        finally:
            classified.unpersist()
        if partitions:
            reached = spark.read.parquet(progress).groupBy("topic", "partition").agg(F.max("arrival").alias("arrival"))
            reached = reached.agg(F.count("*").alias("n"), F.min("arrival").cast("double").alias("arrival")).first()
            if reached["n"] >= partitions:
                close_hours(spark, report_table, state_folder, name, allowance_hours, categories, reached["arrival"])

    writer = records.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def close_hours(spark: SparkSession, report_table: str, state_folder: str, name: str = "end", allowance_hours: int = 2,
                categories=DEFAULT_CATEGORIES, reached: float | None = None) -> None:
    """Write the hours not written yet whose deadline lies before ``reached`` (epoch seconds), or all of them."""
    past = F.lit(True) if reached is None else _deadline(allowance_hours) < F.timestamp_micros(F.lit(int(reached * 1_000_000)))
    deltas = _read_or_none(spark, f"{state_folder}/deltas", past)
    if deltas is None:
        return
    closed = deltas.groupBy("hour_start").agg(*[F.sum(c).cast(MONEY).alias(c) for c in categories])
    written = _read_or_none(spark, report_table, F.col("batch") != name)
    if written is not None:
        closed = closed.join(written, "hour_start", "left_anti")
    write_batch(closed, report_table, name)


def stream_report_upsert(spark: SparkSession, records: DataFrame, products: DataFrame,
                         report_table: str, state_folder: str, checkpoint: str,
                         zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES,
                         available_now: bool = False):
    """Keep a dated hourly report current: every micro-batch upserts the hours it touched.

    Each micro-batch lands its new valid records once (record ledger), writes
    its per-hour revenue deltas keyed by (local date, batch), and rewrites
    the days it touched (the report is partitioned by local date) as the sum
    of all deltas of those days, read with partition pruning.  A replayed batch
    rewrites the same delta and the same hours, so the report stays exact.
    Late records are never dropped.
    """
    def upsert(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(spark, checkpoint, batch_id)
        delta = _land_revenue(spark, priced_valid_records(batch, zone), products, state_folder, name, categories)
        # The days this batch touched: at most the span of its event times.
        days = [r[REPORT_DATE] for r in delta.select(REPORT_DATE).distinct().collect()] if delta is not None else []
        if not days:
            return
        all_deltas = spark.read.parquet(f"{state_folder}/deltas").where(F.col(REPORT_DATE).isin(days))
        totals = (all_deltas.groupBy(REPORT_DATE, "hour_start")
                  .agg(*[F.sum(c).cast(MONEY).alias(c) for c in categories]))
        (totals.repartition(REPORT_DATE).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(REPORT_DATE).parquet(report_table))

    writer = records.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# Result SQL (DuckDB): the final report over the whole record table.

_VALID_PRICED_SQL = f"""
SELECT *, date_trunc('hour', event_time) AS hour_start,
  {exact_revenue_sql('quantity', 'price_cents')} AS revenue
FROM {record_fields_sql('(SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)')}
WHERE status = 'parsed'
"""

STREAM_HOURLY_REVENUE_SQL = f"""
WITH v AS ({_VALID_PRICED_SQL}),
j AS (SELECT v.hour_start, p.Category, v.revenue FROM v JOIN products p ON p.ProductID = v.product_id
      WHERE v."timestamp" <= timezone('{DEFAULT_ZONE}', v.hour_start) + INTERVAL 3 HOUR)
SELECT hour_start,
  {exact_cells()}
FROM j GROUP BY hour_start
"""

STREAM_REPORT_UPSERT_SQL = f"""
WITH v AS ({_VALID_PRICED_SQL}),
j AS (SELECT v.hour_start, p.Category, v.revenue FROM v JOIN products p ON p.ProductID = v.product_id)
SELECT hour_start,
  {exact_cells()}
FROM j GROUP BY hour_start
"""
