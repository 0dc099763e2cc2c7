"""Runnable jobs over a data folder of Parquet tables.

Each job takes ``(spark, data_dir)`` plus keyword parameters, reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``), performs
its writes below the shared state folder (``spark.checkpoint.dir``) and
returns its result as a DataFrame.  Jobs run their session in UTC, which the
instant conversions assume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.messages import record_fields_sql
from tallyhouse.functions.money import line_revenue_sql
from tallyhouse.sql_text import LOCAL_TIME, max_case_cells, target_hour_sql
from tallyhouse.functions.timeparse import (
    local_event_time, local_to_instant, use_utc_session, zoned_hour_before)
from tallyhouse.operators import catalog, catalog_files, hours, offsets, prices, records, recovery, revenue, runs
from tallyhouse.plans import corrections, incremental, publish, report
from tallyhouse.schemas import (
    DEFAULT_AS_OF, DEFAULT_CATEGORIES, DEFAULT_GROUP, DEFAULT_ZONE, MONEY, ORDER_TOPIC, report_schema)
from tallyhouse.session import fresh_state_path, state_path
from tallyhouse.sources.csv import read_catalog_csv
from tallyhouse.sources.kafka import read_record_stream
from tallyhouse.sources.tables import (
    cast_by_position, read_table, read_table_stream, replace_partition, replace_table, table_exists, table_path,
    write_partitioned)
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.streaming import ingest as stream_ingest_jobs
from tallyhouse.streaming import offset_index
from tallyhouse.streaming import publish as stream_publish
from tallyhouse.streaming import revenue as stream_revenue
from tallyhouse.streaming.ingest import ORDER_COLUMNS



def _t(spark, data_dir, name):
    use_utc_session(spark)
    return read_table(spark, data_dir, name)


def _warehouse(spark: SparkSession, warehouse: str | None, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}" if warehouse else state_path(spark, "warehouse", name)


def _shared(spark: SparkSession, warehouse: str | None, name: str, first: DataFrame | None = None) -> VersionedTable:
    """The warehouse's table ``name``, which all jobs on this warehouse read and change; new ones start with the rows ``first``.

    Without a warehouse, the job works on a new one of its own.
    """
    table = VersionedTable(spark, f"{warehouse.rstrip('/') if warehouse else fresh_state_path(spark, 'warehouse')}/{name}")
    if first is not None and not table.version():
        table.replace(first)
    return table


# ---------------------------------------------------------------------------
# The scheduled report and its parts.


def stage_hour_orders(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE, warehouse=None) -> DataFrame:
    """Stage the previous hour-of-day orders and replace the staging table with them."""
    staged = hours.stage_hour_orders(_t(spark, data_dir, "order_items"), as_of, zone)
    path = _warehouse(spark, warehouse, "temp_order_items")
    replace_table(staged, path)
    return spark.read.parquet(path)


def catalog_join(spark, data_dir) -> DataFrame:
    """Every order joined to every catalog row with its id, with Category and Price attached."""
    return catalog.catalog_join(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def category_revenue(spark, data_dir) -> DataFrame:
    """The report's long table over all history: FLOAT revenue per category, day of month and hour."""
    return revenue.category_revenue(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def category_pivot(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """The wide report for every hour of day: per listed category the best day's total."""
    long = revenue.category_revenue(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))
    return revenue.category_pivot(long, categories)


def hourly_report(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE,
                  categories=DEFAULT_CATEGORIES, warehouse=None, catalog_csv=None) -> DataFrame:
    """One scheduled report run: reload the catalog table, compute the row, append it.

    ``catalog_csv`` is the path of a CSV file to load the catalog from, instead
    of the products table.
    """
    use_utc_session(spark)
    catalog_table = _shared(spark, warehouse, "products")
    loaded = catalog_table.replace(read_catalog_csv(spark, catalog_csv) if catalog_csv else _t(spark, data_dir, "products"))
    # The version just loaded, so that no other load can change the catalog under a running report.
    return _report_and_append(spark, data_dir, catalog_table.read(loaded), as_of, zone, categories, warehouse)


def _report_and_append(spark, data_dir, products, as_of, zone, categories, warehouse) -> DataFrame:
    # At most one row: written out so the append and the returned result share one computation.
    row = report.hourly_report(_t(spark, data_dir, "order_items"), products, as_of, zone, categories).checkpoint()
    _shared(spark, warehouse, "hourly_sales_data").append(cast_by_position(row, report_schema(categories)))
    return row


def scheduled_report_run(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE,
                         categories=DEFAULT_CATEGORIES, warehouse=None) -> DataFrame:
    """One full scheduled run: load the catalog from its CSV exports, report the previous hour of day, append the row."""
    products = catalog_load(spark, data_dir, warehouse)
    return _report_and_append(spark, data_dir, products, as_of, zone, categories, warehouse)


def late_revenue_by_hour(spark, data_dir, zone=DEFAULT_ZONE) -> DataFrame:
    """Per dated hour, the revenue of records that arrived after the hour's report ran."""
    use_utc_session(spark)
    return corrections.late_revenue_by_hour(_t(spark, data_dir, "order_messages"), _t(spark, data_dir, "report_runs"),
                                            _t(spark, data_dir, "products"), zone)


def report_backfill(spark, data_dir, zone=DEFAULT_ZONE, categories=DEFAULT_CATEGORIES,
                    warehouse=None) -> DataFrame:
    """Replay every successful scheduled run and append its rows in run order."""
    use_utc_session(spark)
    # One row per scheduled run at most: written out for the append and the result.
    rows = report.report_for_runs(_t(spark, data_dir, "report_runs"), _t(spark, data_dir, "order_items"),
                                  _t(spark, data_dir, "products"), zone, categories).checkpoint()
    in_order = rows.orderBy("run_id").drop("run_id").coalesce(1)
    _shared(spark, warehouse, "hourly_sales_data").append(cast_by_position(in_order, report_schema(categories)))
    return rows


def incremental_hourly_report(spark, data_dir, zone=DEFAULT_ZONE, categories=DEFAULT_CATEGORIES, warehouse=None) -> DataFrame:
    """Report all scheduled runs that are due on the records that had arrived by their start, reading only records that are new.

    A second call on the same ``warehouse`` goes on where the first one ended.
    """
    return incremental.report_due_runs(
        _t(spark, data_dir, "order_messages"), _t(spark, data_dir, "report_runs"), _t(spark, data_dir, "products"),
        _shared(spark, warehouse, "hourly_sums"), _shared(spark, warehouse, "run_reports"), _shared(spark, warehouse, "hourly_sales_data"),
        zone, categories)


def report_drift(spark, data_dir, zone=DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Per successful run and category, the scheduled cell against the exact hour it meant."""
    return report.report_drift(_t(spark, data_dir, "report_runs"), _t(spark, data_dir, "order_items"),
                               _t(spark, data_dir, "products"), zone, categories)


def report_upsert(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE,
                  categories=DEFAULT_CATEGORIES, warehouse=None) -> DataFrame:
    """Rerun one report hour: the report table with that hour's rows replaced by the new row, in one step.

    A new warehouse's report table starts with the rows of ``data_dir``.
    """
    use_utc_session(spark)
    table = _shared(spark, warehouse, "hourly_sales_data", _t(spark, data_dir, "hourly_sales_data"))
    row = report.hourly_report(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"), as_of, zone, categories)
    table.replace_where(F.col("hour_of_day") == zoned_hour_before(as_of, zone), row)
    return table.read()


def report_table_compaction(spark, appended: VersionedTable, file_rows=1000) -> DataFrame:
    """Merge the small files that hourly appends have left in a report table; returns its rows with the ``file`` that holds each."""
    appended.compact(file_rows)
    return appended.read().select("*", F.col("_metadata.file_path").alias("file"))


def corrected_hourly_report(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE,
                            categories=DEFAULT_CATEGORIES, warehouse=None) -> DataFrame:
    """Report the last complete local hour exactly and store it keyed by its start."""
    use_utc_session(spark)
    row = report.corrected_hourly_report(_t(spark, data_dir, "order_items"),
                                         _t(spark, data_dir, "products"), as_of, zone, categories).checkpoint()
    start = spark.range(1).select(
        hours.last_complete_hour_start(as_of, zone).alias("s")).first()["s"]
    path = _warehouse(spark, warehouse, "dated_hourly_sales")
    key = start.strftime("%Y%m%d%H")
    replace_partition(spark, row.withColumn("hour_key", F.lit(key)), path, {"hour_key": key})
    return row


def calendar_hour_filter(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE, hours_back=1) -> DataFrame:
    """Orders of the last ``hours_back`` complete local hours before ``as_of``, with their local time."""
    use_utc_session(spark)
    return hours.calendar_hour_filter(_t(spark, data_dir, "order_items"), as_of, zone, hours_back)


def dated_category_report(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact revenue per listed category for every dated local hour of the history."""
    return revenue.dated_category_report(_t(spark, data_dir, "order_items"),
                                         _t(spark, data_dir, "products"), categories)


def hour_of_day_totals(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Exact revenue per listed category for each hour of day, summed over all dates."""
    return revenue.hour_of_day_totals(_t(spark, data_dir, "order_items"),
                                      _t(spark, data_dir, "products"), categories)


def daily_category_revenue(spark, data_dir) -> DataFrame:
    """Exact revenue, units and order lines per local date and catalog category."""
    return revenue.daily_category_revenue(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def dynamic_category_pivot(spark, data_dir) -> DataFrame:
    """Dated hourly report with one exact revenue column per category the catalog uses."""
    return revenue.dynamic_category_pivot(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def hourly_order_counts(spark, data_dir) -> DataFrame:
    """Order lines, units and distinct products per dated local hour."""
    return revenue.hourly_order_counts(_t(spark, data_dir, "order_items"))


def product_revenue_top_k(spark, data_dir, k=5) -> DataFrame:
    """The ``k`` listed products with the highest exact revenue per local date."""
    return revenue.product_revenue_top_k(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"), k)


def category_share_by_day(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Each listed category's exact revenue per local date and its share of the day."""
    return revenue.category_share_by_day(_t(spark, data_dir, "order_items"),
                                         _t(spark, data_dir, "products"), categories)


def revenue_against_usual(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Each dated hour's revenue per listed category beside the median of that hour of day."""
    return revenue.revenue_against_usual(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"), categories)


def unlisted_category_revenue(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Revenue per dated hour and category that falls outside the report's columns."""
    return revenue.unlisted_category_revenue(_t(spark, data_dir, "order_items"),
                                             _t(spark, data_dir, "products"), categories)


def unknown_product_orders(spark, data_dir) -> DataFrame:
    """Lines, units and revenue of orders the catalog join drops, per product id."""
    return revenue.unknown_product_orders(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def price_drift(spark, data_dir) -> DataFrame:
    """Per listed product, order lines charged at a price none of its catalog rows lists."""
    return revenue.price_drift(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def approx_revenue_quantiles(spark, data_dir) -> DataFrame:
    """Approximate p50/p90/p99 of line revenue per category, with exact line counts."""
    return revenue.approx_revenue_quantiles(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))


def approx_distinct_products_per_hour(spark, data_dir) -> DataFrame:
    """Per dated local hour, exact lines and an HLL estimate of distinct products."""
    return revenue.approx_distinct_products_per_hour(_t(spark, data_dir, "order_items"))


def report_history_dedupe(spark, data_dir) -> DataFrame:
    """Distinct rows of the report table with the number of copies reruns left."""
    return revenue.report_history_dedupe(_t(spark, data_dir, "hourly_sales_data"))


def order_event_time(spark, data_dir, zone=DEFAULT_ZONE) -> DataFrame:
    """Each landed order with its local date-time and the UTC instant for it."""
    use_utc_session(spark)
    orders = _t(spark, data_dir, "order_items")
    local = local_event_time("timestamp")
    return orders.select(*ORDER_COLUMNS, local.alias("event_time"),
                         local_to_instant(local, zone).alias("event_utc"))


def orders_by_event_hour(orders: DataFrame) -> DataFrame:
    """Orders with their local ``event_date`` and ``event_hour`` (NULL when the time is unreadable)."""
    local = local_event_time("timestamp")
    return orders.select(*ORDER_COLUMNS, F.to_date(local).alias("event_date"),
                         F.hour(local).alias("event_hour"))


def partitioned_fact_write(spark, data_dir, warehouse=None) -> DataFrame:
    """Write the order table partitioned by local event date and hour; describe the partitions.

    Hourly jobs reading this layout prune to their hour's partitions.  Use
    :func:`rewrite_order_hour` to replace a single (date, hour) partition.
    """
    path = _warehouse(spark, warehouse, "order_items_by_hour")
    write_partitioned(orders_by_event_hour(_t(spark, data_dir, "order_items")), path,
                      ("event_date", "event_hour"))
    return (spark.read.parquet(path).groupBy("event_date", "event_hour")
            .agg(F.count(F.lit(1)).alias("rows")))


def rewrite_order_hour(spark, orders: DataFrame, path: str, event_date, event_hour: int | None) -> None:
    """Replace one (event_date, event_hour) partition of the laid-out order table; both None for unreadable times."""
    rows = orders_by_event_hour(orders).where(
        F.col("event_date").eqNullSafe(F.lit(event_date)) & F.col("event_hour").eqNullSafe(F.lit(event_hour)))
    replace_partition(spark, rows, path, {"event_date": event_date, "event_hour": event_hour})


# ---------------------------------------------------------------------------
# Catalog.


def price_map(spark, data_dir) -> DataFrame:
    """One price per listed product id: its last catalog row's Price, with the listing count."""
    return catalog.price_map(_t(spark, data_dir, "products"))


def outdated_price_orders(spark, data_dir, zone=DEFAULT_ZONE) -> DataFrame:
    """Per local date, orders charged at the catalog's price of the time, at an earlier one, or at neither."""
    return prices.outdated_price_orders(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "catalog_history"), zone)


def product_price_history(spark, data_dir) -> DataFrame:
    """Per product and price, the periods in which successive catalog exports list it."""
    return catalog.product_price_history(_t(spark, data_dir, "catalog_history"))


def catalog_validation(spark, data_dir, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Catalog rows that would distort the report, counted per (ProductID, issue)."""
    return catalog.catalog_validation(_t(spark, data_dir, "products"), categories)


def catalog_file_status(spark, data_dir) -> DataFrame:
    """Per catalog export file: data records, first malformed record, whether it loads."""
    return catalog_files.catalog_file_status(_t(spark, data_dir, "catalog_lines"))


def catalog_load(spark, data_dir, warehouse=None) -> DataFrame:
    """Replace the products table, its columns included, with the catalog exports; record rejected files beside it."""
    lines = _t(spark, data_dir, "catalog_lines")
    return _replace_products(spark, catalog_files.catalog_load(lines), lines, _shared(spark, warehouse, "products"), warehouse)


def catalog_upsert(spark, data_dir, warehouse=None) -> DataFrame:
    """Merge catalog exports into the products table, in one step; record rejected files beside it.

    A new warehouse's products table starts with the rows of ``data_dir``.
    """
    lines = _t(spark, data_dir, "catalog_lines")
    table = _shared(spark, warehouse, "products", _t(spark, data_dir, "products"))
    return _replace_products(spark, catalog_files.catalog_upsert(table.read(), lines), lines, table, warehouse)


def _replace_products(spark, products, lines, table, warehouse) -> DataFrame:
    status = catalog_files.catalog_file_status(lines)
    _shared(spark, warehouse, "rejected_catalog_files").replace(status.where(~F.col("loaded")))
    return table.read(table.replace(products))


def csv_inferred_scan(spark, data_dir) -> DataFrame:
    """Catalog export records with header names and types inferred from the values."""
    return catalog_files.csv_inferred_scan(_t(spark, data_dir, "catalog_lines"))


# ---------------------------------------------------------------------------
# Stream records, offsets and the schedule.


def rejected_orders(spark, data_dir, warehouse=None) -> DataFrame:
    """Every record that cannot become a valid order, with its raw value and reason; also stored as a quarantine table."""
    rejected = records.rejected_orders(_t(spark, data_dir, "order_messages"), _t(spark, data_dir, "products"))
    path = _warehouse(spark, warehouse, "quarantine")
    replace_table(rejected, path)
    return spark.read.parquet(path)


def landing_reconciliation(spark, data_dir) -> DataFrame:
    """Orders that the stream and the landed table don't hold equally often, with both counts."""
    return recovery.landing_reconciliation(_t(spark, data_dir, "order_messages"), _t(spark, data_dir, "order_items"))


def recover_rejected_orders(spark, data_dir, zone=DEFAULT_ZONE, warehouse=None, kafka=None, topic=ORDER_TOPIC) -> DataFrame:
    """Repair records without a usable price or time and publish them again; returns all that this warehouse has published.

    Messages go to the table ``recovered_orders``, with the place of the record
    that each repairs.  A record that is there already is not published again.
    With Kafka options, they are first sent to the topic too.
    """
    use_utc_session(spark)
    repaired = recovery.repaired_orders(_t(spark, data_dir, "order_messages"), _t(spark, data_dir, "products"), zone)
    table = _shared(spark, warehouse, "recovered_orders", recovery.with_message(repaired).limit(0))
    fresh = repaired.join(table.read().select(*records.RECORD_KEY), list(records.RECORD_KEY), "left_anti")
    messages = recovery.with_message(fresh).checkpoint()
    if kafka is not None:
        from tallyhouse.sources.kafka import write_kafka
        write_kafka(messages.select(F.lit(None).cast("binary").alias("key"), "value"), kafka, topic)
    table.append(messages)
    return table.read().drop("value")


def message_health_by_hour(spark, data_dir) -> DataFrame:
    """Per UTC arrival hour: records, distinct records and counts per parse class."""
    return records.message_health_by_hour(_t(spark, data_dir, "order_messages"))


def redelivered_records(spark, data_dir) -> DataFrame:
    """Stream records listed more than once, with the number of copies."""
    return records.redelivered_records(_t(spark, data_dir, "order_messages"))


def late_arrivals(spark, data_dir, lateness_seconds=3600, zone=DEFAULT_ZONE) -> DataFrame:
    """Distinct records that reached the stream more than ``lateness_seconds`` after their event."""
    use_utc_session(spark)
    return records.late_arrivals(_t(spark, data_dir, "order_messages"), lateness_seconds, zone)


def consumer_lag(spark, data_dir) -> DataFrame:
    """Per group and partition: the committed position, the end of the stream and the lag."""
    return offsets.consumer_lag(_t(spark, data_dir, "offset_commits"), _t(spark, data_dir, "order_messages"))


def offset_gaps(spark, data_dir) -> DataFrame:
    """Runs of offsets missing inside each stream partition."""
    return offsets.offset_gaps(_t(spark, data_dir, "order_messages"))


def offset_regressions(spark, data_dir) -> DataFrame:
    """Commits that moved a group's position below an earlier committed offset."""
    return offsets.offset_regressions(_t(spark, data_dir, "offset_commits"))


def run_schedule_audit(spark, data_dir) -> DataFrame:
    """Per scheduled hour: runs, successes, first start, delay and a status."""
    return runs.run_schedule_audit(_t(spark, data_dir, "report_runs"))


def run_target_hour(spark, data_dir, zone=DEFAULT_ZONE) -> DataFrame:
    """Per started run: the hour the scheduled rule reports and whether it was the hour meant."""
    use_utc_session(spark)
    return runs.run_target_hour(_t(spark, data_dir, "report_runs"), zone)


# ---------------------------------------------------------------------------
# Streaming jobs, run here over the record table replayed as a finite stream.


def _records_stream(spark, data_dir):
    return read_record_stream(spark, table_path(data_dir, "order_messages"))


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _landed(spark, path, like: DataFrame) -> DataFrame:
    """The rows that a stream has written to ``path``, with the columns of ``like``; none if it had nothing to write."""
    return spark.read.parquet(path).select(*like.columns) if table_exists(spark, path) else like.limit(0)


def stream_ingest(spark, data_dir, run_folder=None) -> DataFrame:
    """Land the record stream as typed orders (every record row), then read the landed table."""
    run = run_folder or fresh_state_path(spark, "runs", "stream_ingest")
    _run(stream_ingest_jobs.stream_ingest(_records_stream(spark, data_dir), f"{run}/order_items",
                                          f"{run}/checkpoint", available_now=True))
    return spark.read.parquet(f"{run}/order_items")


def deduplicated_stream_ingest(spark, data_dir, run_folder=None) -> DataFrame:
    """Land the record stream once per (topic, partition, offset) and read the landed table."""
    run = run_folder or fresh_state_path(spark, "runs", "deduplicated_stream_ingest")
    _run(stream_ingest_jobs.deduplicated_stream_ingest(
        spark, _records_stream(spark, data_dir), f"{run}/order_items", f"{run}/checkpoint",
        available_now=True))
    return _landed(spark, f"{run}/order_items", stream_ingest_jobs.parse_keyed_orders(_t(spark, data_dir, "order_messages")))


def landed_offset_index(spark, data_dir, run_folder=None, max_files_per_trigger=None) -> DataFrame:
    """Land the record stream once per offset, and return the ranges of offsets that have landed."""
    run = run_folder or fresh_state_path(spark, "runs", "landed_offset_index")
    stream = read_record_stream(spark, table_path(data_dir, "order_messages"), max_files_per_trigger)
    _run(offset_index.indexed_stream_ingest(spark, stream, f"{run}/order_items", f"{run}/checkpoint", available_now=True))
    return offset_index.landed_ranges(spark, f"{run}/order_items")


def validated_stream_ingest(spark, data_dir, run_folder=None) -> DataFrame:
    """Land valid orders of listed products, quarantine the rest, and read the landed orders."""
    run = run_folder or fresh_state_path(spark, "runs", "validated_stream_ingest")
    _run(stream_ingest_jobs.validated_stream_ingest(
        spark, _records_stream(spark, data_dir), _t(spark, data_dir, "products"),
        f"{run}/order_items", f"{run}/quarantine", f"{run}/checkpoint", available_now=True))
    return _landed(spark, f"{run}/order_items", records.valid_orders(
        _t(spark, data_dir, "order_messages"), _t(spark, data_dir, "products")).select(*ORDER_COLUMNS, "event_time"))


def resume_ingest_from_commits(spark, data_dir, group=DEFAULT_GROUP, run_folder=None) -> DataFrame:
    """Land the records after the group's committed offsets, once each, and commit the new offsets.

    A second run over the same ``run_folder`` resumes where the first one ended.
    """
    run = run_folder or fresh_state_path(spark, "runs", "resume_ingest_from_commits")
    return stream_ingest_jobs.resume_ingest(spark, _t(spark, data_dir, "order_messages"),
                                            _t(spark, data_dir, "offset_commits"), group, run)


def stream_hourly_revenue(spark, data_dir, allowance_hours=2, zone=DEFAULT_ZONE,
                          categories=DEFAULT_CATEGORIES, run_folder=None) -> DataFrame:
    """The row of each dated hour from the record stream; the end of the table closes the last hours."""
    use_utc_session(spark)
    # An hour closes once all of them have passed it.
    partitions = _t(spark, data_dir, "order_messages").select("topic", "partition").distinct().count()
    run = run_folder or fresh_state_path(spark, "runs", "stream_hourly_revenue")
    _run(stream_revenue.stream_hourly_revenue(
        spark, _records_stream(spark, data_dir), _t(spark, data_dir, "products"), f"{run}/report", f"{run}/state",
        f"{run}/checkpoint", allowance_hours, zone, categories, partitions, available_now=True))
    stream_revenue.close_hours(spark, f"{run}/report", f"{run}/state", "end", allowance_hours, categories)
    return _landed(spark, f"{run}/report", _dated_rows(spark, categories))


def _dated_rows(spark, categories) -> DataFrame:
    """No rows, with the columns of the dated hourly report."""
    return spark.createDataFrame([], T.StructType([T.StructField("hour_start", T.TimestampNTZType()),
                                                   *[T.StructField(c, MONEY) for c in categories]]))


def stream_report_upsert(spark, data_dir, zone=DEFAULT_ZONE, categories=DEFAULT_CATEGORIES,
                         run_folder=None) -> DataFrame:
    """Keep the dated hourly report current from the stream and read the final report table."""
    use_utc_session(spark)
    run = run_folder or fresh_state_path(spark, "runs", "stream_report_upsert")
    _run(stream_revenue.stream_report_upsert(
        spark, _records_stream(spark, data_dir), _t(spark, data_dir, "products"),
        f"{run}/report", f"{run}/state", f"{run}/checkpoint", zone, categories, available_now=True))
    return _landed(spark, f"{run}/report", _dated_rows(spark, categories))


def end_to_end_report(spark, data_dir, as_of=DEFAULT_AS_OF, zone=DEFAULT_ZONE,
                      categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Parse the raw records into orders (each record once) and produce the report row."""
    use_utc_session(spark)
    orders = stream_ingest_jobs.land_once(_t(spark, data_dir, "order_messages")).drop(*records.RECORD_KEY)
    return report.hourly_report(orders, _t(spark, data_dir, "products"), as_of, zone, categories)


def publish_orders(spark, data_dir, kafka=None, topic=ORDER_TOPIC, warehouse=None) -> DataFrame:
    """Price, encode and publish every order; without Kafka options, append to a topic folder."""
    messages = publish.order_messages(_t(spark, data_dir, "order_items"), _t(spark, data_dir, "products"))
    if kafka is not None:
        from tallyhouse.sources.kafka import write_kafka
        write_kafka(messages, kafka, topic)
        return messages
    path = _warehouse(spark, warehouse, f"topic_{topic}")
    replace_table(messages, path)
    return spark.read.parquet(path)


def stream_publish_orders(spark, data_dir, run_folder=None) -> DataFrame:
    """Publish the order table as a stream of priced JSON messages and read what was published."""
    run = run_folder or fresh_state_path(spark, "runs", "stream_publish_orders")
    orders = read_table_stream(spark, table_path(data_dir, "order_items"))
    _run(stream_publish.stream_publish_orders(orders, _t(spark, data_dir, "products"), f"{run}/checkpoint",
                                              topic_folder=f"{run}/topic", available_now=True))
    return spark.read.parquet(f"{run}/topic")


# Result SQL (DuckDB) for the jobs defined here.

SCHEDULED_REPORT_RUN_SQL = f"""
WITH products AS ({catalog_files.CATALOG_LOAD_SQL})
SELECT * FROM ({report.HOURLY_REPORT_SQL})
"""

ORDER_EVENT_TIME_SQL = f"""
SELECT product_id, quantity, price_per_unit, timestamp, {LOCAL_TIME} AS event_time,
  timezone('UTC', timezone('{DEFAULT_ZONE}', {LOCAL_TIME})) AS event_utc
FROM order_items
"""

PARTITIONED_FACT_WRITE_SQL = f"""
SELECT CAST(t AS DATE) AS event_date, CAST(hour(t) AS INTEGER) AS event_hour, COUNT(*) AS rows
FROM (SELECT {LOCAL_TIME} AS t FROM order_items) GROUP BY CAST(t AS DATE), hour(t)
"""

END_TO_END_REPORT_SQL = f"""
WITH o AS (
  SELECT product_id, quantity, price_per_unit, ts_text AS timestamp
  FROM {record_fields_sql('(SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)')}),
t AS (SELECT *, {LOCAL_TIME} AS event_time FROM o),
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
