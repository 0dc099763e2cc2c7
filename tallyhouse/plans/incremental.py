"""The hourly report of every scheduled run, from sums that are kept between runs.

A run adds only the orders that have arrived since the run before to the stored sums of
each product, day of month and hour.  Runs that are overdue are made up for together,
in one pass over the new records, and each still reports just what had arrived by its start.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyhouse.functions.messages import record_fields_sql, with_order_fields
from tallyhouse.functions.money import line_revenue, line_revenue_sql, to_report_float
from tallyhouse.functions.timeparse import instant_to_local, with_local_time
from tallyhouse.operators.prices import with_export
from tallyhouse.operators.records import RECORD_KEY
from tallyhouse.operators.revenue import _join_categories, category_pivot
from tallyhouse.schemas import DEFAULT_CATEGORIES, DEFAULT_ZONE, report_schema
from tallyhouse.sources.tables import cast_by_position
from tallyhouse.sources.versions import VersionedTable
from tallyhouse.sql_text import LOCAL_TIME, max_case_cells

_CELL = ("product_id", "day_of_month", "hour_of_day")
# The start, in microseconds since 1970, of the last run that a table takes account of.
_UNTIL = "reported_until"


def report_due_runs(records: DataFrame, runs: DataFrame, products: DataFrame, sums: VersionedTable, run_reports: VersionedTable,
                    report_table: VersionedTable, zone: str = DEFAULT_ZONE, categories=DEFAULT_CATEGORIES) -> DataFrame:
    """Report each successful run that started after those reported before; returns the rows of all runs so far.

    ``sums`` holds revenue by product, day of month and hour, ``run_reports`` a row for
    each run by ``run_id``, and ``report_table`` the same rows without it.  Each table
    notes how far it has come in the step that changes it, and ``sums`` changes last.  So
    after a crash the next call adds to each table only what it lacks.

    Runs have to be listed in the order of their starts.  A run without any joined
    order has no row, and records without an arrival time are never seen.
    """
    since = int(sums.properties().get(_UNTIL, -1 << 62))
    due = (runs.where("state = 'success'").where(F.unix_micros("started_at") > since)
           .select("run_id", "started_at", (F.hour(instant_to_local("started_at", zone)) - 1).alias("hour_of_day")))
    until = due.agg(F.max(F.unix_micros("started_at"))).first()[0]
    columns = T.StructType([runs.schema["run_id"], *report_schema(categories)])
    if until is None:
        return run_reports.read() if run_reports.version() else records.sparkSession.createDataFrame([], columns)

    arrived = F.col("timestamp") <= F.timestamp_micros(F.lit(until))
    if sums.version():
        arrived &= F.col("timestamp") > F.timestamp_micros(F.lit(since))
    due = _numbered(due)
    new = _new_sums(records.where(arrived), due).checkpoint()
    stored = sums.read() if sums.version() else new.drop("start").limit(0)
    reported = _run_rows(stored.withColumn("start", F.lit(1)).unionByName(new), due, products, categories).checkpoint()  # a row for each run

    for table, names in ((run_reports, columns.fieldNames()), (report_table, report_schema(categories).fieldNames())):
        lacking = reported.where(F.unix_micros("started_at") > int(table.properties().get(_UNTIL, since)))
        rows = cast_by_position(lacking.orderBy("started_at", "run_id").coalesce(1).select(*names), T.StructType([columns[n] for n in names]))
        table.append(rows, {_UNTIL: str(until)})
    sums.replace(stored.unionByName(new.drop("start")).groupBy(*_CELL).agg(F.sum("revenue").alias("revenue")), {_UNTIL: str(until)})
    return run_reports.read()


def _numbered(due: DataFrame) -> DataFrame:
    """Runs with ``start``, the number of their start in order; runs that start together share it."""
    return due.withColumn("start", F.dense_rank().over(Window.orderBy("started_at"))).checkpoint()  # one short row for each run


def _new_sums(records: DataFrame, due: DataFrame) -> DataFrame:
    """Revenue of new records by product, day of month, hour, and the ``start`` of the first run that sees them."""
    orders = with_order_fields(records, keep=(*RECORD_KEY, F.col("timestamp").alias("arrival"))).dropDuplicates(list(RECORD_KEY))
    orders = with_local_time(orders).where("event_time is not null and product_id is not null")
    # A run sees what arrived at its very start, so the run before ends just after its own.
    ends = due.select(F.col("start").alias("export"), (F.col("started_at") + F.expr("INTERVAL 0.000001 SECOND")).alias("exported_at")).distinct()
    seen = with_export(orders, ends, "arrival").withColumn("start", F.coalesce("export", F.lit(0)) + 1)
    return (seen.groupBy("product_id", F.dayofmonth("event_time").alias("day_of_month"), F.hour("event_time").alias("hour_of_day"), "start")
            .agg(F.sum(line_revenue()).alias("revenue")))


def _run_rows(sums: DataFrame, due: DataFrame, products: DataFrame, categories) -> DataFrame:
    """The report row of each run, from sums with the ``start`` from which they count."""
    # Only runs for an hour report its orders: each start's place among the runs for each hour of day.
    starts = due.groupBy("start").agg(F.collect_set("hour_of_day").alias("_hours"))
    starts = starts.select("start", "_hours", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    reports = F.array_contains("_hours", F.col("hour_of_day")).cast("int")
    of_hour = Window.partitionBy("hour_of_day")
    earlier = of_hour.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    places = starts.select("start", "hour_of_day", (F.coalesce(F.sum(reports).over(earlier), F.lit(0)) + 1).alias("place"),
                           F.sum(reports).over(of_hour).alias("_last"))

    # Categories outside the report only tell that there were orders.
    category = F.when(F.col("Category").isin(*categories), F.col("Category")).alias("Category")
    changes = (_join_categories(sums, products).groupBy(category, "day_of_month", "hour_of_day", "start").agg(F.sum("revenue").alias("revenue"))
               .join(places, ["start", "hour_of_day"]).where("place <= _last")
               .groupBy("Category", "day_of_month", "hour_of_day", "place", "_last").agg(F.sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("Category", "day_of_month", "hour_of_day").orderBy("place")
    total: Column = F.sum("revenue").over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # A total holds until the run before the next change.
    holds = F.sequence("place", F.coalesce(F.lead("place").over(in_order) - 1, F.col("_last")))
    totals = (changes.select("Category", "hour_of_day", to_report_float(total).alias("Total_Revenue"), holds.alias("_places"))
              .select("Category", "hour_of_day", "Total_Revenue", F.explode("_places").alias("place")))
    rows = category_pivot(totals, categories, by=("hour_of_day", "place"))
    return due.join(places, ["start", "hour_of_day"]).join(rows, ["hour_of_day", "place"]).select("run_id", "started_at", "hour_of_day", *categories)


# Result SQL (DuckDB) over the whole tables.

INCREMENTAL_HOURLY_REPORT_SQL = f"""
WITH o AS (
  SELECT product_id, quantity, price_per_unit, ts_text AS timestamp, "timestamp" AS arrival
  FROM {record_fields_sql('(SELECT DISTINCT ON (topic, "partition", "offset") * FROM order_messages)')}),
t AS (SELECT *, {LOCAL_TIME} AS event_time FROM o),
r AS (SELECT run_id, started_at, hour(timezone('{DEFAULT_ZONE}', started_at)) - 1 AS hour_of_day
  FROM report_runs WHERE state = 'success' AND started_at IS NOT NULL),
long AS (
  SELECT s.started_at, p.Category, CAST(SUM({line_revenue_sql('t.quantity', 't.price_per_unit')}) AS FLOAT) AS Total_Revenue
  FROM (SELECT DISTINCT started_at, hour_of_day FROM r) s
  JOIN t ON hour(t.event_time) = s.hour_of_day AND t.arrival <= s.started_at
  JOIN products p ON p.ProductID = t.product_id
  GROUP BY s.started_at, p.Category, day(t.event_time)),
w AS (SELECT started_at, {max_case_cells()} FROM long GROUP BY started_at)
SELECT r.run_id, CAST(r.hour_of_day AS INTEGER), w.* EXCLUDE (started_at) FROM r JOIN w USING (started_at)
"""
