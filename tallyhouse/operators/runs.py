"""The hourly report's schedule: which hours ran, and which hour each run reported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.timeparse import instant_to_local
from tallyhouse.schemas import DEFAULT_ZONE

LATE_AFTER_SECONDS = 300


def run_schedule_audit(runs: DataFrame, late_after_seconds: int = LATE_AFTER_SECONDS) -> DataFrame:
    """One row per hour from the first to the last scheduled hour, hours without runs included.

    status is ``missing``, ``failed``, ``rerun``, ``late`` or ``ok``, in that order of precedence.
    """
    per_hour = (runs.groupBy("logical_time")
                .agg(F.count(F.lit(1)).alias("runs"),
                     F.count(F.when(F.col("state") == "success", 1)).alias("successes"),
                     F.min(F.when(F.col("state") == "success", F.col("started_at"))).alias("first_start")))
    bounds = runs.agg(F.min("logical_time").alias("lo"), F.max("logical_time").alias("hi"))
    hours = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR")))
                          .alias("logical_time"))
    audited = hours.join(per_hour, "logical_time", "left")
    delay_us = F.unix_micros("first_start") - F.unix_micros("logical_time")
    delay = F.floor(delay_us / F.lit(1_000_000)).cast("bigint")
    runs_n = F.coalesce("runs", F.lit(0)).cast("bigint")
    ok_n = F.coalesce("successes", F.lit(0)).cast("bigint")
    status = (F.when(runs_n == 0, "missing").when(ok_n == 0, "failed")
              .when(ok_n > 1, "rerun").when(F.col("delay_seconds") > late_after_seconds, "late")
              .otherwise("ok"))
    return (audited.select("logical_time", runs_n.alias("runs"), ok_n.alias("successes"),
                           "first_start", delay.alias("delay_seconds"))
            .withColumn("status", status))


def run_target_hour(runs: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """For each started run, the hour the scheduled report selects and whether it was meant.

    ``ref_hour`` is the zone's hour of the start minus one (-1 in the midnight
    hour); ``window_start`` is the start truncated to the hour minus one hour;
    ``intended`` is the scheduled hour minus one hour, on the zone's clock.
    """
    started = runs.where(F.col("started_at").isNotNull())
    local_start = instant_to_local("started_at", zone)
    one_hour = F.expr("INTERVAL 1 HOUR")
    window_start = F.date_trunc("hour", local_start).cast("timestamp_ntz") - one_hour
    intended = instant_to_local("logical_time", zone) - one_hour
    return started.select(
        "run_id",
        (F.hour(local_start) - 1).alias("ref_hour"),
        window_start.alias("window_start"),
        intended.alias("intended"),
        (window_start == intended).alias("on_target"),
    )


# Result SQL (DuckDB) over the whole report_runs table.

RUN_SCHEDULE_AUDIT_SQL = """
WITH h AS (
  SELECT unnest(generate_series(MIN(timezone('UTC', logical_time)), MAX(timezone('UTC', logical_time)),
                                INTERVAL 1 HOUR)) AS logical_time
  FROM report_runs),
r AS (
  SELECT timezone('UTC', logical_time) AS logical_time, COUNT(*) AS runs,
    COUNT(*) FILTER (WHERE state = 'success') AS successes,
    MIN(timezone('UTC', started_at)) FILTER (WHERE state = 'success') AS first_start
  FROM report_runs GROUP BY timezone('UTC', logical_time)),
a AS (
  SELECT h.logical_time, COALESCE(r.runs, 0) AS runs, COALESCE(r.successes, 0) AS successes, r.first_start,
    CAST(floor((epoch_us(r.first_start) - epoch_us(h.logical_time)) / 1000000) AS BIGINT) AS delay_seconds
  FROM h LEFT JOIN r USING (logical_time))
SELECT *, CASE WHEN runs = 0 THEN 'missing' WHEN successes = 0 THEN 'failed' WHEN successes > 1 THEN 'rerun'
               WHEN delay_seconds > 300 THEN 'late' ELSE 'ok' END AS status
FROM a
"""

RUN_TARGET_HOUR_SQL = f"""
SELECT run_id, CAST(hour(timezone('{DEFAULT_ZONE}', started_at)) - 1 AS INTEGER) AS ref_hour,
  date_trunc('hour', timezone('{DEFAULT_ZONE}', started_at)) - INTERVAL 1 HOUR AS window_start,
  timezone('{DEFAULT_ZONE}', logical_time) - INTERVAL 1 HOUR AS intended,
  date_trunc('hour', timezone('{DEFAULT_ZONE}', started_at)) - INTERVAL 1 HOUR
    = timezone('{DEFAULT_ZONE}', logical_time) - INTERVAL 1 HOUR AS on_target
FROM report_runs WHERE started_at IS NOT NULL
"""
