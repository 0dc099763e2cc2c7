"""Event-time text and zone arithmetic.

Order events carry their time as local wall-clock text, year-month-day-hour-
minute-second joined by ``-``.  Landed orders may hold unpadded fields
(``2024-6-1-7-5-0``); the producer itself always pads (``yyyy-MM-dd-HH-mm-ss``).
All functions return Column expressions, so they run inside whole-stage codegen.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# Six groups of digits joined by '-': fields padded or not.
LENIENT_TEXT = r"^[0-9]+-[0-9]+-[0-9]+-[0-9]+-[0-9]+-[0-9]+\z"
# Exactly yyyy-MM-dd-HH-mm-ss, every field padded, nothing around it.
STRICT_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}\z"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _time_from_parts(parts: Column) -> Column:
    """Local date-time from the six text fields of event text (NULL when not a real time)."""
    fields = [F.get(parts, i).try_cast("int") for i in range(6)]
    # Seconds run 0-59; make_timestamp would roll a 60 into the next minute.
    second = F.when(fields[5] < 60, fields[5])
    return F.try_make_timestamp_ntz(*fields[:5], second)


def _from_fields(text: Column, shape: str) -> Column:
    # The shape check nulls the text before it is split, rather than wrapping
    # the construction in CASE WHEN: Spark does not share subexpressions that
    # sit inside a conditional branch, so the split would run once per field.
    # get() yields NULL past the end, so text with fewer fields cannot raise.
    return _time_from_parts(F.split(F.when(text.rlike(shape), text), "-"))


def local_event_time(text) -> Column:
    """Local date-time (TIMESTAMP_NTZ) of event text whose fields may be unpadded.

    Text that is not six '-'-joined numbers, or not a real date-time (hour 24,
    30 February), gives NULL.  The result does not depend on the session zone.
    """
    return _from_fields(_as_col(text), LENIENT_TEXT)


def strict_event_time(text) -> Column:
    """Local date-time of event text in exactly the producer's padded format, else NULL."""
    return _from_fields(_as_col(text), STRICT_TEXT)


def with_local_time(df, text_col: str = "timestamp", name: str = "event_time", strict: bool = False):
    """Add the local date-time of ``text_col`` as a plain column ``name``.

    The text is checked and split once in a projection; the time is then
    built by ``inline`` over a one-element array.  Catalyst does not push
    filters on generated columns below the generator, so filters on the time
    (hour, range, NULL) read the column instead of re-parsing the text inside
    the filter, where Spark shares no subexpressions.
    """
    parts = "__time_parts"
    text = F.col(text_col)
    shape = STRICT_TEXT if strict else LENIENT_TEXT
    staged = df.select("*", F.split(F.when(text.rlike(shape), text), "-").alias(parts))
    built = F.struct(_time_from_parts(F.col(parts)).alias(name))
    return staged.select(*[F.col(c) for c in df.columns], F.inline(F.array(built)))


def format_event_time(ts) -> Column:
    """Format a local date-time as the producer's event text."""
    return F.date_format(_as_col(ts), "yyyy-MM-dd-HH-mm-ss")


def local_to_instant(local, zone: str) -> Column:
    """The instant (TIMESTAMP) at which the zone's wall clock shows ``local``.

    Like every instant conversion here it assumes a UTC session time zone
    (see :func:`require_utc_session`).
    """
    return F.to_utc_timestamp(_as_col(local).cast("timestamp"), zone)


def instant_to_local(ts, zone: str) -> Column:
    """The zone's wall-clock date-time (TIMESTAMP_NTZ) at instant ``ts``."""
    return F.from_utc_timestamp(_as_col(ts), zone).cast("timestamp_ntz")


def require_utc_session(spark) -> None:
    """Fail fast when the session zone is not UTC, which instant conversions assume."""
    zone = spark.conf.get("spark.sql.session.timeZone")
    if zone not in UTC_NAMES:
        raise ValueError(f"set spark.sql.session.timeZone to UTC (it is {zone!r})")


def use_utc_session(spark) -> None:
    """Run the session in UTC, as the instant conversions here assume (jobs call this)."""
    if spark.conf.get("spark.sql.session.timeZone") not in UTC_NAMES:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


UTC_NAMES = ("UTC", "Etc/UTC", "GMT", "Z", "+00:00")


def _aware(as_of) -> datetime:
    if isinstance(as_of, str):
        as_of = datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return as_of if as_of.tzinfo is not None else as_of.replace(tzinfo=timezone.utc)


def local_hour(as_of, zone: str) -> int:
    """Hour of day of instant ``as_of`` on the zone's wall clock, computed on the driver."""
    from zoneinfo import ZoneInfo

    return _aware(as_of).astimezone(ZoneInfo(zone)).hour


def hour_field(text="timestamp") -> Column:
    """The hour field (fourth '-'-separated number) of event text, without building a time.

    For readable text it equals the hour of :func:`local_event_time`, so it
    serves as an exact, cheap prefilter before the full parse.
    """
    return F.get(F.split(_as_col(text), "-"), 3).try_cast("int")


def instant_literal(as_of) -> Column:
    """A TIMESTAMP literal for an instant given as an aware datetime or ISO text.

    Naive datetimes and zone-less text are read as UTC.
    """
    epoch_us = int(_aware(as_of).timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(epoch_us))


def zoned_hour_before(as_of, zone: str) -> Column:
    """Hour of day of instant ``as_of`` on the zone's clock, minus one.

    This is the scheduled report's target hour: -1 during the local midnight
    hour, which selects nothing.
    """
    return F.hour(instant_to_local(instant_literal(as_of), zone)) - F.lit(1)


def last_complete_hour_start(as_of, zone: str, hours: int = 1) -> Column:
    """Local start of the window of ``hours`` complete hours before ``as_of``."""
    end = F.date_trunc("hour", instant_to_local(instant_literal(as_of), zone)).cast("timestamp_ntz")
    return end - F.make_dt_interval(F.lit(0), F.lit(hours))


def last_complete_hour_end(as_of, zone: str) -> Column:
    """Local end (exclusive) of the last complete hour before ``as_of``."""
    return F.date_trunc("hour", instant_to_local(instant_literal(as_of), zone)).cast("timestamp_ntz")


def local_time_sql(text: str, strict: bool = False) -> str:
    """DuckDB expression for :func:`local_event_time` (or :func:`strict_event_time`) of ``text``.

    Used by the result SQL that states what the Spark queries return.
    """
    shape = STRICT_TEXT if strict else LENIENT_TEXT
    part = [f"TRY_CAST(split_part({text}, '-', {i}) AS BIGINT)" for i in range(1, 7)]
    return (f"CASE WHEN regexp_full_match({text}, '{shape[1:-2]}') "
            f"AND {part[3]} BETWEEN 0 AND 23 AND {part[4]} BETWEEN 0 AND 59 AND {part[5]} BETWEEN 0 AND 59 "
            f"THEN TRY(make_timestamp({', '.join(part)})) END")
