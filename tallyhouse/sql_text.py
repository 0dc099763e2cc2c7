"""Helpers that spell DuckDB SQL fragments shared by the result SQL of several queries."""

from __future__ import annotations

from tallyhouse.functions.timeparse import local_time_sql
from tallyhouse.schemas import DEFAULT_AS_OF, DEFAULT_CATEGORIES, DEFAULT_ZONE

LOCAL_TIME = local_time_sql("timestamp")


def as_of_sql(as_of: str = DEFAULT_AS_OF) -> str:
    return f"TIMESTAMPTZ '{as_of.replace('T', ' ')}'"


def local_as_of_sql(as_of: str = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> str:
    return f"timezone('{zone}', {as_of_sql(as_of)})"


def target_hour_sql(as_of: str = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE) -> str:
    return f"(hour({local_as_of_sql(as_of, zone)}) - 1)"


def window_start_sql(as_of: str = DEFAULT_AS_OF, zone: str = DEFAULT_ZONE, hours: int = 1) -> str:
    return f"(date_trunc('hour', {local_as_of_sql(as_of, zone)}) - INTERVAL {hours} HOUR)"


def max_case_cells(categories=DEFAULT_CATEGORIES, value="Total_Revenue") -> str:
    return ",\n  ".join(
        f"MAX(CASE WHEN Category = '{c}' THEN {value} ELSE CAST(0 AS FLOAT) END) AS \"{c}\""
        for c in categories)


def exact_cells(categories=DEFAULT_CATEGORIES, value="revenue") -> str:
    return ",\n  ".join(
        f"CAST(COALESCE(SUM(CASE WHEN Category = '{c}' THEN {value} END), 0) AS DECIMAL(38,2)) AS \"{c}\""
        for c in categories)


def category_list_sql(categories=DEFAULT_CATEGORIES) -> str:
    return ", ".join(f"'{c}'" for c in categories)
