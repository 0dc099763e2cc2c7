"""Revenue arithmetic.

The scheduled report multiplies an INT quantity by a FLOAT unit price in
double precision and stores sums as 32-bit FLOAT.  The dated reports instead
round the unit price half up to cents and sum exactly in DECIMAL, so they never
lose cents to binary floating point.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schemas import MONEY


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def line_revenue(quantity="quantity", price="price_per_unit") -> Column:
    """quantity × price in double precision; NULL when either factor is NULL."""
    return _as_col(quantity).cast("double") * _as_col(price).cast("double")


def to_report_float(total) -> Column:
    """A double total rounded to the report's 32-bit FLOAT."""
    return _as_col(total).cast("float")


def price_cents(price="price_per_unit") -> Column:
    """A FLOAT unit price rounded half up to cents, from its exact binary value."""
    exact = _as_col(price).cast("double").try_cast("decimal(38,12)")
    return F.round(exact, 2)


def exact_revenue(quantity="quantity", cents=None) -> Column:
    """quantity × price in cents, exactly, as DECIMAL(38,2)."""
    cents = price_cents() if cents is None else _as_col(cents)
    return (_as_col(quantity).cast("decimal(10,0)") * cents).cast(MONEY)


def money_sum(revenue) -> Column:
    """Exact sum of revenue as DECIMAL(38,2)."""
    return F.sum(_as_col(revenue)).cast(MONEY)


def zero_money() -> Column:
    return F.lit(0).cast(MONEY)


def line_revenue_sql(q: str = "quantity", p: str = "price_per_unit") -> str:
    """DuckDB expression for :func:`line_revenue`."""
    return f"(CAST({q} AS DOUBLE) * CAST({p} AS DOUBLE))"


def price_cents_sql(p: str = "price_per_unit") -> str:
    """DuckDB expression for :func:`price_cents`."""
    return f"CAST(round(CAST(CAST({p} AS DOUBLE) AS DECIMAL(38,12)), 2) AS DECIMAL(18,2))"


def exact_revenue_sql(q: str = "quantity", cents: str | None = None) -> str:
    """DuckDB expression for :func:`exact_revenue`."""
    cents = price_cents_sql() if cents is None else f"CAST({cents} AS DECIMAL(18,2))"
    return f"(CAST({q} AS DECIMAL(18,0)) * {cents})"
