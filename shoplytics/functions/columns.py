"""Column expressions shared by the operators.

Everything here returns a ``Column`` built from built-in Spark SQL functions, so
the expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four funnel steps, in funnel order: product view, add to cart, checkout, purchase.
STEP_NAMES = ("view_product", "add_to_cart", "checkout", "purchase")
VIEW, CART, CHECKOUT, PURCHASE = STEP_NAMES


def col(c) -> Column:
    """A column from a name, a Column or a literal value."""
    if isinstance(c, str):
        return F.col(c)
    return c if isinstance(c, Column) else F.lit(c)


def round2_half_away(x: str | Column) -> Column:
    """Round a double to two decimals: the nearest integer to 100·x, halves away
    from zero, over 100.

    Scaling first keeps the result on the double's actual value, so 1.005 (stored
    as 1.00499…) rounds to 1.0 rather than to 1.01 as ``round(x, 2)`` would.
    """
    return F.round(col(x) * F.lit(100.0), 0) / F.lit(100.0)


def round2_half_even(x: str | Column) -> Column:
    """Round a double to two decimals with halves to even (0.125 becomes 0.12)."""
    return F.rint(col(x) * F.lit(100.0)) / F.lit(100.0)


def pct(numerator: str | Column, denominator: str | Column) -> Column:
    """100·numerator/denominator in doubles, rounded half away from zero to two
    decimals; null when the denominator is 0 or null."""
    share = F.try_divide(F.lit(100.0) * col(numerator).cast("double"), col(denominator).cast("double"))
    return round2_half_away(share)


def week_start(day: str | Column) -> Column:
    """The Monday on or before a date (1970-01-01 maps to 1969-12-29)."""
    return F.trunc(col(day), "week")


def event_date(ts: str | Column = "event_time") -> Column:
    """Calendar date of a naive timestamp."""
    return F.to_date(col(ts))


def date_start(day: str | Column) -> Column:
    """Midnight at the start of a date, as a naive timestamp."""
    return F.to_timestamp_ntz(col(day))


def normalized_name(name: str | Column = "event_name") -> Column:
    """Event name with leading and trailing Unicode white space removed and
    lower-cased; used to spot misspelt step names."""
    return F.lower(F.regexp_replace(col(name), r"(?U)^\s+|\s+$", ""))


def ntz_literal(value) -> Column:
    """A ``timestamp_ntz`` literal from a naive Python datetime (no session time
    zone involved), constant-folded so it can reach the Parquet scan."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value) -> Column:
    return F.lit(value.isoformat()).cast("date")
