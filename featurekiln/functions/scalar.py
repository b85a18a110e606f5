"""Column expressions with the exact semantics feature jobs rely on.

All helpers return built-in Spark expressions, so they stay inside whole-stage
code generation.  Time arithmetic works on naive (``timestamp_ntz``) values in
microseconds, which makes results independent of the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000

# Money is summed as an exact decimal so totals do not depend on partitioning.
MONEY_TYPE = "decimal(38,6)"


def ntz(value: str | dt.datetime | dt.date) -> Column:
    """A ``timestamp_ntz`` literal, independent of the session time zone."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def to_micros(delta: dt.timedelta) -> int:
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end``."""
    return F.timestamp_diff("MICROSECOND", start, end)


def whole_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from ``start`` to ``end``, rounded toward minus infinity."""
    us = micros_between(start, end)
    return F.floor(us / F.lit(DAY_US)).cast("long")


def hours_between(start: Column, end: Column) -> Column:
    """Fractional hours from ``start`` to ``end``."""
    return micros_between(start, end) / F.lit(float(HOUR_US))


def hour_start(c: Column) -> Column:
    """The naive timestamp truncated to its hour, without any time-zone conversion.

    ``date_trunc`` would pass through the session zone, where a daylight-saving
    gap hour does not exist.
    """
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def nan_to_null(c: Column) -> Column:
    """Treat NaN as missing: NaN sorts above every number in Spark."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def or_zero(c: Column) -> Column:
    """A number with 0 in place of null, such as the sum of no amounts."""
    return F.coalesce(c, F.lit(0.0))


def money(c: Column) -> Column:
    """A double amount as an exact decimal for order-independent sums."""
    return c.cast(MONEY_TYPE)


def clip_lower(c: Column, k: float) -> Column:
    """``max(c, k)`` that keeps null as null (``greatest`` would skip it)."""
    return F.when(c < F.lit(k), F.lit(k)).otherwise(c)


def round_half_even(c: Column, places: int = 4) -> Column:
    """Binary half-to-even rounding, as array libraries round doubles."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def flag(cond: Column) -> Column:
    """0/1 long flag; a null comparison gives 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0)).cast("long")


def status_band(value: Column, bands: list[tuple[float, str]], otherwise: str) -> Column:
    """Map a number to a label: first band whose upper bound is above it, null stays null."""
    expr = None
    for upper, label in bands:
        expr = (F.when(value < F.lit(upper), F.lit(label)) if expr is None
                else expr.when(value < F.lit(upper), F.lit(label)))
    expr = expr.otherwise(F.lit(otherwise)) if expr is not None else F.lit(otherwise)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(expr)
