"""Time column expressions.

Elapsed whole days are the floor of elapsed time over 24 hours, measured in
microseconds.  ``datediff`` counts midnights instead (23:00 to 01:00 is one
day for it, zero here) and ``timestampdiff(DAY, ...)`` rounds negative spans
towards zero, so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(ts) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock (TIMESTAMP_NTZ) value.

    Built from the date and the time of day, so no session time zone (and no
    daylight-saving gap) takes part.
    """
    ts = _col(ts)
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01").cast("date")).cast("long")
    seconds = days * F.lit(86_400) + F.hour(ts).cast("long") * F.lit(3600) + F.minute(ts).cast("long") * F.lit(60)
    frac = (F.date_part(F.lit("SECOND"), ts) * F.lit(1_000_000)).cast("long")
    return seconds * F.lit(1_000_000) + frac


def elapsed_micros(start, end) -> Column:
    """Microseconds from ``start`` to ``end`` (negative when end is earlier)."""
    return wall_micros(end) - wall_micros(start)


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a datetime, a date or ISO text, without time-zone conversion."""
    if isinstance(value, str):
        text = value
    elif hasattr(value, "hour"):
        text = value.isoformat(sep=" ")
    else:
        text = f"{value.isoformat()} 00:00:00"
    return F.to_timestamp_ntz(F.lit(text))


def floor_div(numerator: Column, divisor: int) -> Column:
    """Integer division rounding towards minus infinity, as BIGINT.

    ``numerator - pmod(numerator, divisor)`` is an exact multiple of the
    divisor, so the quotient is a whole number and exact in a double.
    """
    whole = numerator - F.pmod(numerator, F.lit(divisor))
    return (whole / F.lit(divisor)).cast("long")


def elapsed_days(start, end) -> Column:
    """Whole days from ``start`` to ``end``: floor(elapsed / 24 h), as BIGINT."""
    return floor_div(elapsed_micros(start, end), MICROS_PER_DAY)


def fractional_days(start, end) -> Column:
    """Elapsed time from ``start`` to ``end`` in days of 24 hours, as DOUBLE."""
    return elapsed_micros(start, end).cast("double") / F.lit(float(MICROS_PER_DAY))


def month_start(ts) -> Column:
    """First day of the timestamp's calendar month, as DATE."""
    return F.trunc(F.to_date(_col(ts)), "month")


def months_between_starts(later, earlier) -> Column:
    """Whole calendar months from month start ``earlier`` to ``later``."""
    later, earlier = _col(later), _col(earlier)
    return (
        (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))
    ).cast("int")


def add_one_day(ts) -> Column:
    """Exactly 24 hours later, time of day kept."""
    return _col(ts) + F.expr("INTERVAL 1 DAY")
