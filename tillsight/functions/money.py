"""Money column expressions.

A sum of doubles depends on the order in which partitions are combined, and a
one-bit change can move a customer across a quartile edge.  Amounts are
therefore rounded to cents (half away from zero) and summed as exact decimals;
only the finished sum or mean is turned into a double, as the nearest double
to the exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Room for 18 digits of whole currency units in a single amount.
CENTS_TYPE = "decimal(20,2)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number, so it must go early."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def to_cents(amount) -> Column:
    """The amount rounded to cents, half away from zero, as an exact decimal.

    NaN and infinities must be nulled first (ANSI casts reject them).
    """
    return _col(amount).cast(CENTS_TYPE)


def decimal_to_double(total) -> Column:
    """An exact decimal sum as the nearest double."""
    return _col(total).cast("double")


def exact_mean(total, count) -> Column:
    """``total / count`` for an exact cents total, as the nearest double.

    Both operands are turned into doubles exactly (whole cents and counts stay
    below 2**53), so IEEE division gives the correctly rounded quotient.
    Null when the count is zero.
    """
    cents = (_col(total) * F.lit(100)).cast("decimal(38,0)").cast("double")
    denom = (_col(count) * F.lit(100)).cast("double")
    return F.when(_col(count) > 0, cents / denom)


def round_half_even_2(c) -> Column:
    """Round to two decimals as ``rint(x * 100) / 100`` (NumPy's rule).

    Spark's ``round`` and ``bround`` work on the decimal form of the double
    and so turn 1.015 into 1.02, where scaling first gives 1.01.
    """
    scaled = _col(c) * F.lit(100.0)
    return F.bround(scaled, 0) / F.lit(100.0)
