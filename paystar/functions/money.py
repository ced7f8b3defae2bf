"""Exact money arithmetic.

Amounts are held as ``decimal(18,2)`` so sums are exact.  Reported figures are
rounded to two decimals with halves away from zero, computed on integers (cents
or counts) so no intermediate floating-point or decimal rounding can move a
result across a half-cent boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE = "decimal(38,0)"


def to_money(col: Column | str) -> Column:
    """Round a double amount to cents, halves away from zero; NULL if it doesn't fit."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast(MONEY)


def cents(col: Column | str) -> Column:
    """Whole number of cents of a money column, as a wide decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return (c * 100).cast(WIDE)


def money_double(col: Column | str) -> Column:
    """A money value (or an exact decimal sum of them) as a double, rounded last."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double")


def ratio_round(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """``round(numerator / denominator, scale)``, halves away from zero, computed exactly.

    Both inputs must be whole numbers (counts, or sums in cents).  The result is
    a double; NULL when the denominator is 0 or NULL.
    """
    num = numerator.cast(WIDE)
    den = denominator.cast(WIDE)
    factor = F.lit(10**scale).cast(WIDE)
    two = F.lit(2).cast(WIDE)
    magnitude = F.call_function(
        "div", two * F.abs(num) * factor + F.abs(den), two * F.abs(den)
    )
    signed = F.when(num * den < 0, -magnitude).otherwise(magnitude)
    return F.when(den != 0, signed.cast("double") / F.lit(float(10**scale)))


def money_round(total: Column) -> Column:
    """Round an exact decimal money total to cents, halves away from zero, as a double."""
    return F.round(total, 2).cast("double")


def mean_round(total: Column, count: Column) -> Column:
    """Mean of money, ``total / count``, rounded to cents from the exact cent sum."""
    return ratio_round(cents(total), count.cast(WIDE) * 100, 2)


def pct_round(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded to two decimals, halves away from zero."""
    return ratio_round(part.cast(WIDE) * 100, whole, 2)
