"""Exact division and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double; NULL for a zero or NULL denominator."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)


def rounded_quotient_2dp(numerator: Column, denominator: Column) -> Column:
    """Quotient of two integers rounded half away from zero to two decimals.

    The rounding is done in integer arithmetic on the exact quotient, so edge
    cases such as 29/200 = 0.145 round to 0.15 rather than to the nearest double.
    NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast("long")
    d = denominator.cast("long")
    sign = F.signum(n) * F.signum(d)
    q = F.floor((F.abs(n) * 200 + F.abs(d)) / (F.abs(d) * 2))
    return F.when(d != 0, sign * q.cast("double") / 100.0)


def round_half_away_int(x: Column) -> Column:
    """A double rounded half away from zero to an int."""
    return F.round(x, 0).cast("int")


MONEY_TOTAL = "decimal(28,2)"


def money_sum(column) -> Column:
    """Sum of money amounts as ``decimal(28,2)``, also when summing partial sums.

    Spark widens a sum of sums to 38 digits; 28 digits hold any realistic total of
    ``decimal(18,2)`` amounts, and the type stays the same whether or not a step
    pre-aggregates.
    """
    col = F.col(column) if isinstance(column, str) else column
    return F.sum(col).cast(MONEY_TOTAL)
