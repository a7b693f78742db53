"""Exact money arithmetic and exact rounding of ratios, half away from zero.

Averages and percentages are reported rounded, and the rounding must be taken from the
exact value: a double mean, or a decimal quotient already cut to six places, can round the
wrong way once a group holds tens of thousands of rows. Ratios therefore keep numerator
and denominator as integers and round with one integral division:

    round_half_up(n / m, d) = sign(n / m) * floor((2 * |n| * 10^d + |m|) / (2 * |m|)) / 10^d

which is exact for any group size. A zero or NULL denominator gives NULL.

Money is summed as a ``long`` count of cents. Sums of ``decimal(10,2)`` widen past 18
digits, where Spark computes with Java ``BigDecimal``; cents stay on the fast ``long``
path, and ANSI mode raises instead of wrapping should a sum ever leave the ``long`` range.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, functions as F

_WIDE = "decimal(38,0)"


def _rounded_units(num: Column, den: Column, places: int) -> Column:
    """``num / den`` in units of ``10^-places``, rounded half away from zero, as ``decimal(38,0)``."""
    n = num.cast(_WIDE)
    m = den.cast(_WIDE)
    scale = F.lit(Decimal(2 * 10**places))
    units = F.call_function("div", F.abs(n) * scale + F.abs(m), F.abs(m) * F.lit(Decimal(2)))
    signed = F.when((n < 0) != (m < 0), -units).otherwise(units)
    return F.when(m != 0, signed).cast(_WIDE)


def half_up_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places``, as a double.

    ``num`` and ``den`` must be integral (long or scale-0 decimal).
    """
    return _rounded_units(num, den, places).cast("double") / F.lit(float(10**places))


def to_cents(c: Column) -> Column:
    """A two-place money value as an exact ``long`` count of cents; NULL stays NULL."""
    return (c * F.lit(Decimal(100))).cast("long")


def from_cents(c: Column) -> Column:
    """Cents back to money, ``decimal(38,2)``."""
    return (c.cast(_WIDE) * F.lit(Decimal("0.01"))).cast("decimal(38,2)")


def mean_from_cents(total_cents: Column, count: Column) -> Column:
    """Mean money value from a cents total and a count, rounded once to the cent."""
    return from_cents(_rounded_units(total_cents, count, 0))
