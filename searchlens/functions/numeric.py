"""Rounding and lenient number parsing.

All rounding in the reports is "to N decimals, halves away from zero".
Ratios of integers are rounded with integer arithmetic so that no binary
floating-point tie (1.005 and the like) can tip the result; values that are
already doubles (percentiles, deviations) are first fixed to six decimals,
which removes interpolation noise, and then rounded as decimals.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def floor_div(num: Column, den: Column) -> Column:
    """Exact floor division of two non-negative longs (den > 0)."""
    return ((num - F.pmod(num, den)) / den).cast("long")


def ratio_round(num: Column, den: Column, digits: int = 2) -> Column:
    """round(num / den, digits), halves away from zero, for integer inputs.

    NULL when ``den`` is NULL or 0. Returned as double.
    """
    num = num.cast("long")
    den = den.cast("long")
    scale = 10 ** digits
    q = floor_div(F.abs(num) * (2 * scale) + den, den * 2)
    value = (F.signum(num).cast("long") * q) / F.lit(float(scale))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(value)


def round_away(col: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero."""
    return F.round(col.cast("decimal(38,6)"), digits).cast("double")


def lenient_long(text: Column) -> Column:
    """A JSON number or numeric text as a whole number, halves away from zero.

    Anything that does not read as a number gives NULL.
    """
    return text.try_cast("decimal(38,0)").try_cast("long")


STRICT_NUMBER = r"^\s*[+-]?[0-9]+(\.[0-9]+)?\s*$"


def strict_long(text: Column) -> Column:
    """Sign, digits and an optional decimal part only (white space around
    allowed), rounded half away from zero; thousands separators, exponents,
    words and empty text give NULL."""
    return F.when(text.rlike(STRICT_NUMBER), F.trim(text).try_cast("decimal(38,0)").try_cast("long"))


def pct(num: Column, den: Column, digits: int = 2) -> Column:
    """round(100 * num / den, digits) for counts."""
    return ratio_round(num.cast("long") * 100, den, digits)


def div_round(num: Column, den: Column) -> Column:
    """round(num / den) to a whole number, halves away from zero, for
    integral inputs of up to 38 digits and den > 0. Exact: the floor
    division is done on decimal(38,0) through ``pmod``, so no intermediate
    rounding can tip a result."""
    n = num.cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    top = F.abs(n) * 2 + d
    bottom = d * 2
    q = ((top - F.pmod(top, bottom)) / bottom).cast("decimal(38,0)")
    return (F.signum(n).cast("decimal(38,0)") * q).cast("decimal(38,0)")


MICRO = 1_000_000


def micros(amount: Column) -> Column:
    """An amount with at most six decimals as whole millionths (exact)."""
    return (amount.cast("decimal(38,6)") * MICRO).cast("decimal(38,0)")


def from_units(units: Column, digits: int) -> Column:
    """Whole units of 10^-digits back to a decimal(38,6) amount (exact)."""
    return (units.cast("decimal(38,6)") / F.lit(10 ** digits).cast("decimal(38,0)")).cast("decimal(38,6)")
