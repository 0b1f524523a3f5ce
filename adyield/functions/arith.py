"""Exact decimal arithmetic on columns.

Ratios are rounded half away from zero on the exact quotient. Plain decimal
division first rounds to a fixed result scale, and rounding that again can go
wrong when the quotient sits just below a tie (2.4999999... rounded to six
places is 2.500000, then 3). The helpers below therefore round with integer
division, which Spark evaluates exactly for decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_quotient(num: Column, den: Column) -> Column:
    """``num div den``: the exact quotient truncated toward zero, as bigint."""
    return F.call_function("div", num, den)


def round_div(num: Column | str, den: Column | str, places: int, precision: int = 18) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals.

    Returns ``decimal(precision, places)``, or bigint when ``places`` is 0.
    NULL when either side is NULL or ``den`` is 0.
    """
    num, den = _col(num), _col(den)
    scale = 10**places
    magnitude = integer_quotient(F.abs(num) * (2 * scale) + F.abs(den), F.abs(den) * 2)
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (magnitude != 0), -magnitude).otherwise(magnitude)
    if places == 0:
        value = signed
    else:
        value = (signed.cast("decimal(38,0)") * F.lit(Decimal(1).scaleb(-places))).cast(
            f"decimal({precision},{places})"
        )
    return F.when(den != 0, value)


def round_half_up(value: Column | str, places: int, precision: int = 18) -> Column:
    """Round a decimal column half away from zero; bigint when ``places`` is 0."""
    rounded = F.round(_col(value), places)
    return rounded.cast("bigint") if places == 0 else rounded.cast(f"decimal({precision},{places})")


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """Unrounded ``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    num, den = _col(num), _col(den)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def exact_mean(value: Column | str, window=None) -> Column:
    """Mean as a double from the exact decimal sum (``avg`` of a decimal rounds to 6 places first)."""
    v = _col(value)
    total, count = F.sum(v), F.count(v)
    if window is not None:
        total, count = total.over(window), count.over(window)
    return safe_ratio(total, count)
