"""Exact rounding of ratios.

Double rounding differs between engines on exact halves, so every rounded
ratio here is computed in integers: round(n / d, k) half away from zero is
``sign(n) * floor((2 * |n| * 10^k + d) / (2 * d)) / 10^k`` for d > 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def half_up_ratio(num, den, places: int) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, as a double.

    ``num`` and ``den`` must hold whole numbers; the result is null when the
    denominator is null or not positive.
    """
    n = _col(num).cast("decimal(28,0)")
    d = _col(den).cast("decimal(20,0)")
    scale = 10 ** places
    # 38 digits hold the doubled numerator of any sum of money; `div` stays in whole numbers
    a = (F.abs(n) * F.lit(2 * scale)).cast("decimal(38,0)") + d
    whole = F.call_function("div", a.cast("decimal(38,0)"), F.when(d > 0, d * 2))
    signed = F.when(n < 0, -whole).otherwise(whole)
    return F.when(d > 0, signed / F.lit(float(scale)))


def pct_rate(num, den, places: int = 2) -> Column:
    """Percentage ``100 * num / den`` rounded half up; 0.0 on a zero denominator."""
    return F.coalesce(half_up_ratio(_col(num).cast("decimal(25,0)") * 100, den, places), F.lit(0.0))


def money_cents(c) -> Column:
    """A decimal(.., 2) amount as a whole number of cents."""
    return (_col(c) * 100).cast("long")
