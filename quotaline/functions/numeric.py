"""Money types and exact rounding of ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money after cleaning: 19 integer digits and 9 decimals; products with a
# decimal(3,2) weight stay exact at this width.
MONEY = "decimal(28,9)"


def money(col: Column) -> Column:
    return col.cast(MONEY)


def round_half_up(col: Column, digits: int = 0) -> Column:
    """Round half away from zero (Spark's ``round``; never banker's rounding)."""
    return F.round(col, digits)


def rounded_ratio(num: Column, den: Column, factor: int = 100, digits: int = 1) -> Column:
    """``round(num / den * factor, digits)`` half away from zero, decided on the exact ratio.

    Floating point would put 9 / 2000 * 100 at 0.44999999999999996 and round it
    down; here both sides become scaled decimals and the rounding is done with an
    exact integer division, so ties are always detected.  NULL when ``den`` is 0
    or either side is NULL.  Inputs must fit decimal(28,9).
    """
    scale = factor * 10**digits
    n = num.cast("decimal(28,9)")
    d = den.cast("decimal(28,9)")
    a = F.abs(n) * F.lit(2 * scale).cast("decimal(9,0)")
    b = F.abs(d)
    q = F.call_function("div", a + b, b * F.lit(2).cast("decimal(1,0)"))
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**digits)))
