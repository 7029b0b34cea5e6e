"""Exact rounding of means.

Means of integer columns (latency in ms) are reported rounded half up.
Rounding the double ``avg`` can go wrong on ties (1.005 is stored below
1.005), so these helpers round the exact fraction ``total / n`` with decimal
integer division, which never overflows a long sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def mean_half_up(total: Column, n: Column, digits: int = 0) -> Column:
    """``total / n`` rounded half up to ``digits`` decimals; NULL when n is 0.

    With ``digits=0`` the result is a bigint, otherwise a double.
    """
    k = 10**digits
    num = total.cast("decimal(38,0)") * F.lit(2 * k) + n.cast("decimal(38,0)")
    den = n.cast("decimal(38,0)") * F.lit(2)
    q = F.when(n > 0, _div(num, den))
    return q if digits == 0 else q / F.lit(float(k))
