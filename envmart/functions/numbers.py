"""Numeric parsing and exact aggregates.

Means and sums over doubles depend on summation order, so the same data
partitioned differently could give answers that differ in the last bit.
``exact_sum`` and ``exact_mean`` accumulate in ``DECIMAL(38, 9)``, which is
exact and order-free, and convert to double once at the end.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from envmart.functions._cols import col

EXACT = DecimalType(38, 9)


def parse_measure(c: Column | str, sentinels: Iterable[str] = ("-",)) -> Column:
    """Numeric text to double. NULL, empty text and any sentinel become NULL."""
    c = col(c)
    blank = c.isNull() | (c == "") | c.isin(list(sentinels))
    return F.when(blank, F.lit(None).cast("double")).otherwise(c.try_cast("double"))


def exact_sum(c: Column | str) -> Column:
    """Sum of non-NULL values, accumulated exactly; NULL when there are none."""
    return F.sum(col(c).cast(EXACT)).cast("double")


def exact_mean(c: Column | str) -> Column:
    """Plain mean of non-NULL values, accumulated exactly; NULL when there are none."""
    c = col(c)
    n = F.count(c)
    return F.when(n > 0, F.sum(c.cast(EXACT)).cast("double") / n.cast("double"))


def total_usage(houses: Column | str, use: Column | str) -> Column:
    """``houses * use`` rounded to two places, half to even on the scaled value."""
    x = col(houses).cast("double") * col(use).cast("double")
    return F.rint(x * F.lit(100.0)) / F.lit(100.0)
