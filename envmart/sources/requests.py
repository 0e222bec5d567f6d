"""Planning provider requests as tables: month grids and paging."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _month_lit(m: str | _dt.date) -> Column:
    if isinstance(m, str):
        y, mm = m.replace("-", "")[:4], m.replace("-", "")[4:6]
        m = _dt.date(int(y), int(mm), 1)
    return F.expr(f"DATE'{m:%Y-%m-01}'")


def month_grid(spark: SparkSession, keys: DataFrame, first: str | _dt.date, last: str | _dt.date,
               month_col: str = "month_start") -> DataFrame:
    """Every month from ``first`` to ``last`` inclusive crossed with every key row.

    The months come from ``sequence``; the key table is the large side and
    each key row is expanded in place, so no shuffle is needed.
    """
    months = F.sequence(_month_lit(first), _month_lit(last), F.expr("INTERVAL 1 MONTH"))
    return keys.select("*", F.explode(months).alias(month_col))


def expand_pages(first_pages: DataFrame, total_col: str = "total_count", size_col: str = "num_of_rows",
                 page_col: str = "page_no") -> DataFrame:
    """One request per page: pages 1..ceil(total / size); a total of 0 gives none."""
    pages = F.ceil(F.col(total_col).cast("double") / F.col(size_col).cast("double")).cast("int")
    keep = [c for c in first_pages.columns if c != page_col]
    return (
        first_pages.where((F.col(total_col) > 0) & (F.col(size_col) > 0))
        .select(*keep, F.explode(F.sequence(F.lit(1), pages)).alias(page_col))
    )
