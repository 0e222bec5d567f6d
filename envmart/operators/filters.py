"""Row filters and cell-level cleaning."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_sentinels(df: DataFrame, cols: Sequence[str], token: str) -> DataFrame:
    """A cell exactly equal to ``token`` becomes NULL; the row stays."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(token)) for c in cols})


def require_time(df: DataFrame, col: str = "datetime") -> DataFrame:
    """Drop readings without a timestamp."""
    return df.where(F.col(col).isNotNull())


def drop_incomplete(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop a row when any of ``cols`` is NULL; zero is kept."""
    return df.dropna(how="any", subset=list(cols))


def exclude_rollup_codes(df: DataFrame, col: str) -> DataFrame:
    """Drop province-level codes, whose decimal text ends in ``000``."""
    c = F.col(col).cast("string")
    return df.where(c.isNull() | ~c.endswith("000"))


def trailing_days(df: DataFrame, col: str, as_of: _dt.date | str | Column, days: int = 7) -> DataFrame:
    """Keep rows whose calendar date is later than ``as_of - days``.

    That is ``as_of`` and the ``days - 1`` days before it, plus any later
    date. NULL times are dropped. Written as a bound on the timestamp itself
    so that it reaches the Parquet scan as a pushed filter.
    """
    if isinstance(as_of, Column):
        first_day = F.date_sub(as_of, days - 1)
        return df.where(F.to_date(F.col(col)) >= first_day)
    if isinstance(as_of, str):
        as_of = _dt.date.fromisoformat(as_of)
    first = _dt.datetime.combine(as_of - _dt.timedelta(days=days - 1), _dt.time())
    return df.where(F.col(col) >= F.expr(f"TIMESTAMP_NTZ'{first:%Y-%m-%d %H:%M:%S}'"))


def non_empty(df: DataFrame, items_col: str) -> DataFrame:
    """Keep payload rows whose decoded item list has at least one element."""
    return df.where(F.size(F.col(items_col)) > 0)
