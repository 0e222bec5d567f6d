"""Grouped means, calendar rollups, rankings and ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from envmart.functions.numbers import exact_mean, exact_sum


def mean_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str], prefix: str = "avg_",
            count_as: str | None = None) -> DataFrame:
    """Plain mean of each measure per group, named ``prefix + measure``.

    NULLs are skipped and an all-NULL group gives NULL. Partial aggregation
    runs before the shuffle.
    """
    aggs = [exact_mean(m).alias(f"{prefix}{m}") for m in measures]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def period_start(c: Column | str, grain: str) -> Column:
    """First day of the calendar period holding timestamp or date ``c``.

    ``day`` is the date, ``week`` the Monday on or before it, ``month`` the
    first of the month. ``trunc`` works on dates, so the result does not
    depend on the session time zone.
    """
    d = F.to_date(F.col(c) if isinstance(c, str) else c)
    grain = grain.lower()
    if grain == "day":
        return d
    if grain == "week":
        return F.trunc(d, "week")
    if grain == "month":
        return F.trunc(d, "month")
    raise ValueError(f"unknown grain {grain!r}")


def period_rollup(df: DataFrame, time_col: str, grain: str, keys: Sequence[str],
                  means: Sequence[str] = (), sums: Sequence[str] = (), period_name: str | None = None,
                  mean_prefix: str = "avg_", count_as: str | None = None) -> DataFrame:
    """Daily, weekly or monthly figures per key: means for concentrations, sums for energy."""
    name = period_name or grain
    aggs = [exact_mean(m).alias(f"{mean_prefix}{m}") for m in means]
    aggs += [exact_sum(s).alias(s) for s in sums]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.withColumn(name, period_start(time_col, grain)).groupBy(*keys, name).agg(*aggs)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k.

    Each task keeps only its own best ``k`` rows per group before the shuffle
    (Spark plans a group limit below the window for ``row_number() <= k``), so
    a hot group costs no more than any other.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def latest_by(rows: DataFrame, key: str, readings: Sequence[str]) -> DataFrame:
    """Per ``key`` the latest ``datetime``, the rows at that time and the smallest of each reading among them.

    Rows are summed up by key and time first, so they are read once and only counts are compared.
    """
    at = rows.where(F.col(key).isNotNull()).groupBy(key, "datetime").agg(
        F.count(F.lit(1)).alias("rows_at_latest"), *[F.min(c).alias(c) for c in readings]
    )
    newest = F.max_by(F.struct("rows_at_latest", *readings), "datetime")
    return at.groupBy(key).agg(F.max("datetime").alias("latest"), newest.alias("__newest")).select(key, "latest", "__newest.*")


def order_by_time(df: DataFrame, *within: str, col: str = "datetime") -> DataFrame:
    """Ascending time order for marts that are read in time order.

    ``within`` orders the rows of one time, which lets the sort spread them over tasks.
    """
    return df.orderBy(col, *within)
