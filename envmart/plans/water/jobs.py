"""Water jobs: each takes ``(spark, root)`` with ``root`` holding ``water_feed`` and ``metros``."""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.operators.aggregates import order_by_time
from envmart.operators.joins import attach_iso
from envmart.operators.merge import latest_batch
from envmart.plans import hourly
from envmart.plans.common import iso_dimension, read
from envmart.plans.water import marts
from envmart.plans.water.clean import COLUMNS, WATER_FEED, clean_water, with_metro
from envmart.sinks.tables import publish
from envmart.workspace import new_workspace, table_path

DEFAULT_AS_OF = _dt.date(2024, 1, 28)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    return clean_water(read(spark, root, "water_feed"))


def history(spark: SparkSession, root: str) -> DataFrame:
    """The merged facility history, with batch lineage columns."""
    return hourly.history_of(WATER_FEED, cleaned(spark, root))


def _iso(spark: SparkSession, root: str) -> DataFrame:
    return iso_dimension(read(spark, root, "metros"))


def load(spark: SparkSession, root: str) -> DataFrame:
    """Decode, clean and merge every water response into the insert-only history."""
    ws = new_workspace(spark, "water_pollutants_load")
    path = hourly.load_batches(spark, WATER_FEED, cleaned(spark, root), ws)
    return WATER_FEED.read_history(spark, path).select(*COLUMNS)


def backfill_into(spark: SparkSession, batches: DataFrame, hist_path: str) -> None:
    """Apply many pending batches to the history at ``hist_path`` in one write.

    Equals merging them one by one in batch order; splitting the pending
    batches into several runs taken in order gives the same table.
    """
    hourly.merge_into_history(spark, WATER_FEED, hourly.history_of(WATER_FEED, batches), hist_path)


def backfill(spark: SparkSession, root: str) -> DataFrame:
    """Replay every pending water response into an empty history in one pass."""
    path = table_path(new_workspace(spark, "water_backfill"), WATER_FEED.table)
    backfill_into(spark, cleaned(spark, root), path)
    return WATER_FEED.read_history(spark, path).select(*COLUMNS)


def current_by_metro(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Current facility mart from one response (default: the newest), published and read back."""
    feed = read(spark, root, "water_feed")
    rows = feed.where(F.col("response_id") == batch) if batch is not None else latest_batch(feed, hourly.FETCH_ORDER, "response_id")
    mart = marts.current_by_metro(clean_water(rows), _iso(spark, root))
    path = table_path(new_workspace(spark, "water_pollutants_current_by_metro"), "hourly_water_pollutants_current_by_metro")
    publish(mart, path)
    return spark.read.parquet(path)


def total_by_metro(spark: SparkSession, root: str, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day facility mart from the history, published and read back in time order."""
    mart = marts.total_by_metro(history(spark, root), _iso(spark, root), as_of)
    path = table_path(new_workspace(spark, "water_pollutants_total_by_metro"), "hourly_water_pollutants_total_by_metro")
    publish(mart, path)
    return order_by_time(spark.read.parquet(path), "facultyName")


def refresh_batches(spark: SparkSession, batches: DataFrame, iso: DataFrame, workspace: str) -> DataFrame:
    """The hourly water job over a run of pending batches, in batch order.

    Merges the batches, publishes every batch's current facility mart tagged
    with its batch, and republishes the seven-day mart as of the newest batch.
    """
    batches = batches.persist(StorageLevel.MEMORY_AND_DISK)
    hist_path = hourly.load_batches(spark, WATER_FEED, batches, workspace)
    stacked = attach_iso(with_metro(batches), iso, "inner").select("response_id", *marts.CURRENT_COLUMNS)
    current_path = table_path(workspace, "hourly_water_pollutants_current_runs")
    publish(stacked, current_path)

    as_of = hourly.as_of_newest(batches).first()[0]
    first_day = F.date_sub(F.lit(as_of), 6)
    recent = WATER_FEED.read_history(spark, hist_path).where((F.col(hourly.DAY) >= first_day) & (F.to_date("datetime") >= first_day))
    seven = order_by_time(attach_iso(with_metro(recent), iso, "inner").select(*marts.TOTAL_COLUMNS), "facultyName")
    publish(seven, table_path(workspace, "hourly_water_pollutants_total_by_metro"))
    batches.unpersist()
    return spark.read.parquet(current_path)


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay every response through the hourly job; the stacked current marts."""
    ws = new_workspace(spark, "water_hourly_refresh")
    return refresh_batches(spark, cleaned(spark, root), _iso(spark, root), ws)


def daily_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Daily tap-water quality means per metro over the merged history."""
    return marts.daily_by_metro(history(spark, root), _iso(spark, root))


def weekly_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (from Monday) tap-water quality means per metro over the merged history."""
    return marts.rollup_by_metro(history(spark, root), _iso(spark, root), "week")


def monthly_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Monthly tap-water quality means per metro over the merged history."""
    return marts.rollup_by_metro(history(spark, root), _iso(spark, root), "month")


def ph_out_of_range(spark: SparkSession, root: str) -> DataFrame:
    """Facility-hours whose pH lies outside the drinking-water range."""
    return marts.ph_out_of_range(history(spark, root))


def facility_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading time per facility, for a live map."""
    return marts.facility_latest(history(spark, root))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Readings, maintenance marks and missing values per address prefix and day."""
    return marts.feed_quality(read(spark, root, "water_feed"))
