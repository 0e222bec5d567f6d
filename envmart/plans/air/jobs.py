"""Air jobs: each takes ``(spark, root)`` with ``root`` holding ``air_feed`` and ``metros``.

``load`` is the full hourly pipeline (landing files, staging table, history
merge). The marts and reports read the history as a DataFrame computed from
the feed, which equals the table the pipeline maintains.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from envmart.operators.aggregates import order_by_time
from envmart.operators.joins import attach_iso
from envmart.operators.merge import latest_batch
from envmart.plans import hourly
from envmart.plans.air import marts
from envmart.plans.air.clean import COLUMNS, KEYS, MEASURES, clean_air
from envmart.plans.hourly import HourlyFeed, landing_batch_id
from envmart.plans.common import iso_dimension, read
from envmart.sinks.landing import write_landing
from envmart.sinks.tables import overwrite, publish
from envmart.sources.csv import read_csv
from envmart.workspace import new_workspace, table_path

#: Seven-day mart reference date used when none is given.
DEFAULT_AS_OF = _dt.date(2024, 1, 28)

HISTORY_SCHEMA = StructType(
    [
        StructField("datetime", TimestampNTZType()),
        StructField("metro", StringType()),
        StructField("stationName", StringType()),
        StructField("stationCode", StringType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
    ]
)
LANDING_SCHEMA = StructType([*HISTORY_SCHEMA.fields, StructField("batch_id", StringType())])


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read(spark, root, "air_feed"), read(spark, root, "metros")


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    feed, metros = _inputs(spark, root)
    return clean_air(feed, metros)


def history(spark: SparkSession, root: str) -> DataFrame:
    """The merged station history, with batch lineage columns."""
    return marts.history(cleaned(spark, root))


def _iso(spark: SparkSession, root: str) -> DataFrame:
    return iso_dimension(read(spark, root, "metros"))


# ---------------------------------------------------------------- pipeline


AIR_FEED = HourlyFeed("air_quality", tuple(COLUMNS), tuple(KEYS), HISTORY_SCHEMA)


def load_batches(spark: SparkSession, batches: DataFrame, workspace: str) -> str:
    """Land, stage and merge cleaned air batches into the history table. Returns its path."""
    return hourly.load_batches(spark, AIR_FEED, batches, workspace)


def load(spark: SparkSession, root: str) -> DataFrame:
    """Decode, clean and merge every air response into the insert-only history."""
    ws = new_workspace(spark, "air_quality_load")
    hist_path = load_batches(spark, cleaned(spark, root), ws)
    return AIR_FEED.read_history(spark, hist_path).select(*COLUMNS)


def landing_batches(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows landed as CSV per Seoul fetch hour, read back with the fixed schema."""
    ws = new_workspace(spark, "air_landing_batches")
    path = table_path(ws, "landing/air_quality")
    rows = cleaned(spark, root).select(*COLUMNS, landing_batch_id().alias("batch_id"))
    write_landing(rows, path)
    back = read_csv(spark, path, LANDING_SCHEMA)
    return back.select("batch_id", *COLUMNS)


# ---------------------------------------------------------------- marts


def current_by_metro(spark: SparkSession, root: str, batch: int | None = None) -> DataFrame:
    """Current metro mart from one response (default: the newest), published and read back."""
    feed, metros = _inputs(spark, root)
    rows = feed.where(F.col("response_id") == batch) if batch is not None else latest_batch(feed, hourly.FETCH_ORDER, "response_id")
    mart = marts.current_by_metro(clean_air(rows, metros), iso_dimension(metros))
    path = table_path(new_workspace(spark, "air_quality_current_by_metro"), "air_quality_current_by_metro")
    publish(mart, path)
    return spark.read.parquet(path)


def total_by_metro(spark: SparkSession, root: str, as_of: _dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Seven-day station mart from the history, published and read back in time order."""
    mart = marts.total_by_metro(history(spark, root), _iso(spark, root), as_of)
    path = table_path(new_workspace(spark, "air_quality_total_by_metro"), "air_quality_total_by_metro")
    publish(mart, path)
    return order_by_time(spark.read.parquet(path), "stationCode")


def refresh_batches(spark: SparkSession, batches: DataFrame, iso: DataFrame, workspace: str) -> DataFrame:
    """The hourly job over a run of pending batches, in batch order.

    For each batch: merge it, publish the current mart from that batch and
    the seven-day mart from the history so far. The current mart of a batch
    depends on that batch only, so all of them come from one aggregation
    keyed by batch; the merge is the one-pass equivalent of merging the
    batches one by one; the seven-day mart is republished from the merged
    history as of the newest batch, which is what the last run leaves.
    Returns the stacked current marts, each row tagged with its batch.
    """
    batches = batches.persist(StorageLevel.MEMORY_AND_DISK)
    hist_path = load_batches(spark, batches, workspace)
    usable = batches.where(F.col("datetime").isNotNull() & F.col("metro").isNotNull())
    per_batch = marts.mean_by(usable, ["response_id", "metro", "datetime"], MEASURES)
    stacked = attach_iso(per_batch, iso, "inner").select("response_id", marts.CODE, "datetime", "metro", *marts.AVG_COLUMNS)
    current_path = table_path(workspace, "air_quality_current_by_metro_runs")
    publish(stacked, current_path)

    as_of = hourly.as_of_newest(batches).first()[0]
    first_day = F.date_sub(F.lit(as_of), 6)
    recent = AIR_FEED.read_history(spark, hist_path).where((F.col(hourly.DAY) >= first_day) & (F.to_date("datetime") >= first_day))
    seven = order_by_time(attach_iso(recent, iso, "inner").select(*COLUMNS, marts.CODE), "stationCode")
    publish(seven, table_path(workspace, "air_quality_total_by_metro"))
    batches.unpersist()
    return spark.read.parquet(current_path)


def hourly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Replay every response through the hourly job; the stacked current marts."""
    ws = new_workspace(spark, "air_hourly_refresh")
    return refresh_batches(spark, cleaned(spark, root), _iso(spark, root), ws)


def daily_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Daily pollutant means per metro over the merged history."""
    return marts.rollup_by_metro(history(spark, root), _iso(spark, root), "day")


def weekly_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Weekly (from Monday) pollutant means per metro over the merged history."""
    return marts.rollup_by_metro(history(spark, root), _iso(spark, root), "week")


def monthly_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """Monthly pollutant means per metro over the merged history."""
    return marts.rollup_by_metro(history(spark, root), _iso(spark, root), "month")


def hourly_metro_means(spark: SparkSession, root: str) -> DataFrame:
    """Pollutant means per metro and hour over the merged history."""
    return marts.hourly_metro_means(history(spark, root), _iso(spark, root))


def worst_hours_by_metro(spark: SparkSession, root: str) -> DataFrame:
    """The five hours with the highest metro-mean PM10 per metro."""
    return marts.worst_hours(hourly_metro_means(spark, root))


def exceedance_days_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Hours per station and day with PM10 or PM2.5 above the alert thresholds."""
    return marts.exceedance_days(history(spark, root))


def station_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Share of the expected hourly readings each station delivered."""
    return marts.station_completeness(history(spark, root))


def station_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest reading time per station, for a live map."""
    return marts.station_latest(history(spark, root))


def conflicting_redeliveries(spark: SparkSession, root: str) -> DataFrame:
    """Station-hours delivered more than once with differing readings, and the batch kept."""
    return marts.conflicting_redeliveries(cleaned(spark, root))


def reading_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each air reading with the time it was valid."""
    return marts.reading_versions(cleaned(spark, root))


def station_metro_changes(spark: SparkSession, root: str) -> DataFrame:
    """Stations whose metro spelling changes between responses."""
    return marts.station_metro_changes(read(spark, root, "air_feed"))


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Records, missing-value marks and flagged readings per raw metro spelling and day."""
    return marts.feed_quality(read(spark, root, "air_feed"))


def rejected_rows(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine unusable raw records with their reason, written to a quarantine table."""
    feed, metros = _inputs(spark, root)
    path = table_path(new_workspace(spark, "air_rejected_rows"), "air_quality_quarantine")
    overwrite(marts.rejected_rows(feed, metros), path)
    return spark.read.parquet(path)


def distinct_stations_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of reporting stations per metro and day."""
    return marts.distinct_stations_approx(cleaned(spark, root))


def pm_percentiles_by_metro_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of PM10 and PM2.5 per metro and day."""
    with hourly.first_deliveries(cleaned(spark, root), KEYS) as first:
        return marts.pm_percentiles(first)
