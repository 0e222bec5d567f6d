"""Air marts and reports as pure DataFrame transformations."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from envmart.functions.time import parse_hour24
from envmart.operators.aggregates import latest_by, mean_by, order_by_time, period_rollup, top_k_per_group
from envmart.operators.filters import require_time, trailing_days
from envmart.operators.joins import attach_iso
from envmart.operators.merge import first_batch_rows, with_batch_time
from envmart.plans.air.clean import COLUMNS, KEYS, MEASURES, VALUE_FIELDS
from envmart.plans.hourly import BATCH_ORDER

AVG_COLUMNS = [f"avg_{m}" for m in MEASURES]
CODE = "ISO_3166_2_CODE"

#: Alert thresholds for particulate matter, in the feed's units.
PM10_LIMIT = 80.0
PM25_LIMIT = 35.0

#: The hourly span the feed covers, for completeness shares.
SPAN_START = _dt.datetime(2024, 1, 1, 1, 0)
SPAN_END = _dt.datetime(2024, 2, 1, 0, 0)


def history(cleaned: DataFrame) -> DataFrame:
    """The insert-only station history after applying every batch in order."""
    return first_batch_rows(with_batch_time(cleaned, "response_id", few=True), KEYS, BATCH_ORDER).drop("batch_at")


def current_by_metro(batch: DataFrame, iso: DataFrame) -> DataFrame:
    """Mean of each pollutant per metro and hour over one batch, tagged with the ISO code.

    Aggregates first and joins the 17-row result to the dimension afterwards.
    """
    usable = require_time(batch).where(F.col("metro").isNotNull())
    means = mean_by(usable, ["metro", "datetime"], MEASURES)
    return attach_iso(means, iso, "inner").select(CODE, "datetime", "metro", *AVG_COLUMNS)


def seven_days(hist: DataFrame, iso: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """Station rows of the seven days up to ``as_of`` (and any later day), with ISO codes, in any order."""
    recent = trailing_days(hist.select(*COLUMNS), "datetime", as_of, 7)
    return attach_iso(recent, iso, "inner").select(*COLUMNS, CODE)


def total_by_metro(hist: DataFrame, iso: DataFrame, as_of: _dt.date | str) -> DataFrame:
    """The seven-day rows by time."""
    return order_by_time(seven_days(hist, iso, as_of), "stationCode")


def hourly_metro_means(hist: DataFrame, iso: DataFrame) -> DataFrame:
    """Means per (metro, hour) over the whole history, with the number of readings."""
    usable = require_time(hist).where(F.col("metro").isNotNull())
    means = mean_by(usable, ["metro", "datetime"], MEASURES, count_as="readings")
    return attach_iso(means, iso, "left").select(CODE, "datetime", "metro", *AVG_COLUMNS, "readings")


def rollup_by_metro(hist: DataFrame, iso: DataFrame, grain: str) -> DataFrame:
    """Daily, weekly (from Monday) or monthly means per metro over readings."""
    usable = require_time(hist).where(F.col("metro").isNotNull())
    period = {"day": "day", "week": "week", "month": "month"}[grain]
    out = period_rollup(usable, "datetime", grain, ["metro"], means=MEASURES, period_name=period, count_as="readings")
    return attach_iso(out, iso, "left").select(CODE, "metro", period, *AVG_COLUMNS, "readings")


def worst_hours(hourly: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` hours with the highest metro-mean PM10 per metro; ties go to the earlier hour."""
    ranked = top_k_per_group(
        hourly.where(F.col("avg_pm10").isNotNull()),
        ["metro"],
        [F.col("avg_pm10").desc(), F.col("datetime").asc()],
        k,
    )
    return ranked.select("metro", F.col("rank").cast("int").alias("rank"), "datetime", "avg_pm10")


def exceedance_days(hist: DataFrame, pm10_limit: float = PM10_LIMIT, pm25_limit: float = PM25_LIMIT) -> DataFrame:
    """Per station and day, the distinct hours with PM10 or PM2.5 above its alert threshold."""
    h = require_time(hist).withColumn("day", F.to_date("datetime"))
    out = h.groupBy("stationCode", "day").agg(
        F.count_distinct(F.when(F.col("pm10") > pm10_limit, F.col("datetime"))).alias("pm10_hours"),
        F.count_distinct(F.when(F.col("pm25") > pm25_limit, F.col("datetime"))).alias("pm25_hours"),
    )
    return out.where((F.col("pm10_hours") > 0) | (F.col("pm25_hours") > 0))


def station_completeness(hist: DataFrame, start: _dt.datetime = SPAN_START, end: _dt.datetime = SPAN_END) -> DataFrame:
    """Share of expected hourly readings per station over ``[start, end]``."""
    expected = int((end - start).total_seconds() // 3600) + 1
    lo = F.expr(f"TIMESTAMP_NTZ'{start:%Y-%m-%d %H:%M:%S}'")
    hi = F.expr(f"TIMESTAMP_NTZ'{end:%Y-%m-%d %H:%M:%S}'")
    dt = F.col("datetime")
    out = hist.groupBy("stationCode").agg(
        F.count_distinct(F.when(dt.between(lo, hi), dt)).alias("hours"),
        F.min(dt).alias("first_seen"),
        F.max(dt).alias("last_seen"),
    )
    return out.select(
        "stationCode",
        "hours",
        (F.col("hours").cast("double") / F.lit(float(expected))).alias("completeness"),
        "first_seen",
        "last_seen",
    )


def station_latest(hist: DataFrame) -> DataFrame:
    """Latest reading time per station, the rows at that time and a reading from them."""
    return latest_by(require_time(hist), "stationCode", ["metro", "pm10"])


def conflicting_redeliveries(cleaned: DataFrame) -> DataFrame:
    """Station-hours delivered more than once with differing readings, and the batch kept.

    Only rows of station-hours that came again are compared, so the others are neither sorted nor shuffled whole.
    """
    keyed = cleaned.where(F.col("datetime").isNotNull() & F.col("stationCode").isNotNull())
    again = keyed.groupBy(*KEYS).agg(F.count("*").alias("rows")).where("rows > 1").select(*KEYS)  # most come once and can't differ
    several = with_batch_time(cleaned, "response_id", few=True).join(again, KEYS, "left_semi")
    out = several.groupBy("datetime", "stationCode").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("response_id").alias("batches"),
        F.count_distinct(F.struct(*MEASURES)).alias("readings"),
        F.min(F.struct(*[F.col(c) for c in BATCH_ORDER])).alias("__first"),
    )
    return out.where(F.col("readings") > 1).select(
        "datetime", "stationCode", "deliveries", "batches", "readings", F.col("__first.response_id").alias("first_batch")
    )


def reading_versions(cleaned: DataFrame) -> DataFrame:
    """Every version of each station-hour's values with the time it was valid and the deliveries that confirmed it.

    Rows fetched at one time are one delivery, with the greatest value of each pollutant where they differ. A version ends
    with the first delivery of other values; a value that returns starts a new version.
    """
    deliveries = require_time(cleaned).groupBy("datetime", "stationCode", "fetched_at").agg(*[F.max(m).alias(m) for m in MEASURES])
    in_order = Window.partitionBy("datetime", "stationCode").orderBy("fetched_at")
    numbered = deliveries.select(
        "*", F.struct(*MEASURES).alias("now"), F.lag(F.struct(*MEASURES)).over(in_order).alias("before"), F.row_number().over(in_order).alias("at"),
        F.count("*").over(Window.partitionBy("datetime", "stationCode")).alias("all"),
    )
    changes = numbered.where((F.col("at") == 1) | ~F.col("now").eqNullSafe(F.col("before")))
    ends = F.coalesce(F.lead("at").over(in_order), F.col("all") + 1)
    return changes.select(
        "datetime", "stationCode", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(in_order).alias("valid_to"),
        *MEASURES, (ends - F.col("at")).cast("long").alias("deliveries"),
    )


def station_metro_changes(feed: DataFrame) -> DataFrame:
    """Spellings of the metro for stations that get different ones from different responses, with their extent."""
    named = feed.where(F.col("sidoName").isNotNull()).groupBy("stationCode", "sidoName", "response_id").agg(
        F.count("*").alias("rows"), F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")
    )
    spellings = named.groupBy("stationCode", "sidoName").agg(
        F.count("*").alias("responses"), F.sum("rows").alias("rows"), F.min("first_fetched").alias("first_fetched"),
        F.max("last_fetched").alias("last_fetched"), F.min("response_id").alias("low"), F.max("response_id").alias("high"),
    )
    station = Window.partitionBy("stationCode")
    # With several spellings and several responses, some two responses differ.
    differs = (F.count("*").over(station) > 1) & (F.min("low").over(station) != F.max("high").over(station))
    listed = spellings.withColumn("differs", differs).where("differs")
    return listed.select("stationCode", "sidoName", "responses", "rows", "first_fetched", "last_fetched")


def feed_quality(feed: DataFrame) -> DataFrame:
    """Per raw metro spelling and day: records, ``-`` cells, empty cells and flagged rows."""
    values = [F.col(VALUE_FIELDS[m]) for m in MEASURES]
    flags = [F.col(f"{m}Flag") for m in MEASURES]
    dash = sum((F.when(v == "-", 1).otherwise(0) for v in values), F.lit(0))
    empty = sum((F.when(v.isNull() | (v == ""), 1).otherwise(0) for v in values), F.lit(0))
    flagged = F.lit(False)
    for f in flags:
        flagged = flagged | f.isNotNull()
    day = F.to_date(parse_hour24("dataTime"))
    return (
        feed.select("sidoName", day.alias("day"), dash.alias("d"), empty.alias("e"), flagged.alias("f"))
        .groupBy("sidoName", "day")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum("d").cast("long").alias("dash_cells"),
            F.sum("e").cast("long").alias("empty_cells"),
            F.count(F.when(F.col("f"), 1)).alias("flagged_rows"),
        )
    )


#: A decimal number as the provider writes it.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def rejected_rows(feed: DataFrame, metros: DataFrame) -> DataFrame:
    """Raw records the marts cannot use, with the first reason that applies.

    ``no_time``: no data time. ``unknown_metro``: a metro spelling that is
    NULL or not exactly a known short name. ``bad_value``: a pollutant text
    that is not NULL, empty, ``-`` or a decimal number.
    """
    names = metros.where(F.col("air_name").isNotNull()).select(F.col("air_name").alias("__name")).distinct()
    df = feed.join(names, feed["sidoName"] == names["__name"], "left")
    bad = F.lit(False)
    for m in MEASURES:
        v = F.col(VALUE_FIELDS[m])
        bad = bad | (v.isNotNull() & (v != "") & (v != "-") & ~v.rlike(DECIMAL_TEXT))
    reason = (
        F.when(F.col("dataTime").isNull(), "no_time")
        .when(F.col("__name").isNull(), "unknown_metro")
        .when(bad, "bad_value")
    )
    return (
        df.select("response_id", "stationCode", "dataTime", "sidoName", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def distinct_stations_approx(cleaned: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct stations per metro and day (HyperLogLog++, relative error ``rsd``)."""
    usable = require_time(cleaned).where(F.col("metro").isNotNull())
    return usable.groupBy("metro", F.to_date("datetime").alias("day")).agg(
        F.approx_count_distinct("stationCode", rsd).alias("stations")
    )


def pm_percentiles(hist: DataFrame) -> DataFrame:
    """Median and 90th percentile of PM10 and PM2.5 per metro and day: the value at rank ``ceil(p * n)``.

    Readings are counted by value first, so no task holds the readings of a group.
    """
    usable = require_time(hist).where(F.col("metro").isNotNull())
    each = F.explode(F.array(*[F.struct(F.lit(m).alias("name"), F.col(m).alias("value")) for m in ("pm10", "pm25")]))
    group = ["metro", "day", "name"]
    values = usable.select("metro", F.to_date("datetime").alias("day"), each.alias("r")).select("metro", "day", "r.*").where("value IS NOT NULL")
    counts = values.groupBy(*group, "value").agg(F.count("*").alias("n"))
    all_values = Window.partitionBy(*group).orderBy("value")
    ranked = counts.select(*group, "value", F.sum("n").over(all_values).alias("upto"), F.sum("n").over(Window.partitionBy(*group)).alias("all"))
    at = lambda name, tenths: F.min(F.when((F.col("name") == name) & (F.col("upto") * 10 >= F.col("all") * tenths), F.col("value")))
    return ranked.groupBy("metro", "day").agg(*[at(m, t).alias(f"{m}_p{t}0") for m in ("pm10", "pm25") for t in (5, 9)])


__all__ = [
    "conflicting_redeliveries",
    "current_by_metro",
    "distinct_stations_approx",
    "exceedance_days",
    "feed_quality",
    "history",
    "hourly_metro_means",
    "pm_percentiles",
    "reading_versions",
    "rejected_rows",
    "rollup_by_metro",
    "seven_days",
    "station_completeness",
    "station_latest",
    "station_metro_changes",
    "total_by_metro",
    "worst_hours",
]
