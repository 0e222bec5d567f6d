"""Cross-feed reports: the daily regional dashboard, solar against consumption,
region-name inventories, request windows and delivery lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.functions.numbers import exact_mean, exact_sum
from envmart.functions.text import address_metro
from envmart.functions.time import hours_between, look_back, parse_compact_hour, parse_hour24, seoul_wall_clock
from envmart.operators.joins import attach_iso
from envmart.plans.air import jobs as air
from envmart.plans.common import iso_dimension, read
from envmart.plans.energy import electricity
from envmart.plans.solar import jobs as solar
from envmart.plans.water import jobs as water
from envmart.plans.water.clean import with_metro

#: Solar answers cover the trade date this many days before the run.
SOLAR_LAG_DAYS = 29
#: Industrial runs ask for samples from this many months back.
INDUSTRIAL_LOOK_BACK_MONTHS = 8

DASHBOARD_PARTS = ["pm10", "pm25", "ph", "cl", "solar"]


def _part(df: DataFrame, **values) -> DataFrame:
    cols = [F.col("iso_code"), F.col("day")]
    for name in DASHBOARD_PARTS:
        cols.append((values[name] if name in values else F.lit(None).cast("double")).alias(name))
    return df.select(*cols)


def regional_daily(air_hist: DataFrame, water_hist: DataFrame, solar_mart: DataFrame, iso: DataFrame) -> DataFrame:
    """One row per (ISO region, day) present in any feed; metros sharing a code pool together.

    Each feed is aggregated on its own, then the parts are stacked and
    collapsed per (region, day), which needs no full outer join.
    """
    a = attach_iso(air_hist.where(F.col("datetime").isNotNull()), iso, "inner", code_name="iso_code")
    a = a.groupBy("iso_code", F.to_date("datetime").alias("day")).agg(
        exact_mean("pm10").alias("pm10"), exact_mean("pm25").alias("pm25")
    )
    w = attach_iso(with_metro(water_hist.where(F.col("datetime").isNotNull())), iso, "inner", code_name="iso_code")
    w = w.groupBy("iso_code", F.to_date("datetime").alias("day")).agg(
        exact_mean("pH").alias("ph"), exact_mean("cl").alias("cl")
    )
    s = solar_mart.groupBy(F.col("isocode").alias("iso_code"), F.col("date").alias("day")).agg(
        exact_sum("amgo").alias("solar")
    )
    parts = (
        _part(a, pm10=F.col("pm10"), pm25=F.col("pm25"))
        .unionByName(_part(w, ph=F.col("ph"), cl=F.col("cl")))
        .unionByName(_part(s, solar=F.col("solar")))
    )
    return parts.groupBy("iso_code", "day").agg(*[F.max(c).alias(c) for c in DASHBOARD_PARTS])


def _normal_month(c: str):
    parts = F.split(F.col(c), "-")
    return F.concat(F.get(parts, 0), F.lit("-"), F.lpad(F.get(parts, 1), 2, "0"))


def solar_vs_consumption(solar_mart: DataFrame, elec_mart: DataFrame) -> DataFrame:
    """Monthly solar generation against household electricity use per ISO region."""
    s = solar_mart.groupBy(F.col("isocode").alias("iso_code"), F.substring(F.col("date").cast("string"), 1, 7).alias("month")).agg(
        exact_sum("amgo").alias("solar_generation")
    )
    e = elec_mart.where(F.col("ISO_CODE").isNotNull()).groupBy(
        F.col("ISO_CODE").alias("iso_code"), _normal_month("year_month").alias("month")
    ).agg(exact_sum("total_usage").alias("household_usage"))
    out = s.join(e, ["iso_code", "month"], "inner")
    return out.withColumn(
        "ratio", F.when(F.col("household_usage") != 0, F.col("solar_generation") / F.col("household_usage"))
    )


def vocabulary_conform(spark: SparkSession, air_feed: DataFrame, water_feed: DataFrame, elec: DataFrame,
                       solar_payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Every raw metro spelling per feed with the official name and code it maps to and its row count."""
    iso = iso_dimension(metros)

    def counted(feed: str, raw: DataFrame) -> DataFrame:
        return raw.groupBy("raw").agg(F.count(F.lit(1)).alias("rows")).withColumn("feed", F.lit(feed))

    def by_spelling(counts: DataFrame, spelling_col: str) -> DataFrame:
        v = metros.where(F.col(spelling_col).isNotNull()).groupBy(F.col(spelling_col).alias("__s")).agg(
            F.min("metro").alias("official")
        )
        return counts.join(v, counts["raw"] == v["__s"], "left").drop("__s")

    air_part = by_spelling(counted("air", air_feed.select(F.col("sidoName").alias("raw"))), "air_name")
    water_part = by_spelling(counted("water", water_feed.select(address_metro("fcltyAddr").alias("raw"))), "metro")
    solar_part = by_spelling(
        counted("solar", solar.records(solar_payloads).select(F.col("regionNm").alias("raw"))), "solar_name"
    )
    entries = electricity.data_entries(elec).select(F.col("metro").alias("raw"))
    ev = electricity.vocabulary(spark, metros)
    ec = counted("electricity", entries)
    elec_part = ec.join(ev, ec["raw"] == ev["raw"], "left").select(ec["raw"], "rows", "feed", F.col("metro").alias("official"))

    allp = air_part.unionByName(water_part).unionByName(solar_part).unionByName(elec_part)
    out = attach_iso(allp, iso, "left", code_name="iso_code", metro_col="official")
    return out.select("feed", "raw", "official", "iso_code", "rows")


def _hour_start(ts):
    return F.timestamp_add("HOUR", F.hour(ts), F.to_date(ts).cast("timestamp_ntz"))


def request_windows(water_feed: DataFrame, samples: DataFrame, solar_payloads: DataFrame) -> DataFrame:
    """The time window each water, industrial and solar run asked the provider for."""
    w = water_feed.groupBy("response_id").agg(F.min("fetched_at").alias("fetched_at"))
    w_end = _hour_start(seoul_wall_clock("fetched_at"))
    water_runs = w.select(
        F.lit("water").alias("feed"), F.col("response_id").alias("run_id"),
        F.timestamp_add("HOUR", F.lit(-1), w_end).alias("start_time"), w_end.alias("end_time"),
    )
    i = samples.where(F.col("page_no") == 1).groupBy("response_id").agg(F.min("fetched_at").alias("fetched_at"))
    i_day = F.to_date(seoul_wall_clock("fetched_at"))
    industrial_runs = i.select(
        F.lit("industrial").alias("feed"), F.col("response_id").alias("run_id"),
        look_back(i_day, INDUSTRIAL_LOOK_BACK_MONTHS, "MONTH").cast("timestamp_ntz").alias("start_time"),
        i_day.cast("timestamp_ntz").alias("end_time"),
    )
    s_day = F.date_sub("logical_date", SOLAR_LAG_DAYS).cast("timestamp_ntz")
    solar_runs = solar_payloads.select(
        F.lit("solar").alias("feed"), F.col("request_id").alias("run_id"), s_day.alias("start_time"), s_day.alias("end_time")
    )
    return water_runs.unionByName(industrial_runs).unionByName(solar_runs)


def lateness(air_feed: DataFrame, water_feed: DataFrame) -> DataFrame:
    """Rows per (feed, whole hours between a reading's time and the fetch that delivered it)."""
    a = air_feed.select(F.lit("air").alias("feed"), parse_hour24("dataTime").alias("t"), "fetched_at")
    w = water_feed.select(F.lit("water").alias("feed"), parse_compact_hour("occrrncDt").alias("t"), "fetched_at")
    both = a.unionByName(w).where(F.col("t").isNotNull())
    late = both.select("feed", hours_between("t", seoul_wall_clock("fetched_at")).alias("lateness_hours"))
    return late.groupBy("feed", "lateness_hours").agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- jobs


def regional_daily_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """One row per ISO region and day with air, water and solar figures."""
    iso = iso_dimension(read(spark, root, "metros"))
    return regional_daily(air.history(spark, root), water.history(spark, root), solar.mart_table(spark, root), iso)


def solar_vs_consumption_by_metro_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly solar generation against household electricity use per region."""
    return solar_vs_consumption(solar.mart_table(spark, root), electricity.mart_table(spark, root))


def metro_vocabulary_conform(spark: SparkSession, root: str) -> DataFrame:
    """Every raw metro spelling per feed with what it maps to."""
    return vocabulary_conform(
        spark,
        read(spark, root, "air_feed"),
        read(spark, root, "water_feed"),
        read(spark, root, "electricity_responses"),
        read(spark, root, "solar_responses"),
        read(spark, root, "metros"),
    )


def request_windows_job(spark: SparkSession, root: str) -> DataFrame:
    """The time window each water, industrial and solar run asked for."""
    return request_windows(read(spark, root, "water_feed"), read(spark, root, "plant_samples"), read(spark, root, "solar_responses"))


def feed_lateness_report(spark: SparkSession, root: str) -> DataFrame:
    """Delivery delay in whole hours for the air and water feeds."""
    return lateness(read(spark, root, "air_feed"), read(spark, root, "water_feed"))
