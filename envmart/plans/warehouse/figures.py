"""The one table that the dashboard reads: daily, weekly and monthly figures of every region.

Days are summed up first, as exact sums and counts that can be added again, so weeks and months are rolled up from the
days and the readings are read once. Concentrations are means over readings, energy is summed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.functions.numbers import EXACT
from envmart.functions.text import address_metro
from envmart.operators.aggregates import period_start
from envmart.operators.joins import attach_iso
from envmart.plans.air import jobs as air
from envmart.plans.air.clean import MEASURES as AIR_MEASURES
from envmart.plans.common import iso_dimension, read
from envmart.plans.energy import bill, electricity
from envmart.plans.industrial import jobs as industrial
from envmart.plans.solar import jobs as solar
from envmart.plans.water import jobs as water
from envmart.plans.water.clean import MEASURES as WATER_MEASURES
from envmart.plans.water.clean import with_metro
from envmart.sinks.tables import publish
from envmart.workspace import new_workspace, table_path

GRAINS = ["day", "week", "month"]


def daily_parts(rows: DataFrame, iso: DataFrame, day: Column, means: Sequence[str] = (), sums: dict[str, str] | None = None) -> DataFrame:
    """``total`` and ``n`` of every figure by ``iso_code`` and ``start``; ``mean`` tells how they combine.

    ``sums`` names the figure that each summed column gives. Rows without region or day are dropped.
    """
    columns = {m: m for m in means} | {c: f for c, f in (sums or {}).items()}
    dated = rows.select("metro", day.alias("start"), *columns).where("start is not null")
    tagged = attach_iso(dated, iso, "inner", code_name="iso_code")
    parts = [F.struct(F.sum(F.col(c).cast(EXACT)).alias("total"), F.count(c).alias("n")).alias(f) for c, f in columns.items()]
    wide = tagged.groupBy("iso_code", "start").agg(*parts)
    figures = F.explode(F.array(*[
        F.struct(F.lit(f).alias("figure"), F.lit(f in means).alias("mean"), F.col(f"{f}.total"), F.col(f"{f}.n")) for f in columns.values()
    ]))
    return wide.select("iso_code", "start", figures.alias("f")).select("iso_code", "start", "f.*").where("n > 0")


def rolled_up(parts: DataFrame, grains: Sequence[str] = tuple(GRAINS)) -> DataFrame:
    """Figures of every grain from daily parts: ``iso_code``, ``grain``, ``start``, ``figure``, ``value``."""
    periods = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), period_start("start", g).alias("start")) for g in grains]))
    total, n = F.sum("total").cast("double"), F.sum("n").cast("double")
    return (
        parts.withColumn("p", periods).groupBy("iso_code", "p.grain", F.col("p.start").alias("start"), "figure", "mean")
        .agg(total.alias("total"), n.alias("n"))
        .select("iso_code", "grain", "start", "figure", F.when(F.col("mean"), F.col("total") / F.col("n")).otherwise(F.col("total")).alias("value"))
    )


def figures(air_rows: DataFrame, water_rows: DataFrame, plant_rows: DataFrame, solar_mart: DataFrame, electricity_mart: DataFrame,
            bill_mart: DataFrame, iso: DataFrame) -> DataFrame:
    """All figures from the loaded histories and the energy marts."""
    month = F.to_date(F.concat("year_month", F.lit("-1")), "yyyy-M-d")
    daily = [
        daily_parts(air_rows, iso, F.to_date("datetime"), AIR_MEASURES),
        daily_parts(with_metro(water_rows), iso, F.to_date("datetime"), WATER_MEASURES),
        daily_parts(plant_rows.withColumn("metro", address_metro("address")), iso, F.col("mesurede"), ["alkalinity"]),
        daily_parts(solar_mart, iso, F.col("date"), sums={"amgo": "solar"}),
    ]
    monthly = [
        daily_parts(electricity_mart, iso, month, sums={"total_usage": "household_usage"}),
        daily_parts(bill_mart, iso, month, sums={"electricity": "apartment_electricity"}),
    ]
    return rolled_up(reduce(DataFrame.union, daily)).union(rolled_up(reduce(DataFrame.union, monthly), ["month"]))


def regional_dashboard_figures(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the dashboard, published as one table that is replaced whole."""
    plants = industrial.history(read(spark, root, "plant_samples"), industrial.plants_table(spark, root), "daily")
    table = figures(
        air.history(spark, root), water.history(spark, root), plants, solar.mart_table(spark, root),
        electricity.mart_table(spark, root), bill.mart_table(spark, root), iso_dimension(read(spark, root, "metros")),
    )
    path = table_path(new_workspace(spark, "regional_dashboard_figures"), "regional_dashboard_figures")
    publish(table, path)
    return spark.read.parquet(path)
