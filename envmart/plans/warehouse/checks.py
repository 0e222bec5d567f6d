"""Checks of the loaded tables, run before marts are published from them.

A table declares its key, its measures and how its rows get a region; all checks of a table are counted in one pass
after a count per key, so a key that repeats often is one row by then.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.functions.text import split_district
from envmart.operators.joins import attach_district, attach_iso
from envmart.plans.air import jobs as air
from envmart.plans.air.clean import MEASURES as AIR_MEASURES
from envmart.plans.common import iso_dimension, read
from envmart.plans.energy import bill, electricity
from envmart.plans.solar import jobs as solar
from envmart.plans.water import jobs as water
from envmart.plans.water.clean import MEASURES as WATER_MEASURES
from envmart.plans.water.clean import with_metro
from envmart.sinks.tables import overwrite
from envmart.workspace import new_workspace, table_path

CHECKS = ["null_key", "repeated_key", "no_region", "no_value"]


def checked(rows: DataFrame, iso: DataFrame, name: str, keys: Sequence[str], measures: Sequence[str]) -> DataFrame:
    """One row for each check: the table's ``rows`` and how many ``failed``. ``rows`` names its region as ``metro``."""
    tagged = attach_iso(rows.withColumn("__region", F.col("metro")), iso, "left", code_name="__code", metro_col="__region")
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    no_value = reduce(lambda a, b: a & b, [F.col(m).isNull() for m in measures])
    by_key = tagged.groupBy(*keys).agg(
        F.count("*").alias("__n"), F.count_if(F.col("__code").isNull()).alias("__no_region"), F.count_if(no_value).alias("__no_value")
    )
    n = F.col("__n")
    total = by_key.agg(
        F.sum(n).alias("rows"), F.sum(F.when(null_key, n)).alias("null_key"), F.sum(F.when(~null_key & (n > 1), n)).alias("repeated_key"),
        F.sum("__no_region").alias("no_region"), F.sum("__no_value").alias("no_value"),
    )
    counts = F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.coalesce(c, F.lit(0)).alias("failed")) for c in CHECKS]))
    return total.select(F.coalesce("rows", F.lit(0)).alias("rows"), counts.alias("c")).select(
        F.lit(name).alias("table_name"), "c.check_name", "rows", "c.failed"
    )


def mart_source_check(spark: SparkSession, root: str) -> DataFrame:
    """Rows of every loaded table with missing or repeated keys, without region or without any measured value."""
    iso = iso_dimension(read(spark, root, "metros"))
    bills = attach_district(bill.raw_table(spark, root), read(spark, root, "districts")).withColumn("metro", split_district("district_name")[0])
    tables = [
        checked(air.history(spark, root), iso, "air_quality_load", ["datetime", "stationCode"], AIR_MEASURES),
        checked(with_metro(water.history(spark, root)), iso, "water_pollutants_load", ["datetime", "facultyCode"], WATER_MEASURES),
        checked(solar.raw_rows(spark, root), iso, "solar_generation_load", ["date", "hour", "metro"], ["amgo"]),
        checked(electricity.raw_table(spark, root), iso, "electricity_consumption_load", ["metro", "city", "year_month"],
                ["house_count", "power_use", "bill"]),
        checked(bills, iso, "energy_bill_load", ["year_month", "district_code"], bill.MEASURES),
    ]
    path = table_path(new_workspace(spark, "mart_source_check"), "mart_source_check")
    overwrite(reduce(DataFrame.union, tables), path)
    return spark.read.parquet(path)
