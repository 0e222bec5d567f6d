"""Cleaning air station records.

``dataTime`` is ``yyyy-MM-dd HH:mm`` with hours 01..24, where ``24:00`` is the
midnight that ends the day. ``sidoName`` is the provider's short metro name,
mapped exactly (no trimming) to the official name. Pollutant values are text
with ``-`` for "no reading".
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from envmart.functions.numbers import parse_measure
from envmart.functions.time import parse_hour24
from envmart.plans.common import map_metro

#: Pollutants in table order, with the provider's field for each.
MEASURES = ["so2", "co", "o3", "no2", "pm10", "pm25"]
VALUE_FIELDS = {m: f"{m}Value" for m in MEASURES}

#: Columns of the station history and of the landing files.
COLUMNS = ["datetime", "metro", "stationName", "stationCode", *MEASURES]
KEYS = ["datetime", "stationCode"]

#: The provider's "no reading" mark.
NO_READING = "-"


def clean_air(feed: DataFrame, metros: DataFrame, lineage: bool = True) -> DataFrame:
    """Typed station readings; ``lineage`` keeps ``response_id`` and ``fetched_at``."""
    df = map_metro(feed, metros, "sidoName", "air_name")
    cols = [
        parse_hour24("dataTime").alias("datetime"),
        F.col("metro"),
        F.col("stationName"),
        F.col("stationCode"),
        *[parse_measure(VALUE_FIELDS[m], (NO_READING,)).alias(m) for m in MEASURES],
    ]
    if lineage:
        cols = [F.col("response_id"), F.col("fetched_at"), *cols]
    return df.select(*cols)

