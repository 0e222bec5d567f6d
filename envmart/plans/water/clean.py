"""Cleaning tap-water facility records.

``occrrncDt`` is ``yyyyMMddHH`` with hours 01..24, where 24 is the midnight
that ends the day. Values are text; ``점검중`` ("under maintenance") replaces a
value while a sensor is serviced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType, TimestampNTZType

from envmart.functions.numbers import parse_measure
from envmart.functions.text import address_metro
from envmart.functions.time import parse_compact_hour
from envmart.plans.hourly import HourlyFeed

#: The provider's "under maintenance" mark.
UNDER_MAINTENANCE = "점검중"

MEASURES = ["cl", "pH", "tb"]
VALUE_FIELDS = {"cl": "clVal", "pH": "phVal", "tb": "tbVal"}
COLUMNS = ["datetime", "facultyAddr", "facultyName", "facultyCode", *MEASURES]
KEYS = ["datetime", "facultyCode"]

SCHEMA = StructType(
    [
        StructField("datetime", TimestampNTZType()),
        StructField("facultyAddr", StringType()),
        StructField("facultyName", StringType()),
        StructField("facultyCode", StringType()),
        *[StructField(m, DoubleType()) for m in MEASURES],
    ]
)
WATER_FEED = HourlyFeed("hourly_water_pollutants", tuple(COLUMNS), tuple(KEYS), SCHEMA)


def clean_water(feed: DataFrame, lineage: bool = True) -> DataFrame:
    """Typed facility readings; ``lineage`` keeps ``response_id`` and ``fetched_at``."""
    cols = [
        parse_compact_hour("occrrncDt").alias("datetime"),
        F.col("fcltyAddr").alias("facultyAddr"),
        F.col("fcltyMngNm").alias("facultyName"),
        F.col("fcltyMngNo").alias("facultyCode"),
        *[parse_measure(VALUE_FIELDS[m], (UNDER_MAINTENANCE,)).alias(m) for m in MEASURES],
    ]
    if lineage:
        cols = [F.col("response_id"), F.col("fetched_at"), *cols]
    return feed.select(*cols)


def with_metro(df: DataFrame) -> DataFrame:
    """Add ``metro``: the address text before its first space, as written."""
    return df.withColumn("metro", address_metro("facultyAddr"))
