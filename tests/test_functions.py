"""Column expressions on hand-built rows, including odd ones."""

import calendar
import datetime as dt

import pytest
from pyspark.sql import functions as F

from envmart.functions import (
    hour_label,
    parse_compact_date,
    parse_compact_hour,
    parse_hour24,
    parse_measure,
    seoul_wall_clock,
    split_district,
    total_usage,
)
from envmart.functions.time import hours_between


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first()["r"]


def test_hour24_rolls_over_to_next_day(spark):
    assert one(spark, parse_hour24("v"), "2023-12-31 24:00") == dt.datetime(2024, 1, 1, 0, 0)
    assert one(spark, parse_hour24("v"), "2024-01-05 07:00") == dt.datetime(2024, 1, 5, 7, 0)
    assert one(spark, parse_hour24("v"), None) is None


def test_hour24_rejects_other_text(spark):
    with pytest.raises(Exception):
        one(spark, parse_hour24("v"), "not a time")


def test_compact_hour_24_on_leap_day(spark):
    assert one(spark, parse_compact_hour("v"), "2024022824") == dt.datetime(2024, 2, 29, 0, 0)
    assert one(spark, parse_compact_hour("v"), "2024010101") == dt.datetime(2024, 1, 1, 1, 0)
    assert one(spark, parse_compact_hour("v"), None) is None


def test_compact_hour_above_24_is_an_error(spark):
    with pytest.raises(Exception):
        one(spark, parse_compact_hour("v"), "2024010125")


def test_solar_hour_24_stays_on_same_day(spark):
    assert one(spark, hour_label("v"), "24") == "00:00:00"
    assert one(spark, hour_label("v"), "7") == "07:00:00"
    assert one(spark, parse_compact_date("v"), "20240110") == dt.date(2024, 1, 10)


def test_measure_sentinels(spark):
    assert one(spark, parse_measure("v", ("-",)), "-") is None
    assert one(spark, parse_measure("v", ("-",)), "") is None
    assert one(spark, parse_measure("v", ("-",)), "-1") == -1.0
    assert one(spark, parse_measure("v", ("점검중",)), "점검중") is None


def test_total_usage_rounds_half_to_even_on_scaled_value(spark):
    df = spark.createDataFrame([(1, 0.125), (1, 1.005), (3, 2.5)], "h long, u double")
    got = [r[0] for r in df.select(total_usage("h", "u")).collect()]
    assert got == [0.12, 1.0, 7.5]


def test_split_district_keeps_trailing_space_and_null_city(spark):
    df = spark.createDataFrame([("경기도 부천시 원미구 ",), ("세종특별자치시",)], "n string")
    m, c = split_district("n")
    rows = df.select(m.alias("m"), c.alias("c")).collect()
    assert (rows[0]["m"], rows[0]["c"]) == ("경기도", "부천시 원미구 ")
    assert (rows[1]["m"], rows[1]["c"]) == ("세종특별자치시", None)


def test_seoul_wall_clock_ignores_session_zone(spark):
    instant = calendar.timegm(dt.datetime(2024, 3, 10, 10, 30).timetuple())
    df = spark.range(1).select(F.timestamp_seconds(F.lit(instant)).alias("i"))
    # 10:30 UTC is 19:30 in Seoul whatever the session zone is.
    assert df.select(seoul_wall_clock("i")).first()[0] == dt.datetime(2024, 3, 10, 19, 30)


def test_hours_between_floors_negative_values(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 1, 5, 0), dt.datetime(2024, 1, 1, 4, 30))], "a timestamp_ntz, b timestamp_ntz")
    assert df.select(hours_between("a", "b")).first()[0] == -1


def test_literal_lookups(spark):
    from envmart.functions import lookup, lookup_strict

    names = {"서울": "서울특별시", "강원": "강원특별자치도"}
    df = spark.createDataFrame([("서울",), ("전국",), (None,)], "v string")
    assert [r[0] for r in df.select(lookup("v", names)).collect()] == ["서울특별시", None, None]
    codes = {"대전시": 25000, "서울시": 11000}
    ok = spark.createDataFrame([("대전시",), (None,)], "v string").select(lookup_strict("v", codes, "region"))
    assert [r[0] for r in ok.collect()] == [25000, None]
    with pytest.raises(Exception):
        spark.createDataFrame([("없는시",)], "v string").select(lookup_strict("v", codes, "region")).collect()
