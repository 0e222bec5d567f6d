"""Daily runs, releases, checks and dashboard figures. Hand-written rows are made up for the test."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from envmart.functions.time import seoul_wall_clock
from envmart.operators.merge import with_batch_time
from envmart.plans.air.marts import reading_versions, station_metro_changes
from envmart.plans.warehouse import daily
from envmart.plans.warehouse.checks import checked
from envmart.plans.warehouse.figures import daily_parts, rolled_up

DAYS = [dt.date(2024, 1, d) for d in range(1, 7)]


@pytest.fixture(scope="module")
def few_days(spark, data_root, tmp_path_factory):
    """The feeds as they were after six days."""
    root = str(tmp_path_factory.mktemp("feeds"))
    for name in ("plant_list", "plant_addresses", "districts", "metros"):
        spark.read.parquet(f"{data_root}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")
    for name, answer in daily.FEEDS.items():
        rows = spark.read.parquet(f"{data_root}/{name}.parquet")
        early = F.to_date(seoul_wall_clock("batch_at")) <= F.lit(DAYS[-1])
        with_batch_time(rows, answer).where(early).drop("batch_at").coalesce(1).write.parquet(f"{root}/{name}.parquet")
    return root


def rows_of(df):
    return Counter(map(tuple, df.collect()))


def test_returning_value_is_a_new_version(spark):
    at = lambda h: dt.datetime(2024, 1, 5, h, tzinfo=dt.timezone.utc)
    hour = dt.datetime(2024, 1, 5, 1)
    values = [(1, 5.0), (2, 5.0), (2, 4.0), (3, None), (4, 5.0), (5, None), (6, None)]
    rows = [(hour, "s", at(h), v, *[1.0] * 5) for h, v in values] * 2 + [(None, "s", at(1), *[1.0] * 6)]
    schema = "datetime timestamp_ntz, stationCode string, fetched_at timestamp, so2 double, co double, o3 double, no2 double, pm10 double, pm25 double"
    found = reading_versions(spark.createDataFrame(rows, schema)).orderBy("valid_from")
    local = lambda t: t and t.astimezone(dt.timezone.utc).hour
    assert [(local(r["valid_from"]), local(r["valid_to"]), r["so2"], r["deliveries"]) for r in found.collect()] == [
        (1, 3, 5.0, 2), (3, 4, None, 1), (4, 5, 5.0, 1), (5, None, None, 2),
    ]


def test_spellings_count_when_responses_differ(spark):
    at = dt.datetime(2024, 1, 5, tzinfo=dt.timezone.utc)
    rows = [("a", "x", 1), ("a", "x", 1), ("a", "x ", 2), ("b", "x", 1), ("b", "y", 1), ("c", "x", 1), ("c", None, 2), ("d", "x", 1), ("d", "x", 2)]
    feed = spark.createDataFrame([(*r, at) for r in rows], "stationCode string, sidoName string, response_id long, fetched_at timestamp")
    assert {tuple(r)[:4] for r in station_metro_changes(feed).collect()} == {("a", "x", 1, 2), ("a", "x ", 1, 1)}


def test_all_checks_are_listed(spark):
    iso = spark.createDataFrame([("m", "KR-1")], "metro string, iso_code string")
    rows = [("k", "m", 1.0), ("k", "n", None), (None, "m", None), (None, None, 1.0), ("l", "m", 2.0)]
    found = checked(spark.createDataFrame(rows, "id string, metro string, v double"), iso, "t", ["id"], ["v"])
    want = {("t", "null_key", 5, 2), ("t", "repeated_key", 5, 2), ("t", "no_region", 5, 2), ("t", "no_value", 5, 2)}
    assert {tuple(r) for r in found.collect()} == want
    empty = checked(spark.createDataFrame([], "id string, metro string, v double"), iso, "t", ["id"], ["v"])
    assert {tuple(r)[2:] for r in empty.collect()} == {(0, 0)} and empty.count() == 4


def test_days_add_up_to_weeks_and_months(spark):
    iso = spark.createDataFrame([("old", "KR-42"), ("new", "KR-42"), ("m", "KR-1")], "metro string, iso_code string")
    day = lambda m, d: dt.date(2024, m, d)
    rows = [("old", day(1, 30), 1.0), ("new", day(1, 30), 2.0), ("new", day(1, 30), 6.0), ("new", day(2, 1), 3.0), ("m", day(2, 1), None), ("x", day(2, 1), 9.0)]
    table = spark.createDataFrame(rows, "metro string, date date, v double")
    value = lambda parts: {tuple(r)[1:] for r in rolled_up(parts).collect()}
    assert value(daily_parts(table, iso, F.col("date"), ["v"])) == {
        ("day", day(1, 30), "v", 3.0), ("day", day(2, 1), "v", 3.0), ("week", day(1, 29), "v", 3.0), ("month", day(1, 1), "v", 3.0), ("month", day(2, 1), "v", 3.0),
    }
    sums = value(daily_parts(table, iso, F.col("date"), sums={"v": "energy"}))
    assert {("month", day(1, 1), "energy", 9.0), ("week", day(1, 29), "energy", 12.0)} <= sums
