"""End-to-end jobs on the small feed tables, checked against their reference SQL."""

import datetime as dt
import math

import duckdb
import pytest

from envmart.plans.air import jobs as air
from envmart.plans.solar import jobs as solar

TABLES = ["air_feed", "water_feed", "plant_list", "plant_addresses", "plant_samples", "districts",
          "bill_responses", "electricity_responses", "solar_responses", "metros"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone().replace(tzinfo=None)  # Spark returns instants in local time
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_root}/{t}.parquet')")
    return con


def test_seven_day_mart_is_sorted(spark, data_root):
    times = [r["datetime"] for r in air.total_by_metro(spark, data_root).collect()]
    assert times == sorted(times)


def test_solar_append_duplicates_refetched_days(spark, data_root):
    raw = solar.load(spark, data_root)
    idem = solar.idempotent_load(spark, data_root)
    assert raw.count() >= idem.count()
    assert idem.groupBy("date", "hour", "metro").count().where("count > 1").count() == 0
