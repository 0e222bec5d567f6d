"""Queries whose result SQL cannot state exactly, checked against brute-force versions."""

import math

import pandas as pd
from pyspark.sql import functions as F

from envmart.plans.air import jobs as air


def test_distinct_stations_within_five_percent(spark, data_root):
    approx = {(r["metro"], r["day"]): r["stations"] for r in air.distinct_stations_approx(spark, data_root).collect()}
    c = air.cleaned(spark, data_root).where(F.col("datetime").isNotNull() & F.col("metro").isNotNull())
    exact = c.groupBy("metro", F.to_date("datetime").alias("day")).agg(F.count_distinct("stationCode").alias("n"))
    exact = {(r["metro"], r["day"]): r["n"] for r in exact.collect()}
    assert approx.keys() == exact.keys()
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.05 * n


def _rank_ok(values, v, p):
    vals = sorted(values)
    n = len(vals)
    want = math.ceil(p * n)
    ranks = [i + 1 for i, x in enumerate(vals) if x == v]
    return bool(ranks) and min(abs(r - want) for r in ranks) <= max(1.0, 0.01 * n)


def test_percentiles_are_group_values_near_the_exact_rank(spark, data_root):
    got = air.pm_percentiles_by_metro_day(spark, data_root).collect()
    hist = air.history(spark, data_root).where(F.col("datetime").isNotNull() & F.col("metro").isNotNull())
    pdf = hist.select("metro", F.to_date("datetime").alias("day"), "pm10", "pm25").toPandas()
    groups = {k: g for k, g in pdf.groupby(["metro", "day"])}
    assert len(got) == len(groups)
    for r in got:
        g = groups[(r["metro"], r["day"])]
        for col, p, name in [("pm10", 0.5, "pm10_p50"), ("pm10", 0.9, "pm10_p90"), ("pm25", 0.5, "pm25_p50"), ("pm25", 0.9, "pm25_p90")]:
            vals = g[col].dropna().tolist()
            if not vals:
                assert r[name] is None
            else:
                assert _rank_ok(vals, r[name], p), (r, name)
