"""Laws of the insert-only loads: reruns, backfill splits and stream restarts."""

import pyspark.sql.functions as F

from envmart.plans.air.clean import COLUMNS as AIR_COLUMNS
from envmart.plans.air.jobs import AIR_FEED, cleaned as air_cleaned, load_batches
from envmart.plans.hourly import history_of, merge_into_history
from envmart.plans.solar import jobs as solar
from envmart.plans.water import jobs as water
from envmart.plans.water.clean import COLUMNS as WATER_COLUMNS, WATER_FEED
from envmart.workspace import new_workspace, table_path


def _bag(df, cols):
    from collections import Counter

    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_merging_again_adds_only_null_key_rows(spark, data_root):
    ws = new_workspace(spark, "test_rerun")
    batches = air_cleaned(spark, data_root)
    path = load_batches(spark, batches, ws)
    first = AIR_FEED.read_history(spark, path).count()
    merge_into_history(spark, AIR_FEED, history_of(AIR_FEED, batches), path)
    second = AIR_FEED.read_history(spark, path).count()
    null_keys = history_of(AIR_FEED, batches).where(F.col("datetime").isNull() | F.col("stationCode").isNull()).count()
    assert second - first == null_keys


def test_backfill_split_into_runs_equals_one_run(spark, data_root):
    batches = water.cleaned(spark, data_root)
    cut = batches.agg(F.percentile_approx("response_id", 0.5)).first()[0]
    ws = new_workspace(spark, "test_backfill")
    one, two = table_path(ws, "one"), table_path(ws, "two")
    water.backfill_into(spark, batches, one)
    water.backfill_into(spark, batches.where(F.col("response_id") <= cut), two)
    water.backfill_into(spark, batches.where(F.col("response_id") > cut), two)
    assert _bag(WATER_FEED.read_history(spark, one), WATER_COLUMNS) == _bag(WATER_FEED.read_history(spark, two), WATER_COLUMNS)


def test_solar_idempotent_load_twice_is_unchanged(spark, data_root):
    payloads, metros = solar._inputs(spark, data_root)
    rows = solar.decode(payloads, metros)
    path = table_path(new_workspace(spark, "test_solar"), "solar")
    solar.idempotent_load_into(spark, rows, path)
    once = _bag(spark.read.parquet(path), solar.COLUMNS)
    solar.idempotent_load_into(spark, rows, path)
    assert _bag(spark.read.parquet(path), solar.COLUMNS) == once


class Stop(RuntimeError):
    pass


def test_history_files_follow_data_not_tasks(spark, data_root):
    path = table_path(new_workspace(spark, "test_files"), "history")
    rows = water.cleaned(spark, data_root).repartition(16)
    merge_into_history(spark, WATER_FEED, history_of(WATER_FEED, rows), path)
    written = WATER_FEED.read_history(spark, path).select("day", "_metadata.file_path").distinct()
    assert written.groupBy("day").count().agg(F.max("count")).first()[0] == 1
