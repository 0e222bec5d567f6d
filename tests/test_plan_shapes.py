"""Physical plans: dimensions broadcast, filters reach the scan, no Python in the hot path."""

from envmart.plans.air import jobs as air
from envmart.plans.air import marts
from envmart.plans.common import iso_dimension, read


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dimension_join_is_broadcast(spark, data_root):
    plan = _plan(air.daily_by_metro(spark, data_root))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_seven_day_filter_reaches_the_scan(spark, data_root, tmp_path):
    hist = air.history(spark, data_root).select(*marts.COLUMNS)
    path = str(tmp_path / "hist")
    hist.write.parquet(path)
    mart = marts.total_by_metro(spark.read.parquet(path), iso_dimension(read(spark, data_root, "metros")), "2024-01-28")
    plan = mart._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(datetime), GreaterThanOrEqual(datetime" in plan


def test_history_merge_has_no_python(spark, data_root):
    plan = _plan(air.history(spark, data_root))
    assert "Python" not in plan


def test_merge_aggregates_partially_before_the_shuffle(spark, data_root):
    plan = _plan(air.history(spark, data_root))
    partial = plan.find("partial_min(struct(batch_at")
    shuffle_by_key = plan.find("Exchange hashpartitioning(datetime")
    assert partial > 0 and shuffle_by_key > 0
    # In the plan text the operator above an exchange is printed first, so the
    # partial aggregate appears after the shuffle it feeds.
    assert partial > shuffle_by_key


def test_history_reads_prune_day_partitions(spark, data_root):
    import pyspark.sql.functions as F

    from envmart.plans import hourly
    from envmart.plans.water.clean import WATER_FEED, clean_water
    from envmart.workspace import new_workspace, table_path

    feed = spark.read.parquet(f"{data_root}/water_feed.parquet")
    path = table_path(new_workspace(spark, "test_pruning"), "history")
    hourly.merge_into_history(spark, WATER_FEED, hourly.history_of(WATER_FEED, clean_water(feed)), path)
    recent = WATER_FEED.read_history(spark, path).where(F.col(hourly.DAY) >= F.lit("2024-01-22").cast("date"))
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan


def test_only_repeated_deliveries_are_compared(spark, data_root):
    plan = _plan(air.conflicting_redeliveries(spark, data_root))
    assert 0 < plan.find("Expand") < plan.find("LeftSemi")  # printed above the join that it reads


def test_rows_of_unshared_keys_are_not_shuffled(spark):
    from envmart.plans.hourly import first_deliveries

    rows = spark.sql("SELECT id AS key, id % 3 AS response_id, timestamp'2024-01-05' AS fetched_at FROM range(9)")
    again = spark.sql("SELECT 0L AS key, 2L AS response_id, timestamp'2024-01-06' AS fetched_at")
    with first_deliveries(rows, ["key"]) as first:
        assert "Exchange" not in _plan(first) and first.count() == 9
    with first_deliveries(rows.union(again), ["key"]) as first:
        assert "SortMergeJoin" not in _plan(first) and first.where("key = 0").first().response_id == 0 and first.count() == 9
    with first_deliveries(again, ["key"], rows) as first:
        assert first.isEmpty()


def test_looking_up_keys_takes_more_tasks_for_more_rows(spark, tmp_path, monkeypatch):
    from envmart.plans.hourly import first_deliveries
    from envmart.sinks import tables

    path = str(tmp_path / "rows")
    spark.sql("SELECT uuid() AS key, id % 3 AS response_id, timestamp'2024-01-05' AS fetched_at FROM range(0, 60000, 1, 1)").write.parquet(path)
    monkeypatch.setattr(tables, "READ_BYTES", 64 << 10)
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]
    before = [spark.conf.get(name) for name in names]
    rows = spark.read.parquet(path).persist()
    try:
        with first_deliveries(rows, ["key"]) as first:
            assert [spark.conf.get(name) for name in names] == before
            assert first.rdd.getNumPartitions() > 20 and first.count() == 60000
    finally:
        rows.unpersist()


def test_percentiles_hold_counts_not_readings(spark):
    rows = spark.sql("SELECT 'm' AS metro, timestamp_ntz'2024-01-05 01:00:00' AS datetime, CAST(id AS double) AS pm10, CAST(NULL AS double) AS pm25 FROM range(1, 12)")
    found = marts.pm_percentiles(rows)
    assert "ObjectHashAggregate" not in _plan(found)
    assert [tuple(r)[2:] for r in found.collect()] == [(6.0, 10.0, None, None)]
