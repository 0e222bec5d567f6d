"""Landing CSV round trips, batch-level reruns and positional loads."""

import datetime as dt

import pytest
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from envmart.sinks.landing import write_landing
from envmart.sources.csv import read_csv, read_csv_positional
from envmart.workspace import new_workspace, table_path

SCHEMA = StructType([
    StructField("name", StringType()),
    StructField("value", DoubleType()),
    StructField("batch_id", StringType()),
])


def test_rerun_replaces_only_its_own_batch_and_keeps_text(spark):
    path = table_path(new_workspace(spark, "test_landing"), "landing")
    first = [("  서울 측정소, 앞 ", 1.5, "2024-01-01_01"), (None, None, "2024-01-01_01"), ("부산", 2.0, "2024-01-01_02"),
             ("", 4.0, "2024-01-01_01"), (None, 5.0, "2024-01-01_01")]
    write_landing(spark.createDataFrame(first, SCHEMA), path)
    write_landing(spark.createDataFrame([("대구", 3.0, "2024-01-01_02")], SCHEMA), path)
    got = sorted((tuple(r) for r in read_csv(spark, path, SCHEMA).collect()), key=repr)
    assert got == sorted([("  서울 측정소, 앞 ", 1.5, "2024-01-01_01"), (None, None, "2024-01-01_01"),
                          ("", 4.0, "2024-01-01_01"), (None, 5.0, "2024-01-01_01"), ("대구", 3.0, "2024-01-01_02")], key=repr)


def test_positional_load_binds_by_position_and_fails_on_bad_lines(spark, tmp_path):
    schema = StructType([StructField("hour", StringType()), StructField("date", DateType()),
                         StructField("amgo", DoubleType()), StructField("code", LongType())])
    good = tmp_path / "good.csv"
    good.write_text("c1,c2,c3,c4\n01:00:00,2024-01-10,1.25,11000\n", encoding="utf-8")
    rows = read_csv_positional(spark, str(good), schema).collect()
    assert [tuple(r) for r in rows] == [("01:00:00", dt.date(2024, 1, 10), 1.25, 11000)]
    bad = tmp_path / "bad.csv"
    # A deliberately malformed line, made up for the test.
    bad.write_text("c1,c2,c3,c4\n01:00:00,not-a-date,x,11000\n", encoding="utf-8")
    with pytest.raises(Exception):
        read_csv_positional(spark, str(bad), schema).collect()


def test_large_batch_is_split_over_several_files(spark):
    path = table_path(new_workspace(spark, "test_landing_split"), "landing")
    rows = [(f"station {i}", float(i), "2024-01-01_01") for i in range(20_000)] + [("small", 1.0, "2024-01-01_02")]
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    spark.conf.set(size, "16k")
    try:
        write_landing(spark.createDataFrame(rows, SCHEMA).repartition(8), path)
    finally:
        spark.conf.unset(size)
    files = read_csv(spark, path, SCHEMA).where("batch_id = '2024-01-01_01'").select("_metadata.file_name").distinct()
    assert files.count() > 1
    assert sorted(tuple(r) for r in read_csv(spark, path, SCHEMA).collect()) == sorted(rows)


def test_partitioned_writes_do_not_sort_whole_rows(spark, tmp_path, monkeypatch):
    from pyspark.sql import DataFrameWriter

    from envmart.sinks.tables import merge_insert_only, unsorted_writes

    name, seen = "spark.sql.maxConcurrentOutputFileWriters", []
    for kind in ("csv", "parquet"):
        write = getattr(DataFrameWriter, kind)
        monkeypatch.setattr(DataFrameWriter, kind, lambda self, *a, write=write, **k: (seen.append(int(spark.conf.get(name))), write(self, *a, **k))[1])
    rows = spark.createDataFrame([(k, f"b{k % 3}") for k in range(30)], "value long, batch_id string")
    write_landing(rows, str(tmp_path / "landing"))
    merge_insert_only(spark, rows, str(tmp_path / "table"), ["value"], ["batch_id"])
    assert seen[0] > 0 and seen[-1] > 0
    assert spark.read.parquet(str(tmp_path / "table")).count() == 30
    with unsorted_writes(spark), unsorted_writes(spark):
        pass
    assert spark.conf.get(name) == "0"


def test_small_tables_are_kept_in_few_partitions(spark):
    from envmart.sinks.tables import persisted

    name = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    before, partitions = spark.conf.get(name), spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 50)
    try:
        kept = persisted(spark.range(20).groupBy("id").count())
        assert kept.count() == 20
        assert kept.rdd.getNumPartitions() < 20
        kept.unpersist()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert spark.conf.get(name) == before
