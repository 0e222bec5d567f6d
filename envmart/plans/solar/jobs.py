"""Solar generation per metro, date and hour.

Each daily answer holds ``response.body.items.item`` records ``rn tradeYmd
tradeNo regionNm amgo`` for 17 regions x 24 hours of the trade date. Region
names use the provider's own spelling; an answer naming a region outside that
vocabulary is rejected whole. Trade hour 24 is labelled ``00:00:00`` of the
same date.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from envmart.functions.numbers import exact_mean, exact_sum
from envmart.functions.time import hour_label, parse_compact_date
from envmart.operators.aggregates import period_rollup, top_k_per_group
from envmart.operators.joins import attach_iso, new_rows
from envmart.operators.merge import first_batch_rows
from envmart.plans.common import iso_dimension, read
from envmart.sinks.landing import CSV_WRITE_OPTIONS
from envmart.sinks.tables import append, ensure_table, publish
from envmart.sources.csv import read_csv_positional
from envmart.sources.envelopes import json_items
from envmart.workspace import new_workspace, table_path

ITEM_PATH = "$.response.body.items.item"
FIELDS = ["rn", "tradeYmd", "tradeNo", "regionNm", "amgo"]
COLUMNS = ["hour", "date", "metro", "amgo", "region_code"]
KEYS = ["date", "hour", "metro"]
BATCH_ORDER = ["fetched_at", "request_id"]
RAW_SCHEMA = StructType(
    [
        StructField("hour", StringType()),
        StructField("date", DateType()),
        StructField("metro", StringType()),
        StructField("amgo", DoubleType()),
        StructField("region_code", LongType()),
    ]
)
#: Regions x hours in one complete trade date.
EXPECTED_PAIRS = 17 * 24


def records(payloads: DataFrame) -> DataFrame:
    """One row per record of each answer, with the request columns."""
    return json_items(payloads, ITEM_PATH, FIELDS, keep=["request_id", "logical_date", "fetched_at"])


def _vocabulary(metros: DataFrame) -> DataFrame:
    v = metros.where(F.col("solar_name").isNotNull()).groupBy(F.col("solar_name").alias("__name")).agg(
        F.min("metro").alias("__metro"), F.min("solar_code").alias("__code")
    )
    return v


def _mapped(recs: DataFrame, metros: DataFrame) -> DataFrame:
    v = _vocabulary(metros)
    return recs.join(v, recs["regionNm"] == v["__name"], "left")


def rejected(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Answers naming a region outside the vocabulary, with the sorted unknown names (NULL first)."""
    unknown = _mapped(records(payloads), metros).where(F.col("__name").isNull())
    g = unknown.groupBy("request_id", "logical_date").agg(
        F.sort_array(F.collect_set("regionNm")).alias("__names"),
        F.max(F.col("regionNm").isNull()).alias("__has_null"),
    )
    names = F.when(F.col("__has_null"), F.concat(F.array(F.lit(None).cast("string")), F.col("__names"))).otherwise(F.col("__names"))
    return g.select("request_id", "logical_date", names.alias("unknown_names"))


def decode(payloads: DataFrame, metros: DataFrame) -> DataFrame:
    """Typed rows of accepted answers, with request lineage columns."""
    m = _mapped(records(payloads), metros)
    bad = m.where(F.col("__name").isNull()).select("request_id").distinct()
    ok = m.join(bad, "request_id", "left_anti")
    return ok.select(
        "request_id",
        "fetched_at",
        hour_label("tradeNo").alias("hour"),
        parse_compact_date("tradeYmd").alias("date"),
        F.col("__metro").alias("metro"),
        F.col("amgo").try_cast("double").alias("amgo"),
        F.col("__code").cast("long").alias("region_code"),
    )


def land_and_load(spark: SparkSession, rows: DataFrame, landing: str, raw_path: str) -> None:
    """Land accepted rows as header CSV in a folder for this run, then append them to the raw table by position.

    The landing header names differ from the table's; the load skips the
    header, binds fields by position to the declared types and fails on a
    line that does not fit.
    """
    ensure_table(spark, raw_path, RAW_SCHEMA)
    if rows.isEmpty():
        return
    landing = f"{landing}/run={uuid.uuid4().hex}"
    positional = rows.select("request_id", *[F.col(c).alias(f"c{i + 1}") for i, c in enumerate(COLUMNS)])
    (
        positional.hint("rebalance", "request_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .options(**CSV_WRITE_OPTIONS)
        .partitionBy("request_id")
        .csv(landing)
    )
    loaded = read_csv_positional(spark, landing, StructType([*RAW_SCHEMA.fields, StructField("request_id", LongType())]))
    append(loaded.select(*COLUMNS), raw_path)


def mart(raw: DataFrame, iso: DataFrame) -> DataFrame:
    """Raw rows with the ISO code of their metro; rows without a match are dropped."""
    return attach_iso(raw, iso, "inner", code_name="isocode").select(*COLUMNS, "isocode")


def daily_by_metro(mart_df: DataFrame) -> DataFrame:
    return mart_df.groupBy("isocode", "metro", "date").agg(
        exact_sum("amgo").alias("generation"), F.count(F.lit(1)).alias("hours")
    )


def rollup_by_metro(mart_df: DataFrame, grain: str) -> DataFrame:
    """Weekly (from Monday) or monthly generation per metro: sums of amgo and the hours they cover."""
    out = period_rollup(mart_df, "date", grain, ["isocode", "metro"], sums=["amgo"], count_as="hours")
    return out.select("isocode", "metro", grain, F.col("amgo").alias("generation"), "hours")


def peak_hour(mart_df: DataFrame) -> DataFrame:
    """Hour label with the highest mean generation per metro; ties go to the smallest label."""
    means = mart_df.groupBy("metro", "hour").agg(exact_mean("amgo").alias("mean_amgo"), F.min("isocode").alias("isocode"))
    best = top_k_per_group(
        means.where(F.col("mean_amgo").isNotNull()), ["metro"], [F.col("mean_amgo").desc(), F.col("hour").asc()], 1
    )
    return best.select("metro", "isocode", F.col("hour").alias("peak_hour"), "mean_amgo")


def day_completeness(raw: DataFrame) -> DataFrame:
    g = raw.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct("hour", "metro")).alias("pairs")
    )
    status = (
        F.when(F.col("pairs") < EXPECTED_PAIRS, "incomplete").when(F.col("rows") > F.col("pairs"), "duplicated").otherwise("ok")
    )
    return g.withColumn("status", status)


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read(spark, root, "solar_responses"), read(spark, root, "metros")


def raw_rows(spark: SparkSession, root: str) -> DataFrame:
    """Decoded rows of every accepted answer, without writing anything."""
    payloads, metros = _inputs(spark, root)
    return decode(payloads, metros).select(*COLUMNS)


def load(spark: SparkSession, root: str) -> DataFrame:
    """Decode every daily answer, land it as CSV and append it to the raw history."""
    payloads, metros = _inputs(spark, root)
    ws = new_workspace(spark, "solar_generation_load")
    raw_path = table_path(ws, "solar_energy")
    land_and_load(spark, decode(payloads, metros), table_path(ws, "landing/solar_energy"), raw_path)
    return spark.read.parquet(raw_path)


def csv_positional_load(spark: SparkSession, root: str) -> DataFrame:
    """Land the decoded rows as CSV with different header names and load them back by position."""
    payloads, metros = _inputs(spark, root)
    ws = new_workspace(spark, "solar_csv_positional_load")
    raw_path = table_path(ws, "solar_energy")
    land_and_load(spark, decode(payloads, metros), table_path(ws, "landing/solar_energy"), raw_path)
    return spark.read.parquet(raw_path)


def idempotent_load_into(spark: SparkSession, rows: DataFrame, path: str) -> None:
    """Insert-only merge on (date, hour, metro): refetched days add nothing."""
    ensure_table(spark, path, RAW_SCHEMA)
    firsts = first_batch_rows(rows, KEYS, BATCH_ORDER).select(*COLUMNS)
    history = spark.read.parquet(path)
    append(new_rows(firsts, history, KEYS), path)


def idempotent_load(spark: SparkSession, root: str) -> DataFrame:
    """Load every answer with an insert-only merge on (date, hour, metro)."""
    payloads, metros = _inputs(spark, root)
    path = table_path(new_workspace(spark, "solar_idempotent_load"), "solar_energy")
    idempotent_load_into(spark, decode(payloads, metros), path)
    return spark.read.parquet(path)


def mart_table(spark: SparkSession, root: str) -> DataFrame:
    """The solar mart as a DataFrame (not published)."""
    return mart(raw_rows(spark, root), iso_dimension(read(spark, root, "metros")))


def publish_mart(spark: SparkSession, root: str) -> DataFrame:
    """Publish the solar rows with ISO codes, replacing the mart whole."""
    path = table_path(new_workspace(spark, "solar_generation_mart"), "solar_energy_with_isocode")
    publish(mart_table(spark, root), path)
    return spark.read.parquet(path)


def rejected_batches(spark: SparkSession, root: str) -> DataFrame:
    """Answers rejected for region names outside the vocabulary."""
    payloads, metros = _inputs(spark, root)
    return rejected(payloads, metros)


def daily_by_metro_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily generation per metro from the published mart."""
    return daily_by_metro(mart_table(spark, root))


def weekly_by_metro_job(spark: SparkSession, root: str) -> DataFrame:
    """Weekly generation per metro from the published mart."""
    return rollup_by_metro(mart_table(spark, root), "week")


def monthly_by_metro_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly generation per metro from the published mart."""
    return rollup_by_metro(mart_table(spark, root), "month")


def peak_hour_job(spark: SparkSession, root: str) -> DataFrame:
    """Hour with the highest mean generation per metro."""
    return peak_hour(mart_table(spark, root))


def day_completeness_job(spark: SparkSession, root: str) -> DataFrame:
    """Missing or duplicated region-hours per loaded date."""
    return day_completeness(raw_rows(spark, root))

