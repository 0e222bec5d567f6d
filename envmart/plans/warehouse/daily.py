"""Daily runs of the warehouse, each continuing from the tables that the run before left.

Raw answers are landed by the Seoul date on which they had arrived whole. A run reads only what arrived since the last
run in the ledger, adds it to the stored tables, notes itself in the ledger, and publishes all marts as one
release named by its date. Every run writes to partitions of its own (``run_date``), so a run that broke off can be repeated:
it replaces what it had written and sees only what earlier runs stored. For the same reason the next run may load while
a run still publishes.

Air, water and industrial readings are merged insert-only, solar rows appended; electricity and bills are
snapshots, of which the newest version with rows counts. Feeds are loaded side by side.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from envmart.functions.time import seoul_wall_clock
from envmart.operators.joins import new_rows, plant_dimension
from envmart.operators.merge import first_batch_rows, latest_batch, with_batch_time
from envmart.plans.air import marts as air_marts
from envmart.plans.air.clean import clean_air
from envmart.plans.air.jobs import AIR_FEED
from envmart.plans.common import iso_dimension, read
from envmart.plans.energy import bill, electricity
from envmart.plans.hourly import BATCH_ORDER, first_deliveries
from envmart.plans.industrial import jobs as industrial
from envmart.plans.solar import jobs as solar
from envmart.plans.water import marts as water_marts
from envmart.plans.water.clean import WATER_FEED, clean_water
from envmart.sinks.releases import publish_release, releases
from envmart.sinks.tables import _exists, append, ensure_table, overwrite, partitions, read_partitions
from envmart.workspace import new_workspace, table_path

#: Feeds with the column that names an answer.
FEEDS = {
    "air_feed": "response_id", "water_feed": "response_id", "plant_samples": "response_id",
    "solar_responses": "request_id", "electricity_responses": "request_id", "bill_responses": "request_id",
}
#: Raw tables with their declared columns.
RAW = {
    "air_quality_load": AIR_FEED.schema,
    "water_pollutants_load": WATER_FEED.schema,
    "industrial_water_daily_load": industrial.history_schema("daily"),
    "solar_generation_load": solar.RAW_SCHEMA,
    "electricity_consumption_load": electricity.RAW_SCHEMA,
    "energy_bill_load": bill.RAW_SCHEMA,
}
SNAPSHOTS = ["electricity_consumption_load", "energy_bill_load"]
MARTS = [
    "air_quality_current_by_metro", "air_quality_total_by_metro", "water_pollutants_current_by_metro", "water_pollutants_total_by_metro",
    "electricity_consumption_mart", "energy_bill_mart", "solar_generation_mart",
]
LEDGER_SCHEMA = "run_date date"
#: Runs that load at once.
AHEAD = 3


class Warehouse:
    """The stored tables under ``workspace``; ``root`` holds the dimensions."""

    def __init__(self, spark: SparkSession, root: str, workspace: str):
        self.spark, self.root, self.workspace = spark, root, workspace
        self.releases = table_path(workspace, "marts")
        self.schemas: dict[str, StructType] = {}

    def path(self, name: str) -> str:
        return table_path(self.workspace, name)

    def schema(self, name: str) -> StructType:
        """The columns of feed or dimension ``name``, looked up once."""
        if name not in self.schemas:
            self.schemas[name] = read(self.spark, self.root, name).schema
        return self.schemas[name]

    def dimension(self, name: str) -> DataFrame:
        return read(self.spark, self.root, name, self.schema(name))

    def landed(self, feed: str, dates: Sequence[str] | None = None) -> DataFrame:
        """Landed rows of ``feed`` with ``arrived``, the date on which their answer had arrived whole; optionally only some dates."""
        schema, path = StructType([*self.schema(feed).fields, StructField("arrived", DateType())]), self.path(f"landing/{feed}")
        return self.spark.read.schema(schema).parquet(path) if dates is None else read_partitions(self.spark, path, schema, "arrived", dates)

    def raw(self, name: str, before: _dt.date | None = None) -> DataFrame:
        """Raw table ``name`` with each row's ``run_date``, optionally only what runs before a date stored."""
        rows = self.spark.read.schema(StructType([*RAW[name].fields, StructField("run_date", DateType())])).parquet(self.path(name))
        return rows if before is None else rows.where(F.col("run_date") < F.lit(before))

    def table(self, name: str, day: _dt.date | None = None) -> DataFrame:
        """Raw table ``name`` as it is now or was after the run of ``day``: everything merged or appended, or the newest snapshot."""
        rows = self.raw(name, None if day is None else day + _dt.timedelta(days=1))
        if name in SNAPSHOTS:
            rows = rows.join(rows.agg(F.max("run_date").alias("run_date")), "run_date", "left_semi")
        return rows.select(*[F.col(f"`{c}`") for c in RAW[name].names])

    def newest(self, name: str, day: _dt.date) -> DataFrame:
        """Rows of the newest answer that had arrived by ``day`` for the hourly table ``name``."""
        path = self.path(f"{name}_newest")
        runs = [d for d in partitions(self.spark, path, "run_date") if d <= str(day)]
        return read_partitions(self.spark, path, RAW[name], "run_date", runs[-1:])

    def ledger(self) -> DataFrame:
        """One row for every run that has loaded its answers."""
        path = self.path("ledger")
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(path) if _exists(self.spark, path) else self.spark.createDataFrame([], LEDGER_SCHEMA)


def land_arrivals(warehouse: Warehouse, feeds: Iterable[str] = tuple(FEEDS)) -> list[_dt.date]:
    """Land raw answers by the date on which the last of their rows was fetched; returns the first and last date.

    Dates up to the last landed one are left out, so a date should be landed once it is over.
    """

    def land(feed: str) -> list[_dt.date]:
        rows = with_batch_time(warehouse.dimension(feed), FEEDS[feed]).withColumn("arrived", F.to_date(seoul_wall_clock("batch_at")))
        rows, path = rows.drop("batch_at"), warehouse.path(f"landing/{feed}")
        last = warehouse.landed(feed).agg(F.max("arrived")).first()[0] if _exists(warehouse.spark, path) else None
        unlanded = rows if last is None else rows.where(F.col("arrived") > F.lit(last))
        unlanded.hint("rebalance", "arrived").write.mode("append").partitionBy("arrived").parquet(path)
        span = warehouse.landed(feed).agg(F.min("arrived"), F.max("arrived")).first()
        return [d for d in span if d is not None]

    with ThreadPoolExecutor(len(FEEDS)) as side_by_side:
        days = sorted(d for span in side_by_side.map(land, feeds) for d in span)
    return days[:1] + days[-1:]


def create_tables(warehouse: Warehouse) -> None:
    """Create the raw tables that don't exist yet."""
    for name, schema in RAW.items():
        ensure_table(warehouse.spark, warehouse.path(name), StructType([*schema.fields, StructField("run_date", DateType())]), ["run_date"])


def _merged(rows: DataFrame, history: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that merging whole answers in order adds to ``history``."""
    return first_batch_rows(new_rows(rows, history, keys), keys, BATCH_ORDER)


def _near(history: DataFrame, rows: DataFrame, time: str) -> DataFrame:
    """The keys of ``history`` at times that ``rows`` have too; a day's answers have few different times."""
    return history.join(F.broadcast(rows.select(time).distinct()), time, "left_semi")


def last_run(warehouse: Warehouse, day: _dt.date) -> _dt.date | None:
    """The last run in the ledger before ``day``."""
    return warehouse.ledger().where(F.col("run_date") < F.lit(day)).agg(F.max("run_date")).first()[0]


def day_loads(warehouse: Warehouse, day: _dt.date, last: _dt.date | None, wait: Callable[[str], None] = lambda name: None) -> dict[str, Callable[[], None]]:
    """For each raw table the job that adds what arrived after run ``last``, up to ``day``.

    ``wait`` is called with the table's name before its history is read, and returns once earlier runs have stored theirs.
    """
    spark = warehouse.spark
    metros = warehouse.dimension("metros")

    def arrived(feed: str) -> DataFrame | None:
        """The rows to load, None if nothing arrived."""
        dates = [d for d in partitions(spark, warehouse.path(f"landing/{feed}"), "arrived") if (last is None or d > str(last)) and d <= str(day)]
        return warehouse.landed(feed, dates) if dates else None

    def store(name: str, rows: DataFrame) -> None:
        overwrite(rows.select(*[F.col(f"`{c}`") for c in RAW[name].names]), f"{warehouse.path(name)}/run_date={day}")

    def hourly(feed: str, name: str, clean: Callable[[DataFrame], DataFrame], keys: tuple[str, ...]) -> None:
        rows = arrived(feed)
        if rows is not None:
            typed = clean(rows).persist(StorageLevel.MEMORY_AND_DISK)
            newest = latest_batch(with_batch_time(typed, "response_id", few=True), BATCH_ORDER, "response_id")
            overwrite(newest, f"{warehouse.path(name)}_newest/run_date={day}")
            with first_deliveries(typed, list(keys)) as first:
                wait(name)
                store(name, new_rows(first, _near(warehouse.raw(name, day), typed, keys[0]), keys))
            typed.unpersist()

    def samples() -> None:
        rows = arrived("plant_samples")
        if rows is not None:
            plants = plant_dimension(warehouse.dimension("plant_list"), warehouse.dimension("plant_addresses"))
            typed = with_batch_time(industrial.readings(rows, plants, "daily"), "response_id")
            wait("industrial_water_daily_load")
            store("industrial_water_daily_load", _merged(typed, warehouse.raw("industrial_water_daily_load", day), industrial.KEYS))

    def answers(feed: str, name: str, decode: Callable[[DataFrame], DataFrame]) -> None:
        rows = arrived(feed)
        if rows is not None:
            store(name, decode(rows))

    return {
        "air_quality_load": lambda: hourly("air_feed", "air_quality_load", lambda rows: clean_air(rows, metros), AIR_FEED.keys),
        "water_pollutants_load": lambda: hourly("water_feed", "water_pollutants_load", clean_water, WATER_FEED.keys),
        "industrial_water_daily_load": samples,
        "solar_generation_load": lambda: answers("solar_responses", "solar_generation_load", lambda rows: solar.decode(rows, metros)),
        "electricity_consumption_load": lambda: answers("electricity_responses", "electricity_consumption_load", lambda rows: electricity.decode(spark, rows, metros)),
        "energy_bill_load": lambda: answers("bill_responses", "energy_bill_load", bill.decode),
    }


def note_run(warehouse: Warehouse, day: _dt.date) -> None:
    """Note in the ledger that the run of ``day`` has loaded its answers."""
    append(warehouse.spark.createDataFrame([(day,)], LEDGER_SCHEMA).coalesce(1), warehouse.path("ledger"))


def load_day(warehouse: Warehouse, day: _dt.date) -> None:
    """Add what arrived since the last run, up to ``day``, to the stored tables, then note the run in the ledger."""
    loads = day_loads(warehouse, day, last_run(warehouse, day))
    with ThreadPoolExecutor(len(loads)) as side_by_side:
        for done in [side_by_side.submit(load) for load in loads.values()]:
            done.result()
    note_run(warehouse, day)


def marts_as_of(warehouse: Warehouse, day: _dt.date) -> dict[str, DataFrame]:
    """Every mart from the stored tables, the seven-day ones as of ``day``."""
    iso = iso_dimension(warehouse.dimension("metros"))
    newest, table = (lambda name: warehouse.newest(name, day)), (lambda name: warehouse.table(name, day))
    return {
        "air_quality_current_by_metro": air_marts.current_by_metro(newest("air_quality_load"), iso),
        "air_quality_total_by_metro": air_marts.seven_days(table("air_quality_load"), iso, day),
        "water_pollutants_current_by_metro": water_marts.current_by_metro(newest("water_pollutants_load"), iso),
        "water_pollutants_total_by_metro": water_marts.seven_days(table("water_pollutants_load"), iso, day),
        "electricity_consumption_mart": electricity.mart(table("electricity_consumption_load"), iso),
        "energy_bill_mart": bill.mart(table("energy_bill_load"), warehouse.dimension("districts"), iso),
        "solar_generation_mart": solar.mart(table("solar_generation_load"), iso),
    }


def run_days(warehouse: Warehouse, interrupted: Iterable[_dt.date] = ()) -> None:
    """Land everything, then run every day from the first to the last arrival. While a run loads and publishes its marts, the next ones load.

    A table's runs are stored one after the other, but need not wait for other tables.

    On ``interrupted`` days publishing breaks off after the first mart and isn't repeated.
    """
    stops = set(interrupted)
    create_tables(warehouse)
    span = land_arrivals(warehouse)

    def stop(mart: str) -> None:
        raise InterruptedError(mart)

    def publish(day: _dt.date) -> None:
        try:
            publish_release(warehouse.spark, warehouse.releases, str(day), marts_as_of(warehouse, day), stop if day in stops else None)
        except InterruptedError:
            pass

    days = [span[0] + _dt.timedelta(days=k) for k in range((span[-1] - span[0]).days + 1)] if span else []
    last = last_run(warehouse, days[0]) if days else None
    runs: list[dict[str, Future]] = []

    def start(k: int) -> None:
        earlier = runs[-1] if runs else {}

        def wait(name: str) -> None:
            if name in earlier:
                earlier[name].result()

        def load(name: str) -> None:
            loads[name]()
            wait(name)  # also when nothing arrived, since later runs wait for this one only

        loads = day_loads(warehouse, days[k], days[k - 1] if k else last, wait)
        runs.append({name: loader.submit(load, name) for name in loads})

    with ThreadPoolExecutor(AHEAD * len(RAW)) as loader, ThreadPoolExecutor(1) as publisher:  # releases one after the other, in order
        published = []
        for k, day in enumerate(days):
            while len(runs) < min(k + AHEAD, len(days)):
                start(len(runs))
            for done in runs[k].values():
                done.result()
            note_run(warehouse, day)
            published.append(publisher.submit(publish, day))
        for done in published:
            done.result()


def _released_rows(warehouse: Warehouse) -> DataFrame:
    """Rows of every mart in every completed release."""
    counts = []
    for mart in MARTS:
        rows = warehouse.spark.read.parquet(warehouse.releases + f"/{mart}").groupBy(F.col("release").cast("date").alias("release"))
        counts.append(rows.agg(F.count("*").alias("rows")).select(F.lit(mart).alias("mart_name"), "release", "rows"))
    listed = releases(warehouse.spark, warehouse.releases).select(F.col("release").cast("date").alias("release"))
    marts = warehouse.spark.createDataFrame([(m,) for m in MARTS], "mart_name string")
    found = listed.crossJoin(marts).join(reduce(DataFrame.union, counts), ["mart_name", "release"], "left")
    return found.fillna(0, ["rows"])


def table_rows(warehouse: Warehouse) -> DataFrame:
    """Rows of every raw table after each run: ``run_date``, ``table_name``, ``rows``."""
    added = reduce(DataFrame.union, [
        warehouse.raw(name).groupBy("run_date").count().select(F.lit(name).alias("table_name"), "run_date", "count") for name in RAW
    ])
    names = warehouse.spark.createDataFrame([(n,) for n in RAW], "table_name string")
    so_far = Window.partitionBy("table_name").orderBy("run_date")
    total = F.when(F.col("table_name").isin(SNAPSHOTS), F.last("count", ignorenulls=True).over(so_far)).otherwise(F.sum("count").over(so_far))
    runs = warehouse.ledger().distinct().crossJoin(names).join(added, ["table_name", "run_date"], "left")
    return runs.select("run_date", "table_name", F.coalesce(total, F.lit(0)).alias("rows"))


def daily_runs(spark: SparkSession, root: str) -> DataFrame:
    """Run the warehouse day by day; the rows of every table and mart after each run."""
    warehouse = Warehouse(spark, root, new_workspace(spark, "warehouse_daily_runs"))
    run_days(warehouse)
    marts = _released_rows(warehouse).select(F.col("release").alias("run_date"), F.col("mart_name").alias("table_name"), "rows")
    return table_rows(warehouse).unionByName(marts)


def mart_releases(spark: SparkSession, root: str, interrupted: Iterable[_dt.date] = (
        _dt.date(2024, 1, 1), _dt.date(2024, 1, 10), _dt.date(2024, 1, 11))) -> DataFrame:
    """Publish each day's marts as one release; which release readers saw after each run, and its rows.

    Publishing breaks off on the ``interrupted`` days.
    """
    warehouse = Warehouse(spark, root, new_workspace(spark, "mart_releases"))
    run_days(warehouse, interrupted)
    marts = spark.createDataFrame([(m,) for m in MARTS], "mart_name string")
    published = releases(spark, warehouse.releases).select(F.col("release").cast("date").alias("release"))
    seen = warehouse.ledger().distinct().join(published, F.col("release") <= F.col("run_date"), "left").groupBy("run_date").agg(F.max("release").alias("release"))
    found = seen.crossJoin(marts).join(_released_rows(warehouse), ["mart_name", "release"], "left")
    return found.select("run_date", "mart_name", "release", F.coalesce("rows", F.lit(0)).alias("rows"))
