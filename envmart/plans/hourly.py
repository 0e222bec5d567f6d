"""The hourly feed pipeline shared by air and water.

A run lands each batch as CSV named by its Seoul fetch hour, overwrites the
staging table with the newest batch, creates the history table if needed and
merges the batches into it insert-only. Any number of pending batches can be
passed at once; the result equals loading them one by one in batch order.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from envmart.functions.time import seoul_wall_clock
from envmart.operators.merge import first_batch_rows, latest_batch, shared_keys, with_batch_time
from envmart.sinks.landing import write_landing
from envmart.sinks.tables import ensure_table, merge_insert_only, overwrite, persisted, small_reads, small_tasks
from envmart.workspace import table_path

#: A response is one batch, applied in order of its greatest fetch time.
BATCH_ORDER = ["batch_at", "response_id"]
FETCH_ORDER = ["fetched_at", "response_id"]
#: History tables are partitioned by the calendar date of the reading.
DAY = "day"
#: So many keys are sent to the rows at most; more are joined by a shuffle.
FEW_KEYS = 1_000_000


@dataclass(frozen=True)
class HourlyFeed:
    """Names and shapes of one hourly feed's tables."""

    table: str
    columns: tuple[str, ...]
    keys: tuple[str, ...]
    schema: StructType

    @property
    def staging(self) -> str:
        return f"{self.table}_tmp"

    @property
    def table_schema(self) -> StructType:
        """The history table's schema: the columns plus the ``day`` partition."""
        return StructType([*self.schema.fields, StructField(DAY, DateType())])

    def with_day(self, rows: DataFrame) -> DataFrame:
        """The history columns of ``rows`` plus ``day``, the calendar date of the reading."""
        return rows.select(*self.columns, F.to_date(self.keys[0]).alias(DAY))

    def read_history(self, spark: SparkSession, path: str) -> DataFrame:
        """The history table at ``path`` (``day`` included), also while it is empty."""
        return spark.read.schema(self.table_schema).parquet(path)


def landing_batch_id(fetched_at: str = "fetched_at"):
    """Landing batch name: the Seoul fetch hour as ``yyyy-MM-dd_HH``."""
    local = seoul_wall_clock(fetched_at)
    return F.concat(F.to_date(local).cast("string"), F.lit("_"), F.lpad(F.hour(local).cast("string"), 2, "0"))


def history_of(feed: HourlyFeed, batches: DataFrame) -> DataFrame:
    """The history that merging ``batches`` in order into an empty table gives."""
    return first_batch_rows(with_batch_time(batches, "response_id", few=True), list(feed.keys), BATCH_ORDER).drop("batch_at")


@contextmanager
def first_deliveries(batches: DataFrame, keys: list[str], history: DataFrame | None = None) -> Iterator[DataFrame]:
    """The rows that merging ``batches`` in order adds to ``history`` (or to an empty table), for a job that writes them inside the ``with``.

    The keys that several responses hold are looked up first. Usually they are few, and then the
    rows are written where they are, without a shuffle. ``history`` needs its keys and ``response_id``; a response that it
    holds may go on arriving.
    """
    held = batches.select(*keys, "response_id")
    shared = shared_keys(held if history is None else held.unionByName(history.select(*held.columns)), keys, ["response_id"])
    with small_tasks(shared.sparkSession):
        shared = persisted(shared)
        n = shared.count()
    try:
        if n:
            timed = with_batch_time(batches, "response_id", few=True)
            yield first_batch_rows(timed, keys, BATCH_ORDER, history, shared if n <= FEW_KEYS else None).drop("batch_at")
        else:
            yield batches
    finally:
        shared.unpersist()


def load_batches(spark: SparkSession, feed: HourlyFeed, batches: DataFrame, workspace: str) -> str:
    """Land, stage and merge cleaned batches (with lineage columns). Returns the history path.

    The cleaned batches feed three writes, so they are kept (memory, then
    local disk) for the duration of the run instead of being decoded three
    times; a lost block is recomputed from the source.
    """
    cols = list(feed.columns)
    landing = table_path(workspace, f"landing/{feed.table}")
    staging = table_path(workspace, feed.staging)
    hist_path = table_path(workspace, feed.table)

    level = batches.storageLevel
    owned = not (level.useMemory or level.useDisk)
    kept = batches.persist(StorageLevel.MEMORY_AND_DISK) if owned else batches
    try:
        ensure_table(spark, hist_path, feed.table_schema, [DAY])
        with small_reads(spark):  # the first job decides how the kept rows are cut into tasks
            nothing = kept.isEmpty()
        if nothing:
            return hist_path
        write_landing(kept.select(*cols, landing_batch_id().alias("batch_id")), landing)
        overwrite(latest_batch(kept, FETCH_ORDER, "response_id").select(*cols), staging)
        with first_deliveries(kept, list(feed.keys)) as rows:
            merge_into_history(spark, feed, rows, hist_path, span_of=kept)
    finally:
        if owned:
            kept.unpersist()
    return hist_path


def merge_into_history(spark: SparkSession, feed: HourlyFeed, rows: DataFrame, hist_path: str,
                       span_of: DataFrame | None = None) -> None:
    """Insert-only merge of already ordered rows into the day-partitioned history table.

    ``span_of`` may name cheaper rows with the same range of times.
    """
    ensure_table(spark, hist_path, feed.table_schema, [DAY])
    merge_insert_only(spark, feed.with_day(rows), hist_path, list(feed.keys), partition_by=[DAY],
                      time_key=feed.keys[0], day_partition=DAY, span_of=span_of)


def as_of_newest(batches: DataFrame) -> DataFrame:
    """One-row table with the Seoul date of the newest batch's fetch, as ``as_of``."""
    newest = batches.agg(F.max(F.struct(*FETCH_ORDER)).alias("b"))
    return newest.select(F.to_date(seoul_wall_clock(F.col("b.fetched_at"))).alias("as_of"))
