"""Parquet tables addressed by path.

Tables live in a shared folder (see ``envmart.workspace``). Parquet has no
``MERGE``; an insert-only merge is an anti join against the history followed
by an append, which is safe for one writer at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from envmart.functions.time import wall_clock_literal
from envmart.operators.joins import new_rows


#: So many partitions a task writes at once; only rows of further ones are sorted first.
OPEN_FILES = 64
#: So many stored bytes a task reads where it holds each key in memory: some 300,000 rows of a feed, however large the feed is.
READ_BYTES = 4 << 20
#: So many shuffled bytes such a task takes: some 100,000 compressed keys.
SHUFFLED_BYTES = 1 << 20
_set: Counter[tuple[SparkSession, str]] = Counter()
_before: dict[tuple[SparkSession, str], str] = {}
_lock = Lock()


@contextmanager
def _setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    """Setting ``name`` inside; the session's own value comes back when its last such block is done."""
    key = spark, name
    with _lock:
        if not _set[key]:
            _before[key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _set[key] += 1
    try:
        yield
    finally:
        with _lock:
            _set[key] -= 1
            if not _set[key]:
                del _set[key]
                spark.conf.set(name, _before.pop(key))


def unsorted_writes(spark: SparkSession):
    """Inside, tasks write partitioned tables as rows come, where Spark would sort whole rows by partition and spill large ones to disk."""
    return _setting(spark, "spark.sql.maxConcurrentOutputFileWriters", OPEN_FILES)


@contextmanager
def small_reads(spark: SparkSession) -> Iterator[None]:
    """Inside, scans of files are cut into more tasks instead of larger ones, so what a task must hold doesn't grow with the table."""
    with ExitStack() as settings:
        settings.enter_context(_setting(spark, "spark.sql.files.maxPartitionBytes", READ_BYTES))
        settings.enter_context(_setting(spark, "spark.sql.files.openCostInBytes", READ_BYTES // 16))  # small files still share a task
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Inside, scans and shuffles are cut into more tasks instead of larger ones. For grouping by keys of which nearly every row has its own:
    a task that holds too many of them spills them to disk."""
    with small_reads(spark), _setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLED_BYTES):
        yield


def persisted(df: DataFrame) -> DataFrame:
    """``df`` kept in memory, then on disk, in as many partitions as its size needs, where Spark would keep one for each shuffle partition."""
    with _setting(df.sparkSession, "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", True):
        return df.persist(StorageLevel.MEMORY_AND_DISK)


def _exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table (possibly empty) is stored at ``path``."""
    try:
        spark.read.schema("any int").parquet(path)  # looks for the path only, no file is read
        return True
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return False
        raise


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path in its terms."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def partitions(spark: SparkSession, path: str, column: str) -> list[str]:
    """The values of ``column`` that the table at ``path`` is partitioned by, in order, without starting a job."""
    files, place = file_system(spark, path)
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return sorted(n.partition("=")[2] for n in names if n.startswith(f"{column}="))


def read_partitions(spark: SparkSession, path: str, schema: StructType, column: str, values: Sequence[object]) -> DataFrame:
    """Some partitions of the table at ``path``; the others are not looked at."""
    if not values:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).parquet(*[f"{path}/{column}={v}" for v in values])


def read_table_at(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The Parquet table stored at ``path``; with ``schema``, also when it holds no rows yet."""
    return spark.read.schema(schema).parquet(path) if schema is not None else spark.read.parquet(path)


def overwrite(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Truncate and load."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def publish(df: DataFrame, path: str) -> None:
    """Replace a mart whole with a query result."""
    overwrite(df, path)


def append(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows without a key check."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def ensure_table(spark: SparkSession, path: str, schema: StructType, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with declared columns unless something is already stored at ``path``."""
    w = spark.createDataFrame([], schema).write.mode("ignore")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def ensure_table_like(spark: SparkSession, path: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
    """Create an empty table with the schema of ``df`` unless one exists (``WHERE FALSE``)."""
    ensure_table(spark, path, df.schema, partition_by)


def merge_insert_only(spark: SparkSession, batch: DataFrame, path: str, keys: Sequence[str],
                      partition_by: Sequence[str] = (), time_key: str | None = None,
                      day_partition: str | None = None, span_of: DataFrame | None = None) -> None:
    """Insert the batch rows whose key is absent from the table at ``path``.

    Never updates: the first write of a key wins. NULL keys never match and
    in-batch repeats are all inserted. The table is created if absent.

    With ``time_key`` (a key column) the history scan is bounded to the
    batch's range of that column: Parquet statistics skip other files, and
    when the table is partitioned by the calendar date of ``time_key``
    (``day_partition``) only the partitions of the batch's days are listed.
    ``span_of`` may name cheaper rows with the same range, such as the ones
    the batch was selected from. Rows are rebalanced by ``partition_by``, so
    each partition gets files by its size, not one from every task.
    """
    ensure_table_like(spark, path, batch, partition_by)
    history = spark.read.schema(batch.schema).parquet(path)
    if time_key is not None:
        lo, hi = (batch if span_of is None else span_of).agg(F.min(time_key), F.max(time_key)).first()
        if lo is None:
            history = history.where(F.lit(False))
        else:
            history = history.where(F.col(time_key).between(wall_clock_literal(lo), wall_clock_literal(hi)))
            if day_partition is not None:
                history = history.where(F.col(day_partition).between(F.lit(lo.date()), F.lit(hi.date())))
    fresh = new_rows(batch, history, keys)
    with unsorted_writes(spark):
        append(fresh.hint("rebalance", *partition_by) if partition_by else fresh, path, partition_by)
