"""Batch ordering and the one-pass equivalent of sequential insert-only merges.

Loading batches one by one into an insert-only history keeps, for each key,
exactly the rows of the earliest batch that holds it (the first write wins,
repeats in that batch included), plus every row whose key has a NULL part.
``first_batch_rows`` computes that result for any number of pending batches
in one distributed pass:

1. keys that more than one batch holds are found by a grouped minimum and maximum
   of the batch, a hash aggregate over narrow rows that needs no sort;
2. for these keys alone, a grouped ``min`` of the batch order gives the first batch,
   partially aggregated on the map side so a hot key shrinks to one row per task;
3. an anti join drops the rows of their later batches. Where few keys are shared, they
   are sent to the rows, which then need no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keys_present(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def with_batch_time(rows: DataFrame, batch: str, time: str = "fetched_at", name: str = "batch_at", few: bool = False) -> DataFrame:
    """Add ``name``, the greatest ``time`` among the rows of the same ``batch``, which is when the whole batch had arrived.

    With ``few`` batches, such as one an hour, their times are sent to the rows instead of shuffling all rows.
    """
    times = rows.groupBy(F.col(batch).alias("__batch")).agg(F.max(time).alias(name))
    times = F.broadcast(times) if few else times
    return rows.join(times, rows[batch].eqNullSafe(times["__batch"])).select(*[rows[c] for c in rows.columns], name)


def shared_keys(rows: DataFrame, keys: Sequence[str], batch: Sequence[str]) -> DataFrame:
    """Non-NULL keys that rows of more than one batch hold; the columns ``batch`` tell batches apart."""
    several = reduce(or_, [F.min(c) < F.max(c) for c in batch])
    return rows.where(keys_present(keys)).groupBy(*keys).agg(several.alias("__several")).where("__several").select(*keys)


def first_batch_rows(rows: DataFrame, keys: Sequence[str], order: Sequence[str], history: DataFrame | None = None,
                     few_shared: DataFrame | None = None) -> DataFrame:
    """Rows of the earliest batch per non-NULL key, plus all NULL-key rows.

    ``order`` names the columns that order batches (for example
    ``batch_at, response_id``); rows of one batch share those values. A key that
    ``history`` holds belongs to the batch it has there, named by the last column of ``order``.
    ``few_shared`` may give the ``shared_keys`` of both if they are known to be few.
    """
    claims, batch = rows.select(*keys, *order), list(order)
    if history is not None:
        batch = batch[-1:]
        stored = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in order[:-1]]  # NULL comes before every time
        claims = claims.unionByName(history.select(*keys, *stored, *batch))
    send = F.broadcast if few_shared is not None else lambda df: df
    shared = shared_keys(claims, keys, batch) if few_shared is None else few_shared
    first = claims.join(send(shared), list(keys), "left_semi").groupBy(*keys).agg(F.min(F.struct(*order)).alias("__first"))
    first = first.select(*[F.col(k).alias(f"__{k}") for k in keys], *[F.col(f"__first.{c}").alias(f"__first_{c}") for c in batch])
    same_key = reduce(and_, [F.col(k) == F.col(f"__{k}") for k in keys])
    same_batch = reduce(and_, [F.col(c).eqNullSafe(F.col(f"__first_{c}")) for c in batch])
    return rows.join(send(first), same_key & ~same_batch, "left_anti")


def latest_batch(rows: DataFrame, order: Sequence[str], batch_col: str | None = None) -> DataFrame:
    """All rows of the newest batch (greatest ``order`` tuple).

    With ``batch_col`` the newest batch is identified by that column alone,
    so every row carrying the newest batch id is kept even when some of them
    carry other ``order`` values.
    """
    newest = rows.agg(F.max(F.struct(*order)).alias("__last")).select(
        *[F.col(f"__last.{c}").alias(c) for c in order]
    )
    on = [batch_col] if batch_col else list(order)
    return rows.join(F.broadcast(newest.select(*on)), on, "left_semi").select(*[F.col(f"`{c}`") for c in rows.columns])


def union_batches(*dfs: DataFrame) -> DataFrame:
    """``UNION ALL`` by column name; duplicates stay and missing columns are NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out
