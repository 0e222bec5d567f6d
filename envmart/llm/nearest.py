"""Exact top-k search by inner product with a vector-approximation file.

Vectors are stored in blocks, each with a coarse copy: one small cell number per
component. A search scans the cells first, which bounds every score from both sides, then
reads exact vectors only where the upper bound reaches the k-th best lower bound; no
other vector can be among the k best. Results are exact.

Queries come in blocks too, and every pair of blocks is one independent piece of work that
returns at most k rows for each query, however many vectors are alike. Of equal vectors
only those with the k + 1 smallest ids can ever be in a result, each id at most k times, so
the others are left out before the search.

Vectors that are null, or have null or non-finite components, take no part, neither as
queries nor as results. Ties go to the smaller id; rows that repeat an id count as
separate vectors in results. A query that is repeated is searched once; an id with different vectors has
a result for each of them. An empty table gives no rows. Columns other than the id and the vector are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table

#: Vectors in a block; bounds the memory of one piece of work.
BLOCK = 4096
#: Queries in a block.
QUERIES = 1024
#: Width of the cells, in units of the integer components.
CELL = 4


def _packed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Gather rows of ``id`` and ``v`` into blocks of ``size`` vectors of one length."""
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}

    def block(width: int) -> pa.RecordBatch:
        ids, vectors = (np.concatenate(x) for x in zip(*held.pop(width)))
        cells = vectors // CELL
        # Two bytes a cell, or more in the few blocks with components too large for that.
        kind = np.result_type(np.int16, np.min_scalar_type(-max(cells.max(), -cells.min()) - 1))
        return pa.record_batch({
            "width": pa.array([width], pa.int32()), "ids": pa.array([ids.tobytes()], pa.binary()),
            "vectors": pa.array([vectors.tobytes()], pa.binary()),
            "cells": pa.array([cells.astype(kind).tobytes()], pa.binary()),
        })

    for batch in batches:
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        vectors = batch.column("v")
        widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
        flat = vectors.flatten().to_numpy(zero_copy_only=False)
        starts = np.concatenate([[0], np.cumsum(widths)])
        for width in np.unique(widths[widths > 0]).tolist():
            rows = np.flatnonzero(widths == width)
            own = flat[(starts[rows][:, None] + np.arange(width)).ravel()].reshape(-1, width)
            for k in range(0, len(rows), size):
                held.setdefault(width, []).append((ids[rows[k : k + size]], own[k : k + size]))
                if sum(len(i) for i, _ in held[width]) >= size:
                    yield block(width)
    for width in list(held):
        yield block(width)


def _best(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, k: int):
    """For each query the ids and scores of its k best vectors in the block."""
    spread = np.abs(queries).sum(1) * ((CELL - 1) / 2)
    middle = queries @ (cells * float(CELL) + (CELL - 1) / 2).T
    middle[query_ids[:, None] == ids] = -np.inf
    # The k-th best lower bound is the k-th best middle less the spread; upper bounds add it.
    if len(ids) > k:
        enough = np.partition(middle, len(ids) - k, axis=1)[:, len(ids) - k] - 2 * spread
    else:
        enough = np.full(len(queries), -np.inf)
    rows, at = np.nonzero((middle >= enough[:, None]) & (middle > -np.inf))
    for q, own in enumerate(np.split(at, np.searchsorted(rows, np.arange(1, len(queries))))):
        scores = vectors[own] @ queries[q]
        order = np.lexsort((ids[own], -scores))[:k]
        yield ids[own][order], scores[order].astype(np.int64)


def nearest(vectors: DataFrame, is_query: Column, k: int, block: int = BLOCK, queries: int = QUERIES) -> DataFrame:
    """The ``k`` best other vectors of every query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``id`` (long) and ``v`` (array of long); ``is_query`` selects the queries.
    Components must keep inner products below 2**53.
    """
    schema = "width int, ids binary, vectors binary, cells binary"
    # Repeats of one row are thinned out first, so that none of the groups below grows with them.
    repeats = F.row_number().over(Window.partitionBy("v", "id").orderBy("id"))
    alike = F.dense_rank().over(Window.partitionBy("v").orderBy("id"))
    kept = vectors.select("id", "v").withColumn("_at", repeats).filter(F.col("_at") <= k)
    kept = kept.withColumn("_at", alike).filter(F.col("_at") <= k + 1)
    # Full blocks: each returns k rows for a query, so many small ones would return many more rows.
    full = kept.select("id", "v").repartition(max(1, -(-vectors.count() // block)))
    stored_blocks = stored(full.mapInArrow(lambda b: _packed(b, block), schema), "vector_blocks")
    asking = vectors.filter(is_query).select("id", "v").distinct()
    asked = stored(
        asking.repartition(max(1, -(-asking.count() // queries))).mapInArrow(lambda b: _packed(b, queries), schema)
        .select("width", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
                F.monotonically_increasing_id().alias("part")),
        "query_blocks",
    )
    # Each vector block visits every query block of its width. Their list has one short row for each query block.
    parts = F.broadcast(asked.select("width", "part"))
    visits = stored_blocks.join(parts, "width").repartition(F.col("part"), F.xxhash64("ids")).join(asked, ["width", "part"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                piece = {c: batch.column(c)[row].as_py() for c in batch.schema.names}
                shape = (-1, piece["width"])
                asking = np.frombuffer(piece["query_ids"], np.int64)
                cell_bytes = 8 * len(piece["cells"]) // len(piece["vectors"])
                found = list(_best(
                    asking, np.frombuffer(piece["queries"], np.int64).reshape(shape).astype(float),
                    np.frombuffer(piece["ids"], np.int64), np.frombuffer(piece["vectors"], np.int64).reshape(shape).astype(float),
                    np.frombuffer(piece["cells"], f"i{cell_bytes}").reshape(shape), k,
                ))
                sizes = [len(i) for i, _ in found]
                yield pa.record_batch({
                    "part": pa.array(np.full(sum(sizes), piece["part"], np.int64)),
                    "place": pa.array(np.repeat(np.arange(len(asking)), sizes)),
                    "query_id": pa.array(np.repeat(asking, sizes)),
                    "vec_id": pa.array(np.concatenate([i for i, _ in found])),
                    "score": pa.array(np.concatenate([s for _, s in found])),
                })

    found = visits.select("part", "width", "query_ids", "queries", "ids", "vectors", "cells").mapInArrow(
        search, "part long, place long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("part", "place").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest others of every twentieth embedding, in 64ths of a unit."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    vectors = (
        table(spark, root, "embeddings")
        .filter(F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & ~bad)
        .select(F.col("vec_id").alias("id"), F.transform(x, lambda c: F.floor(c * 64)).alias("v"))
    )
    return nearest(vectors, F.col("id") % 20 == 0, 20)
