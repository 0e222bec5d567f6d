"""Near-duplicate groups of documents by MinHash.

Texts with equal sets of word shingles form a class, and only one text of each class is compared. A
class gets the minima of many universal hash functions over its shingles. They are cut into bands, and
classes with an equal band meet in a bucket. Two classes agree in about as many minima as they have
shingles in common, so signatures of one byte for each minimum tell which that meet can be similar. Those are
confirmed on their full sets, and confirmed links are connected by alternating large-star and small-star steps.

Buckets may hold any share of all classes, so their pairs are never all listed. First each class is compared with one
member of each of its buckets, and linked to the most alike. That connects nearly all of a group. Then only buckets whose members are not yet
connected are looked through. Components that hold like signatures there form a neighbourhood, and what lies outside its largest component is
compared on full sets with everything in it, in pieces of bounded size.
At a similarity of 85 % a pair meets in no bucket with a chance of 1e-10, and fails the signatures with one of 1e-6.

Null texts and texts without words have no shingles and are alone. Texts with fewer words than a
shingle count as one shingle. Texts may have any length. Repeated rows are members of one class. A group is named by its smallest
id; null ids name no group unless all its ids are null. Other columns are ignored. An empty table gives no rows.
Words, shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.components import connected
from envmart.llm.storage import stored, table
from envmart.llm.words import chain, mix, shingle_sets, slices

#: Minima in a band, and bands.
ROWS, BANDS = 6, 48
HASHES = ROWS * BANDS
#: Members of its buckets to which a class is first linked.
FIRST_LINKS = 3
#: Rows of a bucket, and shingles of a neighbourhood, on each side of one piece of work.
PIECE, PIECE_SHINGLES = 4096, 1 << 22

_RANDOM = mix(np.arange(1, 2 * HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_FACTORS, _SHIFTS = _RANDOM[:HASHES] | np.uint32(1), _RANDOM[HASHES:]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """Smallest value of every hash function over each of the sets, none of which is empty."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(values * a + b, starts) for a, b in zip(_FACTORS, _SHIFTS)], 1)


def signed(docs: DataFrame, width: int) -> DataFrame:
    """For each document ``n_shingles``, ``set_id``, ``bands`` and ``signature``; the last two are null without shingles."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = list(shingle_sets(part.column("text"), width))
                sizes = np.array([len(s) for s in sets])
                names = [int(mix(s ^ np.uint64(0x2545F4914F6CDD1D)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                bands, signatures = [None] * len(sets), [None] * len(sets)
                some = np.flatnonzero(sizes)
                if len(some):
                    found = minima([sets[k] for k in some])
                    banded = found.reshape(-1, BANDS, ROWS).astype(np.uint64)
                    keys = chain([np.broadcast_to(np.arange(BANDS, dtype=np.uint64), banded.shape[:2]), *np.moveaxis(banded, 2, 0)])
                    for k, own, signature in zip(some, keys.view(np.int64), found.astype(np.uint8)):
                        bands[k], signatures[k] = own, signature.tobytes()
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"), "n_shingles": pa.array(sizes, pa.int64()),
                    "set_id": pa.array(names, pa.int64()), "bands": pa.array(bands, pa.list_(pa.int64())),
                    "signature": pa.array(signatures, pa.binary()),
                })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(sign, "doc_id long, text_hash long, n_shingles long, set_id long, bands array<long>, signature binary")


def least_agreement(percent: int) -> int:
    """Equal bytes that signatures of sets with ``percent`` in common fall short of with a chance below 1e-6."""
    equal = percent / 100 + (1 - percent / 100) / 256
    return int(HASHES * equal - 5 * (HASHES * equal * (1 - equal)) ** 0.5)


def _signatures(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(-1, HASHES)


def most_alike(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Of the distinct ``pairs`` (``a``, ``b``) the few for each ``a`` whose signatures agree most, and enough."""
    least = least_agreement(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            agreed = (_signatures(batch.column("mine")) == _signatures(batch.column("other"))).sum(1)
            found = pa.record_batch([batch.column("a"), batch.column("b"), pa.array(agreed, pa.int64())], ["a", "b", "agreed"])
            yield found.filter(pa.array(agreed >= least))

    mine = classes.select(F.col("set_id").alias("a"), F.col("signature").alias("mine"))
    other = classes.select(F.col("set_id").alias("b"), F.col("signature").alias("other"))
    found = pairs.join(mine, "a").join(other, "b").select("a", "b", "mine", "other").mapInArrow(compare, "a long, b long, agreed long")
    place = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("agreed"), "b"))
    return found.withColumn("place", place).filter(F.col("place") <= FIRST_LINKS).select("a", "b")


def _runs(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each key, from rows sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.concat_batches(held)


def _dealt(rows: DataFrame, group: str, weight: Column, piece: int, fields: list[str]) -> DataFrame:
    """``rows`` dealt into ``work``, sorted by it, so that what lies outside a group's largest ``root`` meets the whole group.

    Rows that ask and rows that answer are cut into pieces of about ``piece``, measured by ``weight``. Groups with one root are left out.
    """
    sizes = rows.groupBy(group, "root").agg(F.sum(weight).alias("size"), F.count("*").alias("count")).groupBy(group).agg(
        F.max_by("root", "count").alias("main"), F.sum("size").alias("all"), F.max_by("size", "count").alias("answering"), F.count("*").alias("roots")
    ).filter("roots > 1")
    cut = rows.join(sizes, group).withColumns({
        "pieces": F.ceil(F.col("all") / piece), "askers": F.greatest(F.lit(1), F.ceil((F.col("all") - F.col("answering")) / piece)),
    })
    own = lambda count: F.pmod(F.xxhash64("set_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = [group, "set_id", "root", *fields]
    answers = cut.select(*columns, F.lit(False).alias("asks"), own("pieces").alias("piece"), every("askers").alias("asker"))
    asks = cut.filter("root != main").select(*columns, F.lit(True).alias("asks"), every("pieces").alias("piece"), own("askers").alias("asker"))
    work = answers.unionByName(asks).select(F.xxhash64(group, "piece", "asker").alias("work"), "set_id", "root", *fields, "asks")
    return work.repartition("work").sortWithinPartitions("work")


def neighbourhoods(met: DataFrame, rooted: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """``root`` and ``place`` of components with like signatures in a common bucket; neighbours have the same place."""
    least = least_agreement(percent)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "work"):
            asks, root = run.column("asks").to_numpy(zero_copy_only=False), run.column("root").to_numpy()
            signatures = _signatures(run.column("signature"))
            answers, names = np.flatnonzero(~asks), root.copy()
            for k in np.flatnonzero(asks):
                others = answers[names[answers] != names[k]]
                others = others[(signatures[others] == signatures[k]).sum(1) >= least]
                if len(others):  # only what joins two names is passed on
                    joined = np.unique(np.append(names[others], names[k]))
                    yield pa.record_batch({"a": pa.array(joined[1:]), "b": pa.array(np.full(len(joined) - 1, joined[0]))})
                    names[np.isin(names, joined)] = joined[0]

    placed = stored(met.select("bucket", "set_id").join(rooted, "set_id"), "placed")
    live = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low != high").select("bucket")
    rows = stored(placed.join(live, "bucket").join(classes.select("set_id", "signature"), "set_id"), "apart")
    found = _dealt(rows, "bucket", F.lit(1), PIECE, ["signature"]).mapInArrow(compare, "a long, b long")
    return connected(found).select(F.col("node").alias("root"), F.col("root").alias("place"))


def full_sets(wanted: DataFrame, classes: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """``set_id`` and ``shingles`` of the ``wanted`` classes."""

    def shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sets = [s.view(np.int64) for s in shingle_sets(part.column("text"), width)]
                yield pa.record_batch({"set_id": part.column("set_id"), "shingles": pa.array(sets, pa.list_(pa.int64()))})

    names = wanted.join(classes, "set_id").select("set_id", F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("text_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
    found = texts.join(names, same).select("set_id", "text").mapInArrow(shingle, "set_id long, shingles array<long>")
    return stored(found.groupBy("set_id").agg(F.any_value("shingles").alias("shingles")), "sets")  # a row may be repeated


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full sets have at least ``percent`` of their shingles in common."""
    mine = sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("mine"))
    other = sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("other"))
    common = F.size(F.array_intersect("mine", "other"))
    enough = 100 * common >= percent * (F.size("mine") + F.size("other") - common)
    return stored(pairs.join(mine, "a").join(other, "b").filter(enough).select("a", "b"), "links")


def missing_links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of components, by their roots, that similar sets of a neighbourhood connect.

    ``near`` has ``set_id``, ``root`` and ``place``.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in _runs(batches, "work"):
            asks, root = run.column("asks").to_numpy(zero_copy_only=False), run.column("root").to_numpy()
            sizes = run.column("shingles").value_lengths().to_numpy()
            values, shingles = np.unique(run.column("shingles").flatten().to_numpy(), return_inverse=True)
            starts = np.cumsum([0, *sizes])
            answers = np.flatnonzero(~asks)
            if not len(answers):
                continue
            offered = np.concatenate([shingles[starts[k] : starts[k + 1]] for k in answers])
            firsts = np.cumsum([0, *sizes[answers][:-1]])
            for k in np.flatnonzero(asks):
                own = np.zeros(len(values), np.int32)
                own[shingles[starts[k] : starts[k + 1]]] = 1
                common = np.add.reduceat(own[offered], firsts).astype(np.int64)
                enough = (100 * common >= percent * (sizes[k] + sizes[answers] - common)) & (root[answers] != root[k])
                others = np.unique(root[answers][enough])
                if len(others):
                    yield pa.record_batch({"a": pa.array(np.full(len(others), root[k])), "b": pa.array(others)})

    rows = near.join(sets, "set_id")
    return _dealt(rows, "place", F.size("shingles"), PIECE_SHINGLES, ["shingles"]).mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """For each document ``doc_id``, ``n_shingles``, ``component_id`` and whether it is ``kept``, the one its group is named by."""
    rows = stored(signed(docs, width), "signed")
    classes = stored(rows.filter("n_shingles > 0").groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_hash")).alias("one"), F.any_value("bands").alias("bands"), F.any_value("signature").alias("signature"),
        F.min("doc_id").alias("least"),
    ).select("set_id", "one.*", "bands", "signature", "least"), "classes")

    buckets = classes.select("set_id", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n"), F.min_by("set_id", F.xxhash64("bucket", "set_id")).alias("first"))
    met = stored(buckets.join(shared.filter("n > 1"), "bucket").select("bucket", "set_id", "first"), "met")
    pairs = met.filter("set_id != first").select(F.col("set_id").alias("a"), F.col("first").alias("b")).distinct()
    nearest = stored(most_alike(pairs, classes, percent), "nearest")
    wanted = nearest.select(F.col("a").alias("set_id")).union(nearest.select("b")).distinct()
    links = confirmed(nearest, full_sets(wanted, classes, docs, width), percent)

    rooted = classes.select("set_id").join(connected(links).withColumnRenamed("node", "set_id"), "set_id", "left")
    rooted = stored(rooted.withColumn("root", F.coalesce("root", "set_id")), "rooted")
    near = stored(rooted.join(neighbourhoods(met, rooted, classes, percent), "root"), "near")
    rest = missing_links(near, full_sets(near.select("set_id"), classes, docs, width), percent)

    joined = connected(rest).select(F.col("node").alias("root"), F.col("root").alias("group"))
    named = classes.select("set_id", "least").join(rooted, "set_id").join(joined, "root", "left")
    named = stored(named.select("set_id", "least", F.coalesce("group", "root").alias("root")), "named")
    groups = named.groupBy("root").agg(F.min("least").alias("component_id"))
    names = named.join(groups, "root").select("set_id", "component_id")
    found = rows.filter("n_shingles > 0").join(names, "set_id").select("doc_id", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document under links of at least 85 % common five-word shingles."""
    return near_duplicates(table(spark, root, "documents"))
