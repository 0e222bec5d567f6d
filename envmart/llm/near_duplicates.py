"""Exact join of documents whose sets of word shingles are nearly equal, by Jaccard similarity.

Documents with equal sets form a class, and only one of each class is compared. Shingles have
a global order, rare ones first. Two similar sets share one of their first few shingles, and
their sketches of 128 bits differ in few bits. Clusters of classes that are connected in both
ways hold every link: a similar pair fails the sketches with a chance below 1e-12.
Inside a cluster the classes are dealt into blocks by size, and signature trees over the
blocks are joined: a node holds the size range and the OR of the bitmaps of what is
below it, and a pair of nodes is left when its possible overlap is too small. Bitmaps have one
bit for each shingle that occurs twice in the blocks, so at the leaves the overlap is exact.

The work inside a cluster grows with the square of its number of different texts, in block
pairs that run independently; each returns links that span what it found connected.

Null texts and texts without words have no shingles and are linked with nothing. Shorter texts
than a shingle count as one shingle. Repeated rows are members of one class. Null ids never are
the name of a component unless all its ids are null. Extra columns are ignored.
Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.components import connected
from envmart.llm.storage import stored, table
from envmart.llm.words import mix, shingle_sets, slices

#: Cells of the table of shingle frequencies, which orders shingles; a power of two.
CELLS = 1 << 20
#: Cells in a row while the table is summed.
ROW = 1 << 12
#: Bits of the filter for texts that take part in clusters; a power of two.
FILTER_BITS = 1 << 25
#: Texts with a common first shingle that are compared by sketches; more go to one cluster unseen.
SKETCHED = 4096
#: Texts in a block.
BLOCK = 256
#: Children of a tree node.
FAN = 8
#: Bitmap words compared at once.
AT_ONCE = 1 << 21


def _cells(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def shingle_levels(docs: DataFrame, width: int) -> np.ndarray:
    """How common the shingles of each hash cell are, in steps of a quarter of a power of two."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for batch in batches:
            for part in slices(batch):
                own = np.concatenate(list(shingle_sets(part.column("text"), width)))
                total += np.bincount(_cells(own), minlength=CELLS)
        found = total.reshape(-1, ROW)
        rows = np.flatnonzero(found.any(1))
        # Each row travels in the narrowest integers that hold it.
        narrow = [found[k].astype(np.min_scalar_type(found[k].max())).tobytes() for k in rows]
        yield pa.record_batch({"row": pa.array(rows.astype(np.int32)), "counts": pa.array(narrow, pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, counts in zip(batch.column("row").to_pylist(), batch.column("counts").to_pylist()):
                total[row] = total.get(row, 0) + np.frombuffer(counts, f"u{len(counts) // ROW}").astype(np.int64)
        levels = [np.ceil(4 * np.log2(t + 1)).astype(np.uint8).tobytes() for t in total.values()]
        yield pa.record_batch({"row": pa.array(list(total), pa.int32()), "levels": pa.array(levels, pa.binary())})

    summed = docs.select("text").mapInArrow(count, "row int, counts binary").repartition("row")
    levels = np.zeros(CELLS, np.uint8)
    for row in summed.mapInArrow(add, "row int, levels binary").collect():  # a table of fixed size
        levels[row["row"] * ROW : (row["row"] + 1) * ROW] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """128 bits: the shingles fall into as many bins, and each bin gives one bit of its smallest shingle."""
    bins = (shingles >> np.uint64(57)).astype(np.int64)
    firsts = np.flatnonzero(np.diff(bins, prepend=-1))
    bits = np.zeros(128, np.uint8)
    bits[bins[firsts]] = (shingles[firsts] & np.uint64(1)).astype(np.uint8)
    return np.packbits(bits).view(np.int64)


def _spanning(pairs: tuple[np.ndarray, np.ndarray], n: int) -> list[tuple[int, int]]:
    """Those of the pairs of numbers below ``n`` that join two groups not yet connected."""
    parent = list(range(n))

    def top(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    links = []
    for a, b in zip(*(p.tolist() for p in pairs)):
        x, y = top(a), top(b)
        if x != y:
            parent[x] = y
            links.append((a, b))
    return links


def shingled(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document ``n_shingles``, ``set_id``, a ``sketch`` and the ``first`` shingles, one of which similar sets share."""
    levels = docs.sparkSession.sparkContext.broadcast(shingle_levels(docs, width))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                sizes, names, firsts, sketches = [], [], [], []
                for own in shingle_sets(part.column("text"), width):
                    sizes.append(len(own))
                    names.append(mix(own ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64))
                    sketches.append(_sketch(own).tobytes())
                    order = np.argsort(levels.value[_cells(own)], kind="stable")
                    firsts.append(own[order[: len(own) - -(-percent * len(own) // 100) + 1]].view(np.int64))
                yield pa.record_batch({
                    "doc_id": part.column("doc_id"), "text_hash": part.column("text_hash"),
                    "n_shingles": pa.array(sizes, pa.int64()), "set_id": pa.array(np.array(names, np.uint64).view(np.int64)),
                    "sketch": pa.array(sketches, pa.binary()),
                    "first": pa.ListArray.from_arrays(np.cumsum([0, *map(len, firsts)]).astype(np.int32), np.concatenate(firsts)),
                })

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_hash"))
    return texts.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set_id long, sketch binary, first array<long>")


class SignatureTree:
    """Sets as leaves, under nodes with the OR of their bitmaps and their range of sizes."""

    def __init__(self, bitmaps: np.ndarray, sizes: np.ndarray):
        self.levels = [(bitmaps, sizes, sizes)]
        while len(bitmaps) > 1:
            starts = np.arange(0, len(bitmaps), FAN)
            bitmaps = np.bitwise_or.reduceat(bitmaps, starts)
            low, high = np.minimum.reduceat(self.levels[-1][1], starts), np.maximum.reduceat(self.levels[-1][2], starts)
            self.levels.append((bitmaps, low, high))

    def join(self, other: SignatureTree, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Leaves of this tree and of the other that are similar."""
        mine, theirs = len(self.levels) - 1, len(other.levels) - 1
        a = b = np.zeros(1, np.int64)
        while True:
            keep = self._may_reach(self.levels[mine], other.levels[theirs], a, b, percent)
            a, b = a[keep], b[keep]
            if mine == theirs == 0 or not len(a):
                return a, b
            if mine >= theirs:
                mine -= 1
                a, b = self._children(a, b, len(self.levels[mine][0]))
            else:
                theirs -= 1
                b, a = self._children(b, a, len(other.levels[theirs][0]))

    @staticmethod
    def _children(parents: np.ndarray, beside: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        below = (parents[:, None] * FAN + np.arange(FAN)).ravel()
        return below[below < n], np.repeat(beside, FAN)[below < n]

    @staticmethod
    def _may_reach(mine: tuple, theirs: tuple, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Whether the largest possible overlap suffices for the smallest sets below both nodes."""
        fits = (100 * mine[2][a] >= percent * theirs[1][b]) & (100 * theirs[2][b] >= percent * mine[1][a])
        at = np.flatnonzero(fits)
        step = max(1, AT_ONCE // max(1, mine[0].shape[1]))
        for k in range(0, len(at), step):
            x, y = a[at[k : k + step]], b[at[k : k + step]]
            overlap = np.bitwise_count(mine[0][x] & theirs[0][y]).sum(1, dtype=np.int64)
            fits[at[k : k + step]] = (100 + percent) * overlap >= percent * (mine[1][x] + theirs[1][y])
        return fits


def _bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """One bit for each shingle that at least two of the sets have."""
    every = np.concatenate(sets)
    values, column, count = np.unique(every, return_inverse=True, return_counts=True)
    column = np.where(count > 1, np.cumsum(count > 1) - 1, -1)[column]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    row, column = row[column >= 0], column[column >= 0]
    words = np.zeros((len(sets), int((count > 1).sum()) // 64 + 1), np.uint64)
    np.bitwise_or.at(words, (row, column >> 6), np.uint64(1) << (column & 63).astype(np.uint64))
    return words


def spanning_links(ids: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets between which there is a chain of similar pairs across the sides."""
    order = np.lexsort(([int(s[0]) for s in sets], sides))  # similar sets mostly share their smallest shingle
    ids, sides, sets = ids[order], sides[order], [sets[k] for k in order]
    bitmaps, sizes = _bitmaps(sets), np.array([len(s) for s in sets])
    cut = int((sides == 0).sum())
    if cut in (0, len(ids)):
        tree = SignatureTree(bitmaps, sizes)
        pairs = tree.join(tree, percent)
    else:
        a, b = SignatureTree(bitmaps[:cut], sizes[:cut]).join(SignatureTree(bitmaps[cut:], sizes[cut:]), percent)
        pairs = a, b + cut
    return [(int(ids[a]), int(ids[b])) for a, b in _spanning(pairs, len(ids))]


def _runs(batches: Iterator[pa.RecordBatch], key: str, columns: list[str]) -> Iterator[list[tuple]]:
    """The rows of each key, from rows sorted by it; keys with a single row are left out."""
    now, rows = None, []
    for batch in batches:
        for value, *row in zip(*(batch.column(c).to_pylist() for c in (key, *columns))):
            if value != now:
                if len(rows) > 1:
                    yield rows
                now, rows = value, []
            rows.append(row)
    if len(rows) > 1:
        yield rows


def _link_table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})


def candidate_links(classes: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all classes with a common first shingle and like sketches."""
    differing = (100 - percent) / 200  # chance of a different bit
    most = 128 * differing + 8.5 * (128 * differing * (1 - differing)) ** 0.5 + 1

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = []
        for rows in _runs(batches, "shingle", ["set_id", "sketch"]):
            ids = [i for i, _ in rows]
            if len(rows) > SKETCHED:
                links += [(ids[0], i) for i in ids[1:]]
            else:
                bits = np.frombuffer(b"".join(s for _, s in rows), np.uint64).reshape(-1, 2)
                far = sum(np.bitwise_count(bits[:, None, k] ^ bits[None, :, k]).astype(np.int16) for k in (0, 1))
                links += [(ids[a], ids[b]) for a, b in _spanning(np.nonzero(np.triu(far <= most, 1)), len(ids))]
            if len(links) > 10_000:
                yield _link_table(links)
                links = []
        yield _link_table(links)

    firsts = classes.select("set_id", "sketch", F.explode("first").alias("shingle"))
    # One shuffle serves both: the count leaves out shingles of a single text, and its rows arrive sorted.
    met = firsts.withColumn("n", F.count("*").over(Window.partitionBy("shingle"))).filter("n > 1")
    return met.drop("n").mapInArrow(link, "a long, b long")


def _block_pairs(clusters: DataFrame, percent: int) -> DataFrame:
    """``clusters`` (``root``, ``set_id``, ``n_shingles``) with ``pairs``, the block pairs that a set visits."""
    # Sizes of similar sets are at most one step apart.
    step = math.log(1.1 * 100 / percent)
    large = stored(clusters.groupBy("root").count().filter(F.col("count") > BLOCK).select("root", F.lit(True).alias("large")), "large")
    sized = clusters.join(large, "root", "left").withColumn(
        "step", F.when(F.col("large"), F.floor(F.log(F.col("n_shingles").cast("double")) / step)).otherwise(0).cast("int")
    )
    blocks = stored(
        sized.groupBy("root", "step").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n")).groupBy("root")
        .agg(F.map_from_entries(F.collect_list(F.struct("step", "n"))).alias("blocks")), "blocks",
    )
    count = lambda step: F.coalesce(F.try_element_at("blocks", step), F.lit(0))
    own = F.pmod(F.xxhash64("set_id"), count(F.col("step"))).cast("int")

    def pairs(step, build):
        return F.when(count(step) > 0, F.transform(F.sequence(F.lit(0), count(step) - 1), build)).otherwise(F.array())

    def pair(step, low, high, side):
        return F.struct(F.struct(step.alias("step"), low.alias("low"), high.alias("high"), F.lit(0).alias("up")).alias("at"), side.alias("side"))

    def across(step, low, high, side):
        return F.struct(F.struct(step.alias("step"), low.alias("low"), high.alias("high"), F.lit(1).alias("up")).alias("at"), side.alias("side"))

    s, mine = F.col("step"), F.col("own")
    return sized.join(blocks, "root").withColumn("own", own).withColumn("pairs", F.concat(
        pairs(s, lambda k: pair(s, F.least(mine, k), F.greatest(mine, k), (mine > k).cast("int"))),
        pairs(s - 1, lambda k: across(s - 1, k, mine, F.lit(1))),
        pairs(s + 1, lambda k: across(s, mine, k, F.lit(0))),
    )).select("root", "set_id", "doc_id", "text_hash", "pairs")


def _hash_filter(hashes: DataFrame) -> np.ndarray:
    """Bits of a fixed number, set for the cells that the one column of ``hashes`` falls into."""
    width = FILTER_BITS // 8 // ROW

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[_filter_cells(batch.column(0))] = True
        packed = np.packbits(bits).reshape(ROW, width)
        rows = np.flatnonzero(packed.any(1))
        yield pa.record_batch({"row": pa.array(rows.astype(np.int32)), "bits": pa.array([packed[k].tobytes() for k in rows], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, bits in zip(batch.column("row").to_pylist(), batch.column("bits")):
                total[row] = total.get(row, np.uint8(0)) | np.frombuffer(bits.as_py(), np.uint8)
        yield pa.record_batch({"row": pa.array(list(total), pa.int32()), "bits": pa.array([t.tobytes() for t in total.values()], pa.binary())})

    schema = "row int, bits binary"
    packed = np.zeros((ROW, width), np.uint8)
    for row in hashes.mapInArrow(mark, schema).repartition("row").mapInArrow(merge, schema).collect():  # of fixed size
        packed[row["row"]] = np.frombuffer(row["bits"], np.uint8)
    return packed.ravel()


def _filter_cells(hashes: pa.Array) -> np.ndarray:
    return (hashes.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(65 - FILTER_BITS.bit_length())).astype(np.int64)


def similar_sets(docs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links between different sets: ``a`` and ``b``, enough to connect all that are similar."""
    classes = stored(
        sets.filter("n_shingles > 0").groupBy("set_id", "n_shingles")
        .agg(F.min(F.struct("doc_id", "text_hash", "sketch", "first")).alias("one")).select("set_id", "n_shingles", "one.*"), "classes",
    )
    clusters = connected(candidate_links(classes, percent)).withColumnRenamed("node", "set_id")
    members = stored(clusters.join(classes.drop("first", "sketch"), "set_id"), "clusters")
    visits = stored(_block_pairs(members, percent), "visits")
    bits = docs.sparkSession.sparkContext.broadcast(_hash_filter(visits.select("text_hash")))

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Shingles of the texts that may be wanted; all others end here."""
        for batch in batches:
            cells = _filter_cells(batch.column("_text_hash"))
            wanted = (bits.value[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1
            for part in slices(batch.filter(pa.array(wanted.astype(bool)))):
                found = pa.array([s.tobytes() for s in shingle_sets(part.column("text"), width)], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column("_doc_id"), part.column("_text_hash"), found],
                                                 ["_doc_id", "_text_hash", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long").alias("_doc_id"), "text", F.xxhash64("text").alias("_text_hash"))
    shingles = texts.mapInArrow(with_sets, "_doc_id long, _text_hash long, shingles binary")
    dealt = (
        visits.join(shingles, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash")))
        .select("set_id", "shingles", F.explode("pairs").alias("pair"), "root")
        .select("set_id", "shingles", "pair.side", F.xxhash64("root", "pair.at").alias("group"))
    )

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _runs(batches, "group", ["set_id", "side", "shingles"]):
            ids, sides, found = zip(*rows)
            yield _link_table(spanning_links(np.array(ids), np.array(sides), [np.frombuffer(s, np.uint64) for s in found], percent))

    return dealt.repartition("group").sortWithinPartitions("group").mapInArrow(link, "a long, b long")


def grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """For each document ``doc_id``, ``text_hash``, ``n_shingles``, ``component`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, ``component`` a name for it that is never null.
    """
    sets = stored(shingled(docs, width, percent), "sets")
    roots = connected(similar_sets(docs, sets, width, percent)).withColumnRenamed("node", "set_id")
    smallest = sets.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("component_id"))
    named = stored(smallest.join(roots, "set_id", "left").withColumn("component", F.coalesce("root", "set_id")).drop("root"), "named")
    joined = named.filter("component_id is not null").groupBy("component").agg(F.min("component_id").alias("least"))
    names = stored(named.join(joined, "component", "left").select("set_id", "component", F.col("least").alias("component_id")), "names")
    found = sets.drop("first", "sketch").filter("n_shingles > 0").join(names, "set_id")
    alone = sets.filter("n_shingles = 0").withColumns({"component": F.lit(0).cast("long"), "component_id": F.col("doc_id")})
    columns = ["doc_id", "text_hash", "n_shingles", "component", "component_id"]
    return found.select(*columns).union(alone.select(*columns))


def deduplicated(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id."""
    members = stored(grouped(docs, width, percent).filter("n_shingles > 0"), "members")
    kept = members.groupBy("component").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")).alias("one"))
    # Texts without words are no duplicates of anything, so each is kept under a key of its own.
    keys = kept.select(F.col("one.doc_id").alias("_doc_id"), F.col("one.text_hash").alias("_text_hash"))
    wordless = ~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    hashed = docs.withColumn("_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_hash") == F.col("_text_hash"))
    first = F.row_number().over(Window.partitionBy("_doc_id", "_text_hash").orderBy("_hash"))
    unique = hashed.filter(~wordless).join(keys, same).withColumn("_first", first).filter("_first = 1")
    return unique.select(*docs.columns).union(docs.filter(wordless))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of every document under links of at least 90 % common three-word shingles."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return grouped(docs, 3, 90).select("doc_id", "n_shingles", "component_id")
