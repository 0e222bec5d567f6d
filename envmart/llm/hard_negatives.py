"""Hard negatives for contrastive training: rows of other labels that score almost like a positive.

Anchors are clustered by direction. For a cluster, every block of candidates is put in one list, sorted
by an upper bound of the score: no member's angle to a candidate is smaller than the centre's angle to it less
the widest angle between the centre and a member. Each member walks the shared list from the top and
stops where the bound falls below what it still needs, so the result is exact. Clusters only decide how
early walks end.

A first search finds each anchor's best rows of its own label, its positives. A second one finds, for each
positive, the best rows of other labels within a range of scores below it. Candidates stay in blocks of
fixed size and clusters are cut into parts of fixed size; every pair is one independent piece of work that returns a
few rows for each anchor, whatever the size of a label and however many vectors are equal.

Rows with a null id, label or vector, or with null components, take no part. Repeated rows count
once; an id with several labels or vectors is a row for each, but never a partner of itself. Vectors of different lengths are never
compared. Equal scores are ordered by id. An empty table gives no rows, and other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table

#: Candidates in a block.
BLOCK = 4096
#: Anchors in a part of a cluster.
MEMBERS = 512
#: The most clusters, and the most anchors that their centres are fitted to.
CLUSTERS, SAMPLE = 256, 4096
#: Candidates of a list that are scored at once.
STEP = 256
#: Blocks that one task reads for a part.
STRETCH = 64
NEVER, ALWAYS = -(2**62), 2**62


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(1))


def _directions(vectors: np.ndarray) -> np.ndarray:
    lengths = _lengths(vectors)
    return vectors / np.where(lengths > 0, lengths, 1)[:, None]


def cluster_centres(anchors: DataFrame, clusters: int) -> dict[int, np.ndarray]:
    """Directions of up to ``clusters`` centres for each length of vectors, from a sample of bounded size."""
    sample = [r["v"] for r in anchors.orderBy("key").limit(SAMPLE).select("v").collect()]
    centres = {}
    for width in {len(v) for v in sample}:
        units = _directions(np.array([v for v in sample if len(v) == width], float))
        own = units[:clusters]
        for _ in range(8):
            nearest = (units @ own.T).argmax(1)
            own = _directions(np.array([units[nearest == k].sum(0) for k in range(len(own))]))
        centres[width] = own
    return centres


def _packed(rows: DataFrame, group: str, fields: list[str]) -> DataFrame:
    """One row for each value of ``group`` and length of vectors, with the bytes of every field."""

    def pack(found: pa.Table) -> pa.Table:
        vectors = found.column("v").combine_chunks().flatten().to_numpy()
        kind = np.result_type(np.min_scalar_type(vectors.min(initial=0)), np.min_scalar_type(vectors.max(initial=0)))
        columns = {c: pa.array([found.column(c).to_numpy().tobytes()], pa.binary()) for c in fields}
        return pa.table({
            group: found.column(group)[:1], "width": found.column("width")[:1], "kind": pa.array([kind.str]),
            "v": pa.array([vectors.astype(kind).tobytes()], pa.binary()), **columns,
        })

    schema = f"{group} long, width int, kind string, v binary, " + ", ".join(f"{c} binary" for c in fields)
    return rows.select(group, "width", "v", *fields).groupBy(group, "width").applyInArrow(pack, schema)


def _unpacked(row: dict, fields: list[str], prefix: str = "") -> dict[str, np.ndarray]:
    columns = {c: np.frombuffer(row[prefix + c], np.int64) for c in fields}
    vectors = np.frombuffer(row[prefix + "v"], row[prefix + "kind"]).astype(float)
    return columns | {"v": vectors.reshape(-1, row["width"])}


class SharedList:
    """Candidates of a block in descending order of their bound for one cluster of anchors."""

    def __init__(self, members: np.ndarray, candidates: dict[str, np.ndarray]):
        centre = _directions(_directions(members).sum(0)[None])[0]
        angles = [np.arccos(np.clip(_directions(v) @ centre, -1, 1)) for v in (members[members.any(1)], candidates["v"])]
        lengths = _lengths(candidates["v"])
        bounds = lengths * np.cos(np.maximum(0, angles[1] - angles[0].max(initial=0))) + 1e-6 * lengths  # more than rounding
        order = np.argsort(-bounds)
        self.bounds, self.ids, self.labels, self.vectors = bounds[order], *(candidates[c][order] for c in ("id", "label", "v"))

    def walk(self, members: dict[str, np.ndarray], same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best candidates of every member within its range ``low`` to ``high``."""
        ids, scores = np.zeros((len(members["id"]), k), np.int64), np.full((len(members["id"]), k), NEVER)
        lengths = _lengths(members["v"])
        for at in range(0, len(self.ids), STEP):
            going = np.flatnonzero(lengths * self.bounds[at] >= np.maximum(scores[:, -1], members["low"]))
            if not len(going):
                break
            names, labels = self.ids[at : at + STEP], self.labels[at : at + STEP]
            # A vector that several members share is scored once.
            _, first, owner = np.unique(members["key"][going], return_index=True, return_inverse=True)
            found = (members["v"][going[first]] @ self.vectors[at : at + STEP].T).astype(np.int64)[owner]
            fits = ((members["label"][going, None] == labels) == same_label) & (members["id"][going, None] != names)
            fits &= (found >= np.maximum(scores[going, -1], members["low"][going])[:, None]) & (found <= members["high"][going, None])
            some = fits.any(1)
            going = going[some]
            every = np.concatenate([scores[going], np.where(fits, found, NEVER)[some]], 1)
            named = np.concatenate([ids[going], np.broadcast_to(names, (len(going), len(names)))], 1)
            top = np.lexsort((named, -every), axis=1)[:, :k]
            ids[going], scores[going] = np.take_along_axis(named, top, 1), np.take_along_axis(every, top, 1)
        return ids, scores


def best_partners(members: DataFrame, blocks: DataFrame, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best candidates with a member's label, or with another one, and a score from ``low`` to ``high``.

    The result has the member's ``key`` and ``place``, and ``rank``, ``id`` and ``score`` of the candidate.
    """
    clusters = min(CLUSTERS, -(-members.count() // MEMBERS))
    centres = members.sparkSession.sparkContext.broadcast(cluster_centres(members, clusters))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = [centres.value.get(len(v)) for v in batch.column("v").to_pylist()]
            own = [0 if c is None else int((c @ np.array(v, float)).argmax()) for c, v in zip(known, batch.column("v").to_pylist())]
            yield batch.append_column("cluster", pa.array(own, pa.int64()))

    fields = ["key", "place", "id", "label", "low", "high"]
    rows = members.select("width", "v", *fields)
    dealt = stored(rows.mapInArrow(choose, rows.withColumn("cluster", F.lit(None).cast("long")).schema), "members")
    cuts = dealt.groupBy("cluster").agg(F.ceil(F.count("*") / MEMBERS).alias("cuts"))
    part = F.xxhash64("cluster", F.pmod(F.xxhash64("key"), F.col("cuts")))
    parts = stored(_packed(dealt.join(cuts, "cluster").withColumn("part", part), "part", fields), "parts")

    # Every block visits every part of its width; a part with many visits is dealt over several tasks.
    stretches = max(1, -(-blocks.count() // STRETCH))
    visiting = blocks.withColumn("stretch", F.pmod("block", F.lit(stretches))).join(parts.select("part", "width"), "width")
    asked = parts.select("part", F.explode(F.expr(f"sequence(0L, {stretches - 1}L)")).alias("stretch"), "width",
                         *[F.col(c).alias(f"member_{c}") for c in (*fields, "v", "kind")])
    visits = visiting.join(asked, ["part", "stretch", "width"]).drop("part", "stretch", "block")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {c: batch.column(c)[at].as_py() for c in batch.schema.names}
                own = _unpacked(row, fields, "member_")
                ids, scores = SharedList(own["v"], _unpacked(row, ["id", "label"])).walk(own, same_label, k)
                which, _ = found = np.nonzero(scores > NEVER)
                columns = {"key": own["key"][which], "place": own["place"][which], "id": ids[found], "score": scores[found]}
                yield pa.record_batch({c: pa.array(x) for c, x in columns.items()})

    rank = F.row_number().over(Window.partitionBy("key", "place").orderBy(F.desc("score"), "id"))
    found = visits.mapInArrow(search, "key long, place long, id long, score long")
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("key", "place", "rank", "id", "score")


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5,
                   low_percent: int = 80, high_percent: int = 100) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same label, the best rows of other labels
    whose scores are ``low_percent`` to ``high_percent`` of the positive's.

    ``vectors`` has ``id`` (long), ``label`` and ``v`` (array of long); ``is_anchor`` selects the anchors. Inner products
    must stay below 2**53. Columns: ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.
    """
    usable = F.col("id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0) & ~F.exists("v", lambda c: c.isNull())
    rows = vectors.filter(usable).withColumns({"_anchor": is_anchor, "label": F.xxhash64("label"), "width": F.size("v")})
    rows = rows.select("_anchor", "id", "label", "width", "v").distinct().withColumn("key", F.xxhash64("id", "label", "v"))
    rows = stored(rows, "rows")
    block = F.pmod("key", F.lit(max(1, -(-rows.count() // BLOCK)))).alias("block")
    blocks = stored(_packed(rows.select("id", "label", "width", "v", block), "block", ["id", "label"]), "blocks")
    anchors = rows.filter("_anchor").drop("_anchor")
    whole = {"place": F.lit(0).cast("long"), "low": F.lit(NEVER), "high": F.lit(ALWAYS)}
    near = stored(best_partners(anchors.withColumns(whole), blocks, True, positives), "positives")
    near = near.select("key", F.col("rank").cast("long").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    ranges = {"low": F.ceil(F.col("positive_score") * low_percent / 100), "high": F.floor(F.col("positive_score") * high_percent / 100)}
    far = best_partners(stored(anchors.join(near, "key").withColumns(ranges), "ranges"), blocks, False, negatives)
    names = anchors.select("key", F.col("id").alias("anchor_id"))
    return far.join(near, ["key", "place"]).join(names, "key").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_hard_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding, in 256ths of a unit; every seventh row has a wrong label on purpose."""
    x = F.transform("embedding", lambda c: c.cast("double"))
    bad = F.exists(x, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = table(spark, root, "embeddings").filter(F.col("embedding").isNotNull() & ~bad).select(
        F.col("vec_id").alias("id"), label.alias("label"), F.transform(x, lambda c: F.floor(c * 256)).alias("v")
    )
    return hard_negatives(vectors, F.col("id") % 100 == 0)
