"""Ranked lexical search: the best documents for each item of a query table, exactly.

A document's impact for a term grows with the term's frequency and shrinks with the document's
length; its score for an item is the sum of its impacts, weighted by how rare the terms are.
The impacts of a document are folded into a sketch: terms are hashed to coordinates, and each
coordinate keeps the largest impact that fell into it. One matrix product of sketches and
item weights bounds every score from above. Documents are then scored exactly in descending order of
their bounds, until no bound reaches the worst of the best scores so far.

Every task keeps the best of what it has read, so documents are never shuffled; only a few rows for
each task and item are. Items are searched in groups of bounded size, one pass over the documents each.

A term is a run of letters, digits and characters beyond ASCII; ``A``-``Z`` count as ``a``-``z``. Null texts and
texts without terms are neither counted nor found, and items without terms find nothing. Equal scores are
ordered by ``doc_id``, null last. Repeated documents are found as often as they occur; repeated items are searched once,
and an id with several texts has a ranking for each. Texts may have any length. Other columns are ignored.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table
from envmart.llm.words import byte_values, slices, word_hashes

#: Coordinates of a sketch.
COORDINATES = 1024
#: Characters of item text searched in one pass over the documents.
ITEM_CHARS = 4 << 20
#: Documents scored at once for an item.
STEP = 32
LAST = np.iinfo(np.int64).max

_BYTES = np.arange(256)
_TERMS = byte_values((_BYTES < 0x30) | ((_BYTES > 0x39) & (_BYTES < 0x41)) | ((_BYTES > 0x5A) & (_BYTES < 0x61)) | ((_BYTES > 0x7A) & (_BYTES < 0x80)))


class Items:
    """Items with their terms as places in ``terms``, the sorted hashes of all that any of them asks for."""

    def __init__(self, texts: list[str]):
        words, offsets = word_hashes(pa.array(texts, pa.string()), _TERMS)
        self.terms, places = np.unique(words, return_inverse=True)
        self.counts = [Counter(places[a:b].tolist()) for a, b in zip(offsets[:-1], offsets[1:])]

    def places(self, words: np.ndarray) -> np.ndarray:
        """Place of each word among the terms, -1 for words that no item asks for."""
        if not len(self.terms):
            return np.full(len(words), -1)
        at = np.minimum(np.searchsorted(self.terms, words), len(self.terms) - 1)
        return np.where(self.terms[at] == words, at, -1)


def term_counts(column: pa.Array, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Terms in each text, then row, term and frequency of every asked term, sorted by both."""
    words, offsets = word_hashes(column, _TERMS)
    lengths = np.diff(offsets)
    places = items.places(words)
    rows = np.repeat(np.arange(len(lengths)), lengths)[places >= 0]
    size = max(1, len(items.terms))
    keys, counts = np.unique(rows * size + places[places >= 0], return_counts=True)
    return lengths, keys // size, keys % size, counts


def corpus_counts(docs: DataFrame, items: Items) -> tuple[int, int, np.ndarray]:
    """Documents with any term, all their terms, and how many documents hold each term of ``items``."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, words = 0, 0
        holding = np.zeros(len(shared.value.terms), np.int64)
        for batch in batches:
            for part in slices(batch):
                lengths, _, terms, _ = term_counts(part.column("text"), shared.value)
                documents, words = documents + int((lengths > 0).sum()), words + int(lengths.sum())
                holding += np.bincount(terms, minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.record_batch({  # the corpus itself has no term
            "term": pa.array([None, *held.tolist()], pa.int64()), "documents": pa.array([documents, *holding[held].tolist()], pa.int64()),
            "words": pa.array([words] + [0] * len(held), pa.int64()),
        })

    partial = docs.select("text").mapInArrow(count, "term long, documents long, words long")
    total, words, holding = 0, 0, np.zeros(len(items.terms), np.int64)
    for row in partial.groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).collect():
        if row["term"] is None:
            total, words = row["documents"], row["words"]
        else:
            holding[row["term"]] = row["documents"]
    return total, words, holding


class Search:
    """Ranks documents for ``items`` with the statistics of the whole corpus."""

    def __init__(self, items: Items, documents: int, words: int, holding: np.ndarray, k: int):
        self.items, self.documents, self.words, self.k = items, documents, words, k
        weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        self.coordinates = (items.terms % np.uint64(COORDINATES)).astype(np.int64)
        self.asked = []
        self.lookups = np.zeros((COORDINATES, len(items.counts)))
        for item, counts in enumerate(items.counts):
            terms = np.array(sorted(counts), np.int64)
            own = weights[terms] * np.array([counts[t] for t in terms.tolist()], np.int64)
            self.asked.append((terms, own))
            np.add.at(self.lookups, (self.coordinates[terms], item), own)

    def impacts(self, lengths: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Impact of every counted term, in whole numbers."""
        norms = 75 + 25 * lengths * self.documents // max(1, self.words)
        return 1_000_000_000 * counts // (1000 * counts + 12 * norms[rows])

    def bounds(self, n: int, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        """Upper bound of every score, by text and item, from the sketches of ``n`` texts."""
        sketches = np.zeros(n * COORDINATES)
        np.maximum.at(sketches, rows * COORDINATES + self.coordinates[terms], impacts.astype(float))
        return sketches.reshape(n, COORDINATES) @ self.lookups  # whole numbers below 2**53, so exact

    def best(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each item the ids and scores of the best documents in all ``batches``."""
        ids = [np.empty(0, np.int64) for _ in self.asked]
        scores = [np.empty(0, np.int64) for _ in self.asked]
        least = np.ones(len(self.asked))  # a document needs this score to be among the best
        for batch in batches:
            for part in slices(batch):
                names = pc.fill_null(part.column("doc_id"), int(LAST)).to_numpy()
                lengths, rows, terms, counts = term_counts(part.column("text"), self.items)
                impacts = self.impacts(lengths, rows, counts)
                keys = rows * max(1, len(self.items.terms)) + terms
                bounds = self.bounds(part.num_rows, rows, terms, impacts)
                for item in np.flatnonzero((bounds >= least).any(0)).tolist():
                    order = np.flatnonzero(bounds[:, item] >= least[item])
                    order = order[np.argsort(-bounds[order, item], kind="stable")]
                    for at in range(0, len(order), STEP):
                        some = order[at : at + STEP]
                        some = some[bounds[some, item] >= least[item]]
                        if not len(some):
                            break
                        found = self._scores(item, some, keys, impacts)
                        merged = np.concatenate([scores[item], found[found > 0]])
                        named = np.concatenate([ids[item], names[some][found > 0]])
                        top = np.lexsort((named, -merged))[: self.k]
                        ids[item], scores[item] = named[top], merged[top]
                        if len(top) == self.k:
                            least[item] = merged[top[-1]]
        return zip(ids, scores)

    def _scores(self, item: int, texts: np.ndarray, keys: np.ndarray, impacts: np.ndarray) -> np.ndarray:
        terms, weights = self.asked[item]
        wanted = texts[:, None] * max(1, len(self.items.terms)) + terms
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, impacts[at], 0) @ weights


def _ranked(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """``place`` in ``texts``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents."""
    items = Items(texts)
    search = docs.sparkSession.sparkContext.broadcast(Search(items, *corpus_counts(docs, items), k))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, scores = zip(*search.value.best(batches))
        yield pa.record_batch({
            "place": pa.array(np.repeat(np.arange(len(ids)), [len(i) for i in ids]), pa.int64()),
            "name": pa.array(np.concatenate(ids)), "score": pa.array(np.concatenate(scores)),
        })

    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(find, "place long, name long, score long")
    rank = F.row_number().over(Window.partitionBy("place").orderBy(F.desc("score"), "name"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= k)
    return best.select("place", "rank", F.nullif("name", F.lit(int(LAST))).alias("doc_id"), "score")


def ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``docs`` (``doc_id``, ``text``) for every row of ``items`` (``item_id``, ``text``), with ``rank`` and ``score``."""
    spark = docs.sparkSession
    asked = items.filter("text is not null").select("item_id", "text").distinct().withColumn("_key", F.xxhash64("item_id", "text"))
    asked = stored(asked, "items")
    size = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    groups = -(-size // ITEM_CHARS)
    results = []
    for group in range(groups):
        rows = asked.filter(F.pmod("_key", F.lit(groups)) == group).collect()
        if rows:
            names = spark.createDataFrame([(n, r["item_id"]) for n, r in enumerate(rows)], f"place long, item_id {dict(items.dtypes)['item_id']}")
            results.append(_ranked(docs, [r["text"] for r in rows], k).join(names, "place").select("item_id", "rank", "doc_id", "score"))
    nothing = spark.createDataFrame([], f"item_id {dict(items.dtypes)['item_id']}, rank int, doc_id long, score long")
    return reduce(DataFrame.union, results) if results else nothing


def benchmark_documents(spark: SparkSession, root: str) -> DataFrame:
    """The 20 documents that best fit each item of the benchmark."""
    return ranked(table(spark, root, "documents"), table(spark, root, "benchmark"), 20)
