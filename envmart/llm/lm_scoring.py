"""Score texts with a word-bigram language model held as a weighted backoff automaton.

Every word seen in training is a state, the last word read. An arc from state h with
word w carries the log-probability of w after h, smoothed with that of w alone. Where a state has
no arc for a word, its failure arc leads to the root at a cost, and the root has an arc for
every word. Reading a text from left to right carries the state along and adds the
weights of the arcs taken.

The automaton grows with the corpus, so no task holds it whole. Texts are dealt into chunks; each
chunk asks the parts of the n-gram table for the counts it can need, and is read with the arcs that
come back. Tokens are words and one end for each text. Null texts count as empty, which is one
token. Repeated rows count each time. Without training texts every token has probability 1.
Words and bigrams are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import table
from envmart.llm.words import chain, slices, word_hashes

#: Weight of the word alone in the probability of a word after another.
BACKOFF = 0.9
#: Bytes of text in a chunk, and for each part of the n-gram table.
CHUNK_BYTES = 4 << 20
PART_BYTES = 16 << 20
#: Distinct words that a task gathers before it passes them on.
GATHERED = 1 << 20
START, END = np.uint64(0x2545F4914F6CDD1D), np.uint64(0x9FB21C651E98DF25)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, and each text's offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _bigrams(tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every token the state in which it is read, and the hash of both."""
    states = np.concatenate([[START], tokens[:-1]]).astype(np.uint64)
    states[offsets[:-1]] = START
    return states, chain([states, tokens])


def _planes(values: np.ndarray) -> bytes:
    """The first bytes of all values, then all second bytes and so on, which compresses well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()


def _from_planes(packed: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def _pack(keys: np.ndarray) -> bytes:
    """Sorted keys as differences."""
    return _planes(np.diff(keys, prepend=np.uint64(0)))


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(_from_planes(packed, np.uint64), dtype=np.uint64)


def _by_part(keys: np.ndarray, parts: int) -> np.ndarray:
    """Where each part's range of keys begins and ends in sorted ``keys``."""
    return np.append(np.searchsorted(keys, np.array([(k << 64) // parts for k in range(parts)], np.uint64)), len(keys))


def vocabulary(docs: DataFrame, parts: int) -> tuple[int, int]:
    """Number of tokens and of distinct tokens in all texts of ``docs``."""

    def by_part(keys: np.ndarray, n: int) -> pa.RecordBatch:
        at = _by_part(keys, parts)
        return pa.record_batch({
            "part": pa.array(range(parts), pa.int32()), "n": pa.array([n] + [0] * (parts - 1), pa.int64()),
            "keys": pa.array([_pack(keys[a:b]) for a, b in zip(at, at[1:])], pa.binary()),
        })

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n = np.empty(0, np.uint64), 0
        for batch in batches:
            for texts in slices(batch):
                tokens, _ = _tokens(texts.column("text"))
                keys, n = np.union1d(keys, tokens), n + len(tokens)
                if len(keys) > GATHERED:
                    yield by_part(keys, n)
                    keys, n = keys[:0], 0
        yield by_part(keys, n)

    def count(part: pa.Table) -> pa.Table:
        known = np.unique(np.concatenate([_unpack(k.as_py()) for k in part.column("keys")]))
        return pa.table({"n": pa.array([sum(part.column("n").to_pylist())], pa.int64()), "distinct": pa.array([len(known)], pa.int64())})

    found = docs.select("text").mapInArrow(distinct, "part int, n long, keys binary")
    sums = found.groupBy("part").applyInArrow(count, "n long, distinct long").agg(F.sum("n"), F.sum("distinct")).first()
    return sums[0] or 0, sums[1] or 0


class BackoffAutomaton:
    """The states and arcs that one chunk of text can reach."""

    def __init__(self, words: np.ndarray, word_counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, n: int, distinct: int):
        self.words, self.word_counts = words, word_counts
        self.pairs, self.pair_counts = pairs, pair_counts
        self.total = n + distinct + 1

    def counts(self, tokens: np.ndarray) -> np.ndarray:
        return self.word_counts[np.searchsorted(self.words, tokens)]

    def read(self, tokens: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text the known tokens and the log10-probability by words alone and by the automaton."""
        states, pairs = _bigrams(tokens, offsets)
        own = self.counts(tokens)
        after = self.counts(np.where(states == START, END, states))  # as many starts as ends
        seen = self.pair_counts[np.searchsorted(self.pairs, pairs)]
        root = (own + 1) / self.total
        arc = (1 - BACKOFF) * seen / np.maximum(after, 1) + BACKOFF * root
        failure = np.where(after > 0, np.log10(BACKOFF), 0.0)
        weights = np.where(seen > 0, np.log10(arc), failure + np.log10(root))
        sums = [np.add.reduceat(x, offsets[:-1]) for x in ((own > 0).astype(np.int64), np.log10(root), weights)]
        return sums[0], sums[1], sums[2]


def scored(docs: DataFrame, trains: Column) -> DataFrame:
    """Scores of all texts under a model of those where ``trains`` holds.

    Returns ``doc_id``, ``trains``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` (by words
    alone) and ``score``.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), trains.alias("trains"))
    size = docs.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    chunks, parts = (-(-size // each) or 1 for each in (CHUNK_BYTES, PART_BYTES))
    n, distinct = vocabulary(docs.filter("trains"), parts)
    chunked = docs.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))

    def ask(chunk: pa.Table) -> pa.Table:
        """Words and bigrams of a chunk, with their counts in its training texts."""
        texts = chunk.column("text").combine_chunks()
        tokens, offsets = _tokens(texts)
        training = np.repeat(chunk.column("trains").to_numpy(), np.diff(offsets))
        rows: dict[str, list] = {"part": [], "chunk": [], "kind": [], "keys": [], "counts": []}
        for kind, keys in enumerate((np.append(tokens, END), _bigrams(tokens, offsets)[1])):
            keys, place = np.unique(keys, return_inverse=True)
            counts = np.bincount(place[: len(tokens)], training, len(keys)).astype(np.int32)
            at = _by_part(keys, parts)
            for part in np.flatnonzero(np.diff(at)).tolist():
                own = slice(at[part], at[part + 1])
                for name, value in zip(rows, (part, chunk.column("chunk")[0].as_py(), kind, _pack(keys[own]), _planes(counts[own]))):
                    rows[name].append(value)
        return pa.table(rows, pa.schema([("part", pa.int32()), ("chunk", pa.int64()), ("kind", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    def answer(part: pa.Table) -> pa.Table:
        """The same rows with counts over all chunks."""
        kinds, answers = part.column("kind").to_numpy(), [b""] * part.num_rows
        for kind in (0, 1):
            rows = np.flatnonzero(kinds == kind).tolist()
            if rows:
                keys = [_unpack(part.column("keys")[k].as_py()) for k in rows]
                ends = np.cumsum([len(k) for k in keys])
                place = np.unique(np.concatenate(keys), return_inverse=True)[1]
                counts = np.concatenate([_from_planes(part.column("counts")[k].as_py(), np.int32) for k in rows])
                total = np.bincount(place, counts)[place].astype(np.int64)
                for k, own in zip(rows, np.split(total, ends[:-1])):
                    answers[k] = _planes(own)
        return part.set_column(4, "counts", pa.array(answers, pa.binary())).select(["chunk", "kind", "part", "counts"])

    def read(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        texts = chunk.column("text").combine_chunks()
        tokens, offsets = _tokens(texts)
        found = answers.sort_by([("kind", "ascending"), ("part", "ascending")])
        kinds = found.column("kind").to_numpy()
        counts = [np.concatenate([_from_planes(found.column("counts")[k].as_py(), np.int64) for k in np.flatnonzero(kinds == kind).tolist()])
                  for kind in (0, 1)]
        model = BackoffAutomaton(np.unique(np.append(tokens, END)), counts[0], np.unique(_bigrams(tokens, offsets)[1]), counts[1], n, distinct)
        known, base, score = model.read(tokens, offsets)
        return pa.table({
            "doc_id": chunk.column("doc_id"), "trains": chunk.column("trains"), "n_tokens": pa.array(np.diff(offsets)),
            "n_known": pa.array(known), "train_tokens": pa.array([n] * len(known), pa.int64()),
            "base_score": pa.array(base), "score": pa.array(score),
        })

    asked = chunked.groupBy("chunk").applyInArrow(ask, "part int, chunk long, kind int, keys binary, counts binary")
    answered = asked.groupBy("part").applyInArrow(answer, "chunk long, kind int, part int, counts binary")
    return chunked.groupBy("chunk").cogroup(answered.groupBy("chunk")).applyInArrow(
        read, "doc_id long, trains boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every document, learned from six sevenths of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    scores = scored(table(spark, root, "documents"), ~held_out)
    return scores.select("doc_id", (~F.col("trains")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
