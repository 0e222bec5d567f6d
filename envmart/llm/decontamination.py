"""Find benchmark items that leaked into documents, up to a few edits.

An item with n different runs of q characters that occurs in a text with at most e edits shares at
least ``n - q * e`` of them with it, and their positions differ by nearly the
same amount, give or take e. So shared runs are counted from each diagonal band on, as far as e edits
reach; bands that reach the bound are regions that may hold the item, and a banded alignment decides.
Runs of one repeated character, as in indents and ruled lines, say nothing and are not counted.

Letters are compared without regard to ASCII case, and all white space is alike. Items shorter
than ``MIN_BYTES`` would match parts of clean sentences, so they are found where they are a whole line or a whole
text, without edits. Items that are null or have no letter and no digit hold nothing to find. Null
and empty documents have no leaks; repeated documents and items get equal
results. Very long texts are searched whole, in stretches that overlap by the longest item.
Extra columns are kept; a column named ``leaks`` is replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from envmart.llm.storage import stored, table
from envmart.llm.words import slices, utf8

#: Length of the compared runs, in bytes.
Q = 12
#: Edits allowed for each byte of an item.
EDIT_RATE = 0.05
#: Shorter items must be a whole line or text.
MIN_BYTES = 32
#: Bytes of items searched in one pass over the documents; more items take more passes.
PASS_BYTES = 2 << 20
#: Passes in a row before their result is written; each holds its items in a Python worker of its own.
PASSES_AT_ONCE = 8
#: Shared runs looked at together.
MATCHES = 1 << 20
#: Diagonals from one band to the next.
BAND = 16
#: Regions aligned at once.
REGIONS = 512
LEAKS = "array<struct<item_id:long,edits:int,start:int,end:int>>"

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_LETTER_OR_DIGIT = r"[^\x00-/:-@\[-`{-\x7f]"


def _runs(data: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` bytes from each position on."""
    eight = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(8, np.uint8)), 8)
    eight = np.ascontiguousarray(eight).view("<u8").ravel()
    n = max(0, len(data) - Q + 1)
    return (eight[:n] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[Q - 8 : Q - 8 + n] * np.uint64(0xC2B2AE3D27D4EB4F))


def _telling(item: np.ndarray, runs: np.ndarray) -> np.ndarray:
    """Where each different run of an item begins first, without runs of one repeated character."""
    at = np.sort(np.unique(runs, return_index=True)[1])
    changes = np.append(0, np.cumsum(item[1:] != item[:-1]))
    return at[changes[at + Q - 1] > changes[at]]


class ItemIndex:
    """The runs of all items of one pass, and their alignment with regions of text."""

    def __init__(self, ids: list[int], texts: list[str]):
        self.ids = np.array(ids, np.int64)
        self.items = [_FOLD[np.frombuffer(t.encode(), np.uint8)] for t in texts]
        self.sizes = np.array([len(i) for i in self.items], np.int64)
        runs = [_runs(i) for i in self.items]
        places = [_telling(i, r) if len(i) >= MIN_BYTES else np.empty(0, np.int64) for i, r in zip(self.items, runs)]
        different = np.array([len(p) for p in places], np.int64)
        self.edits = np.minimum((self.sizes * EDIT_RATE).astype(np.int64), np.maximum(different - 1, 0) // Q)
        self.least = different - Q * self.edits
        self.reach = int((self.sizes + self.edits).max()) + BAND
        self.lines: dict[bytes, list[int]] = {}
        for k in np.flatnonzero(different == 0).tolist():
            self.lines.setdefault(self.items[k].tobytes().strip(), []).append(k)
        self.longest_line = max(map(len, self.lines), default=0)
        hashes = np.concatenate([r[p] for r, p in zip(runs, places)])
        order = np.argsort(hashes, kind="stable")
        self.owner = np.repeat(np.arange(len(runs)), different)[order]
        self.place = np.concatenate(places)[order]
        self.keys, self.first, self.count = np.unique(hashes[order], return_index=True, return_counts=True)
        self.seen = np.zeros(1 << 20, bool)
        self.seen[self.keys >> np.uint64(44)] = True

    def leaks(self, data: np.ndarray, offsets: np.ndarray) -> list[list[dict]]:
        """For each text between ``offsets`` the items found in it."""
        found = [self._whole_lines(data[a:b].tobytes()) if self.lines else {} for a, b in zip(offsets[:-1], offsets[1:])]
        data = _FOLD[data]
        runs = _runs(data)
        at = np.flatnonzero(self.seen[runs >> np.uint64(44)])
        key = np.minimum(np.searchsorted(self.keys, runs[at]), len(self.keys) - 1)
        same = self.keys[key] == runs[at]
        at, key = at[same], key[same]
        total = np.cumsum(self.count[key])
        begin = 0
        while begin < len(at):
            stop = max(begin + 1, int(np.searchsorted(total, total[begin] + MATCHES)))
            # What begins before ``stop`` is seen to its end.
            seen = slice(begin, int(np.searchsorted(at, at[stop - 1] + self.reach, "right")))
            for t, i, edits, start, end in self._aligned(data, offsets, *self._regions(offsets, at[seen], key[seen])):
                best = found[t].get(i)
                if best is None or (edits, start) < (best["edits"], best["start"]):
                    found[t][i] = {"item_id": int(self.ids[i]), "edits": edits, "start": start, "end": end}
            begin = stop
        return [list(f.values()) for f in found]

    def _whole_lines(self, text: bytes) -> dict[int, dict]:
        """Short items that are a line of the text or all of it, each where it comes first."""
        found: dict[int, dict] = {}
        at = 0
        for line in [*text.split(b"\n"), text]:
            if line is text:
                at = 0
            own = line.strip()
            if own and len(own) <= self.longest_line:
                for i in self.lines.get(_FOLD[np.frombuffer(own, np.uint8)].tobytes(), ()):
                    start = at + len(line) - len(line.lstrip())
                    found.setdefault(i, {"item_id": int(self.ids[i]), "edits": 0, "start": start, "end": start + len(own)})
            at += len(line) + 1
        return found

    def _regions(self, offsets: np.ndarray, at: np.ndarray, key: np.ndarray):
        """Text, item and band wherever the diagonals from a band on share enough runs with an item."""
        times = self.count[key]
        within = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        entry = np.repeat(self.first[key], times) + within
        at, item = np.repeat(at, times), self.owner[entry]
        text, diagonal = np.searchsorted(offsets, at, "right") - 1, at - self.place[entry]
        order = np.lexsort((diagonal, item, text))
        text, item, diagonal = text[order], item[order], diagonal[order]
        band = diagonal // BAND
        pair = np.cumsum((np.diff(text, prepend=-1) != 0) | (np.diff(item, prepend=-1) != 0))
        new = np.flatnonzero((np.diff(pair, prepend=0) != 0) | (np.diff(band, prepend=band[0]) != 0))
        # Edits move an occurrence by one diagonal each, so from its first band on it reaches that much further.
        stop = (band[new] + 1) * BAND + self.edits[item[new]]
        low = diagonal.min()
        span = max(diagonal.max(), stop.max()) - low + 1
        ends = np.searchsorted(pair * span + diagonal - low, pair[new] * span + stop - low)
        new = new[ends - new >= self.least[item[new]]]
        return text[new], item[new], band[new]

    def _aligned(self, data: np.ndarray, offsets: np.ndarray, text: np.ndarray, item: np.ndarray, band: np.ndarray):
        """Regions that hold their item within its edits: text, item, edits, start and end."""
        order = np.argsort(self.sizes[item], kind="stable")
        for k in range(0, len(order), REGIONS):
            now = order[k : k + REGIONS]
            t, i, most = text[now], item[now], self.edits[item[now]]
            begin = band[now] * BAND - most
            width = BAND + 3 * int(most.max()) + 1
            longest = int(self.sizes[i].max())
            place = begin[:, None] + np.arange(longest + width)
            inside = (place >= offsets[t][:, None]) & (place < offsets[t + 1][:, None])
            letters = np.where(inside, data[np.clip(place, 0, len(data) - 1)], 256)
            wanted = np.full((len(now), longest), 257)
            for row, own in enumerate(i):
                wanted[row, : self.sizes[own]] = self.items[own]
            steps = np.arange(width)
            cost = np.zeros((len(now), width), np.int64)
            origin = np.broadcast_to(steps, cost.shape)
            for j in range(longest):
                # The cost and the start of the alignment travel in one number.
                state = cost * 65536 + origin
                same = state + 65536 * (letters[:, j : j + width] != wanted[:, j : j + 1])
                skipped = np.full_like(state, 1 << 40)
                skipped[:, :-1] = state[:, 1:] + 65536
                state = np.minimum(same, skipped)
                state = np.minimum.accumulate(state - 65536 * steps, axis=1) + 65536 * steps
                live = (j < self.sizes[i])[:, None]
                cost, origin = np.where(live, state >> 16, cost), np.where(live, state & 65535, origin)
            end = cost.argmin(1)
            rows = np.arange(len(now))
            for row in np.flatnonzero(cost[rows, end] <= most):
                base = int(begin[row] - offsets[t[row]])
                yield (int(t[row]), int(i[row]), int(cost[row, end[row]]), max(0, base + int(origin[row, end[row]])),
                       base + int(self.sizes[i[row]] + end[row]))


def with_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``leaks``: the items found, their edits and where they are, in bytes of UTF-8."""
    docs = docs.drop("leaks").withColumn("leaks", F.array().cast(LEAKS))
    items = benchmark.select("item_id", "text").filter(F.col("text").rlike(_LETTER_OR_DIGIT))
    passes = -(-(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES)
    for k in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toPandas()
        if len(part):
            docs = _searched(docs, ItemIndex(part["item_id"].fillna(-1).tolist(), part["text"].tolist()))
        if k % PASSES_AT_ONCE == PASSES_AT_ONCE - 1 and k + 1 < passes:
            docs = stored(docs, "searched")
    return docs


def _searched(docs: DataFrame, index: ItemIndex) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("leaks")
            for part in slices(batch):
                new = shared.value.leaks(*utf8(part.column("text")))
                if any(new):
                    both = [a + b for a, b in zip(part.column(at).to_pylist(), new)]
                    part = part.set_column(at, batch.schema.field(at), pa.array(both, batch.schema.field(at).type))
                yield part

    return docs.mapInArrow(search, docs.schema)


def leaked_items(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item found in a document; clean documents have no row."""
    docs = with_leaks(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark"))
    return docs.select("doc_id", F.inline("leaks"))
