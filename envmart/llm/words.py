"""Words, word hashes and shingles straight from Arrow string columns.

A word is a run of bytes other than space and the control characters tab to
carriage return; ``A``-``Z`` count as ``a``-``z``. Everything here works on whole
batches of UTF-8 bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a longer text is handled alone.
SLICE_BYTES = 2 << 20

_SEPARATORS = np.zeros(256, bool)
_SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))




def byte_values(separators: np.ndarray) -> np.ndarray:
    """What each byte adds to a word's hash: 0 for ``separators``, the same for ``A`` and ``a``."""
    values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)
    values[65:91] = values[97:123]
    values[separators] = 0
    return values


_VALUES = byte_values(_SEPARATORS)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, for positions below ``n``."""
    for k, base in enumerate((_BASE, _INVERSE)):
        have = _powers[k]
        while len(have) < n:
            have = np.concatenate([have, have * np.uint64(pow(base, len(have), 1 << 64))])
        _powers[k] = have
    out = _powers[0][:n], _powers[1]
    if n > 4 * SLICE_BYTES:  # not kept for the sake of one very long text
        _powers[:] = [p[: 2 * SLICE_BYTES].copy() for p in _powers]
    return out


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, nulls as empty texts, and each row's offsets in them."""
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data else np.empty(0, np.uint8)
    return data, offsets - offsets[0]


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part has at most ``most`` bytes of text, or a single row."""
    offsets = utf8(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
        yield batch.slice(at, end - at)
        at = end


def word_hashes(column: pa.Array, values: np.ndarray = _VALUES) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, in order, and each row's offsets among the words.

    ``values`` from ``byte_values`` sets what separates words.
    """
    data, offsets = utf8(column)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    inside = (values != 0)[data]
    starts = inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts[firsts] = inside[firsts]
    at = np.flatnonzero(starts)
    if not len(at):
        return np.empty(0, np.uint64), np.zeros(len(column) + 1, np.int64)
    powers, inverse = _powers_up_to(len(data))
    return mix(np.add.reduceat(values[data] * powers, at) * inverse[at]), np.searchsorted(at, offsets)


def chain(parts: list[np.ndarray]) -> np.ndarray:
    """One hash for each sequence of hashes given in parallel arrays; order counts."""
    total = np.zeros_like(parts[0])
    for k, part in enumerate(parts):
        total = mix(total + part * np.uint64(2 * k + 0x1000193) + np.uint64(k))
    return total


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text its sorted distinct hashes of ``width`` words in a row.

    A text with fewer words gives one hash of them all, a text without words none.
    """
    words, offsets = word_hashes(column)
    padded = np.concatenate([words, np.zeros(width, np.uint64)])
    hashes = chain([padded[k : k + len(words)] for k in range(width)]) if len(words) else words
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            yield np.unique(hashes[start : end - width + 1])
        elif end > start:
            alone = np.zeros((width, 1), np.uint64)
            alone[: end - start, 0] = words[start:end]
            yield chain(list(alone))
        else:
            yield words[:0]
