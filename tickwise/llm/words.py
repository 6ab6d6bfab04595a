"""Words of an Arrow text column as numpy arrays.

A word is a run of bytes other than space and the control characters 9 to 13. Words are
found and hashed for a whole slice of rows at once, straight from the column's UTF-8 buffer,
so no Python object is made per word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text is worked on in slices of whole rows of about this many bytes (a longer row is a slice of its own).
SLICE_BYTES = 4 << 20

_BLANK = np.zeros(256, dtype=bool)
_BLANK[[32, 9, 10, 11, 12, 13]] = True
_SAME = np.arange(256, dtype=np.uint8)
_LOWER = _SAME.copy()
_LOWER[65:91] += 32
#: Keeps the low k bytes of a little-endian 8-byte word.
_KEEP = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)
_LONG_WORD = 512
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@dataclass
class Words:
    """The words of a slice of rows. ``first[r]`` to ``first[r + 1]`` are those of row r;
    ``start`` and ``end`` are byte positions in ``data``, ``offsets`` the rows' own."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    code: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def rows(self) -> np.ndarray:
        """The row of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and its row offsets into them; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text each."""
    _, offsets = utf8(batch[column])
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def freeing(task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable:
    """``task``, after which the worker gives the memory it no longer uses back to the system.
    Workers live on from stage to stage, beside tasks that need memory outside Python."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from task(batches)
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    return run


def word_codes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word, eight bytes a step. ``data`` has 8 spare bytes at its end."""
    length = end - start
    eight = np.ndarray((max(len(data) - 7, 0),), dtype="<u8", buffer=data, strides=(1,))
    h = eight[start] & _KEEP[np.minimum(length, 8)]
    h += length.astype(np.uint64) * _ODD
    h = mix(h)
    more, step = np.flatnonzero((length > 8) & (length <= _LONG_WORD)), 8
    while len(more):
        part = eight[start[more] + step] & _KEEP[np.minimum(length[more] - step, 8)]
        h[more] = mix(h[more] * _ODD + part)
        step += 8
        more = more[length[more] > step]
    for i in np.flatnonzero(length > _LONG_WORD):
        digest = hashlib.blake2b(data[start[i]:end[i]].tobytes(), digest_size=8).digest()
        h[i] = int.from_bytes(digest, "little")
    return h


def find_words(column: pa.Array, lower: bool = False, codes: bool = True) -> Words:
    """Find the words of every row. ``lower`` first turns A-Z into a-z."""
    raw, offsets = utf8(column)
    data = np.zeros(len(raw) + 8, np.uint8)
    np.take(_LOWER if lower else _SAME, raw, out=data[:len(raw)])
    solid = ~_BLANK[data[:len(raw)]]
    heads = np.unique(offsets[:-1][offsets[:-1] < offsets[1:]])
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    begins[heads] = solid[heads]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:]
    tails = heads[1:] - 1
    ends[tails] = solid[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    first = np.searchsorted(start, offsets)
    code = word_codes(data, start, end) if codes else np.zeros(0, np.uint64)
    return Words(data, offsets, start, end, first, code)


def window_codes(code: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of ``size`` words, by its first word. The last ``size - 1``
    positions have none, so the result is that much shorter."""
    n = len(code) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    h = code[:n].copy()
    for k in range(1, size):
        h *= _ODD
        h += code[k:n + k]
    return mix(h)


def whole_windows(words: Words, size: int) -> np.ndarray:
    """Positions of the words that begin a run of ``size`` words of one row."""
    starts, counts = words.first[:-1], np.maximum(words.counts() - size + 1, 0)
    total = int(counts.sum())
    skipped = np.repeat(starts - (np.cumsum(counts) - counts), counts)
    return np.arange(total) + skipped
