"""Static range asymmetric numeral coding of token ids in numpy.

One frequency table is shared by all blocks of a shard. A block is coded on its own by many
interleaved lanes (id i belongs to lane i modulo their number), so that every numpy call
advances all lanes by one id, and blocks can be decoded in any order or side by side.
"""

from __future__ import annotations

import zlib

import numpy as np

#: Frequencies add up to 2 ** PRECISION. Lane states lie from 2 ** 31 up to 2 ** 63.
PRECISION, LANES, BLOCK_IDS = 20, 4096, 2 << 20
_TOTAL, _LOW, _WORD = 1 << PRECISION, np.uint64(1 << 31), np.uint64(32)
_BITS, _SLOTS = np.uint64(PRECISION), np.uint64(_TOTAL - 1)


def frequencies(ids: np.ndarray) -> np.ndarray:
    """Frequencies of the ids up to the largest, scaled to the fixed total; an id that occurs has at least 1."""
    counts = np.bincount(ids)
    scaled = np.where(counts > 0, np.maximum(counts * _TOTAL // max(counts.sum(), 1), 1), 0)
    if (counts > 0).sum() > _TOTAL:
        raise ValueError(f"more than {_TOTAL} different ids")
    for i in np.argsort(-scaled, kind="stable"):
        change = max(_TOTAL - int(scaled.sum()), 1 - int(scaled[i]))
        if not change:
            break
        scaled[i] += change
    return scaled.astype(np.uint64)


def encode_block(ids: np.ndarray, freq: np.ndarray) -> bytes:
    """Code ids: the lanes' last states, then their 32-bit words in the order in which they are read."""
    first = np.cumsum(freq) - freq
    state = np.full(LANES, _LOW)
    words = []
    for at in range((len(ids) - 1) // LANES * LANES, -1, -LANES):
        now = ids[at:at + LANES]
        f, x = freq[now], state[:len(now)]
        full = x >= f << np.uint64(63 - PRECISION)
        words.append(x[full].astype(np.uint32))
        x = np.where(full, x >> _WORD, x)
        whole = x // f
        state[:len(now)] = (whole << _BITS) + (x - whole * f) + first[now]
    return state.astype("<u8").tobytes() + b"".join(w.astype("<u4").tobytes() for w in reversed(words))


def decode_block(coded: bytes, n: int, freq: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """The ``n`` ids of a block; ``slots`` is ``slot_ids(freq)``."""
    first = np.cumsum(freq) - freq
    state = np.frombuffer(coded, "<u8", LANES).copy()
    words = np.frombuffer(coded, "<u4", offset=8 * LANES).astype(np.uint64)
    ids, read = np.empty(n, dtype=np.uint32), 0
    for at in range(0, n, LANES):
        x = state[:min(LANES, n - at)]
        slot = x & _SLOTS
        now = slots[slot]
        ids[at:at + len(x)] = now
        x = freq[now] * (x >> _BITS) + slot - first[now]
        short = np.flatnonzero(x < _LOW)
        x[short] = (x[short] << _WORD) | words[read:read + len(short)]
        read += len(short)
        state[:len(x)] = x
    return ids


def slot_ids(freq: np.ndarray) -> np.ndarray:
    """The id of each slot below the fixed total."""
    return np.repeat(np.arange(len(freq), dtype=np.uint32), freq.astype(np.int64))


def encode_shard(ids: np.ndarray) -> dict[str, object]:
    """A shard's frequency table, its coded blocks one after the other in ``payload``, and for
    each block a checkpoint: where it begins, its number of ids and the CRC-32 of its bytes."""
    freq, at, blocks, checkpoints = frequencies(ids), 0, [], []
    for i in range(0, len(ids), BLOCK_IDS):
        part = ids[i:i + BLOCK_IDS]
        blocks.append(encode_block(part, freq))
        checkpoints.append({"begin": at, "ids": len(part), "crc32": zlib.crc32(blocks[-1])})
        at += len(blocks[-1])
    return {"frequencies": zlib.compress(freq.astype("<u4").tobytes(), 1), "checkpoints": checkpoints, "payload": b"".join(blocks)}


def decode_shard(frequencies: bytes, checkpoints: list[dict], payload: bytes) -> np.ndarray:
    """All ids of a shard. A block whose bytes do not have their checksum raises an error."""
    freq = np.frombuffer(zlib.decompress(frequencies), "<u4").astype(np.uint64)
    slots, parts = slot_ids(freq), [np.zeros(0, np.uint32)]
    ends = [c["begin"] for c in checkpoints[1:]] + [len(payload)]
    for c, end in zip(checkpoints, ends):
        block = payload[c["begin"]:end]
        if zlib.crc32(block) != c["crc32"]:
            raise ValueError(f"the block at byte {c['begin']} is damaged")
        parts.append(decode_block(block, c["ids"], freq, slots))
    return np.concatenate(parts)
