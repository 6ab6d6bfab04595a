"""A small convolutional network over the bytes of a text, fitted and applied in numpy.

Filters of three bytes run over every position. Their outputs are averaged over chunks of 256
bytes, each sharing its half with the next, that cover the whole text. A hidden layer looks at
each chunk, the largest value of each unit over all chunks stands for the text, and a last layer
makes one probability of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Half a chunk; the filters' bytes, their number, and the hidden units.
BLOCK, WIDTH, FILTERS, HIDDEN = 128, 3, 24, 16
#: Blocks worked on at once, which bounds memory whatever the length of a text.
STEP_BLOCKS = 256


@dataclass
class Bytes:
    """Texts as filter inputs: ``taps[k]`` is the byte k places on (0 past a text's end).
    ``block`` has the first byte of each half chunk, ``text`` the text it belongs to."""

    taps: list[np.ndarray]
    block: np.ndarray
    text: np.ndarray
    texts: int


def lay_out(data: np.ndarray, offsets: np.ndarray) -> Bytes:
    """Cut texts into blocks. Text i is ``data[offsets[i]:offsets[i + 1]]``."""
    counts = -(-np.diff(offsets) // BLOCK)
    text = np.repeat(np.arange(len(counts)), counts)
    block = offsets[:-1][text] + BLOCK * (np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts))
    taps, last = [data], offsets[1:][np.diff(offsets) > 0] - 1
    for _ in range(WIDTH - 1):
        shifted = np.zeros_like(data)
        shifted[:-1] = taps[-1][1:]
        shifted[last] = 0
        taps.append(shifted)
    return Bytes(taps, block, text, len(counts))


class Network:
    """The network's weights, by name, and its use."""

    def __init__(self, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.w = {"filters": rng.normal(0, 0.6, (WIDTH, 256, FILTERS)), "shift": np.zeros(FILTERS),
                  "chunk": rng.normal(0, 0.5, (FILTERS, HIDDEN)), "chunk_shift": np.zeros(HIDDEN),
                  "out": rng.normal(0, 0.3, HIDDEN), "out_shift": np.zeros(1)}
        self.w = {k: v.astype(np.float32) for k, v in self.w.items()}

    def _filtered(self, x: Bytes, some: np.ndarray | slice) -> np.ndarray:
        z = self.w["filters"][0].take(x.taps[0][some], axis=0, mode="clip")
        for k in range(1, WIDTH):
            z += self.w["filters"][k].take(x.taps[k][some], axis=0, mode="clip")
        z += self.w["shift"]
        return np.maximum(z, 0, out=z)

    def _chunks(self, x: Bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Mean filter outputs of each chunk, its first and last block and its bytes. A text of one block is one chunk."""
        size = np.diff(np.append(x.block, len(x.taps[0])))
        sums = np.empty((len(x.block), FILTERS), self.w["shift"].dtype)
        for i in range(0, len(x.block), STEP_BLOCKS):
            starts = x.block[i:i + STEP_BLOCKS]
            end = x.block[i + STEP_BLOCKS] if i + STEP_BLOCKS < len(x.block) else len(x.taps[0])
            sums[i:i + STEP_BLOCKS] = np.add.reduceat(self._filtered(x, slice(starts[0], end)), starts - starts[0], axis=0)
        follows = np.append(x.text[1:] == x.text[:-1], False)[:len(x.text)]
        alone = ~follows & ~np.append(False, follows[:-1])[:len(x.text)]
        first = np.flatnonzero(follows | alone)
        last = first + follows[first]
        n = (size[first] + np.where(last > first, size[last], 0)).astype(np.float32)[:, None]
        total = sums[first] + np.where((last > first)[:, None], sums[last], 0)
        return total / n, first, last, n

    def _pooled(self, x: Bytes, hidden: np.ndarray, first: np.ndarray) -> np.ndarray:
        pooled = np.zeros((x.texts, HIDDEN), hidden.dtype)
        texts, begins = np.unique(x.text[first], return_index=True)
        if len(texts):
            pooled[texts] = np.maximum.reduceat(hidden, begins, axis=0)
        return pooled

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text; an empty text gets that of no chunk at all."""
        x = lay_out(data, offsets)
        means, first, _, _ = self._chunks(x)
        hidden = np.maximum(means @ self.w["chunk"] + self.w["chunk_shift"], 0)
        return 1 / (1 + np.exp(-(self._pooled(x, hidden, first) @ self.w["out"] + self.w["out_shift"][0]).astype(float)))

    def gradient(self, x: Bytes, y: np.ndarray) -> dict[str, np.ndarray]:
        """The gradient of the mean log loss. It reaches only the chunks that were largest for some unit."""
        means, first, last, n = self._chunks(x)
        hidden = np.maximum(means @ self.w["chunk"] + self.w["chunk_shift"], 0)
        pooled = self._pooled(x, hidden, first)
        p = 1 / (1 + np.exp(-(pooled @ self.w["out"] + self.w["out_shift"][0])))
        error = ((p - y) / len(y)).astype(np.float32)
        text = x.text[first]
        d_hidden = np.where((hidden == pooled[text]) & (hidden > 0), error[text, None] * self.w["out"], 0)
        d_means = d_hidden @ self.w["chunk"].T / n
        d_block = np.zeros((len(x.block), FILTERS), np.float32)
        d_block[first] += d_means
        np.add.at(d_block, last[last > first], d_means[last > first])
        used = np.flatnonzero(d_block.any(axis=1))
        size = np.diff(np.append(x.block, len(x.taps[0])))[used]
        at = np.repeat(x.block[used] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        d_filtered = np.repeat(d_block[used], size, axis=0) * (self._filtered(x, at) > 0)
        columns = np.ascontiguousarray(d_filtered.T)
        d_filters = np.stack([np.stack([np.bincount(tap, column, 256) for column in columns], axis=1) for tap in (t[at].astype(np.int64) for t in x.taps)])
        return {"filters": d_filters, "shift": d_filtered.sum(axis=0), "chunk": means.T @ d_hidden, "chunk_shift": d_hidden.sum(axis=0),
                "out": pooled.T @ error, "out_shift": error.sum(keepdims=True)}


def _batches(texts: list[bytes], y: np.ndarray, rounds: int, size: int, seed: int) -> Iterator[tuple[Bytes, np.ndarray]]:
    rng = np.random.default_rng(seed)
    for _ in range(rounds):
        order = rng.permutation(len(texts))
        for i in range(0, len(texts), size):
            some = order[i:i + size]
            lengths = [len(texts[j]) for j in some]
            yield lay_out(np.frombuffer(b"".join(texts[j] for j in some), np.uint8), np.append(0, np.cumsum(lengths)).astype(np.int64)), y[some]


def fit_network(texts: list[bytes], y: np.ndarray, steps: int = 240, size: int = 128, rate: float = 0.015,
                seed: int = 7) -> Network:
    """Fit to labelled texts by about ``steps`` steps of Adam over ``size`` texts each. Without
    texts, the network keeps its first weights."""
    net = Network(seed)
    mean = {k: np.zeros_like(v) for k, v in net.w.items()}
    square = {k: np.zeros_like(v) for k, v in net.w.items()}
    rounds = -(-steps // max(1, -(-len(texts) // size)))
    for t, (x, labels) in enumerate(_batches(texts, y, rounds, size, seed), 1):
        now = rate * min(1, 2 * (1 - t / (steps + 1)))
        for k, g in net.gradient(x, labels).items():
            mean[k] += 0.1 * (g - mean[k])
            square[k] += 0.01 * (g * g - square[k])
            net.w[k] -= (now * (mean[k] / (1 - 0.9 ** t)) / (np.sqrt(square[k] / (1 - 0.99 ** t)) + 1e-7)).astype(np.float32)
    return net
