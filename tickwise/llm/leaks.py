"""Find benchmark items within documents, also where some of their words were edited.

Windows of a document are compared with the items by a random walk over their words (the CGK
embedding): at each step a random bit that depends on the present word decides whether the
walk goes on to the next one, so walks over texts that differ by few edits soon meet again and then
show the same words. Hashing the words seen at a few random steps, many times over, brings near
texts together with the wanted probability, and an exact edit distance decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.words import find_words, freeing, mix, slices, whole_windows, window_codes

#: Walks for each window and steps sampled of each: near items at the edit limit are found with a probability of over 0.95.
WALKS, SAMPLES = 24, 3
#: Items are sent to the tasks in blocks of about this many bytes of text; more items mean more passes over the documents.
BLOCK_BYTES = 32 << 20


def prefix_edits(item: list[int], text: list[int], most: int) -> tuple[int, int]:
    """The least edits (words put in, left out or replaced) that turn ``item`` into a beginning of
    ``text``, and that beginning's length; ``most + 1`` if it takes more than ``most``."""
    if item == text[:len(item)]:
        return 0, len(item)
    far = most + 1
    before = [min(j, far) for j in range(min(most, len(text)) + 1)] + [far] * max(0, len(text) - most)
    for i, word in enumerate(item, 1):
        now = [far] * (len(text) + 1)
        if i <= most:
            now[0] = i
        for j in range(max(1, i - most), min(len(text), i + most) + 1):
            now[j] = min(before[j - 1] + (word != text[j - 1]), before[j] + 1, now[j - 1] + 1, far)
        before = now
    best = min(range(len(before)), key=lambda j: (before[j], abs(j - len(item))))
    return before[best], best


@dataclass
class Items:
    """Items ready for the search: their words, and for each class of lengths and each walk the sorted keys and their owners."""

    ids: list[int]
    words: list[np.ndarray]
    percent: int
    seed: int = 11

    def __post_init__(self):
        lengths = np.array([len(w) for w in self.words])
        self.edits = lengths * self.percent // 100
        #: With so few edits, a run of this many words of an item is left whole in every match.
        self.run = int(min(lengths // (self.edits + 1)))
        self.runs = np.unique(np.concatenate([window_codes(w, self.run) for w in self.words]))
        self.reach = int(max(lengths + self.edits)) - self.run
        flat, first = np.concatenate(self.words), np.append(0, np.cumsum(lengths))
        self.classes = []
        for size in np.unique(1 << np.log2(lengths).astype(int)):
            members = np.flatnonzero((lengths >= size) & (lengths < 2 * size))
            tables = []
            for key in self.walk(flat, first[members], first[members + 1], int(size)):
                order = np.argsort(key)
                tables.append((key[order], members[order]))
            self.classes.append((int(size), tables))

    def walk(self, code: np.ndarray, start: np.ndarray, end: np.ndarray, size: int) -> Iterator[np.ndarray]:
        """For each walk, the hash of the words that it shows from each start at the sampled steps."""
        rng = np.random.default_rng([self.seed, size])
        steps = max(SAMPLES, 3 * size // 2)
        code = np.append(code, np.uint64(0))
        for _ in range(WALKS):
            sampled = set(rng.choice(steps, SAMPLES, replace=False).tolist())
            odd = rng.integers(0, 1 << 63, steps, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
            at, key = start.copy(), np.zeros(len(start), np.uint64)
            for step in range(max(sampled) + 1):
                word = np.where(at < end, code[np.minimum(at, len(code) - 1)], np.uint64(0))
                if step in sampled:
                    key = mix(key * np.uint64(3) + word)
                at += (word * odd[step] >> np.uint64(63)).astype(np.int64)
            yield key

    def search(self, column: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Matches in a column of texts: row, item, first word, number of words, edits. Each item once a row, at its best place."""
        words = find_words(column, lower=True)
        whole = whole_windows(words, self.run)
        run = window_codes(words.code, self.run)[whole]
        place = np.minimum(np.searchsorted(self.runs, run), len(self.runs) - 1)
        hits = whole[self.runs[place] == run]
        if not len(hits):
            return
        row = np.searchsorted(words.first, hits, side="right") - 1
        open_ = np.zeros(len(words) + 1, np.int64)
        np.add.at(open_, np.maximum(hits - self.reach, words.first[row]), 1)
        np.add.at(open_, hits + 1, -1)
        start = np.flatnonzero(np.cumsum(open_[:-1]) > 0)
        row = np.searchsorted(words.first, start, side="right") - 1
        end = words.first[row + 1]
        pairs = []
        for size, tables in self.classes:
            for key, (keys, owners) in zip(self.walk(words.code, start, end, size), tables):
                low, high = np.searchsorted(keys, key), np.searchsorted(keys, key, side="right")
                n = high - low
                window = np.repeat(np.arange(len(start)), n)
                pairs.append(np.stack([window, owners[np.arange(n.sum()) + np.repeat(low - (np.cumsum(n) - n), n)]]))
        best: dict[tuple[int, int], tuple[int, int, int]] = {}
        for window, item in np.unique(np.concatenate(pairs, axis=1), axis=1).T.tolist():
            at, most, key = int(start[window]), int(self.edits[item]), (int(row[window]), item)
            if key in best and best[key][0] == 0:
                continue
            text = words.code[at:min(int(end[window]), at + len(self.words[item]) + most)]
            edits, length = prefix_edits(self.words[item].tolist(), text.tolist(), most)
            if edits <= most:
                best[key] = min(best.get(key, (most + 1, 0, 0)), (edits, at - int(words.first[key[0]]), length))
        for (r, item), (edits, at, length) in sorted(best.items()):
            yield r, self.ids[item], at, length, edits


def find_leaks(docs: DataFrame, items: DataFrame, percent: int = 15, least_words: int = 5) -> DataFrame:
    """``doc_id``, ``item_id``, ``place`` (first word), ``n_words`` and ``edits`` for every document that
    has an item within it with at most ``percent`` percent of the item's words edited.

    Words are compared with A-Z lower-cased. ``items`` has ``item_id`` and ``text``; items of fewer than
    ``least_words`` words say too little to be searched for. An item that is in a document several times is
    given at its best place. Null and empty texts match nothing; other columns are ignored.
    """
    usable = items.select("item_id", "text").where("text IS NOT NULL").distinct()
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES)
    kinds = docs.schema["doc_id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    columns = f"doc_id {kinds[0]}, item_id {kinds[1]}, place long, n_words long, edits long"
    found = docs.sparkSession.range(0).selectExpr(*["CAST(NULL AS {1}) AS {0}".format(*column.split()) for column in columns.split(", ")])
    for block in range(blocks):
        table = usable.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).orderBy("item_id", "text").toArrow()
        words = find_words(table["text"], lower=True)
        long_ = np.flatnonzero(words.counts() >= least_words)
        if len(long_):
            ready = Items([table["item_id"][i].as_py() for i in long_.tolist()], [words.code[words.first[i]:words.first[i + 1]] for i in long_], percent)
            found = found.union(_search(docs, ready, columns))
    return found


def _search(docs: DataFrame, items: Items, columns: str) -> DataFrame:
    sent = docs.sparkSession.sparkContext.broadcast(items)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                matches = list(sent.value.search(part["text"]))
                if matches:
                    row, *rest = zip(*matches)
                    yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row)), *map(pa.array, rest)], ["doc_id", "item_id", "place", "n_words", "edits"])

    return docs.select("doc_id", "text").mapInArrow(freeing(search), columns)
