"""Remove passages that an earlier document already has.

Suffixes of the texts, cut off after ``size`` words, are sorted by two hashes of those words.
Equal neighbours are a repeated window, and windows next to each other make up longer repeats. No
tree is built: the sorted order gives the same groups. Spark deals the suffixes out by ranges of
their hashes, so that every task gets a like number.

Most windows occur once and are never sorted. Every window has an anchor, the smallest hash of
the five-word runs within it, so equal windows have equal anchors, and only windows whose anchor
occurs in several documents are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import id_table
from tickwise.llm.words import Words, find_words, slices, whole_windows, window_codes

#: Words in an anchor's run, and bits of the map of repeated anchors: 32 MB for any input. A fuller map lets more windows be sorted.
ANCHOR_WORDS, MAP_BITS = 5, 28


def _anchors(words: Words, size: int, whole: np.ndarray) -> np.ndarray:
    """The anchor of each window that begins at the positions ``whole``."""
    low = window_codes(words.code, min(ANCHOR_WORDS, size))
    left, step = size - min(ANCHOR_WORDS, size), 1
    while left:
        step = min(step, left)
        low = np.minimum(low[:-step], low[step:])
        left, step = left - step, step * 2
    return low[whole]


def _bit(anchor: np.ndarray) -> np.ndarray:
    return (anchor >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def anchor_map(docs: DataFrame, size: int) -> np.ndarray:
    """A map with the bit of every anchor that occurs in two documents or more."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part["text"])
                whole = whole_windows(words, size)
                anchors, row = _anchors(words, size, whole), words.rows()[whole]
                news = np.append(True, (anchors[1:] != anchors[:-1]) | (row[1:] != row[:-1]))[:len(whole)]
                anchors, row = anchors[news], row[news]
                order = np.lexsort((row, anchors))
                anchors, row = anchors[order], row[order]
                again = np.append(False, (anchors[1:] == anchors[:-1]) & (row[1:] == row[:-1]))[:len(row)]
                anchors, counts = np.unique(anchors[~again], return_counts=True)
                yield pa.RecordBatch.from_pydict({"anchor": anchors.view(np.int64), "n": np.minimum(counts, 2).astype(np.int32)})

    repeated = docs.mapInArrow(find, "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n")).where("n > 1")
    bit = F.shiftrightunsigned("anchor", 64 - MAP_BITS)
    place = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    filled = repeated.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(place).alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), dtype=np.int64)
    bits[filled["at"].to_numpy()] = filled["bits"].to_numpy()
    return bits.view(np.uint64)


def repeated_windows(docs: DataFrame, size: int = 13) -> DataFrame:
    """Per document that has any, ``doc_id`` and ``runs``: where (``place``) and in how many words
    next to each other (``length``) windows of ``size`` words begin that also begin somewhere in a
    document with a smaller id."""
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    bits = docs.sparkSession.sparkContext.broadcast(anchor_map(docs, size))
    half = size // 2

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The suffixes to sort. Where documents of one slice share a window, only the smallest
        id's goes on; the others are answered here. So a passage of very many documents
        makes few rows."""
        for batch in batches:
            for part in slices(batch, "text"):
                words = find_words(part["text"])
                whole = whole_windows(words, size)
                bit = _bit(_anchors(words, size, whole))
                whole = whole[(bits.value[bit >> 6] >> (bit & 63).astype(np.uint64)) & np.uint64(1) == 1]
                row = words.rows()[whole]
                doc, place = part["doc_id"].to_numpy()[row], whole - words.first[row]
                head = window_codes(words.code, half)[whole] if half else np.zeros(len(whole), np.uint64)
                tail = window_codes(words.code, size - half)[whole + half]
                order = np.lexsort((doc, tail, head))
                later = _later(head[order], tail[order], doc[order])
                known = np.zeros(len(order), bool)
                known[order[later]] = True
                whole = whole[known]
                begins = np.flatnonzero(np.append(True, (np.diff(whole) != 1) | (np.diff(row[known]) != 0))[:len(whole)])
                length = np.diff(np.append(begins, len(whole)))
                yield rows(None, None, doc[known][begins], place[known][begins], length)
                order = order[~later]
                yield rows(head[order].view(np.int64), tail[order].view(np.int64), doc[order], place[order], None)

    def rows(head, tail, doc, place, length) -> pa.RecordBatch:
        """Runs have no suffix to sort; their place takes its part, to spread them over the tasks."""
        head = place.astype(np.int64) << 40 if head is None else head
        column = lambda values, kind: pa.nulls(len(doc), kind) if values is None else pa.array(values, kind)
        return pa.RecordBatch.from_arrays([column(head, pa.int64()), column(tail, pa.int64()), pa.array(doc), column(place, pa.int32()),
                                           column(length, pa.int32())], ["head", "tail", "doc_id", "place", "length"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Go through sorted suffixes; the first one of equal suffixes has the smallest document. Runs pass through."""
        last = None
        for batch in batches:
            run = batch["length"].is_valid()
            yield batch.filter(run).select(["doc_id", "place", "length"])
            batch = batch.filter(pc.invert(run))
            if not batch.num_rows:
                continue
            head, tail, doc = (batch[c].to_numpy() for c in ("head", "tail", "doc_id"))
            if last is not None:
                head, tail, doc = (np.append(a, b) for a, b in zip(last, (head, tail, doc)))
            later = _later(head, tail, doc)
            begin = np.flatnonzero((head == head[-1]) & (tail == tail[-1]))[0]
            last = head[begin], tail[begin], doc[begin]
            found = batch.filter(pa.array(later[len(later) - batch.num_rows:]))
            yield pa.RecordBatch.from_arrays([found["doc_id"], found["place"], pa.array(np.ones(found.num_rows, np.int32))], ["doc_id", "place", "length"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.mapInArrow(suffixes, f"head long, tail long, doc_id {kind}, place int, length int").repartitionByRange("head", "tail")
            .sortWithinPartitions("head", "tail", "doc_id").mapInArrow(walk, f"doc_id {kind}, place int, length int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("place", "length")).alias("runs")))


def _later(head: np.ndarray, tail: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Of suffixes sorted by window and document: whether a smaller document has the window too."""
    if not len(doc):
        return np.zeros(0, bool)
    news = np.append(True, (head[1:] != head[:-1]) | (tail[1:] != tail[:-1]))
    return doc > doc[np.flatnonzero(news)[np.cumsum(news) - 1]]


def remove_repeats(docs: DataFrame, size: int = 13) -> DataFrame:
    """Per document: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``, the words that are
    kept, joined by one space.

    A word goes if any window of ``size`` words around it also begins in a document with a
    smaller id; windows are judged on the texts as given. Of equal texts only the first is searched,
    as the others lose all their words anyhow. ``doc_id`` is a whole number. Null texts
    have no words, rows without an id keep theirs, and rows that share an id are taken to share
    their text. Other columns are ignored.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                counts, removed, kept = [], [], []
                for text, runs, copied in zip(part["text"], part["runs"], part["copied"].to_pylist()):
                    words = (text.as_py() or "").encode().split()
                    gone = 0
                    if copied and len(words) >= size:
                        gone, words = len(words), []
                    if runs.is_valid:
                        change = np.zeros(len(words) + 1, np.int64)
                        place, length = (runs.values.field(i).to_numpy() for i in (0, 1))
                        np.add.at(change, place, 1)
                        np.add.at(change, place + length + size - 1, -1)
                        stays = np.cumsum(change[:-1]) == 0
                        gone = len(words) - int(stays.sum())
                        words = [words[i] for i in np.flatnonzero(stays).tolist()]
                    counts.append(len(words) + gone)
                    removed.append(gone)
                    kept.append(b" ".join(words))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                                                  pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text")
    known = docs.where("doc_id IS NOT NULL").select("doc_id", F.sha1(F.col("text").cast("binary")).alias("digest"))
    equal = known.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = id_table(known.join(equal, "digest").where("doc_id > first").select("doc_id").distinct())
    originals = docs.join(copies, "doc_id", "left_anti")
    return (docs.join(copies.withColumn("copied", F.lit(True)), "doc_id", "left").join(repeated_windows(originals, size), "doc_id", "left")
            .mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept_text string"))
