"""Keep or drop documents by statistics of their text.

Two fixed rules drop short and repetitive texts; boosted trees over the same statistics, fitted
to labelled documents, judge the rest. All statistics come from the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.boosted_trees import Forest, fit_forest
from tickwise.llm.words import find_words, mix, slices, whole_windows, window_codes, word_codes

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_lines",
          "n_capitals", "n_digits", "n_stops")
#: Features of the trees and the direction in which each may move the probability of good quality.
FEATURES = {"log_words": 0, "word_length": 0, "symbols_per_word": -1, "dup_line_share": -1, "repeat_share": -1,
            "distinct_share": 0, "words_per_line": 0, "capital_share": -1, "digit_share": 0, "stops_per_word": 0}


def _doubled(key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key, whether an equal one exists, and whether it is the first of its kind."""
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    twin, first = np.zeros(len(key), bool), np.ones(len(key), bool)
    twin[order[1:][same]] = twin[order[:-1][same]] = True
    first[order[1:][same]] = False
    return twin, first


def text_counts(column: pa.Array) -> dict[str, np.ndarray]:
    """The statistics named in ``COUNTS`` for each text of a column; 0 for a null or empty text."""
    w = find_words(column)
    n, data = len(column), w.data[:-8]
    row = w.rows()
    salt = mix(np.arange(n, dtype=np.uint64))

    def per_row(flag: np.ndarray) -> np.ndarray:
        at = np.concatenate(([0], np.cumsum(flag, dtype=np.int64)))
        return at[w.offsets[1:]] - at[w.offsets[:-1]]

    whole = whole_windows(w, 3)
    twin, _ = _doubled(window_codes(w.code, 3)[whole] ^ salt[row[whole]]) if len(whole) else (np.zeros(0, bool), None)
    repeated = np.zeros(len(w) + 3, bool)
    for k in range(3):
        repeated[whole[twin] + k] = True

    breaks = np.flatnonzero(data == 10)
    begin = np.unique(np.concatenate((w.offsets[:-1], breaks + 1)))
    begin = begin[begin < len(data)]
    line_row = np.searchsorted(w.offsets, begin, side="right") - 1
    stop = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begin)], w.offsets[line_row + 1])
    filled = np.searchsorted(w.start, stop) > np.searchsorted(w.start, begin)
    begin, stop, line_row = begin[filled], stop[filled], line_row[filled]
    _, first_line = _doubled(word_codes(w.data, begin, stop) ^ salt[line_row])
    _, first_word = _doubled(w.code ^ salt[row])

    blank = (data == 32) | ((data >= 9) & (data <= 13))
    symbol = np.isin(data, np.frombuffer(b"#*$%&|<>", np.uint8))
    of_rows = lambda r: np.bincount(r, minlength=n).astype(np.int64)
    return {
        "n_words": w.counts(),
        "word_chars": per_row(~blank & ((data & 0xC0) != 0x80)),
        "n_symbols": per_row(symbol),
        "n_dup_lines": of_rows(line_row[~first_line]),
        "n_repeat_words": of_rows(row[repeated[:len(w)]]),
        "n_distinct_words": of_rows(row[first_word]),
        "n_lines": of_rows(line_row),
        "n_capitals": per_row((data >= 65) & (data <= 90)),
        "n_digits": per_row((data >= 48) & (data <= 57)),
        "n_stops": per_row((data == 46) | (data == 33) | (data == 63)),
    }


def document_counts(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id`` and the statistics of ``COUNTS``. Other columns are ignored."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"]} | text_counts(part["text"]))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The trees' features, one column each, from the statistics."""
    c = {k: np.asarray(v, dtype=float) for k, v in counts.items()}
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    lines = np.maximum(c["n_lines"], 1)
    return np.stack([np.log1p(c["n_words"]), c["word_chars"] / words, c["n_symbols"] / words, c["n_dup_lines"] / lines,
                     c["n_repeat_words"] / words, c["n_distinct_words"] / words, c["n_words"] / lines,
                     c["n_capitals"] / chars, c["n_digits"] / chars, c["n_stops"] / words], axis=1)


def fit_rules(counts: DataFrame, labels: DataFrame, rows: int = 20_000) -> Forest:
    """Fit the trees to at most ``rows`` labelled documents, picked by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad, null ignored).
    """
    marked = labels.select("doc_id", "quality").where("quality IS NOT NULL")
    picked = (counts.join(marked, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows).toPandas())
    return fit_forest(features({c: picked[c].to_numpy() for c in COUNTS}), picked["quality"].to_numpy(dtype=float),
                      np.array(list(FEATURES.values())))


def judge_documents(counts: DataFrame, forest: Forest, threshold: float = 0.5, least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """Per row of ``counts``: the statistics, ``base_failed``, ``score`` and ``kept``.

    A text fails the base rules with fewer than ``least_words`` words or more than
    ``most_repeated`` percent of them in repeated 3-word windows. Others are kept when the
    trees give good quality a probability of ``threshold`` or more.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            c = {k: b[k].to_numpy() for k in COUNTS}
            failed = (c["n_words"] < least_words) | (100 * c["n_repeat_words"] > most_repeated * c["n_words"])
            p = forest.score(features(c))
            yield pa.RecordBatch.from_pydict({k: b[k] for k in ("doc_id", *COUNTS)} | {
                "base_failed": failed, "score": p, "kept": ~failed & (p >= threshold)})

    kind = counts.schema["doc_id"].dataType.simpleString()
    return counts.mapInArrow(score, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS)
                             + ", base_failed boolean, score double, kept boolean")
