"""Score whole texts for quality with a network fitted to labelled documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.byte_network import Network, fit_network
from tickwise.llm.words import freeing, slices, utf8


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring: a fixed quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit_classifier(docs: DataFrame, labels: DataFrame, rows: int = 3000, most_bytes: int = 32_768) -> Network:
    """Fit to labelled documents that are not held out.

    The sample is bounded: ``rows`` labels, picked by a hash of their id, and of their texts
    those of up to ``most_bytes``. ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad;
    null is ignored). Only the text is an input of the network.
    """
    picked = (labels.where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(rows))
    rows_ = (docs.select("doc_id", "text").where(F.octet_length("text") <= most_bytes).join(F.broadcast(picked), "doc_id")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "text", "quality").select("text", "quality").toPandas())
    return fit_network([t.encode() for t in rows_["text"]], rows_["quality"].to_numpy(dtype=float))


def score_documents(docs: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """Per document: ``doc_id``, ``held_out``, ``score`` (probability of good quality) and
    ``predicted`` (1 from ``threshold`` on).

    Every byte of a text counts. Null and empty texts get the network's score for no text at
    all; repeated rows are each scored; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                p = network.score(*utf8(part["text"]))
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "held_out": part["held_out"], "score": p,
                                                  "predicted": (p >= threshold).astype("int32")})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
            .mapInArrow(freeing(score), f"doc_id {kind}, held_out boolean, score double, predicted int"))


def keep_good(docs: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs``, with all columns, whose text scores ``threshold`` or more."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                yield part.filter(pa.array(network.score(*utf8(part["text"])) >= threshold))

    return docs.mapInArrow(freeing(keep), docs.schema)
