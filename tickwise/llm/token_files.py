"""Token ids of all documents as compact files, in ascending document order.

The files are a Parquet dataset with one row a shard: some millions of ids in the range coding
of ``rans``, the ids and lengths of its documents, and its place among the shards. Spark's
writer commits them, so lost executors leave no partial files.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.llm.rans import decode_shard, encode_shard
from tickwise.llm.tokens import Encoder, encoder
from tickwise.llm.words import freeing, slices

#: A shard is closed once it has so many ids, which bounds a task's memory.
SHARD_IDS = 8 << 20


def write_token_files(docs: DataFrame, tokenizer: str, path: str, end_id: int = 2, keep_words: bool = True) -> None:
    """Write the ids of every text of ``docs``, each closed by ``end_id``, to the folder ``path``.

    Documents are dealt over the tasks by ranges of ``doc_id``, null first, and rows that share
    an id stand together. A null or empty text is the end id alone. Other columns are ignored.

    With ``keep_words``, workers hold up to some hundred MB of words and their ids for their next
    task, which saves time; without, a worker is left as small as it was.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = (f"part int, shard int, doc_ids array<{kind}>, lengths array<long>, frequencies binary, "
               "checkpoints array<struct<begin: long, ids: long, crc32: long>>, payload binary")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, part, shard = (encoder if keep_words else Encoder)(tokenizer), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        doc_ids, lengths, pieces = [], [], []

        def close() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(pieces), "<u4")
            row = {"part": part, "shard": shard, "doc_ids": doc_ids, "lengths": lengths} | encode_shard(ids)
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            schema = _schema(batch.schema.field("doc_id").type)
            for some in slices(batch, "text"):
                of_row: list[list[bytes]] = [[] for _ in range(some.num_rows)]
                for row, values in texts.parts(some["text"].cast("binary").to_pylist()):
                    of_row[row].append(b"".join(values))
                for doc_id, values in zip(some["doc_id"].to_pylist(), of_row):
                    pieces += [*values, end]
                    doc_ids.append(doc_id)
                    lengths.append((sum(map(len, values)) + 4) // 4)
                if sum(lengths) >= SHARD_IDS:
                    yield close()
                    doc_ids, lengths, pieces, shard = [], [], [], shard + 1
        if doc_ids:
            yield close()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(freeing(encode), columns).write.option("compression", "uncompressed").parquet(path))


def _schema(doc_id: pa.DataType) -> pa.Schema:
    checkpoint = pa.struct([("begin", pa.int64()), ("ids", pa.int64()), ("crc32", pa.int64())])
    return pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("doc_ids", pa.list_(doc_id)), ("lengths", pa.list_(pa.int64())),
                      ("frequencies", pa.binary()), ("checkpoints", pa.list_(checkpoint)), ("payload", pa.binary())])


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian unsigned 32-bit integers); the
    ids themselves in ``ids`` if ``with_ids``."""
    shards = spark.read.parquet(path)
    kind = shards.schema["doc_ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1)
                coded = row.select(["frequencies", "checkpoints", "payload"]).to_pylist()[0]
                ids = decode_shard(**coded).astype("<u4", copy=False)
                lengths = row["lengths"].flatten().to_numpy()
                ends = np.cumsum(lengths)
                crcs = [zlib.crc32(ids[a:b]) for a, b in zip(ends - lengths, ends)]
                out = {"part": np.repeat(row["part"], len(ends)), "shard": np.repeat(row["shard"], len(ends)),
                       "doc_id": row["doc_ids"].flatten(), "inside": ends - lengths, "n_tokens": lengths,
                       "ids_crc32": np.array(crcs, dtype=np.int64)}
                if with_ids:
                    out["ids"] = pa.ListArray.from_arrays(np.append(0, ends).astype(np.int32), ids.astype(np.int32))
                yield pa.RecordBatch.from_pydict(out)

    columns = f"part int, shard int, doc_id {kind}, inside long, n_tokens long, ids_crc32 long" + ", ids array<int>" * with_ids
    length = F.aggregate("lengths", F.lit(0).cast("long"), lambda a, b: a + b)
    before = F.sum(length).over(Window.orderBy("part", "shard")) - length
    starts = shards.select("part", "shard", before.alias("before"))
    return (shards.mapInArrow(decode, columns).join(starts, ["part", "shard"])
            .select("doc_id", (F.col("before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32", *["ids"] * with_ids))
