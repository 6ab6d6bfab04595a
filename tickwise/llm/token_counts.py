"""Token counts of whole texts, without keeping any token id."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tickwise.llm.tokens import encoder
from tickwise.llm.words import slices, utf8


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 2048) -> DataFrame:
    """Per document: ``doc_id``, ``n_bytes`` of UTF-8, ``n_tokens`` and ``over_limit`` (more
    than ``limit`` tokens).

    ``tokenizer`` is a file that executors can read. Within a task, texts are encoded in
    batches of equal bytes and long ones are cut at white space, so one long document costs
    no more memory than many short ones. Null and empty texts have 0 tokens; repeated rows
    are each counted; other columns are ignored.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = encoder(tokenizer, lengths=True)
        for batch in batches:
            for part in slices(batch, "text"):
                tokens = np.zeros(part.num_rows, dtype=np.int64)
                for row, lengths in texts.parts(part["text"].cast("binary").to_pylist()):
                    tokens[row] += sum(lengths)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_bytes": np.diff(utf8(part["text"])[1]),
                                                  "n_tokens": tokens, "over_limit": tokens > limit})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
