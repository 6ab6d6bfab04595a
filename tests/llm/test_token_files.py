"""Exact round trips of the range coder and of the token files."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickwise.llm import rans, token_files


@pytest.mark.parametrize("n", [1, 5, rans.LANES, rans.LANES + 1, 70_001, rans.BLOCK_IDS + 3])
def test_ids_come_back(n):
    rng = np.random.default_rng(n)
    ids = np.minimum(rng.zipf(1.3, n), 200_000).astype(np.uint32)
    coded = rans.encode_shard(ids)
    assert (rans.decode_shard(**coded) == ids).all()
    if n > 50_000:
        _, counts = np.unique(ids, return_counts=True)
        entropy = -(counts * np.log2(counts / n)).sum() / 8
        assert len(coded["payload"]) < 1.02 * entropy + 8 * rans.LANES * len(coded["checkpoints"])


def test_damage_is_found():
    coded = rans.encode_shard(np.arange(5000))
    coded["payload"] = coded["payload"][:-1] + bytes([coded["payload"][-1] ^ 1])
    with pytest.raises(ValueError, match="damaged"):
        rans.decode_shard(**coded)


def test_files_hold_every_document_in_order(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_IDS", 20_000)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("start", F.lit(0))
    docs = docs.union(docs.limit(3))
    token_files.write_token_files(docs, path, str(tmp_path / "ids"))
    got = token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).orderBy("start").collect()
    library, at = Tokenizer.from_file(path), 0
    texts = sorted((r.doc_id, r.text or "") for r in docs.collect())
    assert len(got) == len(texts)
    for r, (doc_id, text) in zip(got, texts):
        ids = library.encode(text, add_special_tokens=False).ids + [2]
        assert (r.doc_id, r.start, r.n_tokens, r.ids) == (doc_id, at, len(ids), ids)
        assert r.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        at += len(ids)


def test_no_documents(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), str(tmp_path / "ids"))
    assert token_files.read_token_files(spark, str(tmp_path / "ids")).count() == 0
