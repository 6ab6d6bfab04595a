"""The network's gradient against differences, chunks against a plain loop, and held-out accuracy."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from tickwise.llm import jobs, quality_classifier
from tickwise.llm.byte_network import BLOCK, FILTERS, Network, lay_out


def _join(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.frombuffer(b"".join(texts), np.uint8), np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)


def test_score_equals_a_plain_loop():
    rng = np.random.default_rng(1)
    texts = [bytes(rng.integers(32, 120, n, dtype=np.uint8)) for n in (0, 1, 2, BLOCK, BLOCK + 1, 2 * BLOCK, 70_000, 0, 300)]
    net = Network()
    for text, got in zip(texts, net.score(*_join(texts))):
        padded = np.frombuffer(text + b"\0\0", np.uint8)
        out = np.maximum(sum(net.w["filters"][k][padded[k:k + len(text)]] for k in range(3)) + net.w["shift"], 0)
        last = max(-(-len(text) // BLOCK) - 1, 1)
        chunks = [out[BLOCK * i:BLOCK * (i + 2)].mean(axis=0) for i in range(last)] if text else []
        units = np.max([np.maximum(c @ net.w["chunk"] + net.w["chunk_shift"], 0) for c in chunks], axis=0) if chunks else np.zeros(16)
        assert abs(1 / (1 + np.exp(-(units @ net.w["out"] + net.w["out_shift"][0]))) - got) < 1e-4


def test_gradient_equals_differences():
    net, y = Network(), np.array([1.0, 0, 1])
    net.w = {k: v.astype(float) for k, v in net.w.items()}
    data, offsets = _join([b"plain words " * 30, b"CAPS!! " * 70, b"short"])
    loss = lambda: -np.mean(np.log(np.where(y == 1, net.score(data, offsets), 1 - net.score(data, offsets))))
    gradient = net.gradient(lay_out(data, offsets), y)
    for name, at in (("filters", (0, ord("A"), 3)), ("filters", (2, ord(" "), 5)), ("shift", (1,)), ("chunk", (FILTERS - 1, 2)), ("out", (4,)), ("out_shift", (0,))):
        before, sides = net.w[name][at], []
        for step in (1e-3, -1e-3):
            net.w[name][at] = before + step
            sides.append(loss())
        net.w[name][at] = before
        assert abs((sides[0] - sides[1]) / 2e-3 - gradient[name][at]) < 2e-3


def test_held_out_documents_are_scored_well(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    out = jobs.score_quality(spark, folder).cache()
    assert out.count() == 10_000 and out.where("score < 0 OR score > 1 OR score IS NULL").count() == 0
    seen = out.where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    assert seen.agg(F.avg((F.col("predicted") == F.col("quality")).cast("double"))).first()[0] > 0.97


def test_odd_rows_and_no_labels(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("score", F.lit("clash"))
    labels = spark.read.parquet(f"{odd}/labels.parquet").limit(0)
    network = quality_classifier.fit_classifier(docs, labels)
    assert quality_classifier.score_documents(docs, network).count() == docs.count()
    assert quality_classifier.score_documents(docs.limit(0), network).count() == 0
