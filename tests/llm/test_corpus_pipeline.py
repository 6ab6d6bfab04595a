"""Each stage of the pipeline takes effect on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F

from tickwise.llm import leaks, set_join
from tickwise.session import materialize, work_path


def test_stages_take_effect(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels, items = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("labels", "benchmark"))
    kept = [docs]
    for name, stage in corpus_pipeline.STAGES:
        kept.append(materialize(stage(spark, kept[-1], folder), work_path(spark, "test")))
    good, unlike, clean, mixed, tokens = kept[1:]
    assert all(k.columns == docs.columns for k in kept[:-1])
    known = good.join(labels, "doc_id")
    assert known.where("quality = 1").count() >= 0.98 * docs.join(labels, "doc_id").where("quality = 1").count()
    assert set_join.link_documents(unlike).where("component_id != doc_id").count() == 0 < good.count() - unlike.count()
    assert leaks.find_leaks(clean, items).count() == 0 < unlike.count() - clean.count()
    assert mixed.where("n_chars != length(text)").count() == 0 and mixed.join(clean, "doc_id", "left_anti").count() == 0
    assert tokens.count() == mixed.count() and tokens.agg(F.sum("n_tokens")).first()[0] > 100_000
