"""From raw documents to a mixed, tokenized training set.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what its predecessor kept and
``folder`` has the tables ``labels`` and ``benchmark``. All but the last return documents with the
columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm import leaks, mixing, quality_classifier, set_join, token_files
from tickwise.llm.tokens import tokenizer_file
from tickwise.session import materialize, read_table, work_path


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the ids of a frame. They are written first, so that the planner knows their size."""
    return docs.join(materialize(ids.select("doc_id").distinct(), work_path(docs.sparkSession, "dropped_ids")), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality_classifier.keep_good(docs, quality_classifier.fit_classifier(docs, read_table(spark, folder, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by sets of five-word shingles that are 80 percent the same or more, keep that with the smallest id."""
    return _without(docs, set_join.link_documents(docs, size=5, percent=80).where("component_id != doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, leaks.find_leaks(docs, read_table(spark, folder, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by the target weights of their sources: some several times, some not at all."""
    taken = mixing.take_mix(docs, mixing.mix_sources(docs))
    return taken.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else taken


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the token ids of all that is left to files, and list each document's place in them."""
    path = work_path(spark, "corpus_tokens")
    token_files.write_token_files(docs, tokenizer_file("word_bpe_49k.json"), path, keep_words=False)
    return token_files.read_token_files(spark, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``. Each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), work_path(spark, name.replace(" ", "_")))
    return docs
