"""Text statistics against plain Python, the trees against held-out labels and their constraints."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from tickwise.llm import jobs, quality_rules
from tickwise.llm.boosted_trees import fit_forest

TEXTS = ["", None, " \n\n ", "one", "a b c a b c", "x\nx\n x\nx", "Été à la mer | # <b>\nÉté", "w " * 5000, "y" * 3000 + " y",
         "a b c d\ra b\tc", "same line here\nother\nsame line here\nsame line here"]
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)} if len(words) < 99 else set(range(len(words)))
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))


def test_counts_equal_plain_python():
    got = quality_rules.text_counts(pa.array(TEXTS))
    names = quality_rules.COUNTS[:5]
    assert [tuple(int(got[n][i]) for n in names) for i in range(len(TEXTS))] == [plain_counts(t) for t in TEXTS]


def test_trees_learn_and_keep_directions():
    rng = np.random.default_rng(5)
    x = rng.random((3000, 3))
    y = ((x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) > 0.6) ^ (rng.random(3000) < 0.05)).astype(float)
    forest = fit_forest(x[:2000], y[:2000], np.array([1, 0, -1]))
    assert np.mean((forest.score(x[2000:]) > 0.5) == y[2000:]) > 0.88
    line = np.tile(x[:50], (21, 1))
    for feature, sign in ((0, 1), (2, -1)):
        line[:, feature] = np.repeat(np.linspace(0, 1, 21), 50)
        steps = np.diff(forest.score(line).reshape(21, 50), axis=0)
        assert (steps * sign >= -1e-12).all()
        line = np.tile(x[:50], (21, 1))


def test_one_class_and_no_rows():
    assert fit_forest(np.zeros((0, 2)), np.zeros(0), np.zeros(2)).score(np.zeros((1, 2)))[0] == 0.5
    assert fit_forest(np.ones((8, 2)), np.ones(8), np.zeros(2)).score(np.zeros((1, 2)))[0] > 0.5


def test_labelled_documents_are_judged_well(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    out = jobs.judge_by_rules(spark, folder)
    assert out.count() == spark.read.parquet(f"{folder}/documents.parquet").count()
    seen = out.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("NOT base_failed")
    assert seen.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("double"))).first()[0] > 0.97


def test_clashing_columns_and_empty_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("n_words", F.lit("x"))
    counts = quality_rules.document_counts(docs)
    assert counts.count() == docs.count() and quality_rules.document_counts(docs.limit(0)).count() == 0
