"""Removed words against a brute-force search. Texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwise.llm import repeats


def plain(rows: list[tuple[int, str | None]], size: int) -> list[tuple]:
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first: dict[tuple, int] = {}
    for i, w in words:
        for k in range(len(w) - size + 1):
            key = tuple(w[k:k + size])
            first[key] = min(i, first.get(key, i))
    out = []
    for i, w in words:
        gone = {k + j for k in range(len(w) - size + 1) if first[tuple(w[k:k + size])] < i for j in range(size)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out)


def test_removed_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tickwise.llm.words.SLICE_BYTES", 4000)
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(1, 5)))
    passages = [" ".join(word() for _ in range(rng.randint(5, 40))) for _ in range(12)]
    rows: list[tuple[int, str | None]] = [(i, "\n".join(rng.choice([*passages, word(), " ".join(word() for _ in range(20))])
                                                        for _ in range(rng.randint(0, 9)))) for i in rng.sample(range(9999), 300)]
    rows += [(-5, None), (-4, ""), (-3, rows[0][1]), (10_000, "same " * 400), (10_001, "same " * 90), (10_002, " ".join(passages))]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, place string").repartition(5)
    for size in (13, 6, 3, 1):
        got = sorted(tuple(r) for r in repeats.remove_repeats(docs, size).collect())
        assert got == plain(rows, size), size


def test_stored_documents_and_odd_rows(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = sorted(tuple(r) for r in repeats.remove_repeats(docs).collect())
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], 13)
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
    unnamed = docs.limit(5).withColumn("doc_id", F.lit(None).cast("long"))
    assert repeats.remove_repeats(unnamed.union(unnamed)).where("n_removed > 0").count() == 0
