"""Apportionment against a seat-by-seat count, and the mix of small and odd tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickwise.llm import mixing


def test_seats_go_to_the_highest_quotients():
    rng = np.random.default_rng(3)
    for _ in range(30):
        targets, seats = rng.integers(0, 50, 7).astype(float), int(rng.integers(0, 90))
        won = np.zeros(7, dtype=int)
        for _ in range(seats if targets.sum() else 0):
            won[int(np.argmax(targets / (2 * won + 1)))] += 1
        assert (mixing.apportion(targets, seats) == won).all()
        quotas = mixing.shard_quotas(targets, seats, 5)
        assert (quotas >= 0).all() and (quotas.sum(axis=0) == won).all()


def test_targets_stop_at_three_times_the_size():
    got = mixing.capped_targets(np.array([10, 1000, 20, 0]), np.array([1.0, 2, 3, 1]))
    assert got.tolist() == [30, 940, 60, 0]


def test_shards_take_their_quotas():
    rng = np.random.default_rng(5)
    for _ in range(50):
        sizes = rng.integers(0, 40_000, 5) * rng.integers(0, 2, 5)
        plan = mixing.plan_mix(pd.DataFrame({"source": list("abcd") + [None], "source_size": sizes}), shards=4)
        block = int(np.clip(sizes.sum() // 1024, 1, 32))
        for size, target, quotas, parts in plan[["source_size", "target", "quotas", "parts"]].itertuples(index=False):
            assert [p[1] for p in parts] == [0, *(p[2] for p in parts)][:len(parts)] and sum(p[2] - p[1] for p in parts) == size * (sum(quotas) > 0)
            assert all(0 <= times <= 3 for *_, times in parts)
            taken = np.zeros(4)
            for shard, begin, end, times in parts:
                taken[shard] += (end - begin) * times
            assert (abs(taken - np.array(quotas) * block) <= 6).all() or target >= 3 * size - block * 4
            assert abs(taken.sum() - target) <= 2 * block + 3


def test_small_and_clashing_tables(spark):
    """Texts are made up for the test."""
    docs = spark.createDataFrame([(1, "a", "one two  three\tfour five", 7), (2, None, None, 8), (3, "b", "", 9)],
                                 "doc_id long, source string, text string, mixed int")
    mix = mixing.mix_sources(docs)
    assert {r.doc_id: (r.size, r.taken) for r in mix.collect()} == {1: (5, 5), 2: (0, 0), 3: (0, 0)}
    assert [tuple(r) for r in mixing.take_mix(docs, mix).collect()] == [(1, "a", "one two  three\tfour five", 7)]


def test_long_documents_keep_to_the_blocks(spark):
    """One document spans the stretches of many shards. Texts are made up for the test."""
    docs = spark.createDataFrame([(i, s, "w " * n) for i, (s, n) in enumerate([("a", 90_000), ("a", 10), ("b", 9_000), ("d", 1), *[("c", 50 + i) for i in range(300)]])],
                                 "doc_id long, source string, text string")
    rows = mixing.mix_sources(docs).toPandas()
    assert (rows["taken"] <= 3 * rows["size"]).all()
    sums = rows.groupby("source").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(sums["taken"] - sums["target"]) <= 67).all()
    small = rows[rows["source"] == "c"]
    assert small["shard"].nunique() == 16


def test_mix_of_documents(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumn("size", F.lit("clash"))
    mix = mixing.mix_sources(docs).cache()
    assert mix.count() == docs.count() and mix.where("taken > 3 * size OR taken < 0 OR taken IS NULL").count() == 0
    sources = mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum("size").alias("size"),
                                        F.first("source_size").alias("source_size")).collect()
    assert all(abs(r.taken - r.target) <= 33 and r.size == r.source_size for r in sources)
    again = mixing.mix_sources(docs.repartition(5))
    assert mix.exceptAll(again).count() == 0
    taken = mixing.take_mix(docs.dropDuplicates(["doc_id"]), mix)
    words = taken.groupBy("doc_id").agg(F.sum(mixing.word_count(F.col("text"))).alias("n"))
    unique = mix.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("taken").alias("taken")).where("rows = 1 AND taken > 0")
    assert unique.join(words, "doc_id").where("n != taken").count() == 0 and taken.columns == docs.columns
    assert mixing.mix_sources(docs.limit(0)).count() == 0
