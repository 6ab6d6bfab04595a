"""Planted passages, exact and edited, against a brute-force edit distance. Texts are made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tickwise.llm import leaks


def distance(a: list, b: list) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j - 1] + (x != y), before[j] + 1, row[-1] + 1))
    return row[-1]


def test_prefix_edits_equal_brute_force():
    rng = random.Random(2)
    for _ in range(400):
        a, b, most = [rng.randrange(3) for _ in range(rng.randint(1, 9))], [rng.randrange(3) for _ in range(rng.randint(0, 12))], rng.randint(0, 4)
        best = min(distance(a, b[:n]) for n in range(len(b) + 1))
        edits, length = leaks.prefix_edits(a, b, most)
        assert edits == min(best, most + 1) and (edits > most or distance(a, b[:length]) == edits)


def test_edited_passages_are_found(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(rng.randint(1, 4)))
    items = [(i, " ".join(word() for _ in range(rng.randint(12, 60)))) for i in range(80)] + [(900, None), (901, ""), (902, "a b")]
    rows, planted = [], {}
    for i in range(800):
        filler = [word() for _ in range(rng.randint(0, 400))]
        if i % 2 == 0:
            item, text = items[rng.randrange(80)]
            words = text.split()
            for _ in range(rng.randint(0, len(words) * 15 // 100)):
                at = rng.randrange(len(words))
                words[at:at + 1] = rng.choice(([], [word()], [words[at], word()]))
            at = rng.randint(0, len(filler))
            filler[at:at] = words
            planted[i] = item
        rows.append((i, " ".join(filler).upper() if i % 7 == 0 else " ".join(filler), "clash"))
    rows += [(5000, None, ""), (5001, "", ""), (5002, items[3][1] + "\n" + items[3][1], "")]
    got = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string, item_id string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r.doc_id, r.item_id) for r in got}
    assert len(pairs) == len(got) and pairs <= set(planted.items()) | {(5002, 3)} and (5002, 3) in pairs
    assert len(pairs & set(planted.items())) >= 0.97 * len(planted)
    texts, words = {r[0]: (r[1] or "").lower().split() for r in rows}, {i: (t or "").split() for i, t in items}
    assert all(distance(words[r.item_id], texts[r.doc_id][r.place:r.place + r.n_words]) == r.edits for r in got)


def test_stored_documents_and_blocks_of_items(spark, data_dir, odd, monkeypatch):
    docs, items = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "benchmark"))
    got = {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()}
    plain = docs.join(items.select("item_id", F.col("text").alias("item")), F.col("text").contains(F.col("item")))
    assert got >= {(r.doc_id, r.item_id) for r in plain.collect()} and got
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 3000)
    assert {(r.doc_id, r.item_id) for r in leaks.find_leaks(docs, items).collect()} == got
    assert leaks.find_leaks(docs, items.limit(0)).count() == leaks.find_leaks(docs.limit(0), items).count() == 0
    leaks.find_leaks(*(spark.read.parquet(f"{odd}/{t}.parquet") for t in ("documents", "benchmark"))).count()
