"""Links and components against brute force. Texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tickwise.llm import set_join
from tickwise.llm.components import connected_components


def _lower(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))).split()


def plain(rows, size, percent) -> list[tuple]:
    sets, up = {}, {i: i for i, _ in rows}
    for i, text in rows:
        w = _lower(text)
        sets[i] = {tuple(w[k:k + size]) for k in range(max(1, len(w) - size + 1))} if w else set()

    def top(i):
        while up[i] != i:
            i = up[i]
        return i

    lists: dict[tuple, list[int]] = {}
    for i, s in sets.items():
        for x in s:
            lists.setdefault(x, []).append(i)
    for a in sets:
        for b in {b for x in sets[a] for b in lists[x] if b > a}:
            both = len(sets[a] & sets[b])
            if 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((top(a), top(b)))
                up[high] = low
    return sorted((i, len(s), top(i)) for i, s in sets.items())


def test_components_equal_brute_force(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abCdé") for _ in range(rng.randint(1, 4)))
    rows: list[tuple[int, str | None]] = [(-1, None), (-2, ""), (-3, " \n")]
    frame = " ".join(word() for _ in range(30))
    for _ in range(60):
        base = [word() for _ in range(rng.choice((2, 3, 5, 9, 12, 30, 80, 300)))]
        for _ in range(rng.choice((1, 2, 3, 12))):
            copy = list(base)
            for _ in range(rng.choice((0, 0, 1, 1, 2, 5))):
                copy[rng.randrange(len(copy))] = word()
            text = " ".join(copy) + (" " + frame if rng.random() < 0.3 else "")
            rows.append((len(rows), text.upper() if rng.random() < 0.1 else text))
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, keys string").repartition(6)
    for size, percent in ((4, 85), (5, 80), (1, 60)):
        assert sorted(tuple(r) for r in set_join.link_documents(docs, size, percent).collect()) == plain(rows, size, percent)


@pytest.mark.parametrize("boundary", [0, 10_000])
def test_lists_of_one_kind_find_the_same(spark, odd, monkeypatch, boundary):
    monkeypatch.setattr(set_join, "choose_boundary", lambda *_: min(boundary, 60))
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    got = sorted(tuple(r) for r in set_join.link_documents(docs, 4, 85).collect())
    assert got == plain([(r.doc_id, r.text) for r in docs.collect()], 4, 85)


def test_no_documents(spark):
    assert set_join.link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_long_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(500, 400), (400, 450), (7, 7)], "a long, b long").orderBy(F.rand(1))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(201)} | {400: 400, 450: 400, 500: 400}
