"""Found secrets against Python's own regular expressions. All credentials are made up for the test."""

from __future__ import annotations

import hashlib
import re
from dataclasses import replace

from pyspark.sql import functions as F

from tickwise.llm import jobs
from tickwise.llm.secret_scan import RULES, find_secrets, update_ledger
from tickwise.session import work_path

KEY = "AKIA" + "Q7" * 9
TEXTS = [None, "", " ", "no secret: here", f"é😀 {KEY} und {KEY}", 'TOKEN = "abcdefghijkl" token=short passwd:abcdefghijkl', "secret:token:abcdefghijklmnop",
         "deadbeef" * 4 + " x " + "0" * 15 + " api_key='0123456789abcdef0123'", "-----BEGIN RSA PRIVATE KEY-----\nghp_" + "a1" * 20, "AKIA short AKIAAKIA",
         "paſſword=abcdefghijklmn secret  :   abcdefghijklmn=", "x" * 300_000 + " password=" + "f" * 40, "0123456789abcdef " * 3000, "eyJhbGciOiJI.eyJzdWIiOiIx.c2lnbmF0dXJl"]


def plain(text: str | None, rules=RULES) -> list:
    found = []
    for place, rule in enumerate(rules, 1):
        matches = re.compile(rule.pattern, re.ASCII).finditer(text or "")
        found += [(m.start(), place, m.end(), rule.kind) for m in matches if len(m[rule.group]) >= rule.fewest]
    return sorted(found)


def table(spark, texts):
    return spark.createDataFrame([(i, t, 1, "y") for i, t in enumerate(texts)], "doc_id long, text string, copy int, blob string")


def test_spans_equal_plain_expressions(spark):
    texts = TEXTS + TEXTS[4:8] * 50
    got = find_secrets(table(spark, texts).union(table(spark, texts[:6])), work_path(spark, "ledger")).collect()
    expected = [(i, plain(t)) for i, t in enumerate(texts)] + [(i, plain(t)) for i, t in enumerate(texts[:6])]
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in got) == sorted(expected)


def test_ledger_scans_only_what_it_lacks(spark):
    path, docs = work_path(spark, "ledger"), table(spark, TEXTS)
    assert update_ledger(docs, path).count() == len(set(t or "" for t in TEXTS))
    assert update_ledger(docs.union(docs), path).count() == len(set(t or "" for t in TEXTS))
    more = table(spark, TEXTS + ["new password=abcdefghijklmn"])
    known = {r.blob for r in spark.read.parquet(path).collect()}
    assert [r.versions for r in update_ledger(more, path).collect() if r.blob not in known] == [[r.version for r in RULES]]
    changed = (*RULES[:2], replace(RULES[2], pattern="[0-9a-f]{20,}"))
    scanned = update_ledger(more, path, changed).where(F.size("versions") == 1)
    assert {v for r in scanned.collect() for v in r.versions} == {changed[2].version}
    got = find_secrets(more, path, changed).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in got) == [(i, plain(t, changed)) for i, t in enumerate(TEXTS + ["new password=abcdefghijklmn"])]


def test_job_lists_and_counts_spans(spark, odd):
    text = {r.doc_id: r.text for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    rows = jobs.find_document_secrets(spark, odd).collect()
    assert {r.doc_id for r in rows} == set(text)
    for r in rows:
        spans = [(kind, start, end, place) for start, place, end, kind in plain(text[r.doc_id])]
        base = ",".join(f"{k}:{a}:{b}" for k, a, b, place in spans if place <= 3)
        assert r.spans == ",".join(f"{k}:{a}:{b}" for k, a, b, _ in spans)
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(place == p for *_, place in spans) for p in (1, 2, 3))


def test_empty_table(spark):
    assert find_secrets(table(spark, TEXTS[:1]).limit(0), work_path(spark, "ledger")).count() == 0
