"""URL verdicts against a plain loop over the rules. Hosts are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from tickwise.llm import jobs, url_rules

URLS = [None, "", "no scheme", "http://EXAMPLE.net/en/x?q=/de/", "https://a.b.example.net/en", "x://example.com/de/1#t", "http://notexample.com/de/",
        "http://x.org/fr/", "http://net/", "http://net", "http://a.net?x", "ftp://a.org/FR/", "http://example.com://de/", "http://.net/", "http://é.org/fr/é"]


def plain(url: str | None, rules) -> tuple:
    rest = (url or "").partition("://")[2]
    host = re.match(r"[^/?#]*", rest)[0]
    path = re.match(r"[^?#]*", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: (len(r[0] + r[1]), len(r[0])), default=None)
    return host, path, best and best[0] + best[1], best[2] if best else "allow"


def test_verdicts_equal_a_plain_loop(spark, odd):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(URLS + URLS[:4])], "page_id long, url string, verdict string")
    stored = spark.read.parquet(f"{odd}/pages.parquet").select((F.col("page_id") + 1000).alias("page_id"), "url", F.lit("y").alias("verdict"))
    pages = pages.union(stored)
    many = jobs.URL_RULES + [(f"h{i}.example", f"/p{i % 7}", "block") for i in range(3000)]
    for rules in (jobs.URL_RULES, many):
        got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
        expected = [(r.page_id, *plain(r.url, rules)) for r in pages.collect()]
        assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)


def test_empty_lists_and_tables(spark):
    pages = spark.createDataFrame([(1, "http://a.net/")], "page_id long, url string")
    rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert [tuple(r) for r in url_rules.judge_urls(pages, rules).collect()] == [(1, "a.net", "/", None, "allow")]
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
