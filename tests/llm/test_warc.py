"""Archives written, rewritten and read back against plain digests. Pages are made up for the test."""

from __future__ import annotations

import base64
import gzip
import hashlib

import pyarrow as pa
from pyspark.sql import functions as F

from tickwise.llm import warc

PAGES = [(5, "http://a.example/", "<p>one</p>"), (3, "http://b.example/", "<p>one</p>"), (9, None, "<p>one</p>"), (1, "http://c.example/\r\nx", None),
         (2, "", ""), (4, "http://d.example/", "a\r\n\r\nWARC/1.0\r\n\r\nb\r\n\r\n"), (6, "u", "é" * 50_000), (7, "u", "x\n" * 1_500_000), (8, "u", "\r\n\r\n")]


def test_round_trip(spark, odd, tmp_path):
    pages = spark.createDataFrame([(*p, "clash") for p in PAGES], "page_id long, url string, html string, digest string")
    stored = spark.read.parquet(f"{odd}/pages.parquet").select((F.col("page_id") + 100).alias("page_id"), "url", "html", F.lit("x"))
    pages = pages.union(stored).repartition(4)
    warc.write_archives(pages, str(tmp_path / "whole"))
    index = warc.split_members(spark, str(tmp_path / "whole"), str(tmp_path / "split"))
    got = {r.page_id: r for r in warc.read_records(index, with_payload=True).collect()}
    rows = pages.collect()
    first: dict[str, int] = {}
    for r in rows:
        first[r.html or ""] = min(r.page_id, first.get(r.html or "", r.page_id))
    assert len(rows) == index.count() == len(got)
    for r in rows:
        payload, out = (r.html or "").encode(), got[r.page_id]
        origin = first[r.html or ""]
        assert out.payload_bytes == len(payload) and out.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (out.record_type, out.refers_to) == (("response", None) if origin == r.page_id else ("revisit", origin))
        assert out.payload == (payload if origin == r.page_id else None)
    for place in index.where("record_id = '<urn:page:4>'").collect():
        with open(place.archive.removeprefix("file:"), "rb") as f:
            f.seek(place.offset)
            assert gzip.decompress(f.read(place.length)).endswith(PAGES[5][2].encode() + b"\r\n\r\n")


def test_records_across_members_and_steps(monkeypatch):
    monkeypatch.setattr(warc, "STEP_BYTES", 7)
    record = b"WARC/1.0\r\nContent-Length: 5\r\n\r\nab\r\nc\r\n\r\n"
    stream = pa.BufferReader(gzip.compress(record * 2 + record[:9]) + gzip.compress(record[9:]))
    assert [r for _, r in warc.inflate_records(stream)] == [record] * 3


def test_no_pages(spark, tmp_path):
    warc.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), str(tmp_path / "whole"))
    assert warc.read_records(warc.split_members(spark, str(tmp_path / "whole"), str(tmp_path / "split"))).count() == 0
