"""Allow or block URLs by a list of canonical hosts and path beginnings.

Each URL stands for a few keys: its host and every parent domain, each with the beginnings of
its path. A blocked Bloom filter of the listed keys lets through the few that may be listed,
and an exact hash join removes its false positives. Everything is DataFrame expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The filter takes 16 bits a rule, and at most 65,536 blocks of 64 bits (512 KB), whatever the list's length.
BITS_PER_RULE, MOST_BLOCKS, HASHES = 16, 1 << 16, 4


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host (after the first ``://``, A-Z lower-cased) and the path of a URL; both are
    empty for a null or a text without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, url.substr(F.instr(url, "://") + 3, F.length(url)))
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest.substr(F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), path


def _bits(key: Column) -> Column:
    """The bits that a key sets in its block."""
    h = F.xxhash64(key, F.lit(1))
    bits = F.lit(0).cast("long")
    for k in range(HASHES):
        place = F.shiftrightunsigned(h, 6 * k).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule`` (its host and path) and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and all subdomains
    when the URL's path starts with its own. The longest fitting rule wins; of equally long
    ones that with the longer host, and of a rule listed twice the smaller verdict. Other URLs
    get ``default`` and a null rule. Repeated rows each get their verdict; other columns of
    ``pages`` are ignored.
    """
    listed = (rules.where("host IS NOT NULL AND path IS NOT NULL").groupBy("host", "path").agg(F.min("verdict").alias("verdict"))
              .select(F.concat_ws("\n", "host", "path").alias("key"), F.concat("host", "path").alias("rule"),
                      F.length("host").alias("host_length"), F.length("path").alias("path_length"), "verdict"))
    sizes = listed.agg(F.count("*"), F.collect_set("path_length")).first()
    blocks = min(MOST_BLOCKS, 1 << max(0, math.ceil(math.log2(max(1, sizes[0] * BITS_PER_RULE / 64)))))
    block = F.pmod(F.xxhash64("key"), F.lit(blocks)).alias("block")
    filter_blocks = listed.groupBy(block).agg(F.bit_or(_bits(F.col("key"))).alias("set_bits"))

    host, path = host_and_path(F.col("url"))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    labels = F.split("host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    beginnings = F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in sorted(sizes[1])])
    keys = (parsed.select("host", "path").distinct()
            .select("host", "path", F.explode(domains).alias("domain"), beginnings.alias("beginnings"))
            .select("host", "path", "domain", F.explode("beginnings").alias("beginning")).where("beginning IS NOT NULL")
            .select("host", "path", F.concat_ws("\n", "domain", "beginning").alias("key")))
    possible = (keys.withColumn("block", block).join(F.broadcast(filter_blocks), "block")
                .where(_bits(F.col("key")).bitwiseAND(F.col("set_bits")) == _bits(F.col("key"))))
    rank = F.struct(F.length("rule"), "host_length", "rule")
    found = (possible.join(listed, "key").groupBy("host", "path")
             .agg(F.max_by(F.struct("rule", "verdict"), rank).alias("best")))
    return (parsed.join(found, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
