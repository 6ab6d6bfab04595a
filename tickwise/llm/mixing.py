"""Mix the documents of several sources to target weights.

Every source's documents stand in a seeded random order, which is cut into blocks of equal
size. Sainte-Laguë apportionment gives each source a whole number of blocks in every shard. The
shards share out the source's order in proportion to those quotas, and each takes its quota from
its own stretch: all of it as often as it fits, and a seeded run of blocks once more. The order is
never built: a document's place in it follows from sums over (source, bucket) and within a bucket.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.session import materialize, work_path

#: Each source's documents are spread over this many buckets by a hash of their id, so that no task orders a whole source.
BUCKETS = 4096


def word_count(text: Column) -> Column:
    """Words in a text: its runs of bytes other than space and control characters 9 to 13."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def capped_targets(sizes: np.ndarray, weights: np.ndarray, most: float = 3.0) -> np.ndarray:
    """Share the sum of ``sizes`` by ``weights``. No target exceeds ``most`` times its size;
    the excess is shared again by weight among the others until none does."""
    sizes, targets = np.asarray(sizes, dtype=float), np.zeros(len(sizes))
    open_ = sizes > 0
    while open_.any():
        left = sizes.sum() - targets[~open_].sum()
        share = left * weights / weights[open_].sum()
        over = open_ & (share > most * sizes)
        if not over.any():
            targets[open_] = share[open_]
            break
        targets[over] = most * sizes[over]
        open_ &= ~over
    return targets


def apportion(targets: np.ndarray, seats: int) -> np.ndarray:
    """Give ``seats`` to parties by the highest quotients target / 1, 3, 5, ... (Sainte-Laguë).
    Of equal quotients the earlier party's comes first. Close to the exact shares to begin
    with, the seats still open or too many are settled one by one: fewer than there are parties."""
    targets = np.asarray(targets, dtype=float)
    if not targets.sum():
        return np.zeros(len(targets), dtype=np.int64)
    won = np.floor(targets * seats / targets.sum() + 0.5).astype(np.int64)
    while won.sum() < seats:
        won[int(np.argmax(targets / (2 * won + 1)))] += 1
    while won.sum() > seats:
        last = np.where(won > 0, targets / np.maximum(2 * won - 1, 1), np.inf)
        won[len(won) - 1 - int(np.argmin(last[::-1]))] -= 1
    return won


def shard_quotas(targets: np.ndarray, seats: int, shards: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows). Shards get their seats in turn:
    what the sources win among the seats up to a shard, less what they had before it. The
    method never takes a seat back when seats are added, so no quota is negative."""
    upto = [apportion(targets, seats * k // shards) for k in range(shards + 1)]
    return np.diff(np.stack(upto), axis=0)


def select_blocks(size: int, quotas: np.ndarray, block_words: int, most: float, rng: np.random.Generator) -> list[tuple[int, int, int, int]]:
    """What the shards take of a source of ``size`` words: ``(shard, begin, end, times)`` for each part of its order.

    A shard's stretch is to the source what its quota is to all quotas. No part is taken more
    than ``most`` times; what a rounded stretch can't give for that reason passes to the next shard.
    """
    ends = [size * int(n) // max(int(quotas.sum()), 1) for n in np.cumsum(quotas)]
    parts, begin, owed = [], 0, 0
    for shard, (end, quota) in enumerate(zip(ends, quotas)):
        length = end - begin
        words = min(int(quota) * block_words + owed, int(most * length))
        owed += int(quota) * block_words - words
        if length:
            times, rest = divmod(words, length)
            first = begin + int(rng.integers(0, (length - rest) // block_words + 1)) * block_words
            cuts = [(begin, first, times), (first, first + rest, times + 1), (first + rest, end, times)]
            parts += [(shard, low, high, n) for low, high, n in cuts if low < high]
        begin = end
    return parts


def plan_mix(sources: pd.DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3.0, block_words: int = 32,
             shards: int = 16, seed: int = 17) -> pd.DataFrame:
    """``sources`` has ``source`` and ``source_size``. Adds each source's ``target``, its
    ``quotas`` in blocks by shard, and ``parts``, the blocks that the shards select.

    Sources take the weights in turn, in code point order, null last. Blocks are smaller than
    ``block_words`` where there would be fewer than 1024 of them.
    """
    text = sources["source"].where(sources["source"].notna(), None)
    order = sorted(range(len(text)), key=lambda i: (text.iloc[i] is None, text.iloc[i] or ""))
    plan = sources.iloc[order].reset_index(drop=True)
    sizes = plan["source_size"].to_numpy(dtype=np.int64)
    block_words = int(np.clip(sizes.sum() // 1024, 1, block_words))
    plan["target"] = capped_targets(sizes, np.resize(np.array(weights, dtype=float), len(plan)), most)
    quotas = shard_quotas(plan["target"].to_numpy(), round(int(sizes.sum()) / block_words), shards)
    plan["quotas"] = list(quotas.T.tolist())
    plan["parts"] = [select_blocks(int(size), quota, block_words, most, np.random.default_rng([seed, i]))
                     for i, (size, quota) in enumerate(zip(sizes, quotas.T))]
    return plan


def mix_sources(docs: DataFrame, seed: int = 17, **settings) -> DataFrame:
    """Per document: ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``,
    ``place`` (words before it in its source's order), ``shard`` (that in whose stretch it begins,
    null if it has no words or its source no quota) and ``taken``: the words that the mix takes of it, repeats counted.

    Null and empty texts have size 0 and give nothing. Only one row for each source comes to
    the driver. The order depends on ids and the seed alone, so reruns agree; rows with the
    same id and size may stand in either order. ``settings`` are those of ``plan_mix``.
    """
    spark = docs.sparkSession
    shuffled = F.xxhash64("doc_id", F.lit(seed))
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
                        shuffled.alias("rank"), F.pmod(shuffled, F.lit(BUCKETS)).alias("bucket"))
    sized = materialize(sized, work_path(spark, "mix_sizes"))
    buckets = sized.groupBy("source", "bucket").agg(F.sum("size").alias("bucket_size"))
    plan = plan_mix(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")).toPandas(), seed=seed, **settings)
    part = pa.struct([("shard", pa.int32()), ("begin", pa.int64()), ("end", pa.int64()), ("times", pa.int32())])
    plan = spark.createDataFrame(pa.table({
        "planned": pa.array([s if isinstance(s, str) else None for s in plan["source"]], pa.string()),
        "source_size": pa.array(plan["source_size"], pa.int64()), "target": pa.array(plan["target"], pa.float64()),
        "parts": pa.array([[dict(zip(("shard", "begin", "end", "times"), p)) for p in parts] for parts in plan["parts"]], pa.list_(part))}))
    before = F.sum("bucket_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("bucket_size")
    offsets = (buckets.select(F.col("source").alias("planned_source"), F.col("bucket").alias("planned_bucket"), before.alias("offset"))
               .join(plan, F.col("planned_source").eqNullSafe(F.col("planned"))).drop("planned"))
    inside = Window.partitionBy("source", "bucket").orderBy("rank", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = (sized.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
              .join(offsets, F.col("source").eqNullSafe(F.col("planned_source")) & (F.col("bucket") == F.col("planned_bucket")))
              .withColumn("place", F.col("offset") + F.col("inside")))
    taken = F.expr("aggregate(parts, 0L, (n, p) -> n + p.times * greatest(0L, least(place + size, p.end) - greatest(place, p.begin)))")
    shard = F.expr("if(size = 0, null, get(filter(parts, p -> p.begin <= place and place < p.end), 0).shard)")
    return placed.select("doc_id", "source", "size", "source_size", "target", "place", shard.alias("shard"), taken.alias("taken"))


def take_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """The rows of ``docs`` that a mix takes, one for each time that it takes them.

    A document taken in part keeps its first words, with the white space between them; only
    those at the ends of a shard's run of blocks are. Rows that share an id are taken alike.
    """
    taken = mix.where("taken > 0").groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max(F.struct("taken", "size")).alias("mixed"))
    text = F.col("doc").getField("text")
    words = F.regexp_extract_all(text, F.lit(r"([\x20\x09-\x0D]*[^\x20\x09-\x0D]+)"), F.lit(1))
    times = F.expr("sequence(0L, (mixed.taken - 1) div mixed.size)")
    rows = (docs.select(F.struct("*").alias("doc")).join(taken, F.col("doc").getField("doc_id").eqNullSafe(F.col("mixed_id")))
            .withColumn("pass", F.explode(times)).withColumn("left", F.expr("mixed.taken - pass * mixed.size")))
    cut = F.when(F.col("left") >= F.col("mixed.size"), text).otherwise(F.array_join(F.slice(words, F.lit(1), F.col("left").cast("int")), ""))
    return rows.select(*[(cut if name == "text" else F.col("doc").getField(name)).alias(name) for name in docs.columns])
