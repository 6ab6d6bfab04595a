"""Link documents whose word shingles are nearly the same set.

The join is exact and treats sets by their size. In an order with frequent shingles last, two
linked sets must share one of their first few shingles, and two of their first few and one
more. A small set lists all pairs of those (subsets of fixed size, which hardly meet by chance); a
large one, which has too many pairs, goes through the lists of its single shingles. The
boundary is where the expected cost of both is least.

Equal sets are one class from the start. Within a list, sets are first compared with one of
them only; all pairs are looked at just for those that this leaves in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.llm.components import connected_components
from tickwise.llm.tables import id_table
from tickwise.llm.words import find_words, freeing, mix, slices, whole_windows, window_codes
from tickwise.session import materialize, work_path

#: Shingles that are put last in the order: the most frequent ones, found over all documents. The result is the same for any number.
FREQUENT = 1 << 16
#: 64-bit words of a set's parity sketch. Sets differ in at least as many shingles as their sketches in bits.
SKETCH = 8


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and code of each distinct shingle of ``size`` lower-cased words, sorted by both. A
    text with fewer words has its whole sequence as the only one."""
    words = find_words(column, lower=True)
    whole = whole_windows(words, size)
    code, row = window_codes(words.code, size)[whole], words.rows()[whole]
    for n in range(1, size):
        short = np.flatnonzero(words.counts() == n)
        code = np.append(code, window_codes(words.code, n)[words.first[short]] + np.uint64(n) if len(short) else code[:0])
        row = np.append(row, short)
    order = _by_row(row, code)
    row, code = row[order], code[order]
    news = np.append(True, (row[1:] != row[:-1]) | (code[1:] != code[:-1]))[:len(row)]
    return row[news], code[news]


def _by_row(row: np.ndarray, key: np.ndarray) -> np.ndarray:
    order = np.argsort(key, kind="stable")
    small = np.int16 if len(row) and row.max() < 32_767 else np.int64
    return order[np.argsort(row[order].astype(small), kind="stable")]


def shingle_statistics(docs: DataFrame, size: int) -> tuple[np.ndarray, dict[int, int], float]:
    """The most frequent shingles (the most frequent last), the number of sets of each size, and
    how many other sets a shingle that is not frequent meets on average."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, code = shingle_sets(part["text"], size)
                code, n = np.unique(code, return_counts=True)
                sizes, sets = np.unique(np.bincount(row, minlength=part.num_rows), return_counts=True)
                often = n >= 3
                met = np.array([len(n) - often.sum(), (n[~often] - 1).sum()])
                yield pa.RecordBatch.from_pydict({
                    "kind": np.repeat([0, 1, 2], [often.sum(), len(sizes), 2]), "key": np.concatenate((code[often].view(np.int64), sizes, [0, 1])),
                    "n": np.concatenate((n[often], sets, met))})

    found = materialize(docs.mapInArrow(freeing(count), "kind long, key long, n long").groupBy("kind", "key").agg(
        F.sum("n").alias("n"), F.count("*").alias("slices")), work_path(docs.sparkSession, "shingle_statistics"))
    top = found.where("kind = 0").orderBy(F.desc("n"), "key").limit(FREQUENT).select("key").toArrow()["key"].to_numpy()
    rest = {(r.kind, r.key): (r.n, r.slices) for r in found.where("kind > 0").collect()}
    distinct, slices_ = rest.get((2, 0), (1, 1))
    met = rest.get((2, 1), (0, 1))[0] * slices_ / max(distinct, 1)
    return top[::-1].view(np.uint64), {key: n for (kind, key), (n, _) in rest.items() if kind == 1}, met


def prefix_length(n: np.ndarray | int, percent: int, shared: int) -> np.ndarray | int:
    """How many of its first shingles a set of ``n`` must show to share ``shared`` of them with any linked set."""
    return np.minimum(n, n - -(-n * percent // 100) + shared)


def least_shared(n: np.ndarray | int) -> np.ndarray | int:
    """How many first shingles linked sets must share when their lists are of single ones: more
    for large sets, which often share a passage and little else."""
    return 1 + n // 50


def choose_boundary(sizes: dict[int, int], met: float, percent: int) -> int:
    """The largest size at which sets list pairs of shingles: where the rows of all lists, and the sets met in them by chance, are fewest."""
    n = np.array(sorted(s for s in sizes if s), dtype=np.int64)
    if not len(n):
        return 0
    sets, two = np.array([sizes[int(s)] for s in n]), prefix_length(n, percent, 2)
    pairs, singles = sets * two * (two - 1) / 2, sets * prefix_length(n, percent, least_shared(n)) * (1 + met)
    cost = np.append(0, np.cumsum(pairs)) + np.append(np.cumsum(singles[::-1])[::-1], 0)
    return int(np.append(0, n)[np.argmin(cost)])


def _describe(docs: DataFrame, size: int, percent: int, frequent: np.ndarray, boundary: int) -> DataFrame:
    """Per document: set size, a digest of the set, its sketch, and the keys of the lists it stands in."""
    known = np.sort(frequent)
    rank = np.argsort(frequent) + 1

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, code = shingle_sets(part["text"], size)
                rows = part.num_rows
                n = np.bincount(row, minlength=rows)
                begin = np.append(0, np.cumsum(n))
                total = lambda v: np.diff(np.append(np.uint64(0), np.cumsum(v, dtype=np.uint64))[begin])
                bits = np.bincount(row * 64 * SKETCH + (code % np.uint64(64 * SKETCH)).astype(np.int64), minlength=rows * 64 * SKETCH) & 1
                sketch = np.packbits(bits.astype(np.uint8), bitorder="little").view(np.int64)

                place = np.searchsorted(known, code)
                often = np.zeros(len(code), np.int64)
                hit = np.flatnonzero(known[np.minimum(place, len(known) - 1)] == code) if len(known) else place[:0]
                often[hit] = rank[place[hit]]
                moved = np.flatnonzero(np.isin(row, row[hit]))
                inner = moved[np.lexsort((code[moved], often[moved], row[moved]))]
                code[moved] = code[inner]

                keys, owners = [], []
                can_differ = 100 * n >= percent * (n + 1)
                single = np.where(can_differ & (100 * n > percent * boundary), prefix_length(n, percent, least_shared(n)), 0)
                owner = np.repeat(np.arange(rows), single)
                keys.append(code[begin[owner] + np.arange(len(owner)) - np.repeat(np.cumsum(single) - single, single)])
                owners.append(owner)
                double = np.where(can_differ & (n <= boundary), prefix_length(n, percent, 2), 0)
                for i in range(int(double.max(initial=0))):
                    for j in range(i + 1, int(double.max())):
                        owner = np.flatnonzero(double > j)
                        keys.append(mix(code[begin[owner] + i] * np.uint64(3) + code[begin[owner] + j]))
                        owners.append(owner)
                key, owner = np.concatenate(keys), np.concatenate(owners)
                key = key[np.argsort(owner, kind="stable")].view(np.int64)
                ends = np.append(0, np.cumsum(np.bincount(owner, minlength=rows))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part["doc_id"], "n_shingles": n, "digest": total(mix(code)).view(np.int64), "digest2": total(mix(code ^ np.uint64(77))).view(np.int64),
                    "sketch": pa.ListArray.from_arrays(np.arange(0, rows * SKETCH + 1, SKETCH, dtype=np.int32), sketch),
                    "keys": pa.ListArray.from_arrays(ends, key)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(freeing(describe), f"doc_id {kind}, n_shingles long, digest long, digest2 long, sketch array<long>, keys array<long>")


def _enough(a: str, b: str, boundary: int) -> Column:
    """Whether two sets stand in enough lists together (``shared``) to be linked."""
    return F.expr(f"shared >= if(greatest({a}.n, {b}.n) <= {boundary}, 1, 1 + least({a}.n, {b}.n) div 50)")


def _near(a: str, b: str, percent: int) -> Column:
    """Whether sizes and sketches leave it open that two sets are linked."""
    apart = " + ".join(f"bit_count({a}.sketch[{i}] ^ {b}.sketch[{i}])" for i in range(SKETCH))
    return F.expr(f"100 * least({a}.n, {b}.n) >= {percent} * greatest({a}.n, {b}.n) "
                  f"AND {100 + percent} * ({apart}) <= {100 - percent} * ({a}.n + {b}.n)")


def _verify(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are links, by their full sets. Only texts in a pair are read into sets."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                row, code = shingle_sets(part["text"], size)
                ends = np.append(0, np.cumsum(np.bincount(row, minlength=part.num_rows))).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "codes": pa.ListArray.from_arrays(ends, code.view(np.int64))})

    spark = docs.sparkSession
    pairs = materialize(pairs, work_path(spark, "set_pairs"))
    named = id_table(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    kind = docs.schema["doc_id"].dataType.simpleString()
    full = materialize(docs.join(named, "doc_id").select("doc_id", "text").mapInArrow(freeing(sets), f"doc_id {kind}, codes array<long>"), work_path(spark, "full_sets"))
    side = lambda name: full.select(F.col("doc_id").alias(name), F.col("codes").alias(f"{name}_codes"))
    common = F.size(F.array_intersect("a_codes", "b_codes"))
    union = F.size("a_codes") + F.size("b_codes") - common
    return pairs.join(side("a"), "a").join(side("b"), "b").where(100 * common >= percent * union).select("a", "b")


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Per document: ``doc_id``, ``n_shingles`` (distinct shingles of ``size`` words, A-Z lower-cased)
    and ``component_id``, the smallest id reachable over links, itself included.

    Two documents link when their sets' intersection is at least ``percent`` percent of their
    union. Null and wordless texts have no shingle and no link. ``doc_id`` is a unique whole
    number; rows without one keep a null component. Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    spark = docs.sparkSession
    frequent, sizes, met = shingle_statistics(docs, size)
    boundary = choose_boundary(sizes, met, percent)
    described = materialize(_describe(docs, size, percent, frequent, boundary), work_path(spark, "shingle_sets"))
    sets = described.select("doc_id", "n_shingles", "digest", "digest2").where("n_shingles > 0 AND doc_id IS NOT NULL")
    equal = sets.groupBy("n_shingles", "digest", "digest2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = id_table(sets.join(equal, ["n_shingles", "digest", "digest2"]).where("doc_id > first").select("doc_id", "first").distinct())
    originals = described.where("doc_id IS NOT NULL").join(copies, "doc_id", "left_anti")

    entries = originals.select(F.explode("keys").alias("key"), "doc_id")
    lists = entries.groupBy("key").agg(F.min("doc_id").alias("hub"), F.count("*").alias("sets")).where("sets > 1").select("key", "hub")
    shared = materialize(entries.join(lists, "key"), work_path(spark, "shared_lists"))
    info = lambda name: originals.select(F.col("doc_id").alias(name), F.struct("doc_id", F.col("n_shingles").alias("n"), "sketch").alias(f"{name}_set"))
    first = (shared.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b"))
             .groupBy("a", "b").agg(F.count("*").alias("shared")).join(info("a"), "a").join(info("b"), "b")
             .where(_near("a_set", "b_set", percent) & _enough("a_set", "b_set", boundary)).select("a", "b"))
    links = materialize(_verify(first, docs, size, percent), work_path(spark, "set_links"))
    found = connected_components(links)

    placed = shared.join(found, F.col("doc_id") == F.col("node"), "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    open_lists = placed.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    left = materialize(placed.join(open_lists, "key").withColumnRenamed("doc_id", "a").join(info("a"), "a"), work_path(spark, "open_lists"))
    other = left.select("key", F.col("a_set").alias("b_set"), F.col("component").alias("other"))
    rest = (left.join(other, (left["key"] == other["key"]) & (F.col("component") < F.col("other")) & _near("a_set", "b_set", percent))
            .groupBy("a", F.col("b_set.doc_id").alias("b"), F.struct("a_set.n").alias("x"), F.struct("b_set.n").alias("y"))
            .agg(F.count("*").alias("shared")).where(_enough("x", "y", boundary)).select("a", "b"))
    more = _verify(rest, docs, size, percent)
    found = connected_components(links.union(more))

    return (described.select("doc_id", "n_shingles").join(copies, "doc_id", "left").withColumn("first", F.coalesce("first", "doc_id"))
            .join(found, F.col("first") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
