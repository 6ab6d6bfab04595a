"""Tables that outlive a run: staged results, and bucketed tables that are updated in place.

Both lie under the shared work folder. A result counts as stored once a row in an index names its folder. The
index row is written last and in one file, so a run that was cut off leaves nothing that others would read,
and no run removes or changes a file of another.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.session import COMPACT, checkpoint_dir, materialize, work_path

#: A bucket of a new table holds about this many rows.
BUCKET_ROWS = 2_000_000
#: Raise this when a job makes something else of the same inputs, so that results of older code are not read.
EDITION = 1


def store_path(spark: SparkSession, *names: str) -> str:
    """A folder under the shared work folder that is the same in every run."""
    return os.path.join(checkpoint_dir(spark), "tickwise", "stored", *names)


def read_if_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def append_row(spark: SparkSession, path: str, schema: str, *rows: tuple) -> None:
    """Append ``rows`` to a small table as one file: readers see all of them or none."""
    spark.createDataFrame(list(rows), schema).coalesce(1).write.mode("append").parquet(path)


def source_version(spark: SparkSession, root: str, *tables: str) -> str:
    """A digest of the names, sizes and times of the files behind stored tables. It changes when a file does; no file is opened."""
    paths = [os.path.join(root, f"{name}.parquet") for name in tables]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    code = F.xxhash64("path", "length", F.unix_micros("modificationTime"))
    count, mixed = files.agg(F.count("*"), F.coalesce(F.bit_xor(code), F.lit(0))).first()
    return f"{count:x}-{mixed & (1 << 64) - 1:016x}"


def staged(spark: SparkSession, name: str, version: str, build: Callable[[], DataFrame], partitions: Iterable[str] = ()) -> DataFrame:
    """The table ``name`` made from inputs of ``version``: read back if a run has stored it, else built, written (in folders by
    ``partitions``) and indexed."""
    folder = store_path(spark, "staged", name, f"edition{EDITION}")
    index = os.path.join(folder, "index")
    known = read_if_stored(spark, index)
    found = known and known.where(F.col("version") == version).agg(F.max_by("path", "stored_at")).first()[0]
    table = found and read_if_stored(spark, found)
    if table:
        return table
    path = os.path.join(folder, uuid.uuid4().hex)
    build().write.partitionBy(*partitions).options(**COMPACT).parquet(path)
    append_row(spark, index, "version string, path string, stored_at double", (version, path, float(_now(spark))))
    return spark.read.parquet(path)


def _now(spark: SparkSession) -> float:
    return spark.range(1).select(F.unix_micros(F.current_timestamp()) / 1e6).first()[0]


class BucketTable:
    """A stored table in buckets, of which an update rewrites only those it touches.

    A version of the table is a list of its buckets and their folders. An update writes the new content of some buckets
    to a folder of its own and then appends the next version's list; the other buckets keep their files. One run may update a table at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _buckets(self) -> tuple[int, dict[str, str]]:
        versions = read_if_stored(self.spark, os.path.join(self.path, "versions"))
        if versions is None:
            return 0, {}
        newest = versions.agg(F.max("version")).first()[0]
        return newest, {r.bucket: r.folder for r in versions.where((F.col("version") == newest) & F.col("bucket").isNotNull()).collect()}

    def folders(self) -> dict[str, str]:
        """The folder of each bucket that has rows."""
        return self._buckets()[1]

    def read(self, buckets: Iterable[str] | None = None) -> DataFrame | None:
        """The rows, with their ``bucket``, of some buckets or of all; None if there are none."""
        folders = self.folders()
        chosen = folders if buckets is None else {b: folders[b] for b in buckets if b in folders}
        paths = [os.path.join(self.path, "data", folder, f"bucket={bucket}") for bucket, folder in chosen.items()]
        return self.spark.read.option("basePath", os.path.join(self.path, "data")).parquet(*paths).drop("change") if paths else None

    def replace(self, rows: DataFrame, buckets: Iterable[str] | None = None) -> None:
        """Make ``rows``, which have a text column ``bucket``, the content of ``buckets`` (by default, of all that they name)."""
        version, folders = self._buckets()
        change = f"change={uuid.uuid4().hex}x"
        folder = os.path.join(self.path, "data", change)
        rows.repartition("bucket").write.partitionBy("bucket").parquet(folder)
        written = read_if_stored(self.spark, folder)
        names = [] if written is None else [r.bucket for r in written.select("bucket").distinct().collect()]
        folders = {b: f for b, f in folders.items() if b not in set(buckets or ())} | {b: change for b in names}
        append_row(self.spark, os.path.join(self.path, "versions"), "version long, bucket string, folder string",
                   (version + 1, None, None), *[(version + 1, b, f) for b, f in sorted(folders.items())])

    def bucket_count(self, rows: DataFrame) -> int:
        """How many buckets rows are dealt over: set by the size of the first rows, then kept."""
        sizes = os.path.join(self.path, "bucket_count")
        known = read_if_stored(self.spark, sizes)
        if known is None:
            count = rows.count()
            if not count:
                return 1
            append_row(self.spark, sizes, "buckets long", (1 + count // BUCKET_ROWS,))
            known = self.spark.read.parquet(sizes)
        return known.agg(F.max("buckets")).first()[0]


def merge_rows(table: BucketTable, incoming: DataFrame, key: list[str], rank: list[str], bucket: Callable[[int], Column]) -> DataFrame:
    """Merge ``incoming`` into ``table``: per ``key`` the row that is greatest by ``rank`` stays. Return the whole table.

    ``bucket`` names a row's bucket, given about how many there should be. Buckets without a new or
    greater row keep their files, so a second merge of the same rows writes nothing.
    """
    order = F.struct(*rank)
    newest = incoming.groupBy(*key).agg(F.max_by(F.struct(*[c for c in incoming.columns if c not in key]), order).alias("_row")).select(*key, "_row.*")
    newest = newest.withColumn("bucket", bucket(table.bucket_count(incoming)))
    stored = table.read()
    if stored is None:
        table.replace(newest)
    else:
        before = stored.select(*key, "bucket", order.alias("_before"))
        greater = F.col("_before").isNull() | (order > F.col("_before"))
        changes = materialize(newest.join(before, [*key, "bucket"], "left").where(greater).drop("_before"), work_path(table.spark, "changed_rows"))
        touched = [r.bucket for r in changes.select("bucket").distinct().collect()]
        if touched:
            _rewrite(table, changes, touched, key)
    merged = table.read()
    return newest if merged is None else merged


def replace_groups(table: BucketTable, rows: DataFrame, group: str) -> DataFrame:
    """Make ``rows`` the stored rows of every ``group`` that occurs in them, and return the whole table. Groups that
    already have these rows are left alone, and so are the files of buckets without any other."""
    named = rows.withColumn("bucket", F.concat(F.lit("b"), F.pmod(F.xxhash64(group), F.lit(table.bucket_count(rows))).cast("string")))
    stored = table.read()
    if stored is None:
        table.replace(named)
    else:
        def content(of: DataFrame) -> DataFrame:
            code = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
            return of.groupBy(group, "bucket").agg(F.count("*").alias("n"), code.alias("code"))

        changed = materialize(content(named).join(content(stored), [group, "bucket", "n", "code"], "left_anti").select(group, "bucket"),
                              work_path(table.spark, "changed_groups"))
        touched = [r.bucket for r in changed.select("bucket").distinct().collect()]
        if touched:
            _rewrite(table, named.join(changed, [group, "bucket"], "left_semi"), touched, [group], changed)
    merged = table.read()
    return named if merged is None else merged


def _rewrite(table: BucketTable, rows: DataFrame, buckets: list[str], key: list[str], replaced: DataFrame | None = None) -> None:
    """Write ``buckets`` anew with ``rows``, and with what they had under other keys."""
    rest = table.read(buckets)
    if rest is not None:
        rows = rest.join(rows if replaced is None else replaced, [*key, "bucket"], "left_anti").select(rows.columns).unionByName(rows)
    table.replace(rows, buckets)
