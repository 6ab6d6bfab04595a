"""Stored tables: what an update writes, what it leaves alone, and what it returns. Rows are made up for the test."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from tickwise.session import materialize, work_path
from tickwise.sources.stored import BucketTable, merge_rows, replace_groups, source_version, staged


def files(table: BucketTable) -> set[str]:
    rows = table.read()
    return set() if rows is None else {r.f for r in rows.select(F.input_file_name().alias("f")).distinct().collect()}


def frame(spark, rows):
    return spark.createDataFrame(rows, "k string, at int, v int")


def bucket(count):
    return F.concat(F.lit("b"), F.col("k"))


def test_merge_rewrites_only_touched_buckets(spark):
    table = BucketTable(spark, work_path(spark, "merged"))
    merge = lambda rows: {tuple(r)[:3] for r in merge_rows(table, frame(spark, rows), ["k"], ["at", "v"], bucket).select("k", "at", "v").collect()}
    assert merge([("a", 1, 1), ("b", 1, 1), ("b", 2, 0), ("c", 1, 1)]) == {("a", 1, 1), ("b", 2, 0), ("c", 1, 1)}
    first = files(table)
    assert merge([("a", 1, 1), ("b", 1, 9)]) == {("a", 1, 1), ("b", 2, 0), ("c", 1, 1)}
    assert files(table) == first
    assert merge([("b", 3, 0), ("d", 1, 1)]) == {("a", 1, 1), ("b", 3, 0), ("c", 1, 1), ("d", 1, 1)}
    assert len(files(table) & first) == 2 and len(files(table)) == 4
    assert merge([]) == {("a", 1, 1), ("b", 3, 0), ("c", 1, 1), ("d", 1, 1)}


def test_cut_off_update_leaves_the_table_as_it_was(spark):
    table = BucketTable(spark, work_path(spark, "cut"))
    merge_rows(table, frame(spark, [("a", 1, 1)]), ["k"], ["at"], bucket)
    with pytest.raises(Exception, match="stop"):
        table.replace(frame(spark, [("a", 2, 2)]).withColumn("bucket", F.coalesce(F.raise_error(F.lit("stop")).cast("string"), F.lit("ba"))), ["ba"])
    assert [tuple(r)[:3] for r in table.read().select("k", "at", "v").collect()] == [("a", 1, 1)]


def test_groups_are_replaced_whole(spark):
    table = BucketTable(spark, work_path(spark, "groups"))
    content = lambda rows: {tuple(r) for r in replace_groups(table, frame(spark, rows), "k").select("k", "at", "v").collect()}
    assert content([("a", 1, 1), ("a", 2, 1), ("b", 1, None)]) == {("a", 1, 1), ("a", 2, 1), ("b", 1, None)}
    first = files(table)
    assert content([("b", 1, None)]) == {("a", 1, 1), ("a", 2, 1), ("b", 1, None)} and files(table) == first
    assert content([("a", 3, 1), ("c", 1, 1)]) == {("a", 3, 1), ("b", 1, None), ("c", 1, 1)}


def test_empty_table(spark):
    table = BucketTable(spark, work_path(spark, "empty"))
    assert merge_rows(table, frame(spark, []), ["k"], ["at"], bucket).count() == 0
    assert merge_rows(table, frame(spark, [("a", 1, 1)]), ["k"], ["at"], bucket).count() == 1


def test_staged_table_is_built_once_per_version(spark, tmp_path):
    built = []

    def build():
        built.append(1)
        return frame(spark, [("a", len(built), 0)])

    materialize(frame(spark, [("a", 1, 1)]), f"{tmp_path}/bars.parquet")
    version = source_version(spark, str(tmp_path), "bars")
    name = os.path.basename(str(tmp_path))
    assert [staged(spark, name, version, build).first().at for _ in range(2)] == [1, 1]
    frame(spark, [("b", 1, 1)]).write.mode("append").parquet(f"{tmp_path}/bars.parquet")
    changed = source_version(spark, str(tmp_path), "bars")
    assert changed != version and staged(spark, name, changed, build).first().at == 2 and len(built) == 2
