"""What keeps single tasks and single processes small as tables grow."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tickwise.operators import profile, smoothing
from tickwise.operators.bank import BarBlocks
from tickwise.operators.dataset import join_narrow
from tickwise.plans.stream_jobs import stream_table
from tickwise.sources import bars


def test_wide_rows_are_not_gathered_for_a_join(spark):
    keys = spark.range(50).select(F.lit("A").alias("symbol"), F.timestamp_seconds("id").alias("ts"))
    joined = join_narrow(keys.withColumn("rsi", F.array_repeat(F.lit(1.0), 21)), keys.withColumn("labels", F.lit(2)))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" not in plan and "ShuffledHashJoin" in plan and joined.count() == 50


def test_small_landings_share_a_batch(spark, tmp_path):
    spark.range(40).repartition(5).write.parquet(str(tmp_path / "lines.parquet"))
    sizes = []
    stream = stream_table(spark, str(tmp_path), "lines", "id long").writeStream.foreachBatch(lambda rows, _: sizes.append(rows.count()))
    stream.option("checkpointLocation", str(tmp_path / "progress")).trigger(availableNow=True).start().awaitTermination()
    assert sizes == [40]


def test_tasks_grow_in_number_with_the_bars(spark, monkeypatch):
    monkeypatch.setattr(bars, "TASK_ROWS", 10)
    day = dt.datetime(2020, 1, 1)
    rows = [("A", day + dt.timedelta(days=i), 1.0, "f", day) for i in range(200)]
    table = spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double, source_file string, ingested_at timestamp")
    current = bars.current_bars(table)
    assert current.rdd.getNumPartitions() == 20 and current.count() == 200


def test_percentiles_are_exact_without_all_values_in_one_task(spark):
    def value(i):
        """Many equal values, a long tail, and some that are missing."""
        return None if i % 11 == 0 else float("nan") if i % 13 == 0 else float(i % 7) if i % 3 else i**3 / 1e6

    rows = [(None if i % 4 == 0 else "few" if i % 50 == 1 else "many", value(i), float(i * 7919 % 90_001)) for i in range(90_000)]
    table = spark.createDataFrame(pd.DataFrame(rows, columns=["split", "a", "b"]).astype({"split": object}), "split string, a double, b double").repartition(9)
    table = table.withColumn("none", F.lit(None).cast("double"))
    found = profile.profile_numeric(table, features=["a", "b", "none"])
    assert "percentile(" not in found._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.split, r.feature): r for r in found.collect()}
    assert len(got) == 9
    for (split, feature), r in got.items():
        known = [x for s, *both in rows if s == split and feature != "none" and (x := both["ab".index(feature)]) is not None and x == x]
        assert r["count"] == len(known)
        assert (r.deciles, r.median) == (None, None) if not known else np.allclose([*r.deciles, r.median], np.percentile(known, [*range(10, 100, 10), 50]), rtol=1e-12)


def test_package_is_shipped_before_block_starts_are_sought(spark, monkeypatch):
    """The Python workers of a new session can't import the package until it is sent to them."""
    sent = []
    monkeypatch.setattr(smoothing, "ship_package", sent.append)
    bars = spark.range(12).selectExpr("'A' AS symbol", "timestamp_ntz'2024-01-01' + make_dt_interval(id) AS ts", "id AS t", "double(id) AS close")
    starts = BarBlocks(bars, ["ema"], (6,), block_rows=4).find_starts()
    assert sent == [spark] and {r.blk for r in starts.collect()} >= {1, 2}
