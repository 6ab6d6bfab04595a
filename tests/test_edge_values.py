"""Values at the edges of a series: equal prices, symbols without training rows, column types.
The price rows are made up for the test."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tickwise.operators import dataset, labels
from tickwise.operators.block_kernels import bounded_values
from tickwise.plans import bar_jobs, quality_jobs


def test_cci_is_undefined_on_equal_prices():
    price, volume = np.full(60, 10.1), np.full(60, 5.0)
    got = bounded_values(price, price, price, volume, np.arange(60), ["cci"], (6, 14, 26))
    assert all(np.isnan(v).all() for v in got.values()) and got


def test_equal_closes_do_not_cross(spark):
    start = dt.datetime(2020, 1, 1)
    rows = [("FLAT", start + dt.timedelta(days=i), 10.1) for i in range(200)]
    got = labels.label_crossover(spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, close double"))
    assert {r.label for r in got.select("label").distinct().collect()} == {2}


def test_symbols_without_statistics_keep_their_rows(spark):
    rows = spark.createDataFrame([("A", 1.0), ("B", 2.0)], "symbol string, close double")
    joined, scaled = dataset.apply_zscore(rows, dataset.fit_zscore(rows.where("symbol = 'A'"), ["close"]), ["close"])
    assert sorted(map(tuple, joined.select("symbol", *scaled).collect())) == [("A", 0.0), ("B", None)]


def test_volume_changes_are_whole_numbers(spark, small):
    out = bar_jobs.volume_delta(spark, small)
    assert dict(out.dtypes)["volume_delta"] == "bigint" and out.where("volume_delta IS NULL").count() > 0


def test_distinct_closes_are_within_five_percent(spark, small):
    exact = (spark.read.parquet(f"{small}/bars.parquet").where("NOT isnan(close)").groupBy("symbol").agg(F.countDistinct("close").alias("n")))
    near = quality_jobs.approx_profile(spark, small).join(exact, "symbol")
    assert near.where("abs(distinct_close - n) > 0.05 * n").count() == 0


def test_first_bars_are_limited_by_group(spark, small):
    out = bar_jobs.preview_rows(spark, small)
    assert "WindowGroupLimit" in out._jdf.queryExecution().toString()
    assert out.agg(F.min("t"), F.max("t")).first() == (0, 4)
