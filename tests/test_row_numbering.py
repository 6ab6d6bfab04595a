"""Numbering rows reads and shuffles them once, and joins nothing on the symbol alone."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest

from tickwise.operators.blocks import number_rows
from tickwise.operators.dataset import with_positions
from tickwise.session import read_table
from tickwise.sources.bars import BUCKET, current_bars, series
from tickwise.streaming import ingest

BAR = "symbol string, ts timestamp_ntz, open double, high double, low double, close double, adjusted_close double, volume long, dividend_amount double, split_coefficient double, source_file string, ingested_at timestamp"


@pytest.fixture
def bars(spark, tmp_path):
    """Made-up bars: 7 of A and 3 of B, each landed twice."""
    start = datetime(2024, 1, 1)
    rows = [(symbol, start + timedelta(minutes=25 * i), 1.0, 2.0, 1.0, 1.5 + i, 1.0, 10, 0.0, 1.0, f"file{landing}", start + timedelta(days=landing))
            for symbol, n in (("A", 7), ("B", 3)) for i in range(n) for landing in (1, 2)]
    spark.createDataFrame(rows, BAR).write.parquet(f"{tmp_path}/bars.parquet")
    return read_table(spark, str(tmp_path), "bars")


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def test_numbering_scans_the_bars_once(bars):
    assert final_plan(number_rows(series(bars, ["close"]))).count("FileScan") == 1


def test_positions_need_one_join(bars):
    found = with_positions(current_bars(bars))
    assert final_plan(found).count("Join ") == 1
    assert sorted((r.symbol, r.p, r.n_rows) for r in found.collect()) == [("A", i, 7) for i in range(7)] + [("B", i, 3) for i in range(3)]


def test_daily_bars_need_few_counts(spark):
    """Made-up bars: one a day for ten weeks."""
    rows = [("A", datetime(2024, 1, 1) + timedelta(days=i), 1.0, 2.0, 1.0, 1.5 + i, 1.0, 10, 0.0, 1.0, "file", datetime(2025, 1, 1)) for i in range(70)]
    kept = series(spark.createDataFrame(rows, BAR), ["close"])
    assert kept.select("symbol", BUCKET).distinct().count() == 10
    assert [r.close for r in number_rows(kept).orderBy("t").collect()] == [1.5 + i for i in range(70)]


def test_stored_bars_are_chosen_when_the_table_is_read(spark, bars, tmp_path):
    ingest.start_bar_table(bars, str(tmp_path / "state"))
    assert spark.read.parquet(os.path.join(tmp_path, "state", "bars")).count() == 20
    table = ingest.bar_table(spark, str(tmp_path / "state"))
    assert table.count() == 10 and {r.file_name for r in table.collect()} == {"file2"}
