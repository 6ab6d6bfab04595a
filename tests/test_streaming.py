"""Streaming jobs: the table a stream leaves equals the batch result, whatever the batch
boundaries, after a stop and restart, and when a batch is replayed."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq

from table_rows import assert_same_rows
from tickwise.plans import bar_jobs
from tickwise.streaming import indicators as live


def land_in_pieces(table_path: str, order_col: str, pieces: int, out: str) -> list[str]:
    """Cut a stored table into ``pieces`` files by ``order_col`` (as successive landings) and
    return their paths in landing order."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    size = -(-table.num_rows // pieces)
    paths = []
    for i in range(pieces):
        path = os.path.join(out, f"landing-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def run_in_two_phases(spark, paths, schema, start, state, name):
    """Stream the first half of the files, stop, then restart on the same folders with the
    rest landed as well."""
    landing = tempfile.mkdtemp(prefix=f"{name}-landing-")
    progress = os.path.join(state, "_progress")
    half = len(paths) // 2
    for i, p in enumerate(paths):
        if i == half:
            stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(landing)
            start(stream, state, progress).awaitTermination()
        os.link(p, os.path.join(landing, os.path.basename(p)))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(landing, os.path.basename(p)), (mtime, mtime))
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 2).parquet(landing)
    start(stream, state, progress).awaitTermination()


def batch_indicators(spark, root):
    rsi = bar_jobs.rsi(spark, root).select("symbol", "ts", "rsi_14")
    return bar_jobs.label_extrema(spark, root).join(rsi, ["symbol", "ts"]).select(
        "symbol", "ts", "close", "rsi_14", "label")


def test_indicators_survive_restart_and_match_batch(spark, odd):
    pieces = tempfile.mkdtemp(prefix="bars-pieces-")
    paths = land_in_pieces(os.path.join(odd, "bars.parquet"), "ingested_at", 6, pieces)
    state = tempfile.mkdtemp(prefix="live-state-")
    live.start_state(spark, state)
    run_in_two_phases(spark, paths, live.BAR_SCHEMA, live.start_updates, state, "bars")
    assert_same_rows(live.indicator_table(spark, state), batch_indicators(spark, odd), key_cols=2)


def test_replayed_batch_changes_nothing(spark, small):
    state = tempfile.mkdtemp(prefix="live-replay-")
    live.start_state(spark, state)
    bars = spark.read.parquet(os.path.join(small, "bars.parquet"))
    step = live.update_batch(state)
    step(bars, 0)
    first = live.indicator_table(spark, state).collect()
    step(bars, 0)
    assert sorted(live.indicator_table(spark, state).collect()) == sorted(first)
    assert_same_rows(live.indicator_table(spark, state), batch_indicators(spark, small), key_cols=2)
