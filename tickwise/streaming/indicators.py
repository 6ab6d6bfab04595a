"""Streaming upkeep of RSI-14 and extrema labels as bars land.

State lives in two logs under one folder:

* ``bars``    - each batch's latest landing per ``(symbol, ts)``; read back, the newest
                landing per key is the current bar, exactly as in the batch series.
* ``results`` - each batch's recomputed rows. Per key the row of the latest batch wins;
                a key whose current bar left the clean series gets a tombstone row.

A batch that changes keys of a symbol from time ``m`` on only moves indicator values
near ``m``: RSI-14 looks 15 bars back and the extrema label 5 bars either way. So the
batch recomputes the symbol from ``HALO`` kept bars before ``m`` and re-emits rows from
5 bars before ``m`` on, using the same batch operators as the ``rsi`` and
``label_extrema`` jobs. The halo is wider than either look-back, so every re-emitted row
is computed with its whole window (or from the true start of the series, when the
symbol has fewer earlier bars), and matches the batch result exactly.

Only the symbols a batch touches are read back from the bar log, and only their rows
from the halo on; no symbol's history is held in the state store or in one task.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.operators import bank as bank_ops
from tickwise.operators import labels as lab
from tickwise.sources.bars import kept_series
from tickwise.streaming.tables import BASE_BATCH, BATCH, read_log, write_batch

BAR_SCHEMA = ("symbol STRING, ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
              "adjusted_close DOUBLE, volume BIGINT, dividend_amount DOUBLE, split_coefficient DOUBLE, "
              "source_file STRING, ingested_at TIMESTAMP")

RESULT_SCHEMA = "symbol STRING, ts TIMESTAMP_NTZ, close DOUBLE, rsi_14 DOUBLE, label INT, _dead BOOLEAN"

# Kept bars read before the first changed bar of a symbol. RSI-14 needs 15 earlier bars
# and switches form at position 14, the extrema label needs 5; 40 covers both with room.
HALO = 40
# Rows before the first changed bar whose values can change: the extrema label's look-ahead.
REEMIT = 5


def latest_landing(bars: DataFrame) -> DataFrame:
    """One row per ``(symbol, ts)``: the latest ``ingested_at``, then greatest ``source_file``."""
    value_cols = [c for c in bars.columns if c not in ("symbol", "ts")]
    rank = F.struct("ingested_at", "source_file")
    chosen = bars.groupBy("symbol", "ts").agg(F.max_by(F.struct(*value_cols), rank).alias("_v"))
    return chosen.select("symbol", "ts", *[F.col("_v")[c].alias(c) for c in value_cols])


def start_state(spark: SparkSession, root: str) -> None:
    """Create both logs empty, so that the first batch reads them like any later one."""
    write_batch(spark.createDataFrame([], BAR_SCHEMA), os.path.join(root, "bars"), BASE_BATCH)
    write_batch(spark.createDataFrame([], RESULT_SCHEMA), os.path.join(root, "results"), BASE_BATCH)


def recompute(current: DataFrame, changed: DataFrame) -> DataFrame:
    """Rows to (re)emit for the symbols in ``changed`` (``symbol, ts`` keys of one batch),
    given ``current``: the current bars of those symbols after the batch."""
    kept = kept_series(current)
    first = changed.groupBy("symbol").agg(F.min("ts").alias("_m"))
    # The HALO kept bars just before each symbol's first change. The row-number filter is
    # planned as a window group limit, so each task ships at most HALO rows per symbol.
    before = kept.join(first, "symbol").filter(F.col("ts") < F.col("_m"))
    recent = Window.partitionBy("symbol").orderBy(F.desc("ts"))
    ranked = before.select("symbol", "ts", F.row_number().over(recent).alias("_k")).filter(F.col("_k") <= HALO)
    bounds = ranked.groupBy("symbol").agg(
        F.min("ts").alias("_read"),
        F.min(F.when(F.col("_k") <= REEMIT, F.col("ts"))).alias("_emit"))
    ranges = first.join(bounds, "symbol", "left").select(
        "symbol", F.coalesce("_read", "_m").alias("_read"), F.coalesce("_emit", "_m").alias("_emit"))
    part = kept.join(ranges, "symbol").filter(F.col("ts") >= F.col("_read")).drop("_read", "_emit")
    part = part.persist()
    rsi = bank_ops.family_query(part, "rsi", periods=(14,))
    labels = lab.label_extrema(part)
    rows = (labels.join(rsi, ["symbol", "ts"]).join(ranges, "symbol")
            .filter(F.col("ts") >= F.col("_emit"))
            .select("symbol", "ts", "close", "rsi_14", "label", F.lit(False).alias("_dead")))
    # Keys of this batch that are no longer kept bars: remove any earlier result for them.
    dead = (changed.select("symbol", "ts").distinct()
            .join(kept.select("symbol", "ts"), ["symbol", "ts"], "left_anti")
            .select("symbol", "ts", F.lit(None).cast("double").alias("close"),
                    F.lit(None).cast("double").alias("rsi_14"), F.lit(None).cast("int").alias("label"),
                    F.lit(True).alias("_dead")))
    return rows.unionByName(dead), part


def update_batch(root: str):
    """The ``foreachBatch`` function: log the batch's bars, then recompute what they move."""
    bars_root, results_root = os.path.join(root, "bars"), os.path.join(root, "results")

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch(latest_landing(batch.select(*[c.split(" ")[0] for c in BAR_SCHEMA.split(", ")])),
                    bars_root, batch_id)
        changed = read_log(spark, bars_root, BAR_SCHEMA).filter(F.col(BATCH) == batch_id).select("symbol", "ts")
        touched = changed.select("symbol").distinct()
        log = read_log(spark, bars_root, BAR_SCHEMA).filter(F.col(BATCH) <= batch_id).drop(BATCH)
        current = latest_landing(log.join(touched, "symbol", "left_semi"))
        rows, part = recompute(current, changed)
        write_batch(rows, results_root, batch_id)
        part.unpersist()

    return run


def start_updates(bars: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from a streaming frame of bars; progress is checkpointed at
    ``checkpoint`` and a restart with the same folders resumes after the last batch."""
    writer = bars.writeStream.foreachBatch(update_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def indicator_table(spark: SparkSession, root: str) -> DataFrame:
    """Current RSI-14 and extrema label of every kept bar: per key, the latest batch's row."""
    log = read_log(spark, os.path.join(root, "results"), RESULT_SCHEMA)
    value_cols = ["close", "rsi_14", "label", "_dead"]
    latest = log.groupBy("symbol", "ts").agg(F.max_by(F.struct(*value_cols), F.col(BATCH)).alias("_v"))
    return latest.filter(~F.col("_v._dead")).select("symbol", "ts", *[F.col("_v")[c].alias(c) for c in value_cols[:3]])
