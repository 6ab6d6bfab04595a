"""Streaming ingestion of landed vendor lines: parse, quarantine, and upsert into bars.

Each micro-batch parses its lines exactly as the batch ingestion does, writes bad lines
to the quarantine log and the batch's best candidate per ``(symbol, ts)`` to the bar log.
The bar table is that log read back with one row per key chosen by the merge order of
``sources.vendor.merge_candidates`` (full layout, landing time, file name, line number).
Because the choice is a maximum over a total order, folding the log batch by batch, all
at once, or with a batch replayed after a restart gives the same table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickwise.sources import vendor
from tickwise.streaming.tables import BASE_BATCH, read_log, write_batch

LINE_SCHEMA = ("file_name STRING, landed_at TIMESTAMP, line_no INT, f_timestamp STRING, f_open STRING, "
               "f_high STRING, f_low STRING, f_close STRING, f_adjusted_close STRING, f_volume STRING, "
               "f_dividend_amount STRING, f_split_coefficient STRING")

CANDIDATE_SCHEMA = ("symbol STRING, ts TIMESTAMP_NTZ, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, "
                    "adjusted_close DOUBLE, volume BIGINT, dividend_amount DOUBLE, split_coefficient DOUBLE, "
                    "source_file STRING, ingested_at TIMESTAMP, _full BOOLEAN, line_no INT")

QUARANTINE_SCHEMA = "file_name STRING, landed_at TIMESTAMP, line_no INT, reason STRING, f_timestamp STRING"

RANK = ("_full", "ingested_at", "source_file", "line_no")


def best_candidates(cands: DataFrame) -> DataFrame:
    """One candidate per ``(symbol, ts)``, keeping the ranking columns so that the result can
    be merged again with later candidates. ``max_by`` combines map-side, so each task
    ships at most one row per key to the shuffle."""
    value_cols = [c for c in cands.columns if c not in ("symbol", "ts")]
    chosen = cands.groupBy("symbol", "ts").agg(F.max_by(F.struct(*value_cols), F.struct(*RANK)).alias("_v"))
    return chosen.select("symbol", "ts", *[F.col("_v")[c].alias(c) for c in value_cols])


def start_bar_table(bars: DataFrame, root: str) -> None:
    """Seed the bar log with the stored bars (as full-layout candidates). Reading the table chooses between them, so it isn't done here too."""
    write_batch(vendor.candidates_from_bars(bars), os.path.join(root, "bars"), BASE_BATCH)
    empty = bars.sparkSession.createDataFrame([], QUARANTINE_SCHEMA)
    write_batch(empty, os.path.join(root, "quarantine"), BASE_BATCH)


def ingest_batch(root: str):
    """The ``foreachBatch`` function: parse one batch of lines and append its rows."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        parsed, bad = vendor.parse_vendor_lines(batch)
        write_batch(bad, os.path.join(root, "quarantine"), batch_id)
        write_batch(best_candidates(vendor.candidates_from_lines(parsed)), os.path.join(root, "bars"), batch_id)
        batch.unpersist()

    return run


def start_ingest(lines: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start the stream from a streaming frame of vendor lines. Progress is checkpointed at
    ``checkpoint``; restarting with the same folders resumes after the last batch."""
    writer = lines.writeStream.foreachBatch(ingest_batch(root)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def bar_table(spark: SparkSession, root: str) -> DataFrame:
    """The upserted bars: one row per ``(symbol, ts)``, with the file and landing time of the
    chosen row."""
    merged = best_candidates(read_log(spark, os.path.join(root, "bars"), CANDIDATE_SCHEMA).drop("batch_id"))
    return merged.select(*vendor.BAR_OUT, F.col("source_file").alias("file_name"),
                         F.col("ingested_at").alias("landed_at"))


def quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_log(spark, os.path.join(root, "quarantine"), QUARANTINE_SCHEMA)
