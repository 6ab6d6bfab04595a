"""Streaming jobs over landed files: each runs its stream until every file present has been
processed (``availableNow``), then returns the table the stream maintains.

The stream's state folder is fresh for every call, under the session's shared checkpoint
folder. Long-running deployments call ``start_ingest`` / ``start_updates`` themselves with
a fixed folder and a processing-time trigger; the tests stop and restart them there.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickwise.session import read_table, work_path
from tickwise.streaming import indicators as live
from tickwise.streaming import ingest

# Bytes of files taken per micro-batch. Files are taken in landing order, and the results don't depend on where a batch
# ends. Every batch reads back what it touches, so a batch for each of many small files would read the same bars again and again.
BYTES_PER_BATCH = 4 << 30


def stream_table(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """Stream the files of table ``<root>/<name>.parquet``. A table kept as a folder is
    watched for new files; a table kept as a single file is picked out of ``root`` by name."""
    path = os.path.join(root, f"{name}.parquet")
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BYTES_PER_BATCH)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def stream_ingest_bars(spark: SparkSession, root: str) -> DataFrame:
    """Vendor lines streamed into the bar table: bars upserted per (symbol, ts), bad lines
    quarantined, progress checkpointed."""
    state = work_path(spark, "stream_ingest_bars")
    ingest.start_bar_table(read_table(spark, root, "bars"), state)
    lines = stream_table(spark, root, "vendor_lines", ingest.LINE_SCHEMA)
    ingest.start_ingest(lines, state, os.path.join(state, "_progress")).awaitTermination()
    return ingest.bar_table(spark, state)


def stream_indicators(spark: SparkSession, root: str) -> DataFrame:
    """RSI-14 and extrema labels kept current as bars are streamed in."""
    state = work_path(spark, "stream_indicators")
    live.start_state(spark, state)
    bars = stream_table(spark, root, "bars", live.BAR_SCHEMA)
    live.start_updates(bars, state, os.path.join(state, "_progress")).awaitTermination()
    return live.indicator_table(spark, state)
