"""Stored bars: the current version of each bar, and the clean series indicators run on.

A key ``(symbol, ts)`` may land several times (a file landed twice, or a later monthly
extract revising a session). The current bar is the row with the latest ``ingested_at``,
then the greatest ``source_file``.

The de-duplication groups by ``(symbol, week, ts)`` after hash-partitioning on
``(symbol, week)``. That partitioning is exactly what row numbering needs next
(see ``operators.blocks.number_rows``), so the numbering join and its window reuse it
instead of shuffling the bars again, and a symbol holding a large share of all rows is
still spread over many tasks: its rows differ in week. A week has some hundred thousand bars at most,
and there are far fewer weeks than bars even where a bar is a day.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.config import BAR_COLUMNS
from tickwise.functions.columns import finite

BUCKET = "_bucket"
#: A task sorts about this many stored bars at most, some 200 MB.
TASK_ROWS = 1_000_000


def week_bucket(ts: str = "ts"):
    return F.date_trunc("week", F.col(ts))


def current_bars(bars: DataFrame) -> DataFrame:
    """One row per ``(symbol, ts)``: the latest landing. Keeps every stored column plus the
    week used for partitioning."""
    value_cols = [c for c in bars.columns if c not in ("symbol", "ts")]
    tasks = bars.count() // TASK_ROWS
    usual = int(bars.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # With a number given, adaptive execution doesn't merge tasks: it goes by compressed bytes, of which millions of bars have few.
    keyed = bars.withColumn(BUCKET, week_bucket()).repartition(*([max(tasks, usual)] if tasks else []), "symbol", BUCKET)
    picked = keyed.groupBy("symbol", BUCKET, "ts").agg(
        F.max_by(F.struct(*value_cols), F.struct("ingested_at", "source_file")).alias("_r")
    )
    return picked.select("symbol", "ts", *[F.col("_r")[c].alias(c) for c in value_cols], BUCKET)


def usable():
    """Whether a bar is usable for indicators: finite open, high, low and close, and a volume."""
    return finite("open") & finite("high") & finite("low") & finite("close") & F.col("volume").isNotNull()


def kept_series(current: DataFrame) -> DataFrame:
    """Bars usable for indicators."""
    return current.filter(usable())


def series(bars: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Current bars kept for indicators (not yet numbered). With ``columns``, they have no other values, and no others are shuffled: whether
    a bar is usable is seen before the current bars are chosen."""
    if columns is None:
        return kept_series(current_bars(bars))
    narrow = bars.select("symbol", "ts", "source_file", "ingested_at", *columns, F.coalesce(usable(), F.lit(False)).alias("_usable"))
    return current_bars(narrow).filter("_usable").select("symbol", "ts", *columns, BUCKET)


def bar_schema_ddl() -> str:
    return ", ".join(f"{n} {t}" for n, t in BAR_COLUMNS)
