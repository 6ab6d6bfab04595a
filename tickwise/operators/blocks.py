"""Row numbering and blocking of per-symbol time series, without a task per symbol.

A window ``partitionBy("symbol").orderBy("ts")`` puts a whole symbol in one task. When
one symbol holds a large share of all rows (an intraday contract beside daily stocks),
that task holds it all, and adaptive execution cannot split a window partition. The
operators here avoid it:

* ``number_rows`` computes each row's 0-based position ``t`` in its symbol from counts
  per (symbol, week), a prefix sum over those small counts, and a ``row_number`` inside
  each (symbol, week). No step partitions the rows by symbol alone.
* ``with_blocks`` cuts each series into blocks of ``block_rows`` positions and copies
  the ``lookback`` rows before a block (and ``lookahead`` rows after it) into the
  block's group as warm-up. Every window then runs over ``partitionBy(symbol, blk)``
  and keeps only the block's own rows (``_home``), which see exactly the frames they
  would see in the unbroken series.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import DEFAULT_BLOCK_ROWS
from tickwise.sources.bars import BUCKET, week_bucket

BLK = "blk"
HOME = "_home"


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def number_rows(df: DataFrame, key="symbol", order: str = "ts", out: str = "t", size: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``key`` ordered by ``order``. With ``size``, add the number of the key's
    rows under that name; like the offsets it comes with the week, as a join on the key alone would sort a whole symbol in one task.

    ``order`` must be unique within a key (it is a bar time after de-duplication). Rows without a key or an order are left out."""
    keys = _keys(key)
    if BUCKET not in df.columns:
        df = df.withColumn(BUCKET, week_bucket(order))
    # The join leaves these rows out anyway. Said here, it holds for both of its sides, which can then share one shuffle of the rows.
    for name in [*keys, BUCKET]:
        df = df.filter(F.col(name).isNotNull())
    counts = df.groupBy(*keys, BUCKET).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    total = [F.sum("_n").over(Window.partitionBy(*keys)).alias(size)] if size else []
    offsets = counts.select(*keys, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"), *total)
    within = Window.partitionBy(*keys, BUCKET).orderBy(order)
    numbered = df.join(offsets, [*keys, BUCKET])
    return numbered.withColumn(out, (F.col("_off") + F.row_number().over(within) - 1).cast("bigint")).drop(
        "_off", BUCKET
    )


def with_blocks(
    df: DataFrame,
    lookback: int,
    lookahead: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    t: str = "t",
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` positions, copying warm-up rows.

    A row at position ``t`` serves every block ``b`` with
    ``b*B - lookback <= t <= (b+1)*B - 1 + lookahead``; it is ``_home`` only in block
    ``t div B``. Group or window by ``(symbol, blk)`` afterwards."""
    b = F.lit(int(block_rows))
    tc = F.col(t)
    first = F.floor(F.greatest(tc - F.lit(int(lookahead)), F.lit(0)) / b)
    last = F.floor((tc + F.lit(int(lookback))) / b)
    home = F.floor(tc / b)
    return (
        df.withColumn("_home_blk", home)
        .withColumn(BLK, F.explode(F.sequence(first, last)))
        .withColumn(HOME, F.col(BLK) == F.col("_home_blk"))
        .drop("_home_blk")
    )


def block_window(key="symbol", t: str = "t"):
    """The window every blocked operator uses: one block of one symbol, in time order."""
    return Window.partitionBy(*_keys(key), BLK).orderBy(t)


def blocked(
    df: DataFrame,
    lookback: int,
    lookahead: int = 0,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    key="symbol",
) -> DataFrame:
    """Number rows and assign blocks in one call."""
    return with_blocks(number_rows(df, key), lookback, lookahead, block_rows)


def home_rows(df: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    out = df.filter(F.col(HOME))
    return out.select(*keep) if keep is not None else out
