"""Labels and supervised rows: extrema, moving-mean crossings, forward trend, lag rows.

All run over blocked rows (``operators.blocks``) with the look-back and look-ahead each
label needs, so a long series is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.config import BUY, DEFAULT_BLOCK_ROWS, HOLD, SELL
from tickwise.functions.columns import div
from tickwise.operators.blocks import HOME, block_window, number_rows, with_blocks


def extrema_label_expr(window: int = 11, close: str = "close"):
    """SELL when the close is above every earlier close in the centred window and at least
    every later one (so a repeated peak labels its first bar only), BUY for the mirror
    case, else HOLD; NULL where the window does not fit in the series."""
    before, after = (window - 1) // 2, window // 2
    w = block_window()
    c = F.col(close)
    prev_max = F.max(c).over(w.rowsBetween(-before, -1))
    prev_min = F.min(c).over(w.rowsBetween(-before, -1))
    next_max = F.max(c).over(w.rowsBetween(1, after))
    next_min = F.min(c).over(w.rowsBetween(1, after))
    full = F.count(c).over(w.rowsBetween(-before, after)) == window
    label = (F.when((c > prev_max) & (c >= next_max), F.lit(SELL))
             .when((c < prev_min) & (c <= next_min), F.lit(BUY))
             .otherwise(F.lit(HOLD)))
    return F.when(full, label).cast("int")


def crossover_label_expr(short: int = 30, long: int = 90, close: str = "close"):
    """Crossings of the short and long partial moving means: BUY (1) when the difference
    turns from >= 0 to < 0 (the downward crossing), SELL (0) when it turns from <= 0 to
    > 0, else HOLD, including the first row. Equal closes have a difference of exactly 0,
    whatever their means are rounded to."""
    w = block_window()
    c = F.col(close)
    short_frame, long_frame = w.rowsBetween(-(short - 1), 0), w.rowsBetween(-(long - 1), 0)
    flat = F.min(c).over(long_frame) == F.max(c).over(long_frame)
    return F.when(flat, F.lit(0.0)).otherwise(F.avg(c).over(short_frame) - F.avg(c).over(long_frame))


def label_extrema(series: DataFrame, window: int = 11, block_rows: int = DEFAULT_BLOCK_ROWS,
                  keep=("symbol", "ts", "close")) -> DataFrame:
    """Extrema label of each bar of a clean series (not yet numbered)."""
    rows = with_blocks(number_rows(series), (window - 1) // 2, window // 2, block_rows)
    out = rows.select(*keep, HOME, extrema_label_expr(window).alias("label"))
    return out.filter(F.col(HOME)).drop(HOME)


def label_crossover(series: DataFrame, short: int = 30, long: int = 90,
                    block_rows: int = DEFAULT_BLOCK_ROWS, keep=("symbol", "ts")) -> DataFrame:
    rows = with_blocks(number_rows(series), long, 0, block_rows)
    step = rows.select(*keep, "t", "blk", HOME, crossover_label_expr(short, long).alias("_x"))
    px = F.lag("_x", 1).over(block_window())
    x = F.col("_x")
    label = (F.when(px.isNotNull() & (px >= 0) & (x < 0), F.lit(BUY))
             .when(px.isNotNull() & (px <= 0) & (x > 0), F.lit(SELL))
             .otherwise(F.lit(HOLD))).cast("int")
    out = step.select(*keep, HOME, label.alias("label"))
    return out.filter(F.col(HOME)).drop(HOME)


def label_trend(series: DataFrame, horizon: int = 20, threshold: float = 0.0001,
                block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """UP (0) when the mean close of the next ``horizon`` bars (this one included) is above
    the close by more than ``threshold`` relative, DOWN (1) when below, else STATIONARY (2)."""
    rows = with_blocks(number_rows(series), 0, horizon - 1, block_rows)
    w = block_window().rowsBetween(0, horizon - 1)
    c = F.col("close")
    f = F.when(F.count(c).over(w) == horizon, F.avg(c).over(w))
    r = div(f, c) - F.lit(1.0)
    label = (F.when(r > threshold, F.lit(0)).when(r < -threshold, F.lit(1))
             .when(r.isNotNull(), F.lit(2))).cast("int")
    out = rows.select("symbol", "ts", HOME, label.alias("label"))
    return out.filter(F.col(HOME)).drop(HOME)


def lag_features(series: DataFrame, steps: int = 20, columns=("open", "high", "low", "close", "volume"),
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One array per bar of the last ``steps`` bars' columns, oldest first:
    element ``len(columns)*j + c`` is column c of row ``t - steps + 1 + j``."""
    rows = with_blocks(number_rows(series), steps - 1, 0, block_rows)
    w = block_window().rowsBetween(-(steps - 1), 0)
    vec = F.array(*[F.col(c).cast("double") for c in columns])
    flat = F.flatten(F.collect_list(vec).over(w))
    out = rows.select("symbol", "ts", "t", HOME, flat.alias("col_t"))
    return out.filter(F.col(HOME) & (F.col("t") >= steps - 1)).select("symbol", "ts", "col_t")


def label_numbered(rows: DataFrame, strategy_col: str | None = None, window: int = 11,
                   short: int = 30, long: int = 90, block_rows: int = DEFAULT_BLOCK_ROWS,
                   keep=None) -> DataFrame:
    """Label rows already cleaned (numbered afresh here) by each symbol's strategy.

    ``strategy_col`` names a column holding ``'30_90_ma'`` for crossover labels; other
    values (or no column) use extrema labels. Adds ``labels`` (INT, nullable)."""
    keep = list(rows.columns if keep is None else keep)
    lookback = max((window - 1) // 2, long)
    blocked = with_blocks(number_rows(rows), lookback, window // 2, block_rows)
    ext = extrema_label_expr(window)
    step = blocked.select(*keep, "t", "blk", HOME, ext.alias("_ext"),
                          crossover_label_expr(short, long).alias("_x"),
                          *([] if strategy_col is None or strategy_col in keep else [strategy_col]))
    px = F.lag("_x", 1).over(block_window())
    x = F.col("_x")
    cross = (F.when(px.isNotNull() & (px >= 0) & (x < 0), F.lit(BUY))
             .when(px.isNotNull() & (px <= 0) & (x > 0), F.lit(SELL))
             .otherwise(F.lit(HOLD))).cast("int")
    if strategy_col is None:
        label = F.col("_ext")
    else:
        label = F.when(F.col(strategy_col) == "30_90_ma", cross).otherwise(F.col("_ext"))
    out = step.select(*keep, HOME, label.alias("labels"))
    return out.filter(F.col(HOME)).drop(HOME)
