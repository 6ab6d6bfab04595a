"""Additive seasonal decomposition of each symbol's close."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.config import DEFAULT_BLOCK_ROWS
from tickwise.operators.blocks import HOME, block_window, number_rows, with_blocks


def decompose(series: DataFrame, period: int = 60, min_rows: int = 120,
              block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """trend: centred moving mean over period+1 rows with half weight on both ends;
    seasonal: mean detrended value per phase (t mod period), centred on zero; resid: the
    rest. Symbols with fewer than ``min_rows`` rows are left out."""
    half = period // 2
    numbered = number_rows(series)
    sizes = numbered.groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    numbered = numbered.join(sizes.filter(F.col("_n") >= min_rows).select("symbol"), "symbol", "left_semi")
    rows = with_blocks(numbered, half, half, block_rows)
    w = block_window()
    c = F.col("close")
    inner = F.sum(c).over(w.rowsBetween(-(half - 1), half - 1))
    ends = F.lag(c, half).over(w) + F.lead(c, half).over(w)
    full = F.count(c).over(w.rowsBetween(-half, half)) == 2 * half + 1
    trend = F.when(full, (0.5 * ends + inner) / F.lit(float(period)))
    tr = rows.select("symbol", "ts", "t", "close", HOME, trend.alias("trend")).filter(F.col(HOME)).drop(HOME)
    tr = tr.withColumn("phase", (F.col("t") % period).cast("int"))
    raw = tr.filter(F.col("trend").isNotNull()).groupBy("symbol", "phase").agg(
        F.avg(F.col("close") - F.col("trend")).alias("raw"))
    centred = raw.select("symbol", "phase",
                         (F.col("raw") - F.avg("raw").over(Window.partitionBy("symbol"))).alias("seasonal"))
    out = tr.join(centred, ["symbol", "phase"], "left")
    return out.select("symbol", "ts", "trend", "seasonal",
                      (F.col("close") - F.col("trend") - F.col("seasonal")).alias("resid"))
