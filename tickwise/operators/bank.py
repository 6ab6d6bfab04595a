"""The indicator bank: any set of indicator families over a clean bar series.

``BarBlocks`` cuts a numbered series into blocks with the rows each family looks back at, and computes the
families in one pandas pass per (symbol, block).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.config import BANK_FAMILIES, BANK_RAW, BOUNDED_LOOKBACK, DEFAULT_BLOCK_ROWS, PERIODS
from tickwise.operators.blocks import number_rows, with_blocks
from tickwise.operators.indicators import BOUNDED_FAMILIES, FILL_DEFAULTS, inputs, output_columns
from tickwise.operators.smoothing import RECURSIVE_FAMILIES, block_indicators, block_starts
from tickwise.session import materialize, work_path


class BarBlocks:
    """A numbered series from which indicator rows are made wherever they are read.

    The rows of all families are a hundred times as wide as the bars. To make them again from the bars, and from the few values that
    each block ``starts`` from, takes no longer than to read them, so that only what is asked for has to be stored.

    ``numbered`` has ``symbol, ts, t``, what the families read, and any other columns that are to be kept."""

    def __init__(self, numbered: DataFrame, families: Iterable[str] = BANK_FAMILIES, periods: Iterable[int] = PERIODS,
                 block_rows: int = DEFAULT_BLOCK_ROWS, starts: DataFrame | None = None):
        self.numbered, self.families, self.periods, self.block_rows, self.starts = numbered, list(families), tuple(periods), block_rows, starts
        self.rows, last = numbered.agg(F.count("*"), F.coalesce(F.max("t"), F.lit(0))).first()
        self.several = last >= block_rows
        self.fills = {c: FILL_DEFAULTS[f] for f in self.families if f in FILL_DEFAULTS for c in output_columns(f, self.periods)}

    def _blocked(self) -> DataFrame:
        return with_blocks(self.numbered, BOUNDED_LOOKBACK, 0, self.block_rows)

    def find_starts(self) -> DataFrame:
        """What each block but a symbol's first starts from, to be given as ``starts`` the next time."""
        return block_starts(self._blocked(), self.families, self.periods, self.fills)

    def frame(self, then: Callable[[pd.DataFrame], pd.DataFrame] | None = None, schema: StructType | str | None = None) -> DataFrame:
        """The columns of ``numbered`` and one per output of the families; or what ``then`` makes of each block of these rows, in the task that made them."""
        return block_indicators(self._blocked(), self.families, self.periods, self.block_rows, self.fills, self.several, self.rows, self.starts, then, schema)

    def bank(self, keep: Iterable[str] = (), only: str | None = None) -> DataFrame:
        """The wide feature table with the columns ``keep``, of all rows or of those where the column ``only`` has a value."""
        frame = self.frame(lambda rows: rows[rows[only].notna()]) if only else self.frame()
        arrays = [F.array(*[F.col(c) for c in output_columns(f, self.periods)]).alias(f) for f in self.families]
        return frame.select("symbol", "ts", *BANK_RAW, *arrays, *keep)

    def features(self, names: Iterable[str], keep: Iterable[str] = (), only: str | None = None) -> DataFrame:
        """The columns ``keep`` and one for each of the bank features ``names``, of all rows or of those where the column ``only`` has a value.
        The other features don't leave the task that made them."""
        names, keep = list(names), list(keep)
        fields = {f.name: f for f in self.numbered.schema.fields}

        def choose(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows[rows[only].notna()] if only else rows
            return pd.concat([rows[keep], rows[names].astype(float)], axis=1)

        return self.frame(choose, StructType([fields[c] for c in keep] + [StructField(name, DoubleType()) for name in names]))


def indicator_frame(series: DataFrame, families: Iterable[str], periods: Iterable[int] = PERIODS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``symbol, ts`` and one column per output of ``families`` for every row of ``series`` (current, kept bars)."""
    families = list(dict.fromkeys(families))
    unknown = set(families) - set(BOUNDED_FAMILIES) - set(RECURSIVE_FAMILIES)
    if unknown:
        raise ValueError(f"unknown indicator families: {sorted(unknown)}")
    blocks = BarBlocks(numbered_series(series, inputs(families)), families, periods, block_rows)
    return blocks.frame().select("symbol", "ts", *[c for f in families for c in output_columns(f, blocks.periods)])


def number_series(series: DataFrame, columns: Iterable[str] = BANK_RAW) -> DataFrame:
    """``symbol, ts``, the position ``t`` and ``columns``."""
    return number_rows(series.select("symbol", "ts", *columns, *[c for c in ["_bucket"] if c in series.columns]))


def numbered_series(series: DataFrame, columns: Iterable[str] = BANK_RAW) -> DataFrame:
    """``number_series``, written first: its length then says how many tasks to use, and whether
    any symbol has several blocks, whose states and fills must be carried on."""
    return materialize(number_series(series, columns), work_path(series.sparkSession, "numbered_series"))


def family_query(series: DataFrame, family: str, periods: Iterable[int] = PERIODS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """One family alone: ``symbol, ts`` and its columns."""
    return indicator_frame(series, [family], periods, block_rows)


def indicator_bank(series: DataFrame, periods: Iterable[int] = PERIODS,
                   block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """The wide feature table: raw columns then one array of ``len(periods)`` values per
    bank family, element i being the family's column for period ``periods[i]``."""
    return BarBlocks(numbered_series(series), BANK_FAMILIES, periods, block_rows).bank()


def bank_feature_names(periods: Iterable[int] = PERIODS) -> list[str]:
    """Flat feature names of the bank in order: raw columns, then family_period."""
    periods = tuple(periods)
    return list(BANK_RAW) + [f"{f}_{n}" for f in BANK_FAMILIES for n in periods]


def flat_bank_columns(periods: Iterable[int] = PERIODS):
    """Expressions that flatten bank arrays back to one DOUBLE column per feature."""
    periods = tuple(periods)
    cols = [F.col(c).cast("double").alias(c) for c in BANK_RAW]
    for f in BANK_FAMILIES:
        for i, n in enumerate(periods):
            cols.append(F.col(f)[i].alias(f"{f}_{n}"))
    return cols
