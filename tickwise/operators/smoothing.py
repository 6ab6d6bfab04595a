"""Recursive (exponentially smoothed) indicators.

A window cannot read its own previous output, so these run as one Arrow-batched pandas pass per (symbol, block).
A long series has several blocks, and each must begin where the one before it ended. Every recursion here is first order
and linear, ``y[t] = c*y[t-1] + u[t]``, so what a block does to the state is a linear map, ``end = c**rows * start + added``.
``block_states`` finds the maps of all blocks at once and composes them, which takes one small row per block; where the
input of one recursion is the output of another, it takes a round for each. Blocks are then as exact as the unbroken series.

Within a block the scan is vectorised: rows are cut into chunks of 64, each chunk is solved for all columns at once
with one batched matrix product by the lower-triangular matrix of powers of ``c``, and only the chunk-to-chunk carry is a
Python loop.

Two exponential means occur:

* ``mean`` (normalised weights): ``sum (1-a)^k x[t-k] / sum (1-a)^k`` over defined x. It stays as it is while x is undefined.
* ``seeded`` (recursive): ``y = x`` at the first defined x, then ``y[t] = (1-a) y[t-1] + a x[t]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tickwise.config import DEFAULT_BLOCK_ROWS, PERIODS
from tickwise.operators.block_kernels import bounded_values
from tickwise.operators.indicators import BOUNDED_FAMILIES, inputs, output_columns
from tickwise.session import compute_partitions, materialize, ship_package, work_path

RECURSIVE_FAMILIES = ("ema", "macd", "ppo", "trix", "dmi", "fi", "kdjk")
_CHUNK = 64


def linear_scan(u: np.ndarray, c: np.ndarray, y0: np.ndarray | None = None) -> np.ndarray:
    """Solve ``y[i] = c*y[i-1] + u[i]`` down axis 0 for every column of ``u`` (m x P)."""
    m, p = u.shape
    if m == 0:
        return u.copy()
    c = np.asarray(c, dtype=float)
    n = -(-m // _CHUNK)
    padded = np.zeros((n * _CHUNK, p))
    padded[:m] = u
    blocks = padded.reshape(n, _CHUNK, p).transpose(2, 0, 1)  # (P, n, L)
    j = np.arange(_CHUNK)
    diff = j[:, None] - j[None, :]
    lower = diff >= 0
    powers = c[:, None, None] ** np.where(lower, diff, 0)[None]
    tri = np.where(lower[None], powers, 0.0)  # (P, i, k): c^(i-k) for k <= i
    local = blocks @ tri.transpose(0, 2, 1)  # (P, n, L)
    lead = c[:, None] ** (j[None, :] + 1)  # (P, L)
    out = np.empty_like(local)
    y = np.zeros(p) if y0 is None else np.asarray(y0, dtype=float).copy()
    for b in range(n):
        out[:, b, :] = local[:, b, :] + lead * y[:, None]
        y = out[:, b, -1]
    return out.transpose(1, 2, 0).reshape(n * _CHUNK, p)[:m]


class Recursions:
    """The recursions of one block. ``start`` has the states that earlier blocks left; the symbol's first block has none.

    While only some recursions are ``known`` (the others' start is still sought), the others give None, and what
    this block adds to their state is kept in ``added`` with the factor by which it shrinks what was there."""

    def __init__(self, start: dict[str, np.ndarray], first: bool, known: set[str] | None = None):
        self.start, self.first, self.known = start, first, known
        self.added: dict[str, tuple[np.ndarray, np.ndarray]] = {}

    def state(self, key: str, initial: np.ndarray) -> np.ndarray:
        return self.start.get(key, initial)

    def scan(self, key: str, u: np.ndarray | None, c: np.ndarray, initial: float = 0.0) -> np.ndarray | None:
        """``y[t] = c*y[t-1] + u[t]``, with ``y[-1] = initial``."""
        if u is None:
            return None
        if self.known is not None and key not in self.known:
            self.added[key] = c ** len(u), linear_scan(u, c)[-1]
            return None
        return linear_scan(u, c, self.state(key, np.full(len(c), initial)))

    def seeded(self, key: str, x: np.ndarray | None, a: np.ndarray) -> np.ndarray | None:
        """The recursive mean of columns that are defined from their first or second row on."""
        if x is None:
            return None
        there = np.isfinite(x)
        u = np.where(there, a * np.where(there, x, 0.0), 0.0)
        begun = np.ones_like(there)
        if self.first:
            begun = np.cumsum(there, axis=0) > 0
            u = np.where(there & (np.cumsum(there, axis=0) == 1), x, u)
        y = self.scan(key, u, 1.0 - a)
        return None if y is None else np.where(begun, y, np.nan)

    def mean(self, key: str, x: np.ndarray | None, a: np.ndarray) -> np.ndarray | None:
        """The normalised mean over the defined values of each column. Its state is the mean and the logarithm of its past's
        weight, so that the mean outlasts any stretch without values."""
        if x is None:
            return None
        there, c, width = np.isfinite(x), 1.0 - a, x.shape[1]
        sought = self.known is not None and key not in self.known
        nothing = np.append(np.full(width, np.nan), np.full(width, -np.inf))
        before, weight = np.split(nothing if sought else self.state(key + MEAN, nothing), 2)
        weights = linear_scan(there.astype(float), c, np.exp(weight))
        sums = linear_scan(np.where(there, x, 0.0), c, np.where(np.isnan(before), 0.0, before) * np.exp(weight))
        out = np.vstack([before, np.where(there, sums / np.where(there, weights, 1.0), np.nan)])
        out = pd.DataFrame(out).ffill().to_numpy()[1:]
        if not sought:
            return out
        last = len(x) - 1 - np.argmax(there[::-1], axis=0)
        ends = np.log(weights[last, np.arange(width)], where=there.any(axis=0), out=np.full(width, -np.inf)) + (len(x) - 1 - last) * np.log(c)
        self.added[key + MEAN] = len(x) * np.log(c), np.append(out[-1], ends)
        return None


#: Marks the states of means, which are a mean and the logarithm of a weight; so is what they shrink by.
MEAN = "/mean"
#: The key of the last defined values that earlier blocks leave for undefined ones.
FILLS = "fills"
#: How many recursions of a family feed one another; the others have one.
DEPTH = {"macd": 2, "trix": 3, "dmi": 3}


def compose(added: list[tuple[np.ndarray, np.ndarray]], initial: np.ndarray, mean: bool) -> list[np.ndarray]:
    """The state at the start of each block, from the factor and the addition of every block before it."""
    states = [initial]
    for factor, more in added[:-1]:
        if mean:
            (value, weight), (new, new_weight) = np.split(states[-1], 2), np.split(more, 2)
            weight = weight + factor
            total = np.logaddexp(weight, new_weight)
            part = lambda v, w: np.where(w > -np.inf, np.exp(w - np.where(total > -np.inf, total, 0.0)) * np.where(np.isnan(v), 0.0, v), 0.0)
            states.append(np.append(np.where(total > -np.inf, part(value, weight) + part(new, new_weight), np.nan), total))
        else:
            states.append(factor * states[-1] + more)
    return states


def _ratio(top: np.ndarray, bottom: np.ndarray) -> np.ndarray:
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(bottom != 0, top / np.where(bottom != 0, bottom, 1.0), np.nan)


def _shift(x: np.ndarray) -> np.ndarray:
    return np.append(np.nan, x[:-1])


def bar_arrays(frame: pd.DataFrame) -> list[np.ndarray]:
    """Close, high, low and volume; a column that no requested family reads may be missing, and is all NaN."""
    return [frame[name].to_numpy(dtype=float) if name in frame else np.full(len(frame), np.nan) for name in ("close", "high", "low", "volume")]


def recursive_values(frame: pd.DataFrame, own: int, families: Iterable[str], periods: Iterable[int], run: Recursions) -> dict[str, np.ndarray]:
    """The requested families for a block's rows from ``own`` on; the rows before it are only looked back at.

    ``frame`` has t and the families' inputs in time order."""
    fam, periods = set(families), tuple(periods)
    c, h, lo, v = bar_arrays(frame)
    t = frame["t"].to_numpy()[own:]
    a = np.array([2.0 / (n + 1) for n in periods])
    wide = lambda x: np.repeat(x[:, None], len(periods), axis=1)
    span = lambda *n: 2.0 / (np.array(n) + 1)
    out: dict[str, np.ndarray] = {}

    def keep(name: str, values: np.ndarray | None) -> None:
        if values is not None:
            out.update({f"{name}_{n}": values[:, i] for i, n in enumerate(periods)})

    if "ema" in fam:
        keep("ema", run.mean("ema", wide(c[own:]), a))
    if fam & {"macd", "ppo"}:
        both = run.mean("macd", np.stack([c[own:]] * 2, axis=1), span(12, 26))
        if both is not None:
            apart = both[:, 0] - both[:, 1]
            out["ppo"] = 100.0 * _ratio(apart, both[:, 1])
            signal = run.mean("macd_signal", apart[:, None], span(9)) if "macd" in fam else None
            if signal is not None:
                out |= {"macd": apart, "macds": signal[:, 0], "macdh": apart - signal[:, 0]}
    if "trix" in fam:
        third = run.seeded("trix3", run.seeded("trix2", run.seeded("trix1", wide(c[own:]), a), a), a)
        if third is not None:
            before = np.vstack([run.state("trix3", np.full(len(periods), np.nan)), third[:-1]])
            change = 100.0 * (_ratio(third, before) - 1.0)
            change[t == 0] = 0.0
            keep("trix", change)
    if "fi" in fam:
        force = run.seeded("fi", wide(((c - _shift(c)) * v)[own:]), a)
        if force is not None:
            force[t == 0] = 0.0
        keep("fi", force)
    if "dmi" in fam:
        before = _shift(c)
        up, down = h - _shift(h), _shift(lo) - lo
        moves = np.stack([np.where((up > down) & (up > 0), up, 0.0), np.where((down > up) & (down > 0), down, 0.0),
                          np.maximum(h - lo, np.maximum(np.abs(h - before), np.abs(lo - before)))], axis=1)
        moves[np.isnan(before)] = np.nan
        smooth = run.mean("dmi_moves", moves[own:], np.array([2 / 15, 2 / 15, 1 / 14]))
        dx = None
        if smooth is not None:
            plus, minus = 100.0 * _ratio(smooth[:, 0], smooth[:, 2]), 100.0 * _ratio(smooth[:, 1], smooth[:, 2])
            dx = 100.0 * _ratio(np.abs(plus - minus), plus + minus)[:, None]
        adx = run.mean("dmi_index", dx, span(6))
        keep("dmi", run.mean("dmi", None if adx is None else wide(adx[:, 0]), a))
    if "kdjk" in fam:
        highs, lows = pd.Series(h), pd.Series(lo)
        low = np.stack([lows.rolling(n, min_periods=1).min() for n in periods], axis=1)
        spread = np.stack([highs.rolling(n, min_periods=1).max() for n in periods], axis=1) - low
        place = np.where(spread != 0, 100.0 * _ratio(c[:, None] - low, spread), 0.0)
        keep("kdjk", run.scan("kdjk", place[own:] / 3.0, np.full(len(periods), 2.0 / 3.0), initial=50.0))
    return out


def _first_own(rows: pd.DataFrame) -> int:
    """Where a block's own rows begin. Behind a symbol's last block there may be rows to look back at and no others."""
    own = rows["_home"].to_numpy(dtype=bool)
    return int(np.argmax(own)) if own.any() else len(own)


def _states(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    return {r.key: np.asarray(r.state, dtype=float) for r in rows.itertuples()}


def block_states(blocked: DataFrame, families: Iterable[str], periods: Iterable[int]) -> DataFrame:
    """``symbol, blk, key, state``: what every recursion starts from in each block but the first.

    ``blocked`` holds the symbols that have several blocks. A round finds the starts of all recursions whose input is known by
    then. Only one row per block and recursion is brought together by symbol."""
    spark, families, periods = blocked.sparkSession, tuple(families), tuple(periods)
    states = spark.createDataFrame([], "symbol string, blk long, key string, state array<double>")
    known: set[str] = set()
    for _ in range(max((DEPTH.get(f, 1) for f in families), default=0)):
        settled = frozenset(known)

        def add(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("t", kind="stable").reset_index(drop=True)
            own = _first_own(rows)
            if own == len(rows):
                return pd.DataFrame(columns=["symbol", "blk", "key", "factor", "more"])
            run = Recursions(_states(starts), bool(rows["t"].iloc[own] == 0), set(settled))
            recursive_values(rows, own, families, periods, run)
            return pd.DataFrame([(rows["symbol"].iloc[0], rows["blk"].iloc[0], key, factor, more) for key, (factor, more) in run.added.items()],
                                columns=["symbol", "blk", "key", "factor", "more"])

        def start(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("blk")
            key, more = rows["key"].iloc[0], [np.asarray(m, dtype=float) for m in rows["more"]]
            initial = np.full(len(more[0]), 50.0 if key == "kdjk" else 0.0)
            if key.endswith(MEAN):
                initial = np.repeat([np.nan, -np.inf], len(initial) // 2)
            found = compose([(np.asarray(f, dtype=float), m) for f, m in zip(rows["factor"], more)], initial, key.endswith(MEAN))
            return pd.DataFrame({"symbol": rows["symbol"], "blk": rows["blk"], "key": key, "state": found})[1:]

        grouped = blocked.groupBy("symbol", "blk").cogroup(states.groupBy("symbol", "blk"))
        added = grouped.applyInPandas(add, "symbol string, blk long, key string, factor array<double>, more array<double>")
        added = materialize(added, work_path(spark, "block_additions"))
        known |= {r.key.removesuffix(MEAN) for r in added.select("key").distinct().collect()}
        states = materialize(states.unionByName(added.groupBy("symbol", "key").applyInPandas(start, states.schema)), work_path(spark, "block_states"))
    return states


def block_fills(blocked: DataFrame, states: DataFrame, families: Iterable[str], periods: Iterable[int], fills: Iterable[str]) -> DataFrame:
    """``symbol, blk, key, state``: under the key ``FILLS``, the last defined value of each of the columns ``fills`` before a block.

    ``blocked`` holds the symbols that have several blocks, and ``states`` what their recursions start from. A block gives one row."""
    families, periods, fills = tuple(families), tuple(periods), list(fills)

    def last(rows: pd.DataFrame, starts: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("t", kind="stable").reset_index(drop=True)
        own = _first_own(rows)
        if own == len(rows):
            return pd.DataFrame(columns=["symbol", "blk", "state"])
        values = family_values(rows, own, families, periods, _states(starts))
        there = {name: values[name][~np.isnan(values[name])] for name in fills}
        ends = np.array([there[name][-1] if len(there[name]) else np.nan for name in fills])
        return pd.DataFrame({"symbol": [rows["symbol"].iloc[0]], "blk": [rows["blk"].iloc[0]], "state": [ends]})

    def carry(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("blk")
        before = pd.DataFrame(np.stack(rows["state"].to_list())).astype(float).ffill().shift(1).to_numpy()
        return pd.DataFrame({"symbol": rows["symbol"], "blk": rows["blk"], "key": FILLS, "state": list(before)})[1:]

    ends = blocked.groupBy("symbol", "blk").cogroup(states.groupBy("symbol", "blk")).applyInPandas(last, "symbol string, blk long, state array<double>")
    carried = ends.groupBy("symbol").applyInPandas(carry, states.schema)
    return materialize(carried, work_path(blocked.sparkSession, "block_fills"))


def family_values(rows: pd.DataFrame, own: int, families: Iterable[str], periods: Iterable[int], starts: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Every output of ``families`` for a block's rows from ``own`` on, undefined values as NaN."""
    recursive, bounded = [f for f in families if f in RECURSIVE_FAMILIES], [f for f in families if f in BOUNDED_FAMILIES]
    values = recursive_values(rows, own, recursive, periods, Recursions(starts, bool(rows["t"].iloc[own] == 0))) if recursive else {}
    if bounded:
        c, h, lo, v = bar_arrays(rows)
        found = bounded_values(c, h, lo, v, rows["t"].to_numpy(), bounded, periods)
        values |= {name: np.asarray(x, dtype=float)[own:] for name, x in found.items()}
    return values


def block_starts(blocked: DataFrame, families: Iterable[str], periods: Iterable[int], fills: Iterable[str]) -> DataFrame:
    """``symbol, blk, key, state``: all that a block needs of the blocks before it, the states of recursions and the last defined values of ``fills``."""
    fam, periods, fills = list(dict.fromkeys(families)), tuple(periods), list(fills)
    ship_package(blocked.sparkSession)
    # There is at most one such symbol per block of rows, so their names are few, and the rows stay where they are.
    long_symbols = blocked.filter((F.col("blk") > 0) & F.col("_home")).select("symbol").distinct()
    needed = ["symbol", "blk", "t", *inputs(fam), "_home"]
    long_ = blocked.select(*needed).join(F.broadcast(long_symbols), "symbol", "left_semi")
    states = block_states(long_, [f for f in RECURSIVE_FAMILIES if f in fam], periods)
    if fills:
        filled = [f for f in fam if set(output_columns(f, periods)) & set(fills)]
        states = states.unionByName(block_fills(long_, states, filled, periods, fills))
    return states


def block_indicators(blocked: DataFrame, families: Iterable[str], periods: Iterable[int] = PERIODS, block_rows: int = DEFAULT_BLOCK_ROWS,
                     fills: dict[str, float | None] | None = None, several: bool = True, rows: int = 0, starts: DataFrame | None = None,
                     then: Callable[[pd.DataFrame], pd.DataFrame] | None = None, then_schema: StructType | str | None = None) -> DataFrame:
    """Add indicator families to blocked rows, in one pandas call per (symbol, block), and return each block's own rows.

    ``several`` says whether any symbol has more than one block, and ``rows`` how many rows there are, which sizes the tasks.
    ``fills`` names outputs whose undefined values take the symbol's last defined value, else the default given there. What
    a block needs of the blocks before it is found first, in one small row per block, so that the finished rows, which
    may be a hundred times as wide as the bars, are made once and neither stored nor shuffled on the way. ``starts`` is that, if known.

    ``then`` makes something smaller of a block's finished rows before they leave the task: rows of ``then_schema``, by default the same columns."""
    fam, periods, fills = list(dict.fromkeys(families)), tuple(periods), dict(fills or {})
    recursive = [f for f in RECURSIVE_FAMILIES if f in fam]
    new_columns = [c for f in fam for c in output_columns(f, periods)]
    kept = [f for f in blocked.schema.fields if f.name != "_home"]
    schema = then_schema or StructType(kept + [StructField(name, DoubleType()) for name in new_columns])
    out_names = (StructType.fromDDL(schema) if isinstance(schema, str) else schema).names

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return run_from(pdf, None)

    def run_from(pdf: pd.DataFrame, states: pd.DataFrame | None) -> pd.DataFrame:
        pdf = pdf.sort_values("t", kind="stable").reset_index(drop=True)
        own = _first_own(pdf)
        if own == len(pdf):
            return pd.DataFrame(columns=out_names)
        before = {} if states is None else _states(states)
        values = family_values(pdf, own, fam, periods, before)
        extra = pd.DataFrame({name: values[name] for name in new_columns})
        for (name, default), carried in zip(fills.items(), before.get(FILLS, np.full(len(fills), np.nan))):
            extra[name] = extra[name].ffill()
            first = default if np.isnan(carried) else carried
            if first is not None:
                extra[name] = extra[name].fillna(first)
        finished = pd.concat([pdf.loc[own:, [f.name for f in kept]].reset_index(drop=True), extra], axis=1)
        return finished if then is None else then(finished)

    spark = blocked.sparkSession
    ship_package(spark)
    # A fixed-count hash repartition on the group keys: adaptive execution leaves it as is,
    # and the grouping below reuses it without another shuffle.
    spread = blocked.repartition(max(compute_partitions(spark), rows // block_rows), "symbol", "blk")
    if not (several and (recursive or fills)):
        return spread.groupBy("symbol", "blk").applyInPandas(run, schema)
    starts = starts or block_starts(blocked, fam, periods, fills)
    return spread.groupBy("symbol", "blk").cogroup(starts.groupBy("symbol", "blk")).applyInPandas(run_from, schema)
