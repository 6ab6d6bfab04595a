"""Every indicator family against its definition, written as plain loops over one series. The bars are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest

from tickwise.operators import bank, smoothing
from tickwise.operators.bank import family_query
from tickwise.operators.indicators import output_columns
from tickwise.operators.smoothing import MEAN, Recursions, compose
from tickwise.session import materialize

PERIODS = (6, 9, 16, 26)


def made_series(rows: int, seed: int) -> list[tuple]:
    """open, high, low, close, volume: a random walk with flat stretches, bars without volume and swapped highs."""
    draw, close, out = random.Random(seed), 50.0, []
    for i in range(rows):
        still = 60 <= i < 100 or i % 53 == 0
        close = close if still else round(max(1.0, close + draw.uniform(-2, 2)), 2)
        high, low = (close, close) if still else (round(close + draw.uniform(0, 1), 2), round(close - draw.uniform(0, 1), 2))
        out.append((close, high, low, close, 0 if still or i % 17 == 0 else draw.randint(1, 10_000)))
    return out


def mean(values):
    values = list(values)
    return sum(values) / len(values)


def exponential(x, a):
    """The normalised mean: by defined value, older ones weighing less by their distance."""
    out = []
    for t in range(len(x)):
        some = [(a_ ** (t - k), x[k]) for a_ in [1 - a] for k in range(t + 1) if x[k] is not None]
        total = sum(w for w, _ in some)
        out.append(sum(w * v for w, v in some) / total if total else None)
    return out


def recursive(x, a):
    out, y = [], None
    for v in x:
        y = v if y is None else y if v is None else (1 - a) * y + a * v
        out.append(y)
    return out


def last_defined(values, default):
    out, last = [], default
    for v in values:
        last = last if v is None else v
        out.append(last)
    return out


def plain(family: str, n: int, bars: list[tuple]) -> list:
    h, lo, c, v = (list(x) for x in list(zip(*bars))[1:])
    if family in ("macd", "ppo"):
        fast, slow = exponential(c, 2 / 13), exponential(c, 2 / 27)
        apart = [p - q for p, q in zip(fast, slow)]
        signal = exponential(apart, 0.2)
        return {1: [100 * d / q for d, q in zip(apart, slow)], "macd": apart, "macds": signal, "macdh": [d - s for d, s in zip(apart, signal)]}[n]
    rows, spans = range(len(c)), [range(max(0, t - n + 1), t + 1) for t in range(len(c))]
    hh, ll = [max(h[i] for i in s) for s in spans], [min(lo[i] for i in s) for s in spans]
    tp = [(a + b + d) / 3 for a, b, d in zip(h, lo, c)]
    rise = [0] + [max(c[t] - c[t - 1], 0) for t in rows[1:]]
    fall = [0] + [max(c[t - 1] - c[t], 0) for t in rows[1:]]
    back = lambda x, t, k: x[t - k] if t >= k else None
    weighted = lambda x, t, m: None if t < m - 1 or None in x[t - m + 1:t + 1] else sum((m - k) * x[t - k] for k in range(m)) / (m * (m + 1) / 2)
    rsv = [100 * (c[t] - ll[t]) / (hh[t] - ll[t]) if hh[t] != ll[t] else 0 for t in rows]
    a = 2 / (n + 1)
    if family == "rsi":
        out = []
        for t in rows:
            up, down = (mean(x[i] for i in range(max(1, t - n + 1), t + 1)) if t else 0 for x in (rise, fall))
            if t > n:
                up, down = ((n - 1) * mean(x[t - n:t]) + x[t] for x in (rise, fall))
            still = t < n or not any(rise[max(1, t - n if t > n else 1):t + 1]) and not any(fall[max(1, t - n if t > n else 1):t + 1])
            out.append(None if still else 100.0 if down == 0 else 100 - 100 / (1 + up / down))
        return out
    if family == "wr":
        return last_defined([-100 * (hh[t] - c[t]) / (hh[t] - ll[t]) if hh[t] != ll[t] else None for t in rows], -50)
    if family == "mfi":
        flow = [0] + [tp[t] * v[t] * ((tp[t] > tp[t - 1]) - (tp[t] < tp[t - 1])) for t in rows[1:]]
        sums = [(sum(max(flow[i], 0) for i in s), sum(max(-flow[i], 0) for i in s)) for s in spans]
        return last_defined([100 * p / (p + q) if p + q else None for p, q in sums], 50)
    if family == "roc":
        return [100 * (c[t] - c[t - n]) / c[t - n] if t >= n else None for t in rows]
    if family == "cmf":
        m = [((c[t] - lo[t]) - (h[t] - c[t])) / (h[t] - lo[t]) if h[t] != lo[t] else 0 for t in rows]
        return last_defined([sum(m[i] * v[i] for i in s) / sum(v[i] for i in s) if any(v[i] for i in s) else None for s in spans], 0)
    if family == "cmo":
        sums = [(sum(rise[t - n + 1:t + 1]), sum(fall[t - n + 1:t + 1])) if t >= n else (0, 0) for t in rows]
        return [round(100 * (p - q) / (p + q), 3) if p + q else None for p, q in sums]
    if family in ("sma", "bb"):
        return [mean(c[i] for i in s) for s in spans]
    if family == "wma":
        return [weighted(c, t, n) for t in rows]
    if family == "hma":
        both = [(weighted(c, t, round(n / 2)), weighted(c, t, n)) for t in rows]
        x = [None if q is None else 2 * p - q for p, q in both]
        return [weighted(x, t, round(math.sqrt(n))) for t in rows]
    if family == "cci":
        m = [mean(tp[i] for i in s) for s in spans]
        mad = [mean(abs(tp[i] - m[t]) for i in s) if len({tp[i] for i in s}) > 1 else 0 for t, s in enumerate(spans)]
        return last_defined([(tp[t] - m[t]) / (0.015 * mad[t]) if mad[t] else None for t in rows], 0)
    if family == "dpo":
        q = n // 2 + 1
        return [c[t - q] - mean(c[t - n + 1:t + 1]) if t >= max(n - 1, q) else None for t in rows]
    if family == "kst":
        r = {k: [c[t] / c[t - k] - 1 if t >= k else None for t in rows] for k in (n, 15, 20, 30)}
        m = lambda k, w, t: mean(r[k][t - w + 1:t + 1])
        return [100 * (m(n, 10, t) + 2 * m(15, 10, t) + 3 * m(20, 10, t) + 4 * m(30, 15, t)) if t >= 44 else None for t in rows]
    if family == "rsv":
        return rsv
    if family == "eom":
        e = [1e8 * ((h[t] - h[t - 1]) + (lo[t] - lo[t - 1])) * (h[t] - lo[t]) / (2 * v[t]) if t and v[t] > 0 else None for t in rows]
        return last_defined([mean(x) if (x := [e[i] for i in s if e[i] is not None]) else None for s in spans], 0)
    if family == "volume_delta":
        return [None] + [v[t] - v[t - 1] for t in rows[1:]]
    if family == "ibr":
        return [(c[t] - lo[t]) / (h[t] - lo[t]) if h[t] != lo[t] else None for t in rows]
    if family == "ema":
        return exponential(c, a)
    if family == "trix":
        third = recursive(recursive(recursive(c, a), a), a)
        return [0] + [100 * (third[t] / third[t - 1] - 1) for t in rows[1:]]
    if family == "fi":
        return [0] + recursive([(c[t] - c[t - 1]) * v[t] for t in rows[1:]], a)
    if family == "dmi":
        moves = [(None,) * 3]
        for t in rows[1:]:
            up, down = h[t] - h[t - 1], lo[t - 1] - lo[t]
            moves.append((up if up > down and up > 0 else 0, down if down > up and down > 0 else 0, max(h[t] - lo[t], abs(h[t] - c[t - 1]), abs(lo[t] - c[t - 1]))))
        plus, minus, true = (exponential([m[k] for m in moves], b) for k, b in ((0, 2 / 15), (1, 2 / 15), (2, 1 / 14)))
        sides = [(100 * plus[t] / true[t], 100 * minus[t] / true[t]) if true[t] else (0, 0) for t in rows]
        return exponential(exponential([100 * abs(p - q) / (p + q) if p + q else None for p, q in sides], 2 / 7), a)
    out, y = [], 50
    for x in rsv:
        y = 2 / 3 * y + x / 3
        out.append(y)
    return out


@pytest.fixture(scope="module")
def made():
    return {"LONG": made_series(420, 1), "SHORT": made_series(20, 2), "ONE": made_series(1, 3)}


@pytest.fixture(scope="module")
def series(spark, made):
    day = dt.datetime(2020, 1, 1)
    rows = [(name, day + dt.timedelta(days=i), *bar) for name, bars in made.items() for i, bar in enumerate(bars)]
    return spark.createDataFrame(rows, "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume long")


FAMILIES = ("rsi", "wr", "mfi", "roc", "cmf", "cmo", "sma", "wma", "hma", "cci", "dpo", "kst", "bb", "rsv", "eom", "volume_delta", "ibr",
            "ema", "macd", "ppo", "trix", "fi", "dmi", "kdjk")


@pytest.mark.parametrize("block_rows", [1 << 16, 97], ids=["whole", "blocks"])
@pytest.mark.parametrize("family", FAMILIES)
def test_family_follows_its_definition(series, made, family, block_rows):
    got: dict[str, list] = {}
    for row in family_query(series, family, PERIODS, block_rows).orderBy("symbol", "ts").collect():
        got.setdefault(row.symbol, []).append(row)
    assert {s: len(r) for s, r in got.items()} == {s: len(b) for s, b in made.items()}
    for column in output_columns(family, PERIODS):
        n = column if family == "macd" else int(column.rsplit("_", 1)[1]) if column[-1].isdigit() else 1
        for symbol, bars in made.items():
            for t, (row, expected) in enumerate(zip(got[symbol], plain(family, n, bars))):
                value = row[column]
                value = None if value is None or math.isnan(value) else value
                near = value is None and expected is None or None not in (value, expected) and math.isclose(value, expected, rel_tol=1e-7, abs_tol=1.1e-3 if family == "cmo" else 1e-7)
                assert near, (column, symbol, t, value, expected)


def test_mean_outlasts_any_stretch_without_values():
    a, x = np.array([0.5]), np.array([[1.0], [3.0]] + [[np.nan]] * 30_000 + [[7.0], [9.0]])
    whole = Recursions({}, True).mean("m", x, a)[:, 0]
    assert whole[30_001] == whole[1] == pytest.approx(7 / 3) and whole[30_002] == 7 and whole[30_003] == pytest.approx(25 / 3)
    parts, added = [x[:9_000], x[9_000:20_000], x[20_000:30_003], x[30_003:]], []
    for part in parts:
        run = Recursions({}, False, set())
        assert run.mean("m", part, a) is None
        added.append(run.added["m" + MEAN])
    starts = compose(added, np.array([np.nan, -np.inf]), True)
    cut = np.concatenate([Recursions({"m" + MEAN: start}, False).mean("m", part, a) for start, part in zip(starts, parts)])
    assert np.allclose(cut[:, 0], whole, rtol=1e-12)


def test_finished_rows_are_not_stored_to_fill_them(series, monkeypatch):
    stored = []

    def record(df, path):
        stored.extend(df.columns)
        return materialize(df, path)

    for module in (bank, smoothing):
        monkeypatch.setattr(module, "materialize", record)
    assert family_query(series, "wr", PERIODS, 97).where("wr_6 is null").count() == 0
    assert stored and not set(stored) & set(output_columns("wr", PERIODS))
