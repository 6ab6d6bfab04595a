"""Vectorised bounded indicators over one time-ordered block, for the feature bank.

The bank needs all eighteen families at 21 periods (about 380 columns) for every bar.
As JVM windows that is several hundred sliding frames, each re-aggregated per row, or a
projection too large for generated code; they are therefore computed here, inside the same per-block pandas
pass that the recursive families require anyway, using numpy over sliding views of each column.

``t`` is the position in the symbol, frames ``[t-n+1, t]`` are partial at the start of a series, NaN stands for NULL, and
fill-type families leave NaN where undefined for the last defined value to be carried on.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tickwise.config import PERIODS
from tickwise.operators.indicators import hull_weights


def frames(x: np.ndarray, n: int) -> np.ndarray:
    """Matrix (m x n) whose row i holds x[i-n+1..i], NaN before the first row."""
    padded = np.concatenate([np.full(n - 1, np.nan), x])
    return sliding_window_view(padded, n)


def shift(x: np.ndarray, k: int) -> np.ndarray:
    out = np.full(len(x), np.nan)
    if k == 0:
        return x.astype(float).copy()
    if k < len(x):
        out[k:] = x[:-k]
    return out


def safe_div(num, den):
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(den != 0, num / np.where(den != 0, den, 1.0), np.nan)


def _nan_reduce(fn, m):
    with np.errstate(invalid="ignore", divide="ignore"):
        import warnings

        with warnings.catch_warnings():
            warnings.simplefilter("ignore", RuntimeWarning)
            return fn(m, axis=1)


def bounded_values(c, h, lo, v, t, families, periods=PERIODS) -> dict[str, np.ndarray]:
    """Bounded families over one ordered group. Arrays are float; ``t`` is int positions."""
    fam = set(families)
    out: dict[str, np.ndarray] = {}
    pc = shift(c, 1)
    d = c - pc
    g = np.where(np.isnan(d), np.nan, np.maximum(d, 0.0))
    dl = np.where(np.isnan(d), np.nan, np.maximum(-d, 0.0))
    tp = (h + lo + c) / 3.0
    for n in periods:
        if fam & {"rsi", "cmo"}:
            sg = frames(g, n).sum(axis=1)
            sl = frames(dl, n).sum(axis=1)
            if "rsi" in fam:
                sgp, slp = shift(sg, 1), shift(sl, 1)
                up = (n - 1.0) * sgp / n + g
                dn = (n - 1.0) * slp / n + dl
                first = 100.0 * safe_div(sg, sg + sl)
                later = 100.0 * safe_div(up, up + dn)
                out[f"rsi_{n}"] = np.where(t == n, first, np.where(t > n, later, np.nan))
            if "cmo" in fam:
                val = np.round(100.0 * safe_div(sg - sl, sg + sl), 3)
                out[f"cmo_{n}"] = np.where(t >= n, val, np.nan)
        if fam & {"wr", "rsv"}:
            hh = _nan_reduce(np.nanmax, frames(h, n))
            ll = _nan_reduce(np.nanmin, frames(lo, n))
            if "wr" in fam:
                out[f"wr_{n}"] = -100.0 * safe_div(hh - c, hh - ll)
            if "rsv" in fam:
                r = 100.0 * safe_div(c - ll, hh - ll)
                out[f"rsv_{n}"] = np.where(np.isnan(r), 0.0, r)
        if "mfi" in fam:
            ptp = shift(tp, 1)
            flow = tp * v
            pos = np.where(tp > ptp, flow, 0.0)
            neg = np.where(tp < ptp, flow, 0.0)
            p = np.nansum(frames(pos, n), axis=1)
            q = np.nansum(frames(neg, n), axis=1)
            out[f"mfi_{n}"] = 100.0 * safe_div(p, p + q)
        if "roc" in fam:
            base = shift(c, n)
            out[f"roc_{n}"] = 100.0 * safe_div(c - base, base)
        if "cmf" in fam:
            m = np.where(h == lo, 0.0, safe_div((c - lo) - (h - c), h - lo))
            smv = np.nansum(frames(m * v, n), axis=1)
            sv = np.nansum(frames(v, n), axis=1)
            out[f"cmf_{n}"] = safe_div(smv, sv)
        if fam & {"sma", "bb"}:
            mean = _nan_reduce(np.nanmean, frames(c, n))
            if "sma" in fam:
                out[f"close_sma_{n}"] = mean
            if "bb" in fam:
                out[f"bb_{n}"] = mean
        if "wma" in fam:
            wts = np.arange(1, n + 1, dtype=float) / (n * (n + 1) / 2.0)
            out[f"wma_{n}"] = frames(c, n) @ wts
        if "hma" in fam:
            wts = np.array(hull_weights(n))[::-1]
            out[f"hma_{n}"] = frames(c, len(wts)) @ wts
        if "cci" in fam:
            ft = frames(tp, n)
            mean = _nan_reduce(np.nanmean, ft)
            mad = _nan_reduce(np.nanmean, np.abs(ft - mean[:, None]))
            # Rounding of the mean leaves a tiny deviation in a frame of equal prices.
            mad = np.where(_nan_reduce(np.nanmax, ft) == _nan_reduce(np.nanmin, ft), 0.0, mad)
            out[f"cci_{n}"] = safe_div(tp - mean, 0.015 * mad)
        if "dpo" in fam:
            q = n // 2 + 1
            out[f"dpo_{n}"] = shift(c, q) - frames(c, n).mean(axis=1)
        if "eom" in fam:
            ph, pl = shift(h, 1), shift(lo, 1)
            with np.errstate(invalid="ignore", divide="ignore"):
                e = np.where(~np.isnan(ph) & (v > 0),
                             1e8 * ((h - ph) + (lo - pl)) * (h - lo) / (2.0 * np.where(v > 0, v, 1.0)), np.nan)
            out[f"eom_{n}"] = _nan_reduce(np.nanmean, frames(e, n))
    if "kst" in fam:
        def ratio(r):
            return safe_div(c, shift(c, r)) - 1.0

        fixed = (frames(ratio(15), 10).mean(axis=1) * 2 + frames(ratio(20), 10).mean(axis=1) * 3
                 + frames(ratio(30), 15).mean(axis=1) * 4)
        for n in periods:
            out[f"kst_{n}"] = 100.0 * (frames(ratio(n), 10).mean(axis=1) + fixed)
    if "volume_delta" in fam:
        out["volume_delta"] = v - shift(v, 1)
    if "ibr" in fam:
        out["ibr"] = safe_div(c - lo, h - lo)
    return out

