"""Names, output columns and fixed weights of the indicator families."""

from __future__ import annotations

import math
from collections.abc import Iterable
from fractions import Fraction

from tickwise.config import PERIODS

BOUNDED_FAMILIES = ("rsi", "wr", "mfi", "roc", "cmf", "cmo", "sma", "wma", "hma", "cci", "dpo", "kst",
                    "bb", "rsv", "eom", "volume_delta", "ibr")

# Output column prefix of each family; the moving mean is named after its source column.
PREFIX = {"sma": "close_sma"}

# Families whose undefined values take the symbol's last defined value, else this default.
FILL_DEFAULTS = {"wr": -50.0, "mfi": 50.0, "cmf": 0.0, "cci": 0.0, "eom": 0.0, "trix": None}


# What a family reads of a bar; those not named here read the close alone.
INPUTS = {"fi": ("close", "volume"), "volume_delta": ("volume",), **dict.fromkeys(("mfi", "cmf", "eom"), ("close", "high", "low", "volume")),
          **dict.fromkeys(("wr", "rsv", "cci", "ibr", "dmi", "kdjk"), ("close", "high", "low"))}


def inputs(families: Iterable[str]) -> list[str]:
    """The bar columns that ``families`` read."""
    return list(dict.fromkeys(c for f in families for c in INPUTS.get(f, ("close",))))


def prefix(family: str) -> str:
    return PREFIX.get(family, family)


def output_columns(family: str, periods: Iterable[int] = PERIODS) -> list[str]:
    if family in ("volume_delta", "ibr"):
        return [family]
    if family == "macd":
        return ["macd", "macds", "macdh"]
    if family == "ppo":
        return ["ppo"]
    return [f"{prefix(family)}_{n}" for n in periods]


def hull_weights(n: int) -> list[float]:
    """Weights on close[t-i], i = 0..n+s-2, of the Hull moving mean of period n.

    W(x, m) is the linearly weighted mean of the last m values (newest weight m);
    hma = W(2*W(close, h) - W(close, n), s) with h = n/2 and s = sqrt(n) rounded half to
    even. The composition is linear in close, so it folds into one weight vector."""
    h = round(n / 2)
    s = round(math.sqrt(n))

    def wma(m: int) -> list[Fraction]:
        total = Fraction(m * (m + 1), 2)
        return [Fraction(m - k) / total for k in range(m)]

    inner = [Fraction(0)] * n
    for k, w in enumerate(wma(h)):
        inner[k] += 2 * w
    for k, w in enumerate(wma(n)):
        inner[k] -= w
    out = [Fraction(0)] * (n + s - 1)
    for j, ws in enumerate(wma(s)):
        for k, wi in enumerate(inner):
            out[j + k] += ws * wi
    return [float(x) for x in out]
