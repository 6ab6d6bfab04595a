"""Column-expression helpers. Everything here builds JVM-side expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def finite(c) -> Column:
    """True when the value is neither NULL, NaN nor infinite."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(math.inf))


def all_of(conds) -> Column:
    """AND of many conditions as a balanced tree, so that hundreds of terms stay shallow
    enough for the planner's recursive passes."""
    conds = list(conds)
    if not conds:
        return F.lit(True)
    while len(conds) > 1:
        conds = [conds[i] & conds[i + 1] if i + 1 < len(conds) else conds[i] for i in range(0, len(conds), 2)]
    return conds[0]


def present(c) -> Column:
    """True when the value is neither NULL nor NaN (infinities count as values)."""
    c = col(c)
    return c.isNotNull() & ~F.isnan(c)


def div(num, den) -> Column:
    """num / den, NULL where the divisor is zero or NULL (never raises under ANSI mode)."""
    return F.try_divide(col(num), F.nullif(col(den), F.lit(0.0)))


def argmax_first(arr) -> Column:
    """0-based index of the largest element of a numeric array, the smallest index on ties."""
    a = col(arr)
    return (F.array_position(a, F.array_max(a)) - 1).cast("int")


def all_finite(arr) -> Column:
    """True when every element of the array is a finite double."""
    return F.forall(col(arr), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(math.inf)))


def probs3_valid(arr) -> Column:
    """A probability vector of exactly three finite values."""
    a = col(arr)
    return a.isNotNull() & (F.size(a) == 3) & all_finite(a)


def norm_symbol(c) -> Column:
    """Symbols typed by hand: trimmed and upper-cased."""
    return F.upper(F.trim(col(c)))
