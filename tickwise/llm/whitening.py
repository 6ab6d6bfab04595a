"""Whiten embeddings: their leading principal components, each with variance one.

Spark sums the distinct vectors and their covariance, so only one number per pair of dimensions
reaches the driver, which finds the eigenvectors. Every vector is then projected where it lies.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.spectrum import leading_eigenpairs
from tickwise.session import materialize, work_path


@dataclass
class Whitening:
    """What whitening needs to know of the ``n`` distinct vectors: per-dimension ``sums``, and by
    component its variance, its share of the total and, as a column, its direction."""

    n: int
    sums: list[int]
    variances: np.ndarray
    shares: np.ndarray
    directions: np.ndarray

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - np.array([s / self.n for s in self.sums])) @ self.directions / np.sqrt(self.variances)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def grid_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``x``: each entry times ``scale``, rounded down. Rows whose ``embedding`` is null, or
    holds a null, NaN or infinite entry, are left out."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (vectors.where(F.col("embedding").isNotNull() & finite)
            .select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x")))


def _covariance(fit: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance of ``x``, centred before multiplying: a partial matrix per task, added by entry."""
    width = len(sums)

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mean, total = np.array([s / n for s in sums]), np.zeros((width, width))
        for batch in batches:
            centred = _matrix(batch["x"], width) - mean
            total += centred.T @ centred
        yield pa.RecordBatch.from_pydict({"i": np.arange(width, dtype=np.int32), "entries": list(total)})

    rows = (fit.mapInArrow(partial, "i int, entries array<double>").select("i", F.posexplode("entries").alias("j", "entry"))
            .groupBy("i", "j").agg(F.sum("entry").alias("entry")).collect())
    covariance = np.zeros((width, width))
    for i, j, entry in rows:
        covariance[i, j] = entry / n
    return (covariance + covariance.T) / 2


def _identity_error(fit: DataFrame, whitening: Whitening) -> float:
    """The largest entry of the whitened vectors' measured covariance minus the identity."""
    count = len(whitening.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = whitening.project(_matrix(batch["x"], len(whitening.sums)))
            yield pa.RecordBatch.from_pydict({f"w{k}": white[:, k] for k in range(count)})

    pairs = [(i, j) for i in range(count) for j in range(i + 1)]
    white = fit.mapInArrow(project, ", ".join(f"w{k} double" for k in range(count)))
    measured = white.agg(*[F.covar_pop(f"w{i}", f"w{j}").alias(f"c{i}_{j}") for i, j in pairs]).first()
    return max((abs(measured[at] - (i == j)) for at, (i, j) in enumerate(pairs)), default=0.0)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> pa.Array:
    """Sums over dimensions of (n x - S)²; null where one exceeds 64 bits."""
    largest = n * int(max(abs(int(x.max(initial=0))), abs(int(x.min(initial=0))))) + max(map(abs, sums))
    if largest ** 2 * len(sums) < 1 << 63:
        return pa.array(((n * x - np.array(sums, dtype=np.int64)) ** 2).sum(axis=1))
    exact = [sum((n * int(c) - s) ** 2 for c, s in zip(row, sums)) for row in x]
    return pa.array([d if d < 1 << 63 else None for d in exact], pa.int64())


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Per vector and component: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors),
    ``deviation`` (squared distance from the mean, times n²), ``whitened``, ``explained`` (the component's
    share of the total variance) and ``identity_error`` (how far the whitened covariance is from the identity).

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are ignored. Vectors are rounded to a grid and each distinct one
    counts once, so copies have no weight. Of several vector lengths the one with most distinct vectors is whitened (of equally
    many the longest), the rest is left out. Repeated rows each get their result. Directions without
    variance have no component, so an empty table, or one of equal vectors only, gives no rows.
    """
    spark = vectors.sparkSession
    rows = grid_vectors(vectors, scale)
    distinct = materialize(rows.select("x").distinct(), work_path(spark, "distinct_vectors"))
    sizes = distinct.groupBy(F.size("x").alias("width")).agg(F.count("*").alias("n")).orderBy(F.desc("n"), F.desc("width")).first()
    width, n = sizes or (0, 0)
    fit = distinct.where(F.size("x") == width)
    totals = fit.select(F.posexplode("x").alias("i", "c")).groupBy("i").agg(F.sum(F.col("c").cast("decimal(38,0)"))).collect()
    sums = [int(total) for _, total in sorted(totals)]
    covariance = _covariance(fit, n, sums) if sums else np.zeros((0, 0))
    variances, directions = leading_eigenpairs(covariance, components)
    found = Whitening(n, sums, variances, variances / max(np.trace(covariance), np.finfo(float).tiny), directions)
    error = _identity_error(fit, found) if len(variances) else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(found.variances)
        for batch in batches:
            if not batch.num_rows or not count:
                continue
            x = _matrix(batch["x"], width)
            each = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(each)), "component": np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
                "n": np.full(len(each), n, dtype=np.int64), "deviation": _deviations(x, n, sums).take(pa.array(each)),
                "whitened": found.project(x).ravel(), "explained": np.tile(found.shares, len(x)), "identity_error": np.full(len(each), error)})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return rows.where(F.size("x") == width).mapInArrow(
        project, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
