"""Whitened principal components of integer vectors.

The components are the leading eigenvectors of the covariance V of the distinct
vectors.  V is never formed: every step is one pass over the stored vectors that
returns V times a narrow block, summed by Spark.  Chebyshev polynomials of V damp
the unwanted part of the spectrum, QR keeps the block orthonormal, and a
Rayleigh-Ritz step reads the eigenpairs off it.  The work ends when every wanted
pair is certified by its residual.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantlens.plans.common import write_table

#: Extra vectors in the block; the more, the faster the wanted ones settle.
GUARD = 16
#: Highest degree of a filter, and the most that it may stretch one direction over another.
DEGREE, STRETCH = 12, 1e8
#: Largest residual of a wanted pair, as a share of the largest eigenvalue.
RESIDUAL = 1e-14
#: Rounds of filtering after which the work stops with an error.
MOST_ROUNDS = 200
#: Eigenvalues below this share of the largest count as zero.
RANK_SHARE = 1e-12


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(table: DataFrame, width: int, part: Callable[[np.ndarray], np.ndarray],
            kind: str = "double") -> np.ndarray:
    """Sum of the matrices, ``width`` columns wide, that ``part`` makes of each batch of vectors.

    Tasks add up their own batches and Spark adds the tasks' rows, so only one
    matrix reaches the driver.
    """
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                made = part(_matrix(batch.column("x")))
                total = made if total is None else total + made
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(len(total)), pa.int32()), pa.array(list(total))], names=["row", "cells"])

    cells = table.mapInArrow(partial, f"row int, cells array<{kind}>")
    sums = ", ".join(f"sum(cells[{i}])" for i in range(width))
    rows = cells.groupBy("row").agg(F.expr(f"array({sums})").alias("cells")).collect()
    return np.array([r.cells for r in sorted(rows)])


def _filtered(times: Callable[[np.ndarray], np.ndarray], block: np.ndarray, values: np.ndarray,
              residual: float) -> np.ndarray:
    """``block`` after a Chebyshev polynomial of V that is small from 0 to the block's lowest value."""
    half = values[-1] / 2
    reach = math.acosh(max(values[0] / half - 1, 1 + 1e-9))
    degree = int(min(DEGREE, max(1, math.log(2 * STRETCH / max(residual, RESIDUAL)) / reach)))
    before, now = block, times(block) / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now / np.linalg.norm(now, axis=0)


def leading_components(times: Callable[[np.ndarray], np.ndarray], dimension: int,
                       components: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of V; ``times`` multiplies a block by V.

    Eigenvalues that are zero are left out.
    """
    block = np.linalg.qr(np.random.default_rng(11).normal(
        size=(dimension, min(dimension, components + GUARD))))[0]
    last = math.inf
    for _ in range(MOST_ROUNDS):
        product = times(block)
        values, turn = np.linalg.eigh((block.T @ product + product.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, product = block @ turn, product @ turn
        wanted = int((values[:components] > RANK_SHARE * max(values[0], 0)).sum())
        if not wanted:
            return values[:0], block[:, :0]
        residual = np.linalg.norm(product - block * values, axis=0)[:wanted].max() / values[0]
        # Rounding sets a floor; a residual near it that no longer falls is as good as it gets.
        if residual <= RESIDUAL or (residual < 100 * RESIDUAL and residual > last / 2):
            return values[:wanted], block[:, :wanted]
        last = residual
        if values[-1] > RANK_SHARE * values[0]:
            product = _filtered(times, block, values, residual)
        block = np.linalg.qr(product)[0]
    raise RuntimeError(f"the components have not settled: residual {residual:.1e}")


def _squares(x: np.ndarray, n: int, total: np.ndarray) -> pa.Array:
    """Exact sum of (n * x - total)**2 over the dimensions; null where 64 bits can't hold it."""
    if float(n) * np.abs(x).max(initial=0) < 2.0 ** 62:
        away = n * x - total
        if (away.astype(np.float64) ** 2).sum(axis=1).max(initial=0) < 2.0 ** 62:
            return pa.array((away ** 2).sum(axis=1))
    exact = [sum((n * a - b) ** 2 for a, b in zip(row, total.tolist(), strict=True)) for row in x.tolist()]
    return pa.array([v if v < 1 << 63 else None for v in exact], pa.int64())


def whitened_components(spark: SparkSession, vectors: DataFrame, components: int = 16,
                        id_column: str = "vec_id", vector_column: str = "x") -> DataFrame:
    """Up to ``components`` whitened principal components of every integer vector.

    The covariance is taken over the distinct vectors (``n`` of them), so copies
    carry no extra weight.  Returns for each row and component: the id,
    ``component`` (from 1, by falling variance), ``n``, ``deviation`` (exact sum
    of squares of n times the vector minus the sum of all), ``whitened`` (the
    centred vector along the component, over its standard deviation),
    ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the covariance of the whitened values is from the identity).

    Null vectors, empty ones, those that hold a null, and those of another length than
    most take no part; repeated rows and null ids each get their own result.  Components without
    variance don't exist, so one distinct vector or an empty table gives no
    rows.  Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("x")).where(
        F.forall("x", lambda v: v.isNotNull()) & (F.size("x") > 0))
    dimension = rows.agg(F.mode(F.size("x"))).first()[0]
    schema = (f"id {vectors.schema[id_column].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if not dimension:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    rows = rows.where(F.size("x") == dimension)
    fit = write_table(spark, rows.select("x").distinct(), "fit_vectors")
    n = fit.count()
    total = _summed(fit, 1, lambda x: x.sum(axis=0)[:, None], "bigint")[:, 0]
    # The nearest whole vector is taken off exactly; what is left is small and keeps its digits.
    whole = total // n
    rest = (total - whole * n) / n

    def times(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = (x - whole) - rest
            return centred.T @ (centred @ block)
        return _summed(fit, block.shape[1], part) / n

    trace = _summed(fit, 1, lambda x: (((x - whole) - rest) ** 2).sum(axis=0)[:, None]).sum() / n
    values, axes = leading_components(times, dimension, components)
    if not len(values):
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_column)
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(len(values))] < 0, -1, 1) / np.sqrt(values)

    def scatter(x: np.ndarray) -> np.ndarray:
        white = ((x - whole) - rest) @ axes
        return white.T @ white

    error = float(np.abs(_summed(fit, len(values), scatter) / n - np.eye(len(values))).max())
    explained = values / trace

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            every = np.repeat(np.arange(len(x)), len(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(every)),
                 pa.array(np.tile(np.arange(1, len(values) + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(every), n)), _squares(x, n, total).take(pa.array(every)),
                 pa.array((((x - whole) - rest) @ axes).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(every), error))],
                names=["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_column)
