"""Whiten embeddings: turn them onto their leading components, each with variance 1.

The components are the leading eigenvectors of the covariance V, which is never built. A pass over the vectors
multiplies V by a narrow matrix: each task centres its vectors, X, and returns the sum of X'(XQ), a matrix as narrow
as Q. All else works on such narrow matrices.

Chebyshev-filtered subspace iteration finds the eigenvectors. A Rayleigh-Ritz step gives the best estimates within
the current subspace and their residuals. Unless these certify the estimates, a Chebyshev polynomial of V, applied by its
recurrence with one pass a degree, damps all directions with eigenvalues below those of the subspace, and the
orthonormalised result is the next subspace. One more column runs along in every pass and bounds the smallest
eigenvalue by Lanczos steps, which makes the damped interval as short as it can be.

Vectors lie on a grid of integers, so that their number, sums and squared deviations are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DecimalType, DoubleType, StructField, StructType

from friendgraph.session import fresh_path

COMPONENTS = 16
STEPS = 64
SHIFT = 1_000_000
LARGEST = 1e12
CERTIFIED = 1e-14
RANK_LIMIT = 1e-12
MOST_AMPLIFIED = 1e8
HIGHEST_DEGREE = 12


@dataclass
class Components:
    """What whitening needs: vectors counted, their sums, unit components by falling eigenvalue, and how good they are."""

    n: int
    sums: np.ndarray
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float


def on_grid(vectors: DataFrame, column: str, keep: list[str]) -> DataFrame:
    """Rows with a usable vector: row (the columns `keep`) and x, the vector rounded down to steps of 1 / STEPS."""
    entry = F.col(column)
    usable = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) <= LARGEST))
    grid = F.transform(entry, lambda c: F.floor(c.cast("double") * STEPS) + SHIFT)
    found = vectors.where(entry.isNotNull() & usable).select(F.struct(*keep).alias("row"), grid.alias("x"))
    sizes = found.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).limit(1).collect()
    return found.where(F.size("x") == (sizes[0].size if sizes else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.int64, copy=False).reshape(len(column), -1)


def _centred(x: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Deviations from the mean; exact until the division."""
    return (n * x - sums) / n


def covariance_times(fit: DataFrame, n: int, sums: np.ndarray) -> Callable[[np.ndarray], tuple[np.ndarray, float]]:
    """A function that multiplies the covariance of the fitted vectors by a narrow matrix, in one pass over them.
    It also returns the covariance's trace."""

    def times(q: np.ndarray) -> tuple[np.ndarray, float]:
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, squares = np.zeros(q.shape), 0.0
            for batch in batches:
                x = _centred(_matrix(batch.column(0)), n, sums)
                total += x.T @ (x @ q)
                squares += float(np.vdot(x, x))
            cells = np.append(total.ravel(), squares)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

        # as many rows as the narrow matrix has entries, however many vectors there are
        rows = fit.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
        cells = np.zeros(q.size + 1)
        for row in rows:
            cells[row.cell] = row.value
        return cells[:-1].reshape(q.shape) / n, cells[-1] / n

    return times


class _LowerBound:
    """Lanczos steps from one random vector, each with a product that a pass gives along with others."""

    def __init__(self, size: int, rng: np.random.Generator):
        start = rng.standard_normal(size)
        self.basis = [start / np.linalg.norm(start)]
        self.diagonal: list[float] = []
        self.beside: list[float] = []
        self.value = 0.0

    @property
    def column(self) -> np.ndarray:
        return self.basis[-1]

    def step(self, product: np.ndarray) -> None:
        if len(self.diagonal) == len(self.basis):
            return
        self.diagonal.append(float(self.column @ product))
        found = np.array(self.basis).T
        rest = product
        for _ in range(2):
            rest = rest - found @ (found.T @ rest)
        size = float(np.linalg.norm(rest))
        inner = np.diag(self.diagonal) + np.diag(self.beside, 1) + np.diag(self.beside, -1)
        values, vectors = np.linalg.eigh(inner)
        self.value = max(0.0, values[0] - size * abs(vectors[-1, 0]))
        if size > 1e-10 * max(self.diagonal) and len(self.basis) < len(product):
            self.basis.append(rest / size)
            self.beside.append(size)


def leading_components(times: Callable[[np.ndarray], tuple[np.ndarray, float]], size: int,
                       wanted: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
    """Eigenvalues, unit eigenvectors and their products with V for the `wanted` largest, and V's trace.

    The iteration ends when all residuals are below CERTIFIED times the largest eigenvalue, or no longer fall because
    rounding sets their size.
    """
    rng = np.random.default_rng(7)
    width = min(size, 2 * wanted)
    q = np.linalg.qr(rng.standard_normal((size, width)))[0]
    bound = _LowerBound(size, rng)

    def product(y: np.ndarray) -> np.ndarray:
        nonlocal trace
        both, trace = times(np.column_stack([y, bound.column]))
        bound.step(both[:, -1])
        return both[:, :-1]

    trace, before = 0.0, math.inf
    while True:
        w = product(q)
        inner = q.T @ w
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, w = q @ turn, w @ turn
        residual = float(np.linalg.norm(w - q * values, axis=0)[:wanted].max())
        if width == size or residual <= CERTIFIED * max(values[0], 0.0) or (residual > before / 2 and residual < 1e-9 * values[0]):
            return values[:wanted], q[:, :wanted], w[:, :wanted], trace
        before = residual
        low, high = bound.value, max(values[-1], 1e-9 * values[0])
        centre, half = (high + low) / 2, max((high - low) / 2, 1e-3 * high)
        degree = int(math.acosh(MOST_AMPLIFIED) / math.acosh(max((values[0] - centre) / half, 1.001)))
        last, now = q, (w - centre * q) / half
        for _ in range(min(max(degree, 2), HIGHEST_DEGREE) - 1):
            last, now = now, 2 * (product(now) - centre * now) / half - last
        q = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]


def fit_components(grid: DataFrame, wanted: int = COMPONENTS) -> Components | None:
    """Components of the distinct vectors x of `grid`; None where there are none."""
    path = fresh_path(grid.sparkSession, "distinct-vectors")
    grid.select("x").distinct().write.parquet(path)
    fit = grid.sparkSession.read.parquet(path)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column(0))
                cells = np.append(x.sum(axis=0), len(x))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells))), pa.array(cells)], ["cell", "value"])

    cells = fit.mapInArrow(add, "cell long, value long").groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").collect()
    if len(cells) < 2:
        return None
    *sums, n = (row.value for row in cells)
    sums = np.array(sums, np.int64)
    values, vectors, products, trace = leading_components(covariance_times(fit, n, sums), len(sums), min(wanted, len(sums)))
    solid = values > RANK_LIMIT * max(values[0], 1.0)
    values, vectors, products = values[solid], vectors[:, solid], products[:, solid]
    scale = np.sqrt(values)
    error = np.abs(vectors.T @ products / np.outer(scale, scale) - np.eye(len(values)))
    return Components(n, sums, vectors, values, values / (trace or 1.0), float(error.max(initial=0.0)))


def _squared_deviation(x: np.ndarray, n: int, sums: np.ndarray) -> list[int]:
    """Exact sums of (n * x - sums)**2, in Python's integers only where 64 bits are too few."""
    away = n * x - sums
    if away.size and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2.0 ** 63:
        away = away.astype(object)
    return (away * away).sum(axis=1).tolist()


def whiten(vectors: DataFrame, column: str = "embedding", keep: list[str] | None = None,
           components: int = COMPONENTS) -> tuple[Components | None, DataFrame]:
    """Fit components on all distinct vectors and whiten every row.

    Returns the components and a row for each usable vector: row (the columns `keep`, by default all), deviation (sum
    over the entries of (n * x - sums)**2) and whitened, an array with one value for each component.
    Left out are rows whose vector is null, holds null, NaN or an entry beyond 1e12, or has not the most usual length.
    Repeated vectors count once in the fit and all get the same values. Directions without variance are no components, so
    a single distinct vector gives empty arrays. Equal eigenvalues have no order of their own: any basis of their space
    will do. An empty table gives no components and no rows.
    """
    grid = on_grid(vectors, column, keep or vectors.columns)
    schema = StructType([grid.schema["row"], StructField("deviation", DecimalType(38, 0)),
                         StructField("whitened", ArrayType(DoubleType()))])
    fitted = fit_components(grid, components)
    if fitted is None:
        return None, vectors.sparkSession.createDataFrame([], schema)
    turn = fitted.vectors / np.sqrt(fitted.values)
    n, sums = fitted.n, fitted.sums

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"))
            values = _centred(x, n, sums) @ turn
            offsets = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            deviation = pa.array(_squared_deviation(x, n, sums), pa.decimal128(38, 0))
            yield pa.RecordBatch.from_arrays([batch.column("row"), deviation, pa.ListArray.from_arrays(offsets, values.ravel())],
                                             schema.names)

    return fitted, grid.mapInArrow(run, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten all embeddings, one row for each vector and component: vec_id, component, n, deviation, whitened, explained,
    identity_error."""
    fitted, rows = whiten(spark.read.parquet(f"{data_dir}/embeddings.parquet"), keep=["vec_id"])
    n, error, explained = (fitted.n, fitted.identity_error, fitted.explained.tolist()) if fitted else (0, 0.0, [])
    shares = F.array(*map(F.lit, explained)).cast("array<double>")
    return (rows.select("row.vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(n).cast("long").alias("n"),
                    F.col("deviation").cast("long").alias("deviation"), "whitened", F.get(shares, "at").alias("explained"),
                    F.lit(error).alias("identity_error")))
