"""Whitens embedding vectors: centred, turned to their principal axes and scaled to unit variance.

Sums over the vectors are distributed and exact. The axes come from a fast single-precision
solve of the covariance, which matrix multiplications in extended precision then correct.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EXACT = 2.0**53  # whole numbers below this are exact in double precision
CLOSEST = 1e-10  # eigenvalues nearer than this, relative to the matrix, always count as a cluster
ROUNDS = 12  # corrections at most; each about squares the error, so three or four are usual

Partials = Callable[[np.ndarray], np.ndarray]


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds neither NULL nor infinite or undefined entries."""
    whole = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector.cast("array<double>"), whole), F.lit(False))


def fixed_point(vector: Column, scale: int = 1 << 16) -> Column:
    """A vector of fractions as whole numbers: entries times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def refine_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    Starts from the single-precision eigenvectors X. With R = I - X'X and S = X'AX, the
    correction of X towards exact, orthogonal eigenvectors has a closed form wherever two
    eigenvalues lie further apart than the present error. Closer ones form a cluster, whose
    vectors are turned by solving the small matrix that A is on them, relative to its own centre.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() if size else 0.0
    if not scale:
        return np.zeros(size), np.eye(size)
    a = (matrix / scale).astype(np.longdouble)
    x = np.linalg.eigh((matrix / scale).astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    norm = np.sqrt((a**2).sum())
    identity = np.eye(size, dtype=np.longdouble)
    for _ in range(ROUNDS):
        r = identity - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        error = 2 * (np.sqrt(((s - np.diag(np.diag(s))) ** 2).sum()) + norm * np.sqrt((r**2).sum())) + CLOSEST * norm
        gap = values[None, :] - values[:, None]
        apart = np.abs(gap) > error
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, gap, 1), r / 2)
        x = x + x @ change
        order = np.argsort(-values, kind="stable")
        x, values = x[:, order], values[order]
        starts = np.flatnonzero(np.r_[True, values[:-1] - values[1:] > error])
        for low, high in zip(starts, np.r_[starts[1:], size]):
            if high - low > 1:
                members = x[:, low:high]
                inner = members.T @ (a @ members - values[low:high].mean() * members)
                x[:, low:high] = members @ np.linalg.eigh(((inner + inner.T) / 2).astype(float))[1][:, ::-1]
        if np.abs(change).max() < np.finfo(float).eps:
            break
    x = x + x @ (identity - x.T @ x) / 2  # what the last turns of clusters left
    values = (x * (a @ x)).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    x, values = x[:, order], values[order]
    x = x * np.sign(x[np.abs(x).argmax(axis=0), np.arange(size)])  # one fixed sign per axis
    return (values * scale).astype(float), x.astype(float)


class Whitening(NamedTuple):
    """What the fit found: ``count`` vectors around ``centre`` + ``excess`` / ``count``, and their axes."""

    count: int
    centre: np.ndarray  # whole numbers next to the means
    excess: np.ndarray  # exact sums of what the vectors exceed the centre by
    axes: np.ndarray  # one column per component, divided by its standard deviation
    explained: np.ndarray  # each component's share of the total variance

    def whitened(self, vectors: np.ndarray) -> np.ndarray:
        return ((vectors - self.centre).astype(float) - self.excess / self.count) @ self.axes

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Squared distance from the mean times ``count`` squared, and which of them are beyond a long.

        Whole-number arithmetic wraps around at 64 bits, so a total that fits is exact even
        where the terms before it did not.
        """
        from_mean = self.count * (vectors - self.centre) - self.excess
        return (from_mean**2).sum(axis=1), (from_mean.astype(float) ** 2).sum(axis=1) >= 2.0**63


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _products(rows: DataFrame, size: int, prepare: Partials, width: int, kind: str) -> dict[tuple[int, int], float]:
    """Sums over all rows of the products of every two columns of ``prepare(vectors)``.

    Each task adds up its own rows; only those sums are shuffled. Whole numbers are handed on
    before a sum could leave the range in which doubles hold them exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        upper = np.triu_indices(width)
        keys = [pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32())]
        total, reach = np.zeros((width, width)), 0.0
        for batch in batches:
            for at in range(0, len(batch), 4096):
                block = prepare(_matrix(batch.column(0).slice(at, 4096), size))
                more = float(np.abs(block).max(initial=0.0)) ** 2 * len(block)
                if reach and reach + more >= EXACT:
                    yield pa.RecordBatch.from_arrays([*keys, pa.array(total[upper])], ["i", "j", "v"])
                    total, reach = np.zeros((width, width)), 0.0
                total += block.T @ block
                reach += more
        yield pa.RecordBatch.from_arrays([*keys, pa.array(total[upper])], ["i", "j", "v"])

    sums = rows.mapInArrow(run, "i int, j int, v double").groupBy("i", "j").agg(F.sum(F.col("v").cast(kind)).alias("v"))
    return {(r["i"], r["j"]): r["v"] for r in sums.collect()}


def fit_whitening(rows: DataFrame, size: int, components: int) -> Whitening | None:
    """Fits on the only column of ``rows``: whole-number vectors of ``size`` entries; None without any."""
    sums = (
        rows.select(F.posexplode(F.col(rows.columns[0])).alias("i", "x"))
        .groupBy("i")
        .agg(F.count("*").alias("n"), F.sum(F.col("x").cast("decimal(38,0)")).alias("s"))
        .collect()
    )
    if not sums:
        return None
    count = sums[0]["n"]
    total = [int(r["s"]) for r in sorted(sums, key=lambda r: r["i"])]
    centre = [(2 * s + count) // (2 * count) for s in total]
    excess = [s - count * m for s, m in zip(total, centre)]
    middle = np.array(centre, np.int64)
    products = _products(rows, size, lambda v: (v - middle).astype(float), size, "decimal(38,0)")
    covariance = np.zeros((size, size))
    for (i, j), v in products.items():  # whole numbers up to the one division
        covariance[i, j] = covariance[j, i] = (count * int(v) - excess[i] * excess[j]) / count**2
    values, axes = refine_axes(covariance)
    trace = float(np.trace(covariance))
    real = values > trace * size * np.finfo(float).eps
    kept = np.flatnonzero(real)[:components]
    return Whitening(count, middle, np.array(excess, np.int64), axes[:, kept] / np.sqrt(values[kept]), values[kept] / (trace or 1.0))


def whiten(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", components: int = 32) -> DataFrame:
    """One row per vector and principal component, strongest first, for up to ``components`` of them.

    ``vectors`` holds whole numbers (see :func:`fixed_point`), which makes every sum exact and
    reruns agree. Returns the id, ``component`` from 1, ``n`` (vectors fitted), ``deviation``
    (exact sum over the entries of (n * entry - their sum) squared; NULL beyond a long),
    ``whitened``, ``explained`` (the component's share of the variance) and ``identity_error``:
    the largest entry by which the covariance of the whitened vectors, measured over all of
    them, misses the identity.

    Incomplete vectors are left out, as are those that are not of the most common length (the
    longer one at a tie). Repeated rows and ids count and return as often as they occur; NULL
    ids are kept. Components without variance can't be scaled and are not returned, so equal
    vectors, or none, give no rows. Entries must lie within 2^26 of their mean for exact sums.
    """
    known = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("v")).where(complete(F.col("v")))
    common = known.groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = common["size"] if common else 0
    rows = known.where(F.size("v") == size).select("id", F.col("v").cast("array<long>").alias("v"))
    fit = fit_whitening(rows.select("v"), size, components) if size else None
    width = fit.axes.shape[1] if fit else 0
    schema = f"{id_col} long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not width:
        return vectors.sparkSession.createDataFrame([], schema)

    with_ones = lambda v: np.c_[fit.whitened(v), np.ones(len(v))]  # products with 1 are the sums
    found = _products(rows.select("v"), size, with_ones, width + 1, "double")
    mean = lambda i, j: found[i, j] / fit.count
    error = max(abs(mean(i, j) - mean(i, width) * mean(j, width) - (i == j)) for i in range(width) for j in range(i, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                found = _matrix(part.column(1), size)
                deviation, beyond = fit.deviations(found)
                each = pa.array(np.repeat(np.arange(len(part)), width))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(each),
                        pa.array(np.tile(np.arange(1, width + 1, dtype=np.int32), len(part))),
                        pa.array(np.full(len(each), fit.count)),
                        pa.array(deviation, mask=beyond).take(each),
                        pa.array(fit.whitened(found).ravel()),
                        pa.array(np.tile(fit.explained, len(part))),
                        pa.array(np.full(len(each), error)),
                    ],
                    ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                )

    return rows.mapInArrow(run, schema.replace(id_col, "id", 1)).withColumnRenamed("id", id_col)
