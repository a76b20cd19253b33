"""Whitening of embedding vectors: uncorrelated components of unit variance.

Each partition keeps the spectrum of the vectors it has seen, and further vectors change it by centred rank-one
updates: the new eigenvalues are the roots of a secular equation, and directions that
the vector doesn't touch are deflated. Spectra are combined by the same updates, one
for each direction of the smaller one and one for the distance of the means. A last pass
over all vectors measures their covariance within the combined basis and rotates it
into place (Rayleigh-Ritz), which removes the rounding errors of the updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from platelens.llm.text import share
from platelens.session import materialize, new_run_dir

#: Spectra that one task combines.
FAN_IN = 16

_EPS = np.finfo(float).eps


class Spectrum(NamedTuple):
    """``n`` vectors with their sum, and the spectrum of their scatter about their mean."""
    n: int
    total: np.ndarray
    values: np.ndarray   # rising
    vectors: np.ndarray  # one column each

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size), np.zeros(size), np.eye(size))

    def add(self, rows: np.ndarray) -> Spectrum:
        """Take in further vectors: one update for each, or for each row of their triangular
        factor where that has fewer rows, since it has the same scatter."""
        centred = rows - rows.mean(axis=0)
        return self._grow(np.linalg.qr(centred, mode="r") if len(rows) > 1 else centred, len(rows), rows.sum(axis=0))

    def combine(self, other: Spectrum) -> Spectrum:
        return self._grow(np.sqrt(np.maximum(other.values, 0))[:, None] * other.vectors.T, other.n, other.total)

    def _grow(self, steps: np.ndarray, n: int, total: np.ndarray) -> Spectrum:
        values, vectors = self.values, self.vectors
        if self.n and n:
            steps = np.vstack([steps, (total / n - self.total / self.n) * np.sqrt(self.n / (self.n + n) * n)])
        for step in steps:
            values, vectors = rank_one_update(values, vectors, step)
        return Spectrum(self.n + n, self.total + total, values, vectors)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, step: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors @ diag(values) @ vectors.T + outer(step, step)``, values rising."""
    z = vectors.T @ step
    size = max(values[-1], z @ z)
    if not size:
        return values, vectors
    small = 8 * _EPS * size
    near = np.flatnonzero(np.diff(values) <= small)
    if len(near):  # turn equal directions so that the vector touches only the last one of them
        vectors = vectors.copy()
        for i in near:
            if r := np.hypot(z[i], z[i + 1]):
                c, s = z[i + 1] / r, z[i] / r
                vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, r
    active = np.abs(z) * np.sqrt(size) > small
    if not active.any():
        return values, vectors
    poles, weights = values[active], z[active] ** 2
    origin, shift = secular_roots(poles, weights)
    apart = (poles[:, None] - poles[origin]) - shift  # pole minus root, without cancellation
    # the weights whose roots are exactly the computed ones, so that the directions stay orthogonal
    between = poles[:, None] - poles
    np.fill_diagonal(between, 1)
    ratio = -apart / np.where(np.eye(len(poles), dtype=bool), 1, -between)
    exact = np.sqrt(np.abs(ratio.prod(axis=1))) * np.sign(z[active])
    turn = exact[:, None] / apart
    turn /= np.sqrt((turn ** 2).sum(axis=0))
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[active] = poles[origin] + shift
    new_vectors[:, active] = vectors[:, active] @ turn
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, each as its nearest pole and the distance to it.

    One root lies above each pole and below the next one. The terms on either side of it
    are replaced by one term with the same value and slope, at the pole on that side; the
    resulting quadratic gives the next guess. A guess outside the known bounds is replaced by
    their middle.
    """
    k = len(poles)
    gap = np.append(np.diff(poles), weights.sum())
    at = np.arange(k)
    middle = 1 + (weights[:, None] / ((poles[:, None] - poles) - gap / 2)).sum(axis=0)
    upper = (middle < 0) & (at < k - 1)  # nearer to the next pole
    origin = at + upper
    start, end = np.where(upper, -gap, 0), np.where(upper, 0, gap)
    low, high = np.where(upper, -gap / 2, np.where(middle < 0, gap / 2, 0)), np.where(upper | (middle < 0), end, gap / 2)
    distance = poles[:, None] - poles[origin]
    below = (at[:, None] <= at).astype(float)
    x = (low + high) / 2
    with np.errstate(divide="ignore", invalid="ignore", over="ignore"):
        for _ in range(60):
            inverse = 1 / (distance - x)
            part = weights[:, None] * inverse
            slopes = part * inverse
            value = 1 + part.sum(axis=0)
            slope_low = (slopes * below).sum(axis=0)
            slope_high = slopes.sum(axis=0) - slope_low
            low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
            to_start, to_end = start - x, end - x
            a = value - slope_low * to_start - slope_high * to_end
            s, t = slope_low * to_start ** 2, slope_high * to_end ** 2
            b = a * (start + end) + s + t
            c = a * start * end + s * end + t * start
            q = (b + np.copysign(np.sqrt(np.maximum(b * b - 4 * a * c, 0)), b)) / 2
            one, two = q / a, c / q
            new = np.where((one > low) & (one < high), one, np.where((two > low) & (two < high), two, (low + high) / 2))
            new[-1] = start[-1] + s[-1] / a[-1] if a[-1] > 0 else new[-1]
            new = np.where(np.abs(value) <= 8 * _EPS * np.abs(part).sum(axis=0), x, new)
            moved, x = np.abs(new - x), new
            if (moved <= 1e-12 * np.abs(x)).all():
                break
    return origin, x


class Whitening(NamedTuple):
    """A fitted whitening; components run by falling variance."""
    n: int
    total: np.ndarray           # sum of the vectors
    variances: np.ndarray
    components: np.ndarray      # unit vectors, one column each
    explained: np.ndarray       # share of the total variance
    identity_error: float       # largest entry of the whitened vectors' covariance minus the identity

    def centred(self, rows: np.ndarray) -> np.ndarray:
        whole = np.floor(self.total / self.n)  # taken off first, so that a large mean costs no digits
        return rows - whole - (self.total - self.n * whole) / self.n

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """The whitened vectors; not a number for components without variance."""
        with np.errstate(divide="ignore", invalid="ignore"):
            return self.centred(rows) @ self.components / np.where(self.variances > 0, np.sqrt(self.variances), np.nan)


def usable_rows(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors of ``size`` finite entries, and where they stand in the column."""
    at = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    rows = column.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)
    finite = np.isfinite(rows).all(axis=1)
    return rows[finite], at[finite]


_SPECTRA = "n bigint, total array<double>, `values` array<double>, vectors array<double>"


def _packed(spectrum: Spectrum) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"n": spectrum.n, "total": spectrum.total, "values": spectrum.values,
                                        "vectors": spectrum.vectors.ravel()}],
                                      pa.schema([("n", pa.int64()), *((c, pa.list_(pa.float64())) for c in ("total", "values", "vectors"))]))


def _combined(rows: Iterator[dict], size: int) -> Spectrum:
    out = Spectrum.empty(size)
    for row in rows:
        out = out.combine(Spectrum(row["n"], *(np.array(row[c]) for c in ("total", "values")), np.array(row["vectors"]).reshape(size, size)))
    return out


def combined_spectrum(vectors: DataFrame, size: int) -> Spectrum:
    """The spectrum of all vectors of a one-column table, built by partitions and combined in a tree."""
    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum.empty(size)
        for batch in batches:
            rows, _ = usable_rows(batch.column(0), size)
            if len(rows):
                own = own.add(rows)
        if own.n:
            yield _packed(own)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _combined((row for batch in batches for row in batch.to_pylist()), size)
        if own.n:
            yield _packed(own)

    spark = vectors.sparkSession
    spectra = materialize(vectors.mapInArrow(partition, _SPECTRA), new_run_dir(spark, "spectra"))
    while (left := spectra.count()) > FAN_IN:
        spectra = materialize(spectra.repartition(-(-left // FAN_IN)).mapInArrow(join, _SPECTRA), new_run_dir(spark, "spectra"))
    return _combined((row.asDict() for row in spectra.collect()), size)


def covariance(vectors: DataFrame, project, size: int, width: int) -> np.ndarray:
    """The mean of the outer products of the projected vectors, summed up by Spark entry by entry."""
    upper = np.triu_indices(width)

    def partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            projected = project(usable_rows(batch.column(0), size)[0])
            total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(upper[0], pa.int32()), pa.array(upper[1], pa.int32()), pa.array(total[upper])],
                                         names=["i", "j", "v"])

    sums = vectors.mapInArrow(partition, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out = np.zeros((width, width))
    out[sums["i"], sums["j"]] = out[sums["j"], sums["i"]] = sums["v"]
    return out


def fit_whitening(df: DataFrame, vector_col: str, components: int | None = None) -> Whitening | None:
    """Fit a whitening on all vectors of ``vector_col``; ``None`` if there is none.

    Vectors count if all entries are finite numbers and if they have the most common length
    of the table (the shorter one at a tie). ``components`` is the number of components to
    keep, all by default. The table is read four times. What is sent to the driver depends
    on the vectors' length only.
    """
    vectors = df.select(vector_col).where(F.col(vector_col).isNotNull())
    size = vectors.agg(F.mode(F.size(vector_col), True)).first()[0]
    spectrum = combined_spectrum(vectors, size) if size else Spectrum.empty(0)
    if not spectrum.n:
        return None
    n, total = spectrum.n, spectrum.total
    rough = Whitening(n, total, np.ones(size), spectrum.vectors[:, ::-1], np.ones(size), 0.0)
    measured = covariance(vectors, lambda rows: rough.centred(rows) @ rough.components, size, size) / n
    variances, turn = np.linalg.eigh(measured)
    variances, axes = variances[::-1], rough.components @ turn[:, ::-1]
    variances = np.where(variances > size * _EPS * variances[0], variances, 0)
    axes = axes * np.where(axes[np.abs(axes).argmax(axis=0), np.arange(size)] < 0, -1, 1)  # the largest entry is positive
    kept = slice(components)
    model = Whitening(n, total, variances[kept], axes[:, kept], (variances / (variances.sum() or 1))[kept], 0.0)
    varied = int((model.variances > 0).sum())
    after = covariance(vectors, lambda rows: model.apply(rows)[:, :varied], size, varied) / n
    return model._replace(identity_error=float(np.abs(after - np.eye(varied)).max(initial=0)))


def whiten(df: DataFrame, model: Whitening, vector_col: str, out_col: str = "whitened") -> DataFrame:
    """Append the whitened vector as ``out_col``, which replaces a column of that name.

    Rows whose vector is null, of another length than the fitted ones or not finite are left
    out. Components without variance are null.
    """
    kept = [c for c in df.columns if c != out_col]
    shared = share(df.sparkSession, model)
    schema = df.select(*kept).schema.add(out_col, T.ArrayType(T.DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared()
        for batch in batches:
            rows, at = usable_rows(batch.column(len(kept)), len(model.total))
            white = model.apply(rows)
            ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
            lists = pa.ListArray.from_arrays(ends, pa.array(white.ravel(), from_pandas=True))
            yield pa.RecordBatch.from_arrays([*batch.select(range(len(kept))).take(pa.array(at)).columns, lists], names=[*kept, out_col])

    return df.select(*kept, F.col(vector_col).alias("_vector")).mapInArrow(run, schema)
