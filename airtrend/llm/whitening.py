"""Whiten vectors: principal directions of their covariance, each scaled to unit variance.

The covariance is never built up as sums of products. Every task keeps the
eigenvectors and eigenvalues of what it has seen and changes them with each
centred row, which adds a matrix of rank one: the new eigenvalues are the roots of
a secular equation. The tasks' spectra are combined the same way. A last pass
over the data measures the covariance in the directions found and turns them into
its exact eigenvectors (a Rayleigh-Ritz step).

Entries are held as whole multiples of a fixed step, so that sums come out equal
in whatever order the tasks finish.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airtrend.llm.storage import stored
from airtrend.sources.tables import read_table

#: Rows that are reduced together before they change a spectrum. It only bounds memory.
BLOCK = 8192
#: Spectra that one task combines.
FAN_IN = 8
EPS = np.finfo(np.float64).eps


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(values) + w w', each as its nearest entry of ``values`` and the distance to it.

    ``values`` rise strictly and no weight is zero. One root lies behind each value and
    before the next one, where 1 + sum(w^2 / (value - root)) is zero; it is found by halving.
    """
    squares = weights ** 2
    gaps = np.diff(values, append=values[-1] + squares.sum())
    middle = 1 + (squares / (values - (values + gaps / 2)[:, None])).sum(axis=1)
    # The distance is measured from the nearer end, so that it keeps all its digits.
    right = middle < 0
    right[-1] = False
    pole = np.where(right, np.arange(len(values)) + 1, np.arange(len(values)))
    low, high = np.where(right, -gaps / 2, 0.0), np.where(right, 0.0, np.where(middle < 0, gaps, gaps / 2))
    apart = values - values[pole][:, None]
    for _ in range(48):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            below = 1 + (squares / (apart - at[:, None])).sum(axis=1) < 0
        low, high = np.where(below, at, low), np.where(below, high, at)
    return pole, (low + high) / 2


@dataclass
class Spectrum:
    """Number, mean and scatter of some rows; the scatter by its eigenvalues (rising) and eigenvectors."""

    size: int
    n: int = 0
    mean: np.ndarray = field(default=None)
    values: np.ndarray = field(default=None)
    vectors: np.ndarray = field(default=None)

    def __post_init__(self) -> None:
        if self.mean is None:
            self.mean, self.values, self.vectors = np.zeros(self.size), np.zeros(self.size), np.eye(self.size)

    def add_outer(self, row: np.ndarray) -> None:
        """Add the product of ``row`` with itself to the scatter."""
        weights = self.vectors.T @ row
        scale = max(self.values[-1], float(weights @ weights))
        if scale == 0:
            return
        # Deflation: equal eigenvalues leave their vectors free, so all weight goes to one of them.
        starts = np.flatnonzero(np.append(True, np.diff(self.values) > 8 * EPS * scale))
        for first, end in zip(starts, np.append(starts[1:], self.size)):
            if end - first > 1:
                own = weights[first:end].copy()
                length = np.linalg.norm(own)
                own[-1] += np.copysign(length, own[-1])
                if length > 0:
                    mirror = own / np.linalg.norm(own)
                    part = self.vectors[:, first:end]
                    self.vectors[:, first:end] = part - 2 * np.outer(part @ mirror, mirror)
                    weights[first:end] -= 2 * mirror * (mirror @ weights[first:end])
                    weights[first:end - 1] = 0
        # Deflation: directions without weight stay as they are.
        moved = np.flatnonzero(np.abs(weights) > 8 * EPS * np.sqrt(scale))
        if not len(moved):
            return
        values = self.values[moved]
        pole, shift = secular_roots(values, weights[moved])
        # value i minus root j, with all its digits
        apart = (values[:, None] - values[pole]) - shift
        apart[apart == 0] = EPS * EPS * scale
        # Weights that have just these roots; vectors made from them are at right angles.
        ratio = -apart / (values - values[:, None] + np.eye(len(values)))
        fitted = np.sqrt(np.abs(np.prod(ratio, axis=1))) * np.where(weights[moved] < 0, -1, 1)
        turned = fitted[:, None] / apart
        turned /= np.linalg.norm(turned, axis=0)
        self.vectors[:, moved] = self.vectors[:, moved] @ turned
        self.values[moved] = values[pole] + shift
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _shift_mean(self, n: int, mean: np.ndarray) -> None:
        """Count ``n`` further rows with their own ``mean``, whose scatter is added apart."""
        step = mean - self.mean
        self.add_outer(step * np.sqrt(self.n * n / (self.n + n)))
        self.mean = self.mean + step * (n / (self.n + n))
        self.n += n

    def add_rows(self, rows: np.ndarray) -> None:
        """Count some rows. A triangular factor with the same scatter has no more rows than columns."""
        if not len(rows):
            return
        centred = rows - rows.mean(axis=0)
        for row in np.linalg.qr(centred, mode="r") if len(rows) > self.size else centred:
            self.add_outer(row)
        self._shift_mean(len(rows), rows.mean(axis=0))

    def add(self, other: "Spectrum") -> None:
        """Count the rows of another spectrum, one of its directions after the other."""
        if not other.n:
            return
        for value, vector in zip(other.values, other.vectors.T):
            self.add_outer(vector * np.sqrt(max(value, 0.0)))
        self._shift_mean(other.n, other.mean)

    def to_bytes(self) -> bytes:
        return np.concatenate([[self.n], self.mean, self.values, self.vectors.ravel()]).tobytes()

    @classmethod
    def from_bytes(cls, data: bytes, size: int) -> "Spectrum":
        n, rest = np.frombuffer(data)[0], np.frombuffer(data)[1:]
        return cls(size, int(n), rest[:size].copy(), rest[size:2 * size].copy(), rest[2 * size:].reshape(size, size).copy())


def matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The first column of all batches as matrices of at most ``BLOCK`` rows."""
    for batch in batches:
        for i in range(0, len(batch), BLOCK):
            yield matrix(batch.column(0).slice(i, BLOCK)).astype(np.float64)


def summed(rows: DataFrame, measure, length: int) -> np.ndarray:
    """Sum of ``measure`` (an array of ``length`` numbers) over blocks of rows; one array per task is collected in the end."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(length)
        for block in blocks(batches):
            total += measure(block)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(length, dtype=np.int32)), pa.array(total)], names=["i", "x"])

    sums = rows.mapInArrow(of_task, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).toArrow()
    out = np.zeros(length)
    out[sums["i"].to_numpy()] = sums["x"].to_numpy()
    return out


def spectrum_of(rows: DataFrame, size: int) -> Spectrum:
    """Spectrum of all ``rows`` (vector): one per task, combined in groups until one is left."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for block in blocks(batches):
            own.add_rows(block)
        yield pa.RecordBatch.from_arrays([pa.array([own.to_bytes()])], names=["spectrum"])

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Spectrum(size)
        for batch in batches:
            for data in batch.column(0):
                own.add(Spectrum.from_bytes(data.as_py(), size))
        yield pa.RecordBatch.from_arrays([pa.array([own.to_bytes()])], names=["spectrum"])

    parts = stored(rows.mapInArrow(of_task, "spectrum binary"), "spectra")
    left = parts.count()
    while left > FAN_IN:
        left = -(-left // FAN_IN)
        parts = stored(parts.repartition(left).mapInArrow(combine, "spectrum binary"), "spectra")
    out = Spectrum(size)
    for row in parts.collect():  # FAN_IN rows at most
        out.add(Spectrum.from_bytes(row["spectrum"], size))
    return out


@dataclass(frozen=True)
class Whitening:
    """Directions of unit length by falling variance, and what is needed to apply them."""

    n: int
    sums: np.ndarray        # whole numbers
    components: np.ndarray  # one per column
    variances: np.ndarray
    total_variance: float

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.n) @ self.components / np.sqrt(self.variances)


def fit_whitening(rows: DataFrame, size: int, components: int) -> Whitening:
    """Fit on ``rows`` (vector: array of ``size`` whole numbers), each counted as often as it occurs.

    A direction in which the rows do not vary can't be scaled to unit variance
    and is left out.
    """
    sums = rows.select(F.posexplode("vector").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x"), F.count(F.lit(1)).alias("n")).orderBy("i").collect()
    n, totals = sums[0]["n"], np.array([r["x"] for r in sums], dtype=np.int64)
    mean, basis = totals / n, spectrum_of(rows, size).vectors
    inner = summed(rows, lambda block: ((y := (block - mean) @ basis).T @ y).ravel(), size * size).reshape(size, size) / n
    variances, turned = np.linalg.eigh((inner + inner.T) / 2)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > size * EPS * max(variances.max(), 0)]
    return Whitening(n, totals, basis @ turned[:, order], variances[order], float(np.trace(inner)))


def identity_error(rows: DataFrame, fitted: Whitening) -> float:
    """How far the covariance of the whitened rows is from the identity: its largest entry."""
    k = len(fitted.variances)
    sums = summed(rows, lambda block: np.concatenate([(y := fitted.apply(block)).sum(axis=0), (y.T @ y).ravel()]), k + k * k) / fitted.n
    covariance = sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k])
    return float(np.abs(covariance - np.eye(k)).max(initial=0.0))


def deviations(rows: np.ndarray, fitted: Whitening) -> pa.Array:
    """Squared distance of n times each row from the sums, exact; null where it exceeds a long."""
    apart = rows * fitted.n - fitted.sums
    fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 9.2e18
    return pa.array((apart ** 2).sum(axis=1), mask=~fits)


def whiten(vectors: DataFrame, components: int = 4, steps: int = 256) -> DataFrame:
    """Coordinates of each vector along the main directions of all, at unit variance.

    ``vectors`` has vec_id and vector (array of numbers); other columns are ignored.
    Entries are rounded down to multiples of 1 / ``steps``. Rows whose vector is
    null, empty or holds a null or a number that is not finite are dropped, and so
    are those of another length than most. The fit counts equal vectors once.
    Returns a row for each vector and component (from 1, by falling variance): vec_id,
    component, n (vectors fitted), deviation (see ``deviations``), whitened,
    explained (the component's share of all variance) and identity_error. An empty
    table, or one of equal vectors, gives an empty result.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
    usable = vectors.where(F.coalesce(finite & (F.size("vector") > 0), F.lit(False)))
    fixed: Column = F.transform("vector", lambda x: F.floor(x.cast("double") * steps).cast("long"))
    whole = usable.select("vec_id", fixed.alias("vector"))
    distinct = stored(whole.select("vector").distinct(), "distinct")
    size = distinct.groupBy(F.size("vector").alias("size")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "size").first()
    if size is None:
        return spark.createDataFrame([], RESULT)
    of_size = F.size("vector") == size["size"]
    fitted = fit_whitening(distinct.where(of_size), size["size"], components)
    error = identity_error(distinct.where(of_size), fitted)
    shared = spark.sparkContext.broadcast(fitted)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        k = len(own.variances)
        for batch in batches:
            for i in range(0, len(batch), BLOCK):
                part = batch.slice(i, BLOCK)
                rows = matrix(part.column(1))
                which = pa.array(np.repeat(np.arange(len(rows)), k))
                yield pa.RecordBatch.from_arrays([
                    part.column(0).take(which), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(which), own.n)), deviations(rows, own).take(which), pa.array(own.apply(rows).ravel()),
                    pa.array(np.tile(own.variances / own.total_variance, len(rows))), pa.array(np.full(len(which), error))], names=NAMES)

    return whole.where(of_size).select(F.col("vec_id").cast("long"), "vector").mapInArrow(apply, RESULT)


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
NAMES = [field.split()[0] for field in RESULT.split(", ")]


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings along their four main directions."""
    return whiten(read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
