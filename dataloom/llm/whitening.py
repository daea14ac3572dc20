"""Whitening embeddings: their coordinates along the principal components, each scaled to variance 1."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dataloom.llm import exact_spectrum

# Steps per unit of an entry, and what is added to the whole number of steps.
STEPS, OFFSET = 64, 1_000_000
# Entries from here on don't fit the exact sums; their vectors are left out.
LARGEST = 2.0 ** 40


@dataclass
class Whitening:
    """The fitted components of all vectors of one length."""

    rows: int
    sums: list[int]  # per dimension
    directions: np.ndarray  # dimensions x components, each divided by its standard deviation
    explained: np.ndarray  # share of the variance of each component
    identity_error: float = 0.0

    def apply(self, steps: np.ndarray) -> np.ndarray:
        """Whitened coordinates of rows of whole steps."""
        return (steps - np.array([s / self.rows for s in self.sums])) @ self.directions

    def deviations(self, steps: np.ndarray) -> list[int | None]:
        """Per row the exact sum of (rows x entry - sum)^2; None beyond 64 bits."""
        largest = self.rows * int(np.abs(steps).max(initial=0)) + max(map(abs, self.sums), default=0)
        fits = largest ** 2 * max(len(self.sums), 1) < 2 ** 63
        apart = steps.astype(np.int64 if fits else object) * self.rows - np.array(self.sums, np.int64 if fits else object)
        return [v if v < 2 ** 63 else None for v in (apart ** 2).sum(axis=1).tolist()]


def _steps(batch: pa.RecordBatch) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and whole steps of all usable vectors, by length.

    The steps lack ``OFFSET``. It moves all vectors alike, so no result depends on it, and small numbers keep sums short.
    """
    vectors = batch.column("vector")
    lengths = pc.fill_null(pc.list_value_length(vectors), 0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]).tolist():
        chosen = pa.array(lengths == length)
        entries = pc.list_flatten(vectors.filter(chosen)).cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
        usable = (np.abs(entries) < LARGEST).all(axis=1)  # false for nulls, which are NaN here, too
        yield batch.column("id").filter(chosen).filter(pa.array(usable)), np.floor(entries[usable] * STEPS)


def _gram(steps: np.ndarray) -> np.ndarray:
    """The exact sum of products of every two dimensions."""
    if len(steps) * np.abs(steps).max(initial=0) ** 2 < 2.0 ** 53:
        return (steps.T @ steps).astype(np.int64).astype(object)  # doubles are exact so far
    whole = steps.astype(np.int64).astype(object)
    return whole.T @ whole


def _moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of products per length of vector. A dimension of ones in front makes counts and sums of them, too."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, steps in _steps(batch):
            length = steps.shape[1]
            found[length] = found.get(length, 0) + _gram(np.hstack([np.ones((len(steps), 1)), steps]))
    for length, sums in found.items():
        i, j = np.triu_indices(length + 1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(i), length), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()),
             pa.array(sums[i, j].tolist(), pa.decimal128(38, 0))], ["length", "i", "j", "total"])


def fit(rows: DataFrame, components: int) -> dict[int, Whitening]:
    """The whitening of each length of vector among ``rows`` of ``id, vector``.

    Every task sums products exactly. The driver gets one row per pair of dimensions, takes the exact covariance from
    them and its components by way of the characteristic polynomial.
    """
    sums = rows.mapInArrow(_moments, "length int, i int, j int, total decimal(38, 0)")
    totals: dict[int, dict[tuple[int, int], int]] = {}
    for r in sums.groupBy("length", "i", "j").agg(F.sum("total").alias("total")).collect():
        totals.setdefault(r["length"], {})[r["i"], r["j"]] = int(r["total"])
    found = {}
    for length, total in totals.items():
        n, sums_of = total[0, 0], [total[0, i + 1] for i in range(length)]
        if not n:
            continue
        scatter = np.array([[n * total[min(i, j) + 1, max(i, j) + 1] - sums_of[i] * sums_of[j] for j in range(length)]
                            for i in range(length)], object)  # n^2 times the covariance
        values = exact_spectrum.eigenvalues(exact_spectrum.characteristic_polynomial(scatter), components)
        vectors = exact_spectrum.eigenvectors(scatter, values)
        variances = np.array([float(v) for v in values]) / n ** 2
        found[length] = Whitening(n, sums_of, vectors / np.sqrt(variances), variances * n ** 2 / float(np.trace(scatter) or 1))
    return found


def _check(rows: DataFrame, fitted: dict[int, Whitening]) -> None:
    """Measures how far the covariance of the whitened vectors is from the identity."""
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, steps in _steps(batch):
                length = steps.shape[1]
                white = np.hstack([np.ones((len(steps), 1)), shared.value[length].apply(steps)])
                sums[length] = sums.get(length, 0) + white.T @ white
        for length, total in sums.items():
            yield pa.RecordBatch.from_arrays([pa.array([length] * total.size, pa.int32()), pa.array(range(total.size), pa.int32()),
                                              pa.array(total.ravel())], ["length", "at", "total"])

    totals: dict[int, dict[int, float]] = {}
    for r in rows.mapInArrow(products, "length int, at int, total double").groupBy("length", "at").agg(F.sum("total").alias("total")).collect():
        totals.setdefault(r["length"], {})[r["at"]] = r["total"]
    for length, total in totals.items():
        model = fitted[length]
        k = len(model.explained)
        mean = np.array([total[i] for i in range((k + 1) ** 2)]).reshape(k + 1, k + 1) / model.rows
        covariance = mean[1:, 1:] - np.outer(mean[0, 1:], mean[0, 1:])
        model.identity_error = float(np.abs(covariance - np.eye(k)).max(initial=0))


def whiten(vectors: DataFrame, components: int = 32, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id, component, n, deviation, whitened, explained, identity_error``: a row per vector and component.

    Entries count in whole steps of 1/64, rounded down, which makes sums exact. Components are numbered from 1 by
    falling variance; those without variance are left out, so equal vectors give no rows. ``n`` counts the vectors
    fitted, ``deviation`` is the exact sum of (n x entry - sum)^2 over the dimensions (null beyond 64 bits),
    ``explained`` the component's share of the variance and ``identity_error`` the largest fault in the covariance of
    ``whitened``.

    Vectors that are null or empty, or that hold entries that are null, not finite or of 2^40 and more, are left out. Vectors
    of each length are fitted on their own. Rows that repeat an id each get their rows; an empty table gives none.
    Other columns are not read, whatever their names.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    fitted = fit(rows, components)
    _check(rows, fitted)
    shared = rows.sparkSession.sparkContext.broadcast(fitted)  # bounded by the lengths of the vectors

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):  # each row gives many
                for ids, steps in _steps(batch.slice(start, 1000)):
                    model = shared.value.get(steps.shape[1])
                    if not len(steps):
                        continue
                    k = len(model.explained)
                    each = np.repeat(np.arange(len(steps)), k)
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, k + 1), len(steps)), pa.int32()),
                         pa.array(np.full(len(each), model.rows, np.int64)), pa.array(model.deviations(steps), pa.int64()).take(pa.array(each)),
                         pa.array(model.apply(steps).ravel()), pa.array(np.tile(model.explained, len(steps))),
                         pa.array(np.full(len(each), model.identity_error))],
                        ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(apply, f"id {vectors.schema[id_col].dataType.simpleString()}, component int, n bigint, deviation bigint, "
                                  "whitened double, explained double, identity_error double")
