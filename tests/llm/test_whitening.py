"""Whitened embeddings against a plain computation on the same vectors."""

from __future__ import annotations

import math
import random

import numpy as np

from dataloom.llm import exact_spectrum, queries, whitening


def plain(vectors):
    """Deviations, component variances and the covariance of whole steps, by dense arithmetic."""
    x = [[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors]
    n, sums = len(x), [sum(c) for c in zip(*x)]
    deviations = [sum((n * c - s) ** 2 for c, s in zip(row, sums)) for row in x]
    centred = np.array([[c - s / n for c, s in zip(row, sums)] for row in x])
    return deviations, centred, centred.T @ centred / n


def check(found, vectors, components):
    deviations, centred, covariance = plain(list(vectors.values()))
    values = np.linalg.eigvalsh(covariance)[::-1][:components]
    white = np.zeros((len(vectors), len(values)))
    place = {key: i for i, key in enumerate(vectors)}
    assert len(found) == white.size
    for r in found:
        i = place[r["id"]]
        white[i, r["component"] - 1] = r["whitened"]
        assert r["n"] == len(vectors) and r["deviation"] == deviations[i] and r["identity_error"] < 1e-9
        assert math.isclose(r["explained"], values[r["component"] - 1] / np.trace(covariance), rel_tol=1e-9)
    assert np.allclose(white.T @ white / len(vectors), np.eye(len(values)), atol=1e-9)
    # whitened columns times standard deviations are projections, which lead back to directions
    directions = np.linalg.lstsq(white * np.sqrt(values), centred, rcond=None)[0]
    assert np.allclose(directions @ directions.T, np.eye(len(values)), atol=1e-8)
    assert np.allclose(covariance @ directions.T, directions.T * values, atol=1e-8 * values[0])


def test_whitening_matches_plain_arithmetic(spark):
    rnd = random.Random(1)
    vectors = {i: [rnd.gauss(0, j + 1) for j in range(5)] for i in range(60)}
    other = {100 + i: [rnd.random() for _ in range(3)] for i in range(9)}
    odd = [(200, None), (201, []), (202, [1.0, None, 2.0]), (203, [1.0, math.inf, 2.0]), (204, [math.nan] * 5), (205, [1e30] * 5)]
    rows = [(i, v, "x", 0) for i, v in [*vectors.items(), *other.items(), *odd]]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, id string, n int").repartition(5)
    found = whitening.whiten(table, components=4).collect()
    check([r for r in found if r["id"] < 100], vectors, 4)
    check([r for r in found if r["id"] >= 100], other, 3)
    assert whitening.whiten(table.limit(0)).collect() == []


def test_equal_and_flat_vectors(spark):
    def whiten(vectors):
        return whitening.whiten(spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<float>")).collect()

    assert whiten([[1.0, 2.0]] * 3) == []  # no variance, no components
    line = whiten([[0.0, 1.0], [1.0, 1.0], [1.0, 1.0]])
    assert [r["component"] for r in line] == [1, 1, 1] and {r["explained"] for r in line} == {1.0}
    # the corners of a square vary alike in every direction
    check(whiten([[0.0, 0.0], [1.0, 0.0], [0.0, 1.0], [1.0, 1.0]]), dict(enumerate([[0, 0], [1, 0], [0, 1], [1, 1]])), 2)


def test_large_entries_keep_deviations_exact(spark):
    vectors = {0: [1e7, 3.0], 1: [-1e7, 5.5], 2: [2.0, 9.0]}
    found = whitening.whiten(spark.createDataFrame(list(vectors.items()), "vec_id bigint, embedding array<double>")).collect()
    wanted = plain(list(vectors.values()))[0]
    assert all(r["deviation"] == wanted[r["id"]] for r in found)
    huge = whitening.whiten(spark.createDataFrame([(0, [1e11]), (1, [0.0])], "vec_id bigint, embedding array<double>")).collect()
    assert [r["deviation"] for r in huge] == [None, None]


def test_polynomial_of_a_known_matrix():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 5]], object)
    poly = exact_spectrum.characteristic_polynomial(matrix)
    assert poly == [-15, 23, -9, 1]
    assert [float(v) for v in exact_spectrum.eigenvalues(poly, 3)] == [5.0, 3.0, 1.0]


def test_whitening_report_columns(spark, sf01):
    found = queries.whitening_report(spark, sf01)
    assert found.dtypes == [("vec_id", "bigint"), ("component", "int"), ("n", "bigint"), ("deviation", "bigint"), ("whitened", "double"),
                            ("explained", "double"), ("identity_error", "double")]
    assert found.count() == 32 * spark.read.parquet(f"{sf01}/embeddings.parquet").count()
    assert found.first()["identity_error"] < 1e-9
