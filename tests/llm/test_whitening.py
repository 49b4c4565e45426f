"""Whitening against a dense eigenvalue decomposition."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from culprit.llm import whitening


@pytest.mark.parametrize("spectrum", [np.linspace(1, 2, 40), 0.5 ** np.arange(40), np.r_[np.full(5, 1e6), np.ones(35)]])
def test_components_of_known_matrices(spectrum):
    q, _ = np.linalg.qr(np.random.default_rng(1).normal(size=(40, 40)))
    matrix = (q * spectrum) @ q.T
    passes = []
    values, vectors, residual = whitening.principal_components(lambda c: passes.append(1) or matrix @ c, 40, 6)
    assert values == pytest.approx(np.sort(spectrum)[::-1][:6], rel=1e-12, abs=1e-14 * spectrum.max())
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * spectrum.max() and residual < 1e-12
    assert len(passes) < 300


@pytest.fixture(scope="module")
def rows(spark):
    draw = np.random.default_rng(5)
    made = np.floor(draw.normal(size=(500, 24)) * np.geomspace(400, 20, 24) + 1e6).astype(int).tolist()
    odd = [None, [], [None] * 24, made[0][:3]]
    return spark.createDataFrame(list(enumerate([*made, *made[:40], *odd])), "vec_id long, embedding array<long>").repartition(3)


def test_whitened_vectors_equal_dense_results(rows):
    fitted = whitening.fit_whitening(rows, components=8)
    x = np.array([r.embedding for r in rows.where("vec_id < 500").orderBy("vec_id").collect()])
    assert fitted.n == 500 and list(fitted.sums) == x.sum(axis=0).tolist()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / 500)
    assert fitted.eigenvalues == pytest.approx(values[::-1][:8], rel=1e-11)
    assert fitted.trace == pytest.approx(values.sum())
    got = {r.vec_id: r.w for r in rows.select("vec_id", fitted.whitened(F.col("embedding")).alias("w")).collect()}
    want = centred @ vectors[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    found = np.array([got[i] for i in range(500)])
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-9
    assert np.abs(found.T @ found / 500 - np.eye(8)).max() < 1e-9 > fitted.identity_error
    assert got[500] == got[0] and [got[540 + i] for i in range(4)] == [None] * 4


def test_few_or_equal_vectors(spark, rows):
    assert whitening.fit_whitening(rows.limit(0)) is None
    line = spark.createDataFrame([(float(i), 1.0, -0.5 * i) for i in range(5)], "a double, b double, c double") \
        .select(F.array("a", "b", "c").alias("embedding"))
    assert len(whitening.fit_whitening(line).eigenvalues) == 1
    assert len(whitening.fit_whitening(line.limit(1)).eigenvalues) == 0
    infinite = spark.createDataFrame([([float("inf"), 1.0],), ([float("nan"), 1.0],)], "embedding array<double>")
    assert whitening.fit_whitening(infinite) is None
