"""Whitening against a dense eigenvalue solver, on small tables."""

from __future__ import annotations

import numpy as np
import pytest

from stellate.llm.whitening import fit_whitening, strongest_directions, whiten

NAN, INFINITE = float("nan"), float("inf")


def rows_of(spark, vectors, extra=()):
    rows = [(k, v, "kept") for k, v in enumerate([*vectors, *extra])]
    return spark.createDataFrame(rows, "vec_id long, vector array<double>, note string").repartition(4)


def test_equals_a_dense_solver(spark):
    rng = np.random.default_rng(3)
    x = np.round(rng.standard_normal((400, 20)) * np.linspace(900, 300, 20)) + 1e6
    odd = [None, [], [1.0, 2.0], [NAN] * 20, [*([1.0] * 19), INFINITE], [*([1.0] * 19), None]]
    # A row that is there twice counts twice.
    x = np.vstack([x, x[:1]])
    fitted = whiten(rows_of(spark, x.tolist(), odd), 5).collect()
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    values, vectors = values[::-1], vectors[:, ::-1]
    wanted = (x - x.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    found = np.zeros((len(x), 5))
    for r in fitted:
        assert r.note == "kept" and r.explained == pytest.approx(values[r.component - 1] / values.sum(), rel=1e-12)
        found[r.vec_id, r.component - 1] = r.whitened
    assert len(fitted) == 5 * len(x)
    for k in range(5):
        assert min(abs(found[:, k] - wanted[:, k]).max(), abs(found[:, k] + wanted[:, k]).max()) < 1e-9
    assert fit_whitening(rows_of(spark, x.tolist())).identity_error < 1e-12


def test_directions_without_variance_are_left_out(spark):
    line = [[float(k), 2.0 * k, 5.0] for k in range(6)]
    assert {r.component for r in whiten(rows_of(spark, line)).collect()} == {1}
    assert whiten(rows_of(spark, [[3.0, 4.0]] * 3)).collect() == []
    assert whiten(rows_of(spark, [], [None])).collect() == []


@pytest.mark.parametrize("steps", [1, 3, 9])
def test_solver_reaches_rounding_level_in_a_large_space(steps):
    rng = np.random.default_rng(4)
    basis, _ = np.linalg.qr(rng.standard_normal((300, 300)))
    # Close and equal eigenvalues among the wanted ones.
    spectrum = np.concatenate(([5, 5, 4.999, 3], np.linspace(2.9, 0, 296)))
    matrix = (basis * spectrum) @ basis.T
    passes = []
    values, found = strongest_directions(lambda q: passes.append(q.shape) or matrix @ q, 300, 6, steps)
    assert np.allclose(values, spectrum[:6], atol=1e-13)
    assert np.linalg.norm(matrix @ found - found * values, axis=0).max() < 1e-12
    assert np.allclose(found.T @ found, np.eye(6), atol=1e-13)
