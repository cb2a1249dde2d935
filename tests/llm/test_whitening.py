"""Whitening against a dense eigensolver and exact sums, on made-up vectors."""

from __future__ import annotations

from fractions import Fraction
from math import floor

import numpy as np
import pytest

from linkflow.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def symmetric(values, seed=0):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * np.array(values, dtype=float)) @ q.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 100, 40),
        [5, 5, 5, 4, 4, 3, 3, 3, 3, 3, 1, 0],  # ties at the border
        [1e6, 1e3, 1, 1e-3, 0, 0, 0, 0, 0, 0],
        [7],
        [2, 1],
    ],
)
def test_leading_components_equal_a_dense_solver(values):
    matrix = symmetric(values)
    got, axes = whitening.leading_components(matrix)
    want = sorted((v for v in np.linalg.eigvalsh(matrix) if v > 1e-10 * max(values)), reverse=True)[:8]
    assert np.allclose(got, want, rtol=1e-9, atol=1e-12 * max(values))
    assert np.allclose(axes.T @ axes, np.eye(len(got)), atol=1e-12)
    assert np.allclose(matrix @ axes, axes * got, atol=1e-11 * max(values))


def test_pivots_count_the_eigenvalues_below():
    matrix = symmetric([1, 2, 2, 5, 9])
    assert [whitening.below(matrix, s) for s in (0.5, 1.5, 3, 6, 10)] == [0, 1, 3, 4, 5]


def test_whitened_vectors(spark):
    rng = np.random.default_rng(5)
    x = (rng.normal(size=(500, 12)) * np.arange(1, 13) / 20 + 3).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(900, None, None), (901, [None] * 12, "x"), (902, [float("nan")] + [1.0] * 11, "x"), (903, [float("inf")] * 12, "x")]
    found = whitening.whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(4)).collect()
    assert len(found) == 500 * 8 and {r["n"] for r in found} == {500} and found[0]["identity_error"] < 1e-9
    steps = [[floor(1024 * Fraction(float(c))) + 100_000 for c in v] for v in x]
    sums = [sum(c) for c in zip(*steps)]
    assert {(r["vec_id"], int(r["deviation"])) for r in found} == {
        (i, sum((500 * c - s) ** 2 for c, s in zip(v, sums))) for i, v in enumerate(steps)
    }
    centred = np.array(steps) - np.array(sums) / 500
    values, axes = np.linalg.eigh(centred.T @ centred / 500)
    white = np.zeros((500, 8))
    for r in found:
        white[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["explained"] == pytest.approx(values[-r["component"]] / values.sum(), rel=1e-9)
    want = centred @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(white * np.sign(white[0]), want * np.sign(want[0]), atol=1e-8)


def test_few_short_and_huge_vectors(spark):
    rows = [(1, [1.0, 0.0], "a"), (1, [1.0], "b"), (None, [0.0, 3.0], "c"), (2, [], "d")]
    found = whitening.whiten(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r["vec_id"]), r["component"]) for r in found) == sorted((i, c) for i in ("1", "1", "2", "None") for c in (1, 2))
    huge = whitening.whiten(spark.createDataFrame([(1, [3e38, 1.0], ""), (2, [-3e38, 2.0], ""), (3, [0.0, 0.0], "")], SCHEMA))
    assert all(r["deviation"] > 2**63 for r in huge.collect() if r["vec_id"] < 3)
    for rows in ([], [(1, None, None)], [(1, [0.5, 0.5], ""), (2, [0.5, 0.5], "")]):
        assert whitening.whiten(spark.createDataFrame(rows, SCHEMA)).count() == 0
