"""Whitening against a dense solution."""

from __future__ import annotations

import numpy as np
import pytest

from strata.llm import whitening


def rows_of(spark, vectors):
    return spark.createDataFrame(
        [(i, v, 7) for i, v in enumerate(vectors)], "vec_id long, vector array<long>, n int")


@pytest.mark.parametrize("rank", [3, 8])
def test_whitening_equals_the_dense_solution(spark, rank):
    draw = np.random.default_rng(rank)
    x = (draw.integers(-50, 50, (200, rank)) @ draw.integers(-3, 4, (rank, 8))) + 1_000_000
    vectors = [*x.tolist(), None, [1, None] + [0] * 6, [1, 2]]
    found = whitening.whiten(spark, rows_of(spark, vectors), wanted=5).toPandas()
    centred = x - x.mean(0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    many = min(rank, 5)
    assert len(found) == 200 * many and set(found.n) == {200}
    assert found.identity_error.max() < 1e-9
    whole = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(whole), np.abs(centred @ directions[:, :many] / np.sqrt(values[:many])))
    shares = found.groupby("component").explained.first()
    assert np.allclose(shares, values[:many] / values.sum(), rtol=1e-9)
    deviations = found.groupby("vec_id").deviation.first().tolist()
    assert deviations == ((200 * x - x.sum(0)) ** 2).sum(1).tolist()


def test_equal_deviations_are_all_found(spark):
    """The corners of a cube vary alike in all directions."""
    corners = [[a, b, c, 0] for a in (0, 2) for b in (0, 2) for c in (0, 2)]
    found = whitening.whiten(spark, rows_of(spark, corners)).toPandas()
    assert len(found) == 8 * 3 and np.allclose(found.explained, 1 / 3)


@pytest.mark.parametrize("vectors", [[], [None], [[1, 2]], [[1, 2], [1, 2]], [[]]])
def test_vectors_that_do_not_vary(spark, vectors):
    assert whitening.whiten(spark, rows_of(spark, vectors)).collect() == []
