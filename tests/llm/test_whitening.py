import numpy as np
import pytest

from quayside.llm.whitening import (fit_whitening, identity_error, on_grid, orthogonal_columns, pivoted_cholesky, whiten)

KIND = "vec_id long, embedding array<double>, x string"


def test_factor_and_rotations_give_the_eigenvalues():
    rng = np.random.default_rng(5)
    for width, rank in ((1, 1), (7, 7), (12, 4), (33, 33)):
        a = rng.normal(size=(width, rank)) * 10.0 ** -np.arange(rank)[None] if rank < 5 else rng.normal(size=(width, rank))
        factor = pivoted_cholesky(a @ a.T)
        assert np.allclose(factor @ factor.T, a @ a.T, atol=1e-12)
        turned = orthogonal_columns(factor)
        found = np.sort((turned ** 2).sum(axis=0))[::-1]
        assert np.allclose(found, np.linalg.eigvalsh(a @ a.T)[::-1][: len(found)], rtol=1e-6)
        assert np.allclose(turned @ turned.T, a @ a.T, atol=1e-12)


def test_whitened_points_equal_those_of_a_direct_solution(spark):
    rng = np.random.default_rng(8)
    vectors = (rng.normal(size=(300, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.1])).tolist()
    rows = [(i, v, "other") for i, v in enumerate(vectors)] + [(0, vectors[0], None)] * 40       # repeated rows
    rows += [(900, None, ""), (901, [1.0, None, 0.0, 0.0, 0.0, 0.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    points = on_grid(spark.createDataFrame(rows, KIND))
    distinct = points.select("x").distinct()
    model = fit_whitening(distinct)
    found = whiten(points, model).collect()
    assert len(found) == 340
    x = np.floor(np.array(vectors) * 256)
    unique = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(unique.T, bias=True))
    order = np.argsort(-values)[:4]
    expected = (x - unique.mean(axis=0)) @ directions[:, order] / np.sqrt(values[order])
    got = np.array([r.whitened for r in found])
    expected = expected[[r.vec_id for r in found]]
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    n, sums = len(unique), unique.sum(axis=0).astype(int)
    assert all(r.deviation == int(((n * x[r.vec_id].astype(int) - sums) ** 2).sum()) for r in found)
    assert model.trace == pytest.approx(values.sum()) and identity_error(distinct, model) < 1e-9


def test_vectors_without_any_spread_have_no_components(spark):
    for rows in ([], [(1, [0.5, 2.0], ""), (2, [0.5, 2.0], "")], [(1, [], "")]):
        points = on_grid(spark.createDataFrame(rows, KIND))
        model = fit_whitening(points.select("x").distinct())
        assert [r.whitened for r in whiten(points, model).collect()] == [[]] * len(rows)
        assert identity_error(points, model) == 0


def test_shorter_vectors_go_on_with_zeros_and_huge_ones_stay_exact(spark):
    rows = [(1, [1.0, 2.0], ""), (2, [3.0], ""), (3, [4.0, 2.0 ** 40], "")]
    points = on_grid(spark.createDataFrame(rows, KIND))
    model = fit_whitening(points.select("x").distinct())
    assert (model.n, model.sums) == (3, [8 * 256, 2 ** 48 + 512])
    assert {r.vec_id: r.deviation for r in whiten(points, model).collect()} == {1: None, 2: None, 3: None}
