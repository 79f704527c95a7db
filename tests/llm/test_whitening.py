"""Whitened embeddings against numpy on the distinct vectors."""

from __future__ import annotations

import numpy as np
import pytest

from reelscore.llm.eigen import eigen_refined
from reelscore.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, n int, x string, label int"


def with_spectrum(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    return (turn * np.asarray(values)) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 9, 40),
        [5, 5, 5, 5, 2, 2, 1, 0, 0],
        [1 + 1e-9 * i for i in range(12)] + [3, 3 + 1e-7],
        [1e6, 1, 1e-6, 1e-6],
        [2.0] * 10,
        [7.0],
    ],
)
def test_refined_eigenvectors_reach_double_precision(values):
    matrix = with_spectrum(values)
    found, axes = eigen_refined(matrix)
    size = np.abs(values).max()
    assert np.allclose(found, np.sort(values)[::-1], atol=4e-14 * size)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-14 * max(4, len(values))
    assert np.abs(matrix @ axes - axes * found).max() < 1e-14 * size * max(4, len(values))


def test_single_precision_alone_would_not_do():
    matrix = with_spectrum(np.linspace(1, 9, 40))
    axes = np.linalg.eigh(matrix.astype("float32"))[1].astype("float64")
    assert np.abs(axes.T @ axes - np.eye(40)).max() > 1e-9


def rows(seed=0, n=300, width=6):
    rng = np.random.default_rng(seed)
    found = [(i, [float(v) for v in rng.normal(size=width) * [5, 3, 2, 1, 0.5, 0.1]]) for i in range(n)]
    found += [(1000 + i, found[0][1]) for i in range(200)]  # copies must not pull the components
    odd = [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2002, [float("nan")] * width), (2003, [float("inf")] + [0.0] * 5)]
    return found + odd + [(None, found[3][1]), (5, found[5][1]), (2004, [-0.0] * width)]


def table(spark, found):
    return spark.createDataFrame([(i, v, 1, "x", None) for i, v in found], SCHEMA).repartition(4)


def test_whitening_matches_numpy(spark):
    got = whiten(table(spark, rows())).collect()
    good = [(i, v) for i, v in rows() if v and all(c is not None and np.isfinite(c) for c in v)]
    x = np.array([[int(np.floor(256 * np.float64(np.float32(c)))) for c in v] for _, v in good])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = {}
    for (i, _), row in zip(good, x):
        for c in range(1, 5):
            shared = (n, int(((n * row - sums) ** 2).sum()))
            want.setdefault((i, c), []).append((*shared, (row - sums / n) @ axes[:, -c] / np.sqrt(values[-c]), values[-c] / values.sum()))
    assert len(got) == 4 * len(good)
    sign = {c: np.sign(next(r.whitened for r in got if r.vec_id == 7 and r.component == c) * want[7, c][0][2]) for c in range(1, 5)}
    for r in got:
        n, far, value, share = want[r.vec_id, r.component][0]
        assert (r.n, int(r.deviation)) == (n, far)
        assert r.whitened == pytest.approx(sign[r.component] * value, abs=1e-10)
        assert r.explained == pytest.approx(share, rel=1e-9)
        assert r.identity_error < 1e-10


def test_tables_without_variance_have_no_rows(spark):
    assert whiten(table(spark, [])).count() == 0
    assert whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    assert whiten(table(spark, [(1, []), (2, None)])).count() == 0


def test_large_entries_and_vectors_of_several_lengths(spark):
    found = [(1, [3e38, 1.0]), (2, [0.5]), (3, [2.0, 8.0, -1e9]), (4, [0.0, 0.0, 0.0])]
    got = whiten(table(spark, found)).collect()
    assert {r.vec_id for r in got} == {1, 2, 3, 4}
    x = np.array([[1 << 32, 256, 0], [128, 0, 0], [512, 2048, -(1 << 32)], [0, 0, 0]], object)
    want = ((4 * x - x.sum(0)) ** 2).sum(1)
    assert all(int(r.deviation) == want[r.vec_id - 1] for r in got)
