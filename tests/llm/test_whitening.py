"""Whitened embeddings against eigenvectors of the covariance, on small made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from pkgweave.llm import whitening

SCHEMA = "vec_id long, vector array<double>, whitened string, packed int"


def rows_of(spark, vectors, first=0):
    return spark.createDataFrame([(first + i, v if v is None else [None if x is None else float(x) for x in v], "x", 1)
                                  for i, v in enumerate(vectors)], SCHEMA)


def expected(vectors, components):
    """Whitened vectors, shares of the variance and exact deviations, by a full decomposition."""
    x = np.floor(256 * np.array(vectors)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:components], axes[:, ::-1][:, :components]
    return n, (x - sums / n) @ axes / np.sqrt(values), values / centred.var(axis=0).sum(), ((n * x - sums) ** 2).sum(axis=1)


def test_components_match_a_full_decomposition(spark):
    rng = np.random.default_rng(4)
    good = (rng.standard_normal((60, 7)) * [9, 7, 5, 3, 1, 0.5, 0] + 3).tolist()
    good += good[:20]  # copies don't weigh more
    odd = [None, [1.0, None] + [0.0] * 5, [float("nan")] * 7, [float("inf")] + [0.0] * 6]
    found = whitening.whiten(rows_of(spark, good + odd).repartition(3), 4).orderBy("vec_id", "component").collect()
    n, whitened, explained, deviation = expected(good, 4)
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(len(good)) for c in range(1, 5)]
    own = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.allclose(own * np.sign((own * whitened).sum(axis=0)), whitened, atol=1e-10)
    assert np.allclose([r.explained for r in found[:4]], explained, rtol=1e-10)
    assert [r.deviation for r in found[::4]] == deviation.tolist()
    assert {r.n for r in found} == {n} and found[0].identity_error < 1e-10


def test_equal_variances_and_missing_directions(spark):
    """The corners of an octahedron have three equal variances and none in the fourth dimension."""
    corners = [[s * (i == k) for i in range(4)] for k in range(3) for s in (2, -2)]
    found = whitening.whiten(rows_of(spark, corners), 4).collect()
    assert sorted({r.component for r in found}) == [1, 2, 3]
    assert max(r.identity_error for r in found) < 1e-10 and np.allclose([r.explained for r in found], 1 / 3)


def test_a_long_spectrum_stops_early_and_still_finds_equal_values(spark):
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((40, 40)))[0]
    spread = np.array([1000.0, 1000.0, 500.0, *0.5 ** np.arange(37)])
    vectors = np.vstack([np.diag(spread), -np.diag(spread)]) @ turn
    found = whitening.whiten(rows_of(spark, vectors.tolist()), 3).collect()
    shares = sorted({(r.component, round(r.explained, 6)) for r in found})
    assert [c for c, _ in shares] == [1, 2, 3] and shares[0][1] == pytest.approx(shares[1][1], abs=1e-4)
    assert found[0].identity_error < 1e-9


@pytest.mark.parametrize("vectors", [[], [[1.0, 2.0]], [[1.0, 2.0]] * 3, [[]], [None]])
def test_nothing_to_whiten(spark, vectors):
    assert whitening.whiten(rows_of(spark, vectors)).count() == 0


def test_huge_entries_and_short_vectors(spark):
    found = whitening.whiten(rows_of(spark, [[1e30, 1.0], [-1e30], [3.0, 2.0], [4.0]]), 1).collect()
    assert len(found) == 4 and all(np.isfinite(r.whitened) for r in found)
    assert found[0].deviation is None  # beyond a long
