"""Whitened embeddings against numpy's eigenvectors of the same rows."""

import numpy as np

from registry_lake.llm.whitening import bidiagonalise, fit_whitening, whiten


def singular(x, wanted):
    return bidiagonalise(lambda w: (x.T @ (x @ w), float((x @ w) @ (x @ w))), x.shape[1], float(np.sum(x**2)), wanted)


def test_bidiagonalisation_finds_equal_and_missing_deviations():
    q, _ = np.linalg.qr(np.random.default_rng(1).standard_normal((60, 12)))
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((12, 12)))
    deviations = np.array([9, 5, 5, 5, 3, 2, 2, 1, 0.5, 0, 0, 0])
    vectors, sigma = singular(q * deviations @ turn, 8)
    assert np.allclose(sigma[:8], deviations[:8], atol=1e-9)
    assert np.allclose(vectors[:8] @ vectors[:8].T, np.eye(8), atol=1e-12)
    assert np.allclose(np.abs(vectors[0] @ turn[0]), 1, atol=1e-12)


def test_bidiagonalisation_stops_early_when_the_rest_is_small():
    calls = []
    x = np.random.default_rng(3).standard_normal((500, 200)) * 0.5 ** np.arange(200)

    def product(w):
        calls.append(1)
        u = x @ w
        return x.T @ u, float(u @ u)

    _, sigma = bidiagonalise(product, 200, float(np.sum(x**2)), 4)
    assert np.allclose(sigma[:4], np.linalg.svd(x)[1][:4], rtol=1e-12) and len(calls) < 60


def test_whitening_matches_the_eigenvectors(spark):
    # Made-up vectors: correlated columns, a constant one, repeated rows, and rows that can't be used.
    rng = np.random.default_rng(4)
    good = np.column_stack([rng.standard_normal((300, 5)) @ rng.standard_normal((5, 5)), np.full(300, 2.5)])
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(np.vstack([good, good[:100]]))]
    bad = [(900, None, "x"), (901, [1.0] * 5 + [None], "x"), (902, [1.0] * 5 + [float("nan")], "x"), (903, [1.0] * 5 + [float("inf")], "x"), (904, [], "x"), (905, [1.0], "x")]
    df = spark.createDataFrame(rows + bad, "id long, embedding array<double>, whitened string").repartition(5)
    model = fit_whitening(df, components=6)
    grid = np.unique(np.floor(64 * good).astype(int), axis=0)
    variances, vectors = np.linalg.eigh(np.cov(grid.T, bias=True))
    assert model.n == len(grid) and len(model.components) == 5 and model.identity_error < 1e-9
    assert np.allclose(model.variances, variances[::-1][:5], rtol=1e-11) and np.isclose(model.total, variances.sum())

    got = {r.id: r for r in whiten(df, model).collect()}
    assert set(got) == set(range(400))
    sums = grid.sum(axis=0)
    for i in (0, 57, 399):
        x = np.floor(64 * np.array(rows[i][1])).astype(int)
        want = (x - sums / len(grid)) @ vectors[:, ::-1][:, :5] / np.sqrt(variances[::-1][:5])
        assert np.allclose(np.abs(got[i].whitened), np.abs(want), atol=1e-9)
        assert int(got[i].deviation) == sum((len(grid) * int(a) - int(s)) ** 2 for a, s in zip(x, sums))


def test_whitening_without_rows_or_variance(spark):
    none = spark.createDataFrame([(1, None)], "id long, embedding array<float>")
    assert whiten(none, fit_whitening(none)).count() == 0
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "id long, embedding array<float>")
    assert [(r.whitened, int(r.deviation)) for r in whiten(same, fit_whitening(same)).collect()] == [([], 0)] * 2
