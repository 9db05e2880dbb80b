"""Whitened vectors against NumPy's eigenvalues and exact integer sums."""

import numpy as np

from skyledger.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id string, x int"


def table(spark, rows):
    return whitening.in_steps(spark.createDataFrame([(i, v, "extra", 1) for i, v in rows], SCHEMA).repartition(3))


def test_components_and_deviations(spark):
    rng = np.random.default_rng(4)
    c = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 3).astype(np.float32)
    c[100:200] = c[0]  # repeated vectors
    c = np.c_[c, c[:, 0], np.full(400, 2.5)]  # a repeated and a constant dimension: two directions without variance
    odd = [(900, None), (901, [1.0, None] + [0.0] * 6), (902, [float("nan")] * 8), (903, [float("inf")] * 8),
           (904, [1e30] * 8), (905, [1.0, 2.0]), (906, [])]
    vectors = table(spark, list(enumerate(c.tolist())) + odd)
    model = whitening.fit(vectors)
    x = np.floor(64 * c.astype(float)).astype(np.int64) + 1_000_000
    values = np.linalg.eigvalsh(np.cov(x.T, bias=True))[::-1]
    assert model.n == 400 and len(model.components) == 6
    np.testing.assert_allclose(model.eigenvalues, values[:6], rtol=1e-9)
    np.testing.assert_allclose(model.explained, values[:6] / values.sum(), rtol=1e-9)
    np.testing.assert_allclose(np.cov(x.T, bias=True) @ model.components.T, model.components.T * values[:6], atol=1e-6)
    assert model.identity_error < 1e-9
    out = {r.id: r for r in whitening.whiten(vectors, model).collect()}
    assert sorted(out) == list(range(400))
    white = np.array([out[i].whitened for i in range(400)])
    np.testing.assert_allclose(np.cov(white.T, bias=True), np.eye(6), atol=1e-9)
    apart = x * 400 - x.sum(0)
    assert [out[i].deviation for i in range(400)] == (apart * apart).sum(1).tolist()


def test_tiny_eigenvalues_keep_their_digits():
    rng = np.random.default_rng(8)
    size = 24
    turned = np.linalg.qr(rng.normal(size=(size, size)))[0]
    values = 10.0 ** -np.linspace(0, 6, size)
    columns = whitening.orthogonal_columns(whitening.pivoted_cholesky(turned * values @ turned.T))
    norms = np.sort((columns ** 2).sum(0))[::-1]
    np.testing.assert_allclose(norms, values, rtol=1e-8)
    unit = columns / np.sqrt((columns ** 2).sum(0))
    np.testing.assert_allclose(unit.T @ unit, np.eye(size), atol=1e-13)


def test_few_or_no_vectors(spark):
    for rows in ([], [(1, None)], [(1, [0.5, 0.25])], [(1, [0.5]), (2, [0.5])], [(1, [])]):
        vectors = table(spark, rows)
        model = whitening.fit(vectors)
        assert len(model.components) == 0 and model.identity_error == 0
        assert all(r.whitened == [] and r.deviation == 0 for r in whitening.whiten(vectors, model).collect())


def test_deviation_beyond_64_bits_is_null(spark):
    vectors = table(spark, [(1, [1e10]), (2, [-1e10]), (3, [0.0])])
    out = {r.id: r.deviation for r in whitening.whiten(vectors, whitening.fit(vectors)).collect()}
    assert out == {1: None, 2: None, 3: 0}
