import numpy as np
import pytest

from docspark.llm.whitening import eigenvalues_above, leading_components, whitened


def symmetric(values, seed=1):
    q, _ = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))
    return (q * values) @ q.T


@pytest.mark.parametrize("values", [
    np.arange(40.0, 0, -1), [100.0] * 3 + [5.0] * 30, [1e6, 1e3, 1, 1e-3, 0, 0], np.geomspace(1, 1e-6, 50),
    [1000.0, *np.linspace(50, 30, 200)], 60 + np.random.default_rng(2).normal(size=64) ** 2, [3.0], [2.0, 2.0 - 1e-12, 1.0], [0.0, 0.0]])
def test_components_match_a_full_decomposition(values):
    matrix = symmetric(np.array(values))
    found, vectors = leading_components(matrix, 16)
    expected = np.sort(values)[::-1][:16]
    expected = expected[expected > 1e-12 * max(expected)] if max(expected) else []
    assert found == pytest.approx(expected, rel=1e-9, abs=1e-9 * max(values))
    assert np.abs(vectors.T @ vectors - np.eye(len(found))).max(initial=0) < 1e-12
    assert np.abs(matrix @ vectors - vectors * found).max(initial=0) <= 1e-12 * max(values)
    assert eigenvalues_above(matrix, 0.9) == sum(v > 0.9 for v in values)


def plain(rows, k=16):
    """Everything at once in numpy, from whole numbers."""
    x = np.floor(np.array(rows, float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, s = len(fit), fit.sum(0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, vectors = values[::-1][:k], vectors[:, ::-1][:, :k]
    return n, ((n * x - s) ** 2).sum(1), (x - s / n) @ vectors / np.sqrt(values)


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(300, 20)) * np.linspace(1, 0.1, 20)).astype(np.float32).tolist()
    rows += [rows[0]] * 200  # one vector holds two fifths of all rows
    odd = [(None, rows[1]), (900, None), (901, [None] + rows[1][1:]), (902, [float("nan")] * 20),
           (903, [float("-inf")] * 20), (904, []), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(i, r, -1, -1) for i, r in [*enumerate(rows), *odd]],
                                  "vec_id long, embedding array<float>, n int, component int").repartition(5)
    got = whitened(table).collect()
    n, deviation, expected = plain(rows)
    assert len(got) == 16 * (len(rows) + 1)
    by_id = {(r.vec_id, r.component): r for r in got}
    signs = [np.sign(by_id[0, c + 1].whitened * expected[0, c]) for c in range(16)]
    for i in range(len(rows)):
        for c in range(16):
            r = by_id[i, c + 1]
            assert (r.n, r.deviation) == (n, deviation[i])
            assert r.whitened == pytest.approx(signs[c] * expected[i, c], abs=1e-9)
    assert by_id[None, 3].whitened == by_id[1, 3].whitened
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    shares = [by_id[0, c].explained for c in range(1, 17)]
    assert shares == sorted(shares, reverse=True) and 0.9 < sum(shares) < 1


def test_vectors_without_variance_have_no_components(spark):
    table = lambda rows: spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    assert whitened(table([])).count() == 0
    assert whitened(table([(1, None), (2, [])])).count() == 0
    assert whitened(table([(1, [1.0, 2.0]), (2, [1.0, 2.0])])).count() == 0
    # The last entry is held to its limit, and the first then varies by less than rounding error.
    line = whitened(table([(i, [float(i), 5.0, -1e300 * i]) for i in range(3)])).collect()
    assert {r.component for r in line} == {1}
