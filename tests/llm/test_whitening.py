"""Whitened embeddings against a plain eigendecomposition of the covariance."""

import numpy as np
import pytest

from eventide.llm.whitening import bidiagonalise, whiten


def plain(vectors):
    x = np.unique(np.floor(256 * np.array(vectors, dtype=np.float64)).astype(np.int64), axis=0)
    centred = x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(x))
    return x, values[::-1], directions[:, ::-1]


def test_components_match_a_plain_eigendecomposition(spark):
    random = np.random.default_rng(3)
    made_up = (random.standard_normal((300, 12)) * np.linspace(2, 0.3, 12)).astype(np.float32).tolist()
    rows = [(i, v, "x") for i, v in enumerate(made_up)] + [(900 + i, made_up[0], None) for i in range(200)]
    odd = [(1, None, ""), (2, [None] * 12, ""), (3, [float("nan")] * 12, ""), (4, [float("inf")] + [0.0] * 11, "")]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, component string").repartition(5)
    got = whiten(df).collect()
    x, values, directions = plain(made_up)
    assert len(got) == 4 * len(rows)
    by_id = {(r.vec_id, r.component): r for r in got}
    projected = (np.floor(256 * np.array(made_up)) - x.mean(axis=0)) @ directions[:, :4] / np.sqrt(values[:4])
    for c in range(4):
        own = np.array([by_id[i, c + 1].whitened for i in range(300)])
        sign = np.sign(own @ projected[:, c])
        assert np.allclose(sign * own, projected[:, c], atol=1e-9)
        assert by_id[0, c + 1].explained == pytest.approx(values[c] / values.sum(), rel=1e-9)
    total = x.sum(axis=0)
    assert by_id[5, 1].deviation == int(((len(x) * np.floor(256 * np.array(made_up[5])).astype(int) - total) ** 2).sum())
    assert {r.identity_error for r in got} == {got[0].identity_error} and got[0].identity_error < 1e-9
    assert by_id[900, 1].whitened == by_id[0, 1].whitened


@pytest.mark.parametrize("vectors, components", [
    ([], 0), ([[1.0, 2.0]] * 3, 0), ([[]] * 2, 0), ([[0.0], [1.0]], 1),
    ([[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0], [0.0, -1.0]], 2)])
def test_few_or_equal_vectors(spark, vectors, components):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    got = whiten(df).collect()
    assert len(got) == components * len(vectors)
    assert all(r.identity_error < 1e-9 for r in got)


def test_bidiagonalisation_finds_equal_and_close_values():
    random = np.random.default_rng(5)
    for dims, sizes in ((40, [9, 9, 9, 5] + [1] * 36), (64, np.linspace(1, 1.1, 64)), (30, [3, 2] + [0] * 28),
                        (200, 1 / np.arange(1, 201))):
        turn, _ = np.linalg.qr(random.standard_normal((dims, dims)))
        x = np.diag(np.array(sizes, dtype=float)) @ turn.T
        values, found = bidiagonalise(lambda v: x.T @ (x @ v), dims, 4)
        assert np.allclose(values, np.sort(sizes)[::-1][:len(values)], atol=1e-7)
        assert len(values) == min(4, np.count_nonzero(sizes))
        assert np.allclose(x.T @ (x @ found[:, :len(values)]), found[:, :len(values)] * values ** 2, atol=1e-9)
