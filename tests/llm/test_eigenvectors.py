"""Refined eigenvectors against the defining equations, clustered eigenvalues included."""
import numpy as np
import pytest

from quire.llm.eigenvectors import eigenvectors

SPECTRA = {
    "spread": np.linspace(1, 50, 40),
    "all equal": np.ones(40),
    "groups of equals": np.repeat([1.0, 2.0, 3.0, 4.0], 10),
    "a billionth apart": 1 + 1e-9 * np.arange(40),
    "a ten-millionth apart": 1 + 1e-7 * np.arange(40),
    "mostly zero": np.append(np.arange(1.0, 9.0), np.zeros(32)),
    "wide range": 10.0 ** -np.arange(40),
}


@pytest.mark.parametrize("name", SPECTRA)
def test_to_double_precision(name):
    turn = np.linalg.qr(np.random.default_rng(3).normal(size=(40, 40)))[0]
    matrix = 7e5 * (turn * SPECTRA[name]) @ turn.T
    matrix = (matrix + matrix.T) / 2
    values, vectors = eigenvectors(matrix)
    scale = np.abs(matrix).max()
    assert np.allclose(values, np.sort(7e5 * SPECTRA[name])[::-1], atol=1e-12 * scale * 40, rtol=0)
    assert np.abs(vectors.T @ vectors - np.eye(40)).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * scale * 40


def test_small_and_empty():
    assert eigenvectors(np.zeros((0, 0)))[0].shape == (0,)
    assert eigenvectors(np.zeros((3, 3)))[0].tolist() == [0, 0, 0]
    assert eigenvectors(np.array([[4.0]]))[0].tolist() == [4]
