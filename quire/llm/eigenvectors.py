"""Eigenvectors of a symmetric matrix: a fast start in single precision, then refinement.

The refinement is the iteration of Ogita and Aishima: each step consists of
matrix products in double precision and squares the error.  It divides by
differences of eigenvalues, so eigenvalues that lie too close together are
taken out and settled by a small eigenproblem of their own.
"""

from __future__ import annotations

import numpy as np

MAX_STEPS = 50


def _settle_clusters(matrix: np.ndarray, vectors: np.ndarray, values: np.ndarray, gap: float) -> np.ndarray:
    """Turn the vectors of each chain of eigenvalues less than ``gap`` apart so that they solve the matrix within their span."""
    order = np.argsort(values)
    breaks = np.flatnonzero(np.diff(values[order]) > gap) + 1
    for chain in np.split(order, breaks):
        if len(chain) > 1:
            span, _ = np.linalg.qr(vectors[:, chain])
            part = span.T @ matrix @ span
            middle = np.trace(part) / len(chain)         # taken off, so that small differences keep their digits
            part = (part + part.T) / 2 - middle * np.eye(len(chain))
            vectors[:, chain] = span @ np.linalg.eigh(part)[1]
    return vectors


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(eigenvalues, eigenvectors in columns) of a symmetric matrix, largest eigenvalue first.

    Raises ``ArithmeticError`` if the refinement doesn't settle.
    """
    size = len(matrix)
    scale = float(np.abs(matrix).max(initial=0))
    if not scale:
        return np.zeros(size), np.eye(size)
    matrix = matrix / scale
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1].astype(np.float64)
    enough = 8 * size * np.finfo(np.float64).eps
    for _ in range(MAX_STEPS):
        lost = np.eye(size) - vectors.T @ vectors
        image = vectors.T @ matrix @ vectors
        image = (image + image.T) / 2                    # or rounding, divided by a small difference, spoils right angles
        values = np.diag(image) / (1 - np.diag(lost))
        off = image - np.diag(values)
        gap = 2 * (np.linalg.norm(off) + np.linalg.norm(matrix) * np.linalg.norm(lost))
        if max(np.abs(off).max(), np.abs(lost).max()) <= enough:
            order = np.argsort(-values, kind="stable")
            return values[order] * scale, vectors[:, order]
        apart = values[None, :] - values[:, None]
        close = np.abs(apart) <= gap
        vectors = vectors + vectors @ np.where(close, lost / 2, (image + values * lost) / np.where(close, 1, apart))
        vectors = _settle_clusters(matrix, vectors, values, gap)
    raise ArithmeticError(f"eigenvectors of a {size} x {size} matrix did not settle in {MAX_STEPS} steps")
