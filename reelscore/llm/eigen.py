"""Eigenvectors of symmetric matrices, refined from single precision.

A float32 decomposition is the cheap start. Each round of the method by Ogita
and Aishima corrects it with a few matrix products in float64 and about doubles
the number of right digits. The correction divides by the distance between two
eigenvalues, so vectors whose eigenvalues lie too close together are turned
among themselves by a small decomposition of their own.
"""

from __future__ import annotations

import numpy as np

MAX_ROUNDS = 12


def _corrected(matrix: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, float, float]:
    """One round: better vectors, their eigenvalues, the distance that counts as close, and the change."""
    off = np.eye(len(matrix)) - vectors.T @ vectors
    inner = vectors.T @ matrix @ vectors
    inner = (inner + inner.T) / 2  # else rounding would turn close vectors out of square
    values = np.diag(inner) / (1 - np.diag(off))
    close = 2 * (np.linalg.norm(inner - np.diag(values), 2) + np.linalg.norm(matrix, 2) * np.linalg.norm(off, 2))
    gaps = values[None, :] - values[:, None]
    apart = np.abs(gaps) > close
    change = np.where(apart, (inner + values[None, :] * off) / np.where(apart, gaps, 1), off / 2)
    return vectors + vectors @ change, values, close, float(np.abs(change).max())


def _clusters(values: np.ndarray, close: float) -> list[np.ndarray]:
    """Places of eigenvalues that are chained by gaps of ``close`` at most, two or more together."""
    order = np.argsort(values)
    cuts = np.flatnonzero(np.diff(values[order]) > close) + 1
    return [places for places in np.split(order, cuts) if len(places) > 1]


def eigen_refined(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, largest first, and unit eigenvectors as columns, to double precision.

    ``matrix`` is symmetric and finite; a zero matrix gives zeros and unit axes.
    """
    size = np.abs(matrix).max(initial=0.0)
    if not size:
        return np.zeros(len(matrix)), np.eye(len(matrix))
    scaled = (matrix + matrix.T) / (2 * size)
    vectors = np.linalg.eigh(scaled.astype("float32"))[1].astype("float64")
    last = np.inf
    for _ in range(MAX_ROUNDS):
        vectors, values, close, change = _corrected(scaled, vectors)
        for places in _clusters(values, close):
            own = vectors[:, places]
            middle = values[places].mean()  # taken off, so that small differences keep their digits
            part = own.T @ (scaled @ own - middle * own)
            vectors[:, places] = own @ np.linalg.eigh((part + part.T) / 2)[1]
        if change < 1e-15 * len(matrix) or change >= last < 1e-12:
            break
        last = change
    vectors += vectors @ (np.eye(len(matrix)) - vectors.T @ vectors) / 2
    vectors /= np.linalg.norm(vectors, axis=0)
    values = np.einsum("ij,ij->j", vectors, scaled @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order] * size, vectors[:, order]
