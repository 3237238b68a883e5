"""Exact integer matrix multiplication using Strassen's algorithm ("Gaussian Elimination is not Optimal", 1969).

The algorithm only adds, subtracts and multiplies, so in wrapping 64-bit arithmetic every entry of the product is
correct modulo 2^64. An entry that fits in 64 bits is therefore exact, even if an intermediate sum overflows.
"""

import numpy as np

# Blocks with any dimension of this size or smaller are multiplied directly.
LEAF_SIZE = 32


def multiply(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Compute `left @ right.T` for int64 matrices of any shape. The narrower matrix is padded with zeros."""
    dims, levels = (len(left), len(right), max(left.shape[1], right.shape[1])), 0
    while min(dims) > leaf_size << levels:
        levels += 1
    rows, columns, width = (-(-dim >> levels) << levels for dim in dims)
    return _multiply_recursive(
        _pad_matrix(left, rows, width), _pad_matrix(right, columns, width), levels
    )[: len(left), : len(right)]


def _pad_matrix(matrix: np.ndarray, rows: int, width: int) -> np.ndarray:
    padded = np.zeros((rows, width), np.int64)
    padded[: len(matrix), : matrix.shape[1]] = matrix
    return padded


def _split_quadrants(matrix: np.ndarray) -> tuple[np.ndarray, ...]:
    mid_row = len(matrix) // 2
    mid_col = matrix.shape[1] // 2
    return (
        matrix[:mid_row, :mid_col],
        matrix[:mid_row, mid_col:],
        matrix[mid_row:, :mid_col],
        matrix[mid_row:, mid_col:],
    )


def _multiply_recursive(left: np.ndarray, right: np.ndarray, levels: int) -> np.ndarray:
    if not levels:
        return np.einsum("ik,jk->ij", left, right)
    # `right` is the transpose of the second factor, so its off-diagonal quadrants are swapped.
    (a11, a12, a21, a22), (b11, b21, b12, b22) = _split_quadrants(
        left
    ), _split_quadrants(right)
    m1 = _multiply_recursive(a11 + a22, b11 + b22, levels - 1)
    m2 = _multiply_recursive(a21 + a22, b11, levels - 1)
    m3 = _multiply_recursive(a11, b12 - b22, levels - 1)
    m4 = _multiply_recursive(a22, b21 - b11, levels - 1)
    m5 = _multiply_recursive(a11 + a12, b22, levels - 1)
    m6 = _multiply_recursive(a21 - a11, b11 + b12, levels - 1)
    m7 = _multiply_recursive(a12 - a22, b21 + b22, levels - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def find_overflows(
    left: np.ndarray, right: np.ndarray, product: np.ndarray
) -> list[tuple[int, int]]:
    """Return the indices of the entries of `multiply(left, right)` whose exact value overflows int64.

    An inner product is bounded by the product of its vectors' norms, so only pairs with large norms need checking.
    """
    norms = [np.linalg.norm(matrix.astype(float), axis=1) for matrix in (left, right)]
    if norms[0].max() * norms[1].max() < 2**62:
        return []
    candidates = np.argwhere(np.outer(*norms) >= 2**62).tolist()
    exact_values = (
        sum(a * b for a, b in zip(left[i].tolist(), right[j].tolist()))
        for i, j in candidates
    )
    return [
        (i, j)
        for (i, j), value in zip(candidates, exact_values, strict=True)
        if value != int(product[i, j])
    ]
