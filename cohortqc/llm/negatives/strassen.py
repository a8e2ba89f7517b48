"""Exact integer matrix multiplication using Strassen's algorithm (1969)."""

import numpy as np

LEAF_SIZE = 16


def inner_products(
    left: np.ndarray, right: np.ndarray, leaf_size: int = LEAF_SIZE
) -> np.ndarray:
    """Return the inner product of every int64 row of ``left`` with every row of ``right``.

    Dimensions are halved recursively as long as none falls below ``leaf_size``, and are zero-padded
    to split evenly. Intermediate sums may overflow: the algorithm is valid in any ring, so a result
    is exact as long as it fits in 64 bits itself.
    """
    depth = max((min(*left.shape, len(right)) // leaf_size).bit_length() - 1, 0)

    def zero_pad(matrix: np.ndarray) -> np.ndarray:
        return np.pad(matrix, [(0, -size % 2**depth) for size in matrix.shape])

    return _product(zero_pad(left), zero_pad(right).T, depth)[: len(left), : len(right)]


def _product(a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    if not depth:
        return a @ b
    (a11, a12, a21, a22), (b11, b12, b21, b22) = _split_quadrants(a), _split_quadrants(
        b
    )
    m1 = _product(a11 + a22, b11 + b22, depth - 1)
    m2 = _product(a21 + a22, b11, depth - 1)
    m3 = _product(a11, b12 - b22, depth - 1)
    m4 = _product(a22, b21 - b11, depth - 1)
    m5 = _product(a11 + a12, b22, depth - 1)
    m6 = _product(a21 - a11, b11 + b12, depth - 1)
    m7 = _product(a12 - a22, b21 + b22, depth - 1)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])


def _split_quadrants(matrix: np.ndarray) -> list[np.ndarray]:
    mid_row, mid_col = (size // 2 for size in matrix.shape)
    halves = matrix[:mid_row], matrix[mid_row:]
    return [
        quadrant
        for half in halves
        for quadrant in (half[:, :mid_col], half[:, mid_col:])
    ]
