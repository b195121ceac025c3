"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of integer coordinates below ``2 ** bits``.

    Consecutive indices correspond to adjacent cells.
    """
    axes = list(cells.astype(np.int64).T)
    levels = [1 << bit for bit in range(bits - 1, 0, -1)]
    # From the coarsest level down, reflect or swap the lower bits to match the orientation of their sub-cube.
    for level in levels:
        for axis in axes:
            is_upper = (axis & level) > 0
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & (level - 1))
            axes[0] ^= np.where(is_upper, level - 1, swap_mask)
            axis ^= swap_mask
    gray = np.zeros(len(cells), np.int64)
    for bit in reversed(range(bits)):
        for axis in axes:
            gray = gray << 1 | (axis >> bit) & 1
    for shift in (1, 2, 4, 8, 16, 32):
        gray ^= gray >> shift
    return gray
