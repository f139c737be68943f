"""Hilbert curve indexing for n-dimensional grids."""

from collections.abc import Sequence

import numpy as np


def hilbert_index(coordinates: Sequence[np.ndarray], bits: int) -> np.ndarray:
    """Return the Hilbert index of each point, given one array of `bits`-bit coordinates per dimension.

    Consecutive points on the curve are adjacent in the grid. Uses Skilling's method (2004): undo the rotations and
    reflections at each level, Gray-decode, and interleave the bits.
    """
    axes = [np.array(axis, np.int64) for axis in coordinates]
    for level in reversed(range(1, bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = parity = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            parity = parity ^ (axis >> level & 1)
            index = index << 1 | parity
    return index
