"""Indexing along a Hilbert curve, a space-filling curve whose consecutive cells are adjacent."""

import numpy as np


def hilbert_keys(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of coordinates.

    Coordinates must be below 2 ** bits, and the index must fit in 63 bits. This is a vectorized
    version of the transform in Skilling, "Programming the Hilbert curve" (2004).
    """
    axes = list(coords.T.astype(np.int64))
    if len(axes) * bits > 63:
        raise ValueError("a key has 63 bits")
    # From coarse to fine, reflect and rotate each sub-cube into the curve's canonical orientation.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_upper = axis >> level & 1
            swap_mask = (axes[0] ^ axis) & low_mask * (1 - is_upper)
            axes[0] ^= swap_mask | low_mask * is_upper
            axis ^= swap_mask
    # The interleaved bits now hold the Gray-coded index.
    keys = np.zeros(len(coords), np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            keys = keys << 1 | (keys ^ axis >> level) & 1
    return keys
