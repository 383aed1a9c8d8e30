"""Locality-preserving Hilbert curve indexing: nearby indices map to nearby points."""

import numpy as np


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of ``coords`` in a grid with side length ``2**bits``.

    Vectorised implementation of Skilling, "Programming the Hilbert curve" (2004).
    """
    if coords.shape[1] * bits > 63:
        raise ValueError("the position must fit into 63 bits")
    axes = coords.T.astype(np.int64, order="C")
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_bit_set = axis >> level & 1 == 1
            swap_mask = np.where(is_bit_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_bit_set, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coords), dtype=np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
