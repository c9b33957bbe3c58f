"""Locality-preserving sort keys: documents with nearby keys have similar token distributions."""

import numpy as np

from shelfworks.llm.ragged import segment_histograms

FEATURE_BITS = 10
DIMENSIONS = 4
BITS_PER_DIMENSION = 15

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_PROJECTION_MATRIX = np.random.RandomState(0).standard_normal(
    (2**FEATURE_BITS, DIMENSIONS)
)


def compute_hilbert_keys(token_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute each document's Hilbert curve index from its token counts.

    Tokens are feature-hashed into a count vector. Taking square roots of the relative frequencies
    keeps frequent tokens from dominating and gives the vector unit length. Its fixed random
    projections are then standard normal, and a logistic function spreads them evenly over the grid.
    """
    features = token_ids.view(np.uint32) * _HASH_MULTIPLIER >> np.uint32(
        32 - FEATURE_BITS
    )
    counts = segment_histograms(features, offsets, 2**FEATURE_BITS)
    norms = np.sqrt(np.maximum(np.diff(offsets), 1))
    points = (
        np.einsum("df,fk->dk", np.sqrt(counts), _PROJECTION_MATRIX) / norms[:, None]
    )
    coords = (2**BITS_PER_DIMENSION - 1) / (1 + np.exp(-1.7 * points))
    return hilbert_index(coords.astype(np.int64), BITS_PER_DIMENSION)


def hilbert_index(coords: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert curve index for each row of coordinates.

    See Skilling, "Programming the Hilbert Curve" (2004).
    """
    axes = coords.T.copy()
    # From coarse to fine, rotate and reflect each sub-cube so the curve enters it at the origin.
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_high = (axis >> level & 1).astype(bool)
            swap_mask = np.where(is_high, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_high, low_mask, swap_mask)
            axis ^= swap_mask

    # The interleaved bits are now the Gray code of the index.
    index = np.zeros(len(coords), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index
