"""Blocking keys that guarantee a shared key for fingerprints within a small Hamming distance.

The Golay code has 4,096 codewords of 23 bits, and every 23-bit word is within distance 3 of exactly
one, its *nearest* codeword. A word at distance 3 from it is also at distance 4 from five others.
The codewords within distance 4 are the word's *candidates*: the nearest codewords of the word and
of its one-bit neighbours.

- Words at distance 2 share a candidate: the nearest codeword of a word between them.
- Of two words at distance 1, one has odd parity, and its candidates include the other's nearest
  codeword. At this distance, an even-parity word therefore needs only its nearest codeword as a key.

Each fingerprint is split into three segments. However the differing bits are distributed, some
segments contain few of them, and a key *layout* tolerates that many bit errors in those segments.
See Berkovich and El-Qawasmeh, "Reversing the Error-Correction Scheme for a Fault-Tolerant
Indexing" (2000).
"""

from itertools import combinations, product

import numpy as np

Layout = tuple[int | None, ...]

# Bit offset and width of each segment. Segments are zero-padded to 23 bits.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
MAX_SEGMENT_ERRORS = 2
MAX_SUPPORTED_DISTANCE = (MAX_SEGMENT_ERRORS + 1) * len(SEGMENTS) - 1

# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_WORD_BITS = 23
_CHECK_BITS = 11

# Combines a key's parts into a 64-bit hash. Collisions only add candidate pairs.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def plan_layouts(distance: int, segments_per_key: int) -> list[Layout]:
    """Return layouts covering every distribution of up to ``distance`` bit errors over segments.

    A layout holds the number of errors tolerated in each segment, or None for an excluded segment.
    """
    if not 0 <= distance <= MAX_SUPPORTED_DISTANCE:
        raise ValueError(
            f"The bit distance must be 0 to {MAX_SUPPORTED_DISTANCE}, not {distance}"
        )
    excluded = MAX_SUPPORTED_DISTANCE + 1
    layouts = set()
    for errors in product(range(distance + 1), repeat=len(SEGMENTS)):
        if sum(errors) == distance:
            best_segments = sorted(range(len(SEGMENTS)), key=errors.__getitem__)[
                :segments_per_key
            ]
            key_segments = {i for i in best_segments if errors[i] <= MAX_SEGMENT_ERRORS}
            layouts.add(
                tuple(
                    e if i in key_segments else excluded for i, e in enumerate(errors)
                )
            )

    def is_redundant(layout: tuple[int, ...]) -> bool:
        return any(all(map(int.__le__, layout, other)) for other in layouts - {layout})

    pruned = sorted(layout for layout in layouts if not is_redundant(layout))
    return [
        tuple(None if errors == excluded else errors for errors in layout)
        for layout in pruned
    ]


def generate_fuzzy_keys(
    fingerprints: np.ndarray, layouts: list[Layout]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the blocking keys for all layouts and their fingerprints, as parallel arrays."""
    all_keys, all_indices = [], []
    for layout_id, layout in enumerate(layouts, start=1):
        indices = np.arange(len(fingerprints))
        keys = np.full(len(indices), layout_id, np.uint64)
        for (offset, width), max_errors in zip(SEGMENTS, layout):
            if max_errors is not None:
                parts = generate_segment_keys(
                    fingerprints >> offset & (1 << width) - 1, max_errors
                )[indices]
                row, column = np.nonzero(parts >= 0)
                indices = indices[row]
                keys = keys[row] * _HASH_MULTIPLIER + parts[row, column].astype(
                    np.uint64
                )
        all_keys.append(keys.view(np.int64))
        all_indices.append(indices)
    return np.concatenate(all_keys), fingerprints[np.concatenate(all_indices)]


def generate_segment_keys(words: np.ndarray, max_errors: int) -> np.ndarray:
    """Return a row of keys per word, padded with -1. Words within ``max_errors`` bits share a key."""
    if max_errors == 0:
        return words[:, None]
    error_masks = _SYNDROME_TABLE[_compute_syndromes(words)]
    # A codeword's index is its 12 data bits.
    indices = np.where(
        error_masks >= 0, (words[:, None] ^ error_masks) >> _CHECK_BITS, -1
    )
    if max_errors == 1:
        indices[np.bitwise_count(words) % 2 == 0, 1:] = -1
    return indices


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_syndrome_table() -> np.ndarray:
    """Map each syndrome to its candidate codewords' error masks, nearest first, padded with -1."""
    bits = [1 << bit for bit in range(_WORD_BITS)]
    error_masks = [
        sum(subset) for weight in range(5) for subset in combinations(bits, weight)
    ]
    table: list[list[int]] = [[] for _ in range(1 << _CHECK_BITS)]
    for mask, syndrome in zip(error_masks, _compute_syndromes(np.array(error_masks))):
        table[syndrome].append(mask)
    return np.array([row + [-1] * (6 - len(row)) for row in table], np.int32)


_SYNDROME_TABLE = _build_syndrome_table()
