"""Word features for language identification: Unicode scripts and character n-grams."""

from bisect import bisect_right
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from shelfworks.llm.words import classify_characters, code_points

# The first code point of each range of Unicode blocks, and the script of the letters in it.
_SCRIPT_RANGES = (
    (0x0000, "Latin"),
    (0x0370, "Greek"),
    (0x0400, "Cyrillic"),
    (0x0530, "Armenian"),
    (0x0590, "Hebrew"),
    (0x0600, "Arabic"),
    (0x0900, "Devanagari"),
    (0x0980, "Bengali"),
    (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"),
    (0x0B00, "Oriya"),
    (0x0B80, "Tamil"),
    (0x0C00, "Telugu"),
    (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"),
    (0x0D80, "Sinhala"),
    (0x0E00, "Thai"),
    (0x0E80, "Lao"),
    (0x0F00, "Tibetan"),
    (0x1000, "Myanmar"),
    (0x10A0, "Georgian"),
    (0x1100, "Hangul"),
    (0x1200, "Ethiopic"),
    (0x13A0, "other"),
    (0x1780, "Khmer"),
    (0x1800, "other"),
    (0x1D00, "Latin"),
    (0x1F00, "Greek"),
    (0x2000, "other"),
    (0x2E80, "Han"),
    (0x3040, "Kana"),
    (0x3100, "Han"),
    (0x3130, "Hangul"),
    (0x3190, "Han"),
    (0xA000, "other"),
    (0xAC00, "Hangul"),
    (0xF900, "Han"),
    (0xFB00, "Latin"),
    (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"),
    (0xFF00, "Latin"),
    (0xFF66, "Kana"),
    (0xFFA0, "other"),
    (0x20000, "Han"),
)

# Index 0 is reserved for non-letter characters.
SCRIPTS = ("none", *dict.fromkeys(script for _, script in _SCRIPT_RANGES))
MAX_NGRAM_LENGTH = 4
NGRAM_HASH_BITS = 18

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class CharacterFeatures:
    """Features for a batch of words, with one position per character and end-of-word marker.

    ``scripts`` holds the script index at each position. Row ``n`` of ``grams`` holds the hash of
    the ``n + 1`` characters ending at each position.
    """

    scripts: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray


def spell(words: pa.Array) -> CharacterFeatures:
    """Extract script indices and hashed character n-grams from the words."""
    points, bounds = code_points(words)
    points = np.insert(points, bounds[1:], 0).view(np.uint32)
    bounds = bounds + np.arange(len(bounds))

    ngrams = np.empty((MAX_NGRAM_LENGTH, len(points)), np.uint32)
    prefix_hashes = np.zeros(len(points), np.uint32)
    for length, row in enumerate(ngrams, start=1):
        hashes = (prefix_hashes + points + np.uint32(1)) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> np.uint32(15)) * _HASH_MULTIPLIER
        row[:] = hashes >> np.uint32(32 - NGRAM_HASH_BITS)
        prefix_hashes = np.roll(hashes, 1)
        prefix_hashes[bounds[:-1]] = length << 24
    return CharacterFeatures(
        classify_characters(points, _get_script_index), ngrams, bounds
    )


def _get_script_index(character: str) -> int:
    _, script = _SCRIPT_RANGES[
        bisect_right(_SCRIPT_RANGES, ord(character), key=lambda entry: entry[0]) - 1
    ]
    return SCRIPTS.index(script) if character.isalpha() else 0
