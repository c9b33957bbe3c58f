"""64-bit SimHash fingerprints, which differ in only a few bits for similar texts.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms" (2002).
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from xxhash import xxh64_intdigest

from shelfworks.llm.batches import Fields, map_text_batches

SEED = 42

# Bit counts are summed as uint16, so cap the shingles per batch to avoid overflow.
_SHINGLE_BATCH_SIZE = 2**16 - 1


def simhash(text: Column, shingle_words: int) -> Column:
    """Compute the text's SimHash fingerprint as a signed long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes, counting duplicates.
    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words is treated
    as a single shingle, and a text with no words hashes to 0.
    """

    def fingerprint_batch(texts: pa.Array) -> Fields:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return {"bits": [_compute_fingerprint(text, shingle_words) for text in encoded]}

    return map_text_batches(text, fingerprint_batch, "bits bigint")["bits"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    shingles = map(b" ".join, zip(*shifted))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
