"""Vectorized word and character tokenization for batches of text."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfworks.llm.ragged import lengths_to_bounds, to_list_array


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded tokens, delimited by ASCII whitespace.

    Most words repeat, so expensive operations run on ``distinct`` and map back through ``codes``.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    data, text_bounds = to_utf8_bytes(texts)
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_word_start = is_word_byte.copy()
    is_word_start[1:] &= ~is_word_byte[:-1]
    text_starts = text_bounds[text_bounds < len(data)]
    is_word_start[text_starts] = is_word_byte[text_starts]

    words = split_bytes(data[is_word_byte], np.flatnonzero(is_word_start[is_word_byte]))
    word_offsets = np.flatnonzero(is_word_start)
    return Words(
        *dictionary_encode(words),
        np.searchsorted(word_offsets, text_bounds),
        word_offsets
    )


def dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the dictionary of distinct values and each value's index into it."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def normalize_words(words: Words) -> Words:
    """Lowercase the words and remove everything except letters and combining marks."""
    lowercased = pc.utf8_lower(words.distinct)
    has_non_alpha = pc.invert(pc.utf8_is_alpha(lowercased))
    stripped = pc.replace_substring_regex(
        lowercased.filter(has_non_alpha), r"[^\pL\pM]+", ""
    )
    distinct, codes = dictionary_encode(
        pc.replace_with_mask(lowercased, has_non_alpha, stripped)
    )
    return Words(distinct, codes[words.codes], words.bounds, words.first_bytes)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def split_bytes(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Split a byte buffer into strings at the given start offsets."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(data)
    )


def split_texts(
    texts: pa.Array, is_start: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Split each text into segments that begin at the ``code_points`` flagged by ``is_start``."""
    data, _ = to_utf8_bytes(texts)
    starts = np.flatnonzero(is_start)
    segments = split_bytes(data, np.flatnonzero(data & 0xC0 != 0x80)[starts])
    return to_list_array(segments, np.searchsorted(starts, bounds))


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points and the offsets that delimit each text."""
    utf32_bytes = to_utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<i4"), lengths_to_bounds(
        pc.utf8_length(texts).to_numpy()
    )


def classify_characters(
    points: np.ndarray, classify: Callable[[str], int]
) -> np.ndarray:
    """Return a uint8 class per code point, calling ``classify`` once per distinct character."""
    lookup_table = np.bincount(points).astype(bool).astype(np.uint8)
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [classify(chr(point)) for point in distinct_points]
    return lookup_table[points]
