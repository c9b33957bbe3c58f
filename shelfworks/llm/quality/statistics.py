"""Vectorized character, word and line counts for batches of texts."""

import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from shelfworks.llm.ragged import lengths_to_bounds, segment_histograms, owners
from shelfworks.llm.words import (
    Words,
    classify_characters,
    code_points,
    dictionary_encode,
)

CHARACTER_CLASSES = (
    "letter",
    "capital",
    "number",
    "space",
    "punctuation",
    "emphasis",
    "symbol",
)
REPEAT_WINDOW = 5

WHITE_SPACE = " \t\n\v\f\r"
MARKUP_SYMBOLS = "#*$%&|<>"

# The two sets above need exact counts, so other spaces and symbols start in separate classes.
_FINE_CLASSES = (*CHARACTER_CLASSES, "other space", "other symbol", "further digit")
_CATEGORY_TO_CLASS = {"L": "letter", "M": "letter", "N": "number", "P": "punctuation"}


def count_characters(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return character counts for each text.

    - ``classes``: a row of counts, one for each of ``CHARACTER_CLASSES``. A run of digits counts
      once, so that one long number doesn't skew a short text.
    - ``word_chars``: the number of code points not in ``WHITE_SPACE``.
    - ``n_symbols``: the number of code points in ``MARKUP_SYMBOLS``.
    """
    chars, bounds = code_points(texts)
    class_ids = classify_characters(chars, _get_fine_class_index)
    digit_indices = np.flatnonzero(class_ids == _FINE_CLASSES.index("number"))
    continuation_indices = np.setdiff1d(
        digit_indices[1:][np.diff(digit_indices) == 1], bounds
    )
    class_ids[continuation_indices] = _FINE_CLASSES.index("further digit")
    counts = dict(
        zip(_FINE_CLASSES, segment_histograms(class_ids, bounds, len(_FINE_CLASSES)).T)
    )
    class_counts = [
        counts[name] + counts.get(f"other {name}", 0) for name in CHARACTER_CLASSES
    ]
    return {
        "classes": np.column_stack(class_counts),
        "word_chars": np.diff(bounds) - counts["space"],
        "n_symbols": counts["symbol"],
    }


def count_repeats(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """Return word and line repetition counts for each text.

    - ``n_words``: the number of words.
    - ``n_repeat_words``: the number of words in a 5-gram that occurs more than once.
    - ``n_lines``: the number of non-blank lines.
    - ``n_dup_lines``: the number of non-blank lines that duplicate an earlier line.
    """
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.diff(words.bounds),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
    }


def distinct_per_text(
    codes: np.ndarray, text_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, code) pairs as two parallel arrays."""
    pairs = pd.unique(text_ids.astype(np.int64) << 31 | codes)
    return pairs >> 31, pairs & (1 << 31) - 1


def _get_fine_class_index(character: str) -> int:
    if character in WHITE_SPACE:
        name = "space"
    elif character in MARKUP_SYMBOLS:
        name = "symbol"
    elif character in "!?":
        name = "emphasis"
    elif character.isupper():
        name = "capital"
    elif character.isspace():
        name = "other space"
    else:
        name = _CATEGORY_TO_CLASS.get(
            unicodedata.category(character)[0], "other symbol"
        )
    return _FINE_CLASSES.index(name)


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines in each text."""
    lines = pc.split_pattern(texts, "\n")
    text_ids = owners(lengths_to_bounds(lines.value_lengths().to_numpy()))
    distinct_lines, codes = dictionary_encode(lines.flatten())
    has_word = (
        pc.binary_length(pc.ascii_trim(distinct_lines, WHITE_SPACE)).to_numpy()[codes]
        > 0
    )
    deduped_ids, _ = distinct_per_text(codes[has_word], text_ids[has_word])
    return tuple(
        np.bincount(ids, minlength=len(texts))
        for ids in (text_ids[has_word], deduped_ids)
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words covered by repeated n-grams in each text.

    N-grams are extended one word at a time, pruning those that no longer repeat within their text.
    """
    text_ids = owners(words.bounds)
    last_offset = REPEAT_WINDOW - 1
    starts = np.flatnonzero(text_ids[:-last_offset] == text_ids[last_offset:])
    ngram_ids = text_ids[starts] * len(words.distinct) + words.codes[starts]
    for offset in range(1, REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.distinct) + words.codes[starts + offset]
        )
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    is_covered = np.zeros(len(text_ids), bool)
    is_covered[starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.bincount(text_ids[is_covered], minlength=len(words.bounds) - 1)
