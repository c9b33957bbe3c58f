"""Byte-level BPE that preserves case and whitespace, so text round-trips exactly."""

import numpy as np
import pyarrow as pa
from tokenizers import Regex, pre_tokenizers

from shelfworks.llm.bpe.codec import Codec, signs_to_text
from shelfworks.llm.words import (
    Words,
    classify_characters,
    code_points,
    split_texts,
    dictionary_encode,
    to_utf8_bytes,
)

# The library's ``ByteLevel`` pre-tokenizer pattern. A space attaches to the following pre-token.
_PRETOKEN_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# A word takes the fast path if its characters are stable across Unicode versions and it contains
# no apostrophe and no whitespace other than a single leading space.
_SLOW_PATH_PATTERN = r"[^\x20-\x{2FF}]|['\x85\xA0]|. "


class LosslessCodec(Codec):
    """Codec that preserves the original text. A truncated UTF-8 sequence decodes to U+FFFD."""

    @staticmethod
    def follows(spec: dict) -> bool:
        pre_tokenizer = spec["pre_tokenizer"] or {}
        decoder = spec["decoder"] or {}
        return (
            pre_tokenizer.get("type") == decoder.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not spec["normalizer"]
            and not spec["model"]["end_of_word_suffix"]
            and not any(
                token["lstrip"] or token["rstrip"] for token in spec["added_tokens"]
            )
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return pa.array(
            map(signs_to_text, self._spelled(ids, "").to_pylist()), pa.string()
        )

    def _split(self, texts: pa.Array) -> Words:
        """Split texts into words, keeping each word's leading whitespace."""
        points, bounds = code_points(texts)
        is_space = classify_characters(points, str.isspace).astype(bool)
        is_start = (points == ord(" ")) | (points == ord("\n"))
        is_start[1:] &= ~is_space[:-1]
        is_start[bounds[bounds < len(points)]] = True
        words = split_texts(texts, is_start, bounds)
        _, byte_bounds = to_utf8_bytes(words.values)
        return Words(
            *dictionary_encode(words.values), words.offsets.to_numpy(), byte_bounds[:-1]
        )

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        splitter = pre_tokenizers.Split(Regex(_PRETOKEN_PATTERN), "isolated")

        def pretokenize_slow(word: str) -> list[str]:
            return [part for part, _ in splitter.pre_tokenize_str(word)]

        return self._pieces_apart(
            words, _SLOW_PATH_PATTERN, _pretokenize_fast, pretokenize_slow
        )


def _pretokenize_fast(words: pa.Array) -> pa.ListArray:
    """Split fast-path words into runs of letters, numerals and other characters."""
    points, bounds = code_points(words)
    char_classes = classify_characters(
        points, lambda char: char.isalpha() + 2 * char.isnumeric()
    )
    is_start = np.zeros(len(points), bool)
    is_start[1:] = (char_classes[1:] != char_classes[:-1]) & (points[:-1] != ord(" "))
    is_start[bounds[:-1]] = True
    return split_texts(words, is_start, bounds)
