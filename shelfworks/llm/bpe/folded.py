"""Byte-level BPE that lowercases text, drops whitespace and uses an end-of-word suffix."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Regex, normalizers, pre_tokenizers

from shelfworks.llm.bpe.codec import Codec, signs_to_text
from shelfworks.llm.words import (
    Words,
    classify_characters,
    code_points,
    split_texts,
    split_words,
)

# The supported normalization and pre-tokenization steps, as they appear in a tokenizer file.
_PRETOKEN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_PIPELINE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {"Regex": _PRETOKEN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]

# Code points below the combining marks need no normalization and are stable across Unicode versions.
# Words limited to these take the fast path unless they contain an apostrophe or non-ASCII whitespace.
_SLOW_PATH_PATTERN = r"[^\x00-\x{2FF}]|['\x85\xA0]"


class CaseFoldingCodec(Codec):
    """Lowercasing codec that decodes ids to space-separated vocabulary tokens."""

    @staticmethod
    def follows(spec: dict) -> bool:
        steps = [
            *(spec["normalizer"] or {}).get("normalizers", []),
            *(spec["pre_tokenizer"] or {}).get("pretokenizers", []),
        ]
        return (
            steps == _PIPELINE_STEPS
            and not spec["decoder"]
            and bool(spec["model"]["end_of_word_suffix"])
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        return self._spelled(ids, " ")

    def restore(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to readable lowercase text, with spaces between pre-tokens."""

        def detokenize(decoded: str) -> str:
            for special in self._special:
                decoded = decoded.replace(special, special + self._word_end)
            pretokens = (
                part.replace(" ", "")
                for part in f"{decoded} ".split(f"{self._word_end} ")
            )
            return signs_to_text(" ".join(pretokens).rstrip(" "))

        return pa.array(map(detokenize, self.decode(ids).to_pylist()), pa.string())

    def _split(self, texts: pa.Array) -> Words:
        return split_words(texts)

    def _pieces(self, words: pa.Array) -> pa.ListArray:
        # The library's Unicode tables differ from Python's for recently added letters.
        normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        splitter = pre_tokenizers.Split(
            Regex(_PRETOKEN_PATTERN), "removed", invert=True
        )

        def pretokenize_slow(word: str) -> list[str]:
            return [
                part
                for part, _ in splitter.pre_tokenize_str(normalizer.normalize_str(word))
            ]

        return self._pieces_apart(
            words, _SLOW_PATH_PATTERN, _pretokenize_fast, pretokenize_slow
        )


def _pretokenize_fast(words: pa.Array) -> pa.ListArray:
    """Lowercase and split words into letter runs, single numerals and runs of other characters."""
    # Arrow's case mapping is one-to-one, but the dotted capital I lowercases to two code points.
    words = pc.utf8_lower(pc.replace_substring(words, "İ", "İ".lower()))
    points, bounds = code_points(words)
    char_classes = classify_characters(
        points, lambda char: char.isalpha() + 2 * char.isnumeric()
    )
    is_start = char_classes == 2
    is_start[1:] |= char_classes[1:] != char_classes[:-1]
    is_start[bounds[:-1]] = True
    return split_texts(words, is_start, bounds)
