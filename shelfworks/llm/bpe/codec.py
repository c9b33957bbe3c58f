"""Base class for byte-level BPE codecs, independent of the pre-tokenization scheme."""

from abc import ABC, abstractmethod
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from shelfworks.llm.bpe.merges import MergeTable
from shelfworks.llm.bpe.speculation import WordEncoder
from shelfworks.llm.ragged import lengths_to_bounds, expand_codes, to_list_array
from shelfworks.llm.words import Words, dictionary_encode, to_utf8_bytes


class Codec(ABC):
    """Encodes and decodes like the ``tokenizers`` library, without adding tokens or truncating.

    Texts are split into words, and each distinct word into *pre-tokens* that are encoded
    independently. ``spec`` is a parsed tokenizer file. Only the lookup tables built from it are
    sent to tasks.
    """

    def __init__(self, spec: dict):
        vocab = spec["model"]["vocab"]
        self._word_end = spec["model"]["end_of_word_suffix"] or ""
        self._special = {
            token["content"]: token["id"] for token in spec["added_tokens"]
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._special).items()
        }
        self.size = max(id_to_token) + 1
        self._names = pa.array(
            [id_to_token.get(i) for i in range(self.size)], pa.string()
        )

        self._inner = np.array([vocab[char] for char in _BYTE_TO_CHAR], np.int32)
        self._final = np.array(
            [vocab[char + self._word_end] for char in _BYTE_TO_CHAR], np.int32
        )
        table = [
            [vocab[token] for token in (a, b, a + b)]
            for a, b in spec["model"]["merges"]
        ]
        merges = MergeTable(np.array(table, np.int32).reshape(-1, 3), self.size)
        token_symbols = {
            symbol: (symbol,) for symbol in self._inner.tolist() + self._final.tolist()
        }
        for left, right, merged in table:
            token_symbols[merged] = token_symbols[left] + token_symbols[right]
        self.words = WordEncoder(merges, token_symbols)

    @staticmethod
    @abstractmethod
    def follows(spec: dict) -> bool:
        """Return whether this codec supports the spec's normalizer, pre-tokenizer and decoder."""

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets of each text."""
        words = self._split(texts)
        pretokens = self._pieces(words.distinct)
        distinct, codes = dictionary_encode(pretokens.flatten())
        word_bounds = lengths_to_bounds(pretokens.value_lengths().to_numpy())
        word_ids = to_list_array(
            *expand_codes(self._piece_ids(distinct), codes, word_bounds)
        )
        return expand_codes(word_ids, words.codes, words.bounds)

    @abstractmethod
    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids as the ``tokenizers`` library does, keeping special tokens.

        Null and unknown ids are skipped, and a null list decodes to an empty string.
        """

    def restore(self, ids: pa.Array) -> pa.Array:
        """Decode each list of ids to readable text, as close to the original as possible."""
        return self.decode(ids)

    def spell(self, pretokens: pa.Array) -> pa.ListArray:
        """Convert each pre-token to its single-byte token ids."""
        data, bounds = to_utf8_bytes(pretokens)
        symbols = self._inner[data]
        last_idx = bounds[1:] - 1
        symbols[last_idx] = self._final[data[last_idx]]
        return to_list_array(symbols, bounds)

    @abstractmethod
    def _split(self, texts: pa.Array) -> Words:
        """Split texts into words at boundaries that no pre-token crosses."""

    @abstractmethod
    def _pieces(self, words: pa.Array) -> pa.ListArray:
        """Normalize each word and split it into pre-tokens."""

    def _pieces_apart(
        self,
        words: pa.Array,
        slow_path_pattern: str,
        split_fast: Callable[[pa.Array], pa.ListArray],
        split_slow: Callable[[str], list[str]],
    ) -> pa.ListArray:
        """Pre-tokenize words using a vectorized fast path and a per-word slow path.

        Words that match ``slow_path_pattern`` or contain a special token take the slow path.
        """
        special_regex = regex.compile(r"(\L<names>)", names=list(self._special))

        def pretokenize(word: str) -> list[str]:
            parts = special_regex.split(word) if self._special else [word]
            splits = (
                [part] if part in self._special else split_slow(part) for part in parts
            )
            return [pretoken for split in splits for pretoken in split]

        pattern = "|".join(
            [slow_path_pattern, *(rf"\Q{special}\E" for special in self._special)]
        )
        is_slow = pc.match_substring_regex(words, pattern)
        fast_splits = split_fast(words.filter(pc.invert(is_slow)))
        slow_splits = pa.array(
            map(pretokenize, words.filter(is_slow).to_pylist()), fast_splits.type
        )
        order = np.argsort(is_slow.to_numpy(zero_copy_only=False), kind="stable")
        return pa.concat_arrays([fast_splits, slow_splits]).take(
            np.argsort(order, kind="stable")
        )

    def _piece_ids(self, pretokens: pa.Array) -> pa.ListArray:
        encoded = self.words.encode(self.spell(pretokens))
        special_ids = pa.array(
            [[token_id] for token_id in self._special.values()], encoded.type
        )
        special_idx = pc.index_in(pretokens, pa.array(list(self._special), pa.string()))
        idx = pc.coalesce(
            pc.add(special_idx, len(pretokens)), pa.array(np.arange(len(pretokens)))
        )
        return pa.concat_arrays([encoded, special_ids]).take(idx)

    def _spelled(self, ids: pa.Array, separator: str) -> pa.Array:
        """Join the token strings of each list of ids, skipping null and unknown ids."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._names.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= self.size))
        )
        bounds = lengths_to_bounds(ids.value_lengths().fill_null(0).to_numpy())
        if tokens.null_count:
            is_known = tokens.is_valid().to_numpy(zero_copy_only=False)
            tokens = tokens.drop_null()
            bounds = lengths_to_bounds(is_known)[bounds]
        return pc.binary_join(to_list_array(tokens, bounds), separator)


def signs_to_text(signs: str) -> str:
    """Decode characters of the byte-level alphabet to text. Invalid UTF-8 becomes U+FFFD."""
    return (
        signs.translate(_CODE_POINT_TO_BYTE).encode("latin-1").decode(errors="replace")
    )


def _build_byte_alphabet() -> list[str]:
    """Return the vocabulary character for each byte. Visible characters map to themselves."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    substitutes = iter(range(0x100, 0x200))
    return [
        chr(byte if byte in visible else next(substitutes)) for byte in range(0x100)
    ]


_BYTE_TO_CHAR = _build_byte_alphabet()
_CODE_POINT_TO_BYTE = {ord(char): byte for byte, char in enumerate(_BYTE_TO_CHAR)}
