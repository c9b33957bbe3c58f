"""Speculative BPE encoding: tokenize greedily, then verify the result.

A token sequence is the byte-pair encoding of its bytes if and only if the same holds for every
token and every adjacent pair. The encoder proposes tokens by greedy longest match, verifies all
adjacent pairs in one batch, and falls back to iterative merging only for words that fail.
See Berglund and van der Merwe, "Formalizing BPE Tokenization" (2023).
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfworks.llm.bpe.merges import MergeTable
from shelfworks.llm.ragged import from_list_array, owners, to_list_array

# Vectorized steps take one pass per byte of the longest word. Words above this length would almost
# always fail verification, so they skip speculation and are merged individually.
LONG_WORD_BYTES = 128


class WordEncoder:
    """Applies byte-pair encoding to words given as sequences of single-byte tokens."""

    def __init__(self, merges: MergeTable, spellings: Mapping[int, Sequence[int]]):
        self._merges = merges
        self._width = max(spellings) + 1
        token_symbols = pa.array(list(spellings.values()), pa.list_(pa.int32()))
        # A token whose own bytes don't merge into it is unreachable, so it is never proposed.
        is_reachable = np.diff(merges.apply(*from_list_array(token_symbols))[1]) == 1

        # Build a trie. Node 0 is the root, and edge n leads to node n + 1.
        edges: dict[int, int] = {}
        node_to_token = {}
        for token in np.array(list(spellings))[is_reachable].tolist():
            node = 0
            for symbol in spellings[token]:
                node = edges.setdefault(node * self._width + symbol, len(edges) + 1)
            node_to_token[node] = token
        self._edges = pd.Index(list(edges), dtype=np.int64)
        self._token_at = np.full(len(edges) + 1, -1, np.int32)
        self._token_at[list(node_to_token)] = list(node_to_token.values())

    def encode(self, words: pa.ListArray) -> pa.ListArray:
        """Return the token ids of each word. Words must be non-empty."""
        is_long = words.value_lengths().to_numpy() > LONG_WORD_BYTES
        short_idx = np.flatnonzero(~is_long)
        long_idx = np.flatnonzero(is_long)

        proposed = self.propose(*from_list_array(words.take(short_idx)))
        failed_idx = short_idx[~self.verify(*proposed)]
        fallback = self._merges.apply(*from_list_array(words.take(failed_idx)))
        merged = [
            self._merges.apply_to_long_word(words[i].values.to_numpy())
            for i in long_idx
        ]

        results = [
            to_list_array(*proposed),
            to_list_array(*fallback),
            pa.array(merged, words.type),
        ]
        result_idx = np.empty(len(words), np.int64)
        offset = 0
        for group in (short_idx, failed_idx, long_idx):
            result_idx[group] = offset + np.arange(len(group))
            offset += len(group)
        return pa.concat_arrays(results).take(result_idx)

    def propose(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word from left to right by greedy longest match."""
        token_by_start = np.full(len(symbols), -1, np.int32)
        start, end = bounds[:-1], bounds[1:]
        while len(start):
            token_by_start[start], start = self._longest_match(symbols, start, end)
            start, end = start[start < end], end[start < end]
        token_starts = np.flatnonzero(token_by_start >= 0)
        return token_by_start[token_starts], np.searchsorted(token_starts, bounds)

    def verify(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose adjacent token pairs are all compatible."""
        word_idx = owners(bounds)
        left = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        codes, pairs = pd.factorize(
            tokens[left].astype(np.int64) * self._width + tokens[left + 1]
        )
        is_compatible = self._merges.compatible(*np.divmod(pairs, self._width))
        is_valid = np.ones(len(bounds) - 1, bool)
        is_valid[word_idx[left[~is_compatible[codes]]]] = False
        return is_valid

    def _longest_match(
        self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest matching token and its end offset for each start position."""
        best_token, best_end = symbols[start], start + 1
        active_idx = np.arange(len(start))
        pos = start
        node = np.zeros(len(start), np.int64)
        while len(active_idx):
            node = self._edges.get_indexer(node * self._width + symbols[pos]) + 1
            pos, token = pos + 1, self._token_at[node]
            found = np.flatnonzero(token >= 0)
            best_token[active_idx[found]], best_end[active_idx[found]] = (
                token[found],
                pos[found],
            )
            remaining = np.flatnonzero((node > 0) & (pos < end[active_idx]))
            active_idx = active_idx[remaining]
            pos = pos[remaining]
            node = node[remaining]
        return best_token, best_end
