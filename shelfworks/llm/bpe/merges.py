"""Apply BPE merge rules exactly and check whether they can produce a given token pair."""

import heapq

import numpy as np
import pandas as pd

from shelfworks.llm.ragged import lengths_to_bounds

NO_MERGE_RANK = np.iinfo(np.int32).max


class MergeTable:
    """BPE merge rules as (left token, right token, merged token) rows, ordered by rank."""

    def __init__(self, table: np.ndarray, tokens: int):
        left, right, self.merged = table.T.copy()
        self._tokens = tokens
        self._pairs = pd.Index(left.astype(np.int64) * tokens + right)
        self._made_at, self._left, self._right = np.full((3, tokens), -1, np.int32)
        self._made_at[self.merged] = np.arange(len(table))
        self._left[self.merged], self._right[self.merged] = left, right

        max_input_rank = np.maximum(self._made_at[left], self._made_at[right])
        if (
            len(set(self.merged)) < len(table)
            or (max_input_rank >= np.arange(len(table))).any()
        ):
            raise ValueError("Each merge must make a new token out of earlier ones")

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair, or ``NO_MERGE_RANK`` if it has no merge rule."""
        idx = self._pairs.get_indexer(
            (left.astype(np.int64) * self._tokens + right).ravel()
        )
        return np.where(idx < 0, NO_MERGE_RANK, idx).reshape(left.shape)

    def compatible(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each token pair is the BPE encoding of its concatenated bytes.

        Undoes the merges that built the two tokens in reverse order. A pair is incompatible if,
        at any step, the tokens at the boundary have a merge that precedes the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pair_idx = np.arange(len(left))
        rank_limit = np.full(len(left), NO_MERGE_RANK)
        while len(pair_idx):
            has_conflict = self.ranks(left, right) < rank_limit
            is_compatible[pair_idx[has_conflict]] = False
            active = ~has_conflict & (
                np.maximum(self._made_at[left], self._made_at[right]) >= 0
            )
            pair_idx = pair_idx[active]
            left = left[active]
            right = right[active]
            # Merges of equal rank apply left to right, so a tie undoes the right token.
            undo_left = self._made_at[left] > self._made_at[right]
            rank_limit = np.where(
                undo_left, self._made_at[left], self._made_at[right] + 1
            )
            left = np.where(undo_left, self._right[left], left)
            right = np.where(undo_left, right, self._left[right])
        return is_compatible

    def apply(
        self, symbols: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to a batch of short words and return their tokens and offsets.

        Words with the same current token count form a matrix. Each step merges one pair per row,
        shrinking the matrix by a column so that words one token shorter can be appended.
        """
        lengths = np.diff(bounds)
        max_length = lengths.max(initial=0)
        tokens, counts = symbols.copy(), lengths.copy()
        words = np.empty(0, np.int64)
        rows = np.empty((0, max_length), symbols.dtype)
        for width in range(max_length, 1, -1):
            columns = np.arange(width)
            new_words = np.flatnonzero(lengths == width)
            words = np.concatenate([words, new_words])
            rows = np.vstack([rows, symbols[bounds[new_words, None] + columns]])

            ranks = self.ranks(rows[:, :-1], rows[:, 1:])
            merge_pos = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(rows)), merge_pos]
            done = min_rank == NO_MERGE_RANK
            tokens[bounds[words[done], None] + columns], counts[words[done]] = (
                rows[done],
                width,
            )

            words = words[~done]
            rows = rows[~done]
            merge_pos = merge_pos[~done]
            rows[np.arange(len(rows)), merge_pos] = self.merged[min_rank[~done]]
            rows = rows[columns != merge_pos[:, None] + 1].reshape(-1, width - 1)
        tokens[bounds[words]], counts[words] = rows.ravel(), 1
        is_used = np.arange(len(tokens)) < np.repeat(bounds[:-1] + counts, lengths)
        return tokens[is_used], lengths_to_bounds(counts)

    def apply_to_long_word(self, symbols: np.ndarray) -> list[int]:
        """Apply merges to a single word of any length in ``O(n log n)`` time."""
        tokens: list[int | None] = [*symbols.tolist(), None]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 2))

        def get_rank(pos: int) -> int:
            if tokens[pos] is None or tokens[next_pos[pos]] is None:
                return NO_MERGE_RANK
            pair_key = tokens[pos] * self._tokens + tokens[next_pos[pos]]
            return (
                self._pairs.get_loc(pair_key)
                if pair_key in self._pairs
                else NO_MERGE_RANK
            )

        ranks = self.ranks(symbols[:-1], symbols[1:]).tolist()
        heap = sorted(
            (rank, pos) for pos, rank in enumerate(ranks) if rank != NO_MERGE_RANK
        )
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                tokens[pos], tokens[next_pos[pos]] = int(self.merged[rank]), None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_rank(changed_pos)) != NO_MERGE_RANK:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in tokens if token is not None]
