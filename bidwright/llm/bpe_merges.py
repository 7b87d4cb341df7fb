"""Vectorized application of BPE merge rules to batches of words."""

import heapq

import numpy as np
import pandas as pd

from bidwright.llm.arrays import lengths_to_offsets

# Rescanning a word's ranks on every merge is quadratic, so longer words use a heap instead.
SHORT_WORD_MAX_LENGTH = 64
_DELETED = -1


class MergeRules:
    """BPE merge rules in rank order. Each replaces adjacent `left` and `right` with `merged`."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        pairs = pd.Index(left.astype(np.int64) << 32 | right)
        is_last_occurrence = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last_occurrence]
        self._merged = merged[is_last_occurrence]
        self._never = len(self._merged)

    def apply(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge within each word, lowest rank first and leftmost on ties, until no rule applies."""
        tokens, lengths = symbols.copy(), np.diff(offsets)
        self._merge_short(tokens, offsets[:-1], lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_MAX_LENGTH):
            self._merge_long(tokens[offsets[word_idx] : offsets[word_idx + 1]])
        keep_mask = tokens != _DELETED
        return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer((left.astype(np.int64) << 32 | right).ravel())
        return np.where(ranks < 0, self._never, ranks).reshape(left.shape)

    def _merge_short(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge all short words in place using matrix operations.

        Each word has a row in `positions` (indices of its remaining tokens in `tokens`) and a row
        in `ranks` (ranks of its adjacent pairs). Every merge shortens a row by one, so processing
        words from longest to shortest keeps all active rows the same width.
        """
        max_width = min(SHORT_WORD_MAX_LENGTH, lengths.max(initial=1))
        positions = np.zeros((0, max_width), np.int64)
        ranks = np.zeros((0, max_width - 1), np.int64)
        for width in range(max_width, 1, -1):
            new_positions = starts[lengths == width, None] + np.arange(width)
            positions = np.vstack([positions, new_positions])
            ranks = np.vstack(
                [
                    ranks,
                    self._ranks(
                        tokens[new_positions[:, :-1]], tokens[new_positions[:, 1:]]
                    ),
                ]
            )

            pair_idx = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pair_idx)), pair_idx]
            can_merge = min_ranks < self._never
            positions = positions[can_merge]
            ranks = ranks[can_merge]
            pair_idx = pair_idx[can_merge]
            rows = np.arange(len(pair_idx))
            tokens[positions[rows, pair_idx]] = self._merged[min_ranks[can_merge]]
            tokens[positions[rows, pair_idx + 1]] = _DELETED

            positions = positions[np.arange(width) != pair_idx[:, None] + 1].reshape(
                len(pair_idx), width - 1
            )
            ranks = ranks[np.arange(width - 1) != pair_idx[:, None]].reshape(
                len(pair_idx), width - 2
            )
            for neighbour_idx in (pair_idx - 1, pair_idx):
                row = np.flatnonzero((neighbour_idx >= 0) & (neighbour_idx < width - 2))
                col = neighbour_idx[row]
                ranks[row, col] = self._ranks(
                    tokens[positions[row, col]], tokens[positions[row, col + 1]]
                )

    def _merge_long(self, word: np.ndarray) -> None:
        tokens = [*word.tolist(), _DELETED]
        next_pos = list(range(1, len(tokens) + 1))
        prev_pos = list(range(-1, len(word)))

        def get_pair_rank(pos: int) -> int:
            pair = tokens[pos] << 32 | tokens[next_pos[pos]]
            return self._pairs.get_loc(pair) if pair in self._pairs else self._never

        heap = list(zip(self._ranks(word[:-1], word[1:]).tolist(), range(len(word))))
        heapq.heapify(heap)
        while heap and heap[0][0] < self._never:
            queued_rank, pos = heapq.heappop(heap)
            if queued_rank != get_pair_rank(pos):
                continue
            tokens[pos], tokens[next_pos[pos]] = (
                int(self._merged[queued_rank]),
                _DELETED,
            )
            next_pos[pos] = next_pos[next_pos[pos]]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if changed_pos >= 0:
                    heapq.heappush(heap, (get_pair_rank(changed_pos), changed_pos))
        word[:] = tokens[:-1]
