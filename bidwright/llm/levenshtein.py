"""Fuzzy matching of words against a lexicon using bit-parallel Levenshtein automata.

Each word's automaton is stored as one bitmask per edit distance: bit `j` is set if the characters
read so far are within that distance of the word's first `j` characters. The lexicon trie is
traversed once, feeding each edge's character to the automata of all active words, and a branch is
pruned as soon as no word remains active.
"""

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

NO_TERM = -1
# An automaton's states must fit in 32 bits.
MAX_WORD_LENGTH = 31
_MAX_MASKS_PER_BATCH = 1 << 22


@dataclass
class _Node:
    children: dict[int, "_Node"] = field(default_factory=dict)
    term: int = NO_TERM
    most_edits: int = 0


class LexiconTrie:
    """A trie of terms, each with its own maximum edit distance.

    An edit is an insertion, a deletion, a substitution or a transposition of adjacent characters.
    """

    def __init__(self, terms: Sequence[str], allowed_edits: Sequence[int]):
        self._allowed = list(allowed_edits)
        self._root = _Node()
        self._alphabet = np.array(sorted({*map(ord, "".join(terms))}), np.uint32)
        for term_id, (term, max_edits) in enumerate(zip(terms, allowed_edits)):
            if not 0 < len(term) <= MAX_WORD_LENGTH - max_edits:
                raise ValueError(f"The term {term!r} is empty or too long")
            path = [self._root]
            for char_idx in self._alphabet.searchsorted(list(map(ord, term))).tolist():
                path.append(path[-1].children.setdefault(char_idx, _Node()))
            for node in path:
                node.most_edits = max(node.most_edits, max_edits)
            if path[-1].term == NO_TERM:
                path[-1].term = term_id

    def nearest(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term and the edit distance to it.

        The index is `NO_TERM` if no term is within its allowed distance. Ties resolve to the
        earliest term.
        """
        lengths = pc.utf8_length(words).to_numpy()
        term_ids = np.full(len(words), NO_TERM)
        distances = np.full(len(words), MAX_WORD_LENGTH)
        eligible_idx = np.flatnonzero(lengths <= MAX_WORD_LENGTH)
        batch_size = _MAX_MASKS_PER_BATCH // max(MAX_WORD_LENGTH, len(self._alphabet))
        for start in range(
            0, len(eligible_idx) if self._root.children else 0, batch_size
        ):
            batch = eligible_idx[start : start + batch_size]
            term_ids[batch], distances[batch] = self._walk(
                words.take(batch), lengths[batch]
            )
        return term_ids, distances

    def _letter_masks(self, words: pa.Array, lengths: np.ndarray) -> np.ndarray:
        """Return a bitmask per (character, word), with bit `j` set for a match at 1-based position `j`."""
        padded = np.asarray(words).astype(f"U{MAX_WORD_LENGTH}")
        code_points = padded.view(np.uint32).reshape(len(words), MAX_WORD_LENGTH)
        code_point_to_idx = np.full(self._alphabet[-1] + 2, len(self._alphabet))
        code_point_to_idx[self._alphabet] = np.arange(len(self._alphabet))
        masks = np.zeros((len(self._alphabet) + 1, len(words)), np.uint32)
        for pos in range(lengths.max()):
            word_idx = np.flatnonzero(lengths > pos)
            masks[
                code_point_to_idx.take(code_points[word_idx, pos], mode="clip"),
                word_idx,
            ] |= (
                2 << pos
            )
        return masks

    def _walk(
        self, words: pa.Array, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        masks = self._letter_masks(words, lengths)
        accept_masks = 1 << lengths.astype(np.uint32)
        term_ids = np.full(len(words), NO_TERM)
        distances = np.full(len(words), MAX_WORD_LENGTH)
        initial_states = (
            2 << np.arange(self._root.most_edits + 1, dtype=np.uint32)
        ) - 1
        states = initial_states[:, None].repeat(len(words), axis=1)
        stack = [(self._root, np.arange(len(words)), states, 0 * states)]
        while stack:
            node, active, states, transpose_states = stack.pop()
            if node.term != NO_TERM:
                for distance in range(self._allowed[node.term] + 1):
                    matches = active[states[distance] & accept_masks[active] != 0]
                    wins_tiebreak = (distances[matches] == distance) & (
                        term_ids[matches] > node.term
                    )
                    matches = matches[(distances[matches] > distance) | wins_tiebreak]
                    term_ids[matches], distances[matches] = node.term, distance
            for char_idx, child in node.children.items():
                mask = masks[char_idx].take(active)
                prev_states = states[: child.most_edits + 1]
                next_states = prev_states << 1 & mask
                for n_edits in range(child.most_edits):
                    edit_states = (
                        prev_states[n_edits]
                        | (prev_states[n_edits] | next_states[n_edits]) << 1
                    )
                    next_states[n_edits + 1] |= (
                        edit_states | transpose_states[n_edits] & mask << 1
                    )
                if len(remaining := next_states[-1].nonzero()[0]):
                    next_transpose_states = (
                        prev_states.take(remaining, 1) << 2 & mask[remaining]
                    )
                    stack.append(
                        (
                            child,
                            active[remaining],
                            next_states.take(remaining, 1),
                            next_transpose_states,
                        )
                    )
        return term_ids, distances
