"""Non-recursive suffix array construction by Lyndon grouping (GSACA; Baier, CPM 2016).

Phase 1 sorts suffixes into groups that share their longest Lyndon prefix, processing groups in
descending order. Phase 2 induces the order within each group from the suffixes already placed.
Both phases are sequential within a text, so they are vectorized across many short texts: each array
operation advances every text by one step.

A group's id is its first slot in the suffix array, so comparing ids compares groups.
"""

import numpy as np

from bidwright.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)

_NO_GROUP = -1


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffix array as positions in `data`, delimited by the same `offsets`."""
    # End each text with a sentinel smaller than any byte, which also isolates it from the next.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    padded_offsets = offsets + np.arange(len(offsets))
    text_indices = offsets_to_parent_indices(padded_offsets)
    groups = _SuffixGroups(text_indices * 257 + symbols)
    groups.name_of[padded_offsets[1:] - 1] = _NO_GROUP
    previous_smaller = _group_by_lyndon_prefix(groups, padded_offsets)
    suffix_array = _induce_suffix_order(
        groups.name_of, previous_smaller, padded_offsets
    )
    return np.delete(suffix_array - text_indices, padded_offsets[:-1])


class _SuffixGroups:
    """A partition of suffixes, initially by key, refined by moving members to higher groups.

    A group's member list is written once, in text order, when the group is created. Moved members
    leave stale entries, which are filtered out using `name_of` (the group id of each suffix). Each
    move is caused by a different suffix, so the lists hold at most twice the number of suffixes.
    """

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        sorted_pairs = np.sort(keys << 32 | np.arange(size))
        self.name_of, self.ending_at, self._size, self._list_start, self._list_size = (
            np.zeros((5, size), np.int64)
        )
        self._lists = np.empty(2 * size, np.int64)
        self._listed = 0
        edges = find_run_offsets(sorted_pairs >> 32)
        self._make(sorted_pairs & 0xFFFFFFFF, edges, edges[:-1])

    def members(self, group_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes currently in the given groups and the group id of each."""
        sizes = self._list_size[group_ids]
        suffixes = self._lists[concat_ranges(self._list_start[group_ids], sizes)]
        group_ids = group_ids.repeat(sizes)
        is_member = self.name_of[suffixes] == group_ids
        return suffixes[is_member], group_ids[is_member]

    def raise_above(self, suffixes: np.ndarray, ranks: np.ndarray) -> None:
        """Split suffixes into new groups directly above their current group, one per rank."""
        old_ids = self.name_of[suffixes]
        order = (old_ids << 32 | ranks).argsort(kind="stable")
        suffixes = suffixes[order]
        old_ids = old_ids[order]
        ranks = ranks[order]
        edges = find_run_offsets(old_ids)
        source_ids = old_ids[edges[:-1]]
        n_moved = edges[1:] - edges[:-1]
        self._size[source_ids] = n_remaining = self._size[source_ids] - n_moved
        free_starts = source_ids + n_remaining
        self.ending_at[free_starts[n_remaining > 0] - 1] = source_ids[n_remaining > 0]
        edges = find_run_offsets(old_ids, ranks)
        self._make(suffixes, edges, concat_ranges(free_starts, n_moved)[edges[:-1]])

    def _make(
        self, suffixes: np.ndarray, edges: np.ndarray, group_ids: np.ndarray
    ) -> None:
        sizes = edges[1:] - edges[:-1]
        self.name_of[suffixes] = group_ids.repeat(sizes)
        self.ending_at[group_ids + sizes - 1] = group_ids
        self._size[group_ids] = self._list_size[group_ids] = sizes
        self._list_start[group_ids] = self._listed + edges[:-1]
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(groups: _SuffixGroups, offsets: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order, and return each suffix's previous smaller suffix."""
    suffix_to_group = groups.name_of
    previous_smaller = np.zeros(len(suffix_to_group), np.int64)
    slot, first_slot = offsets[1:] - 1, offsets[:-1]
    while (is_active := slot > first_slot).any():
        current_groups = groups.ending_at[slot[is_active]]
        first_slot = first_slot[is_active]
        slot = current_groups - 1
        members, group_ids = groups.members(current_groups)

        # Pointer jumping: higher groups are already processed, so their pointers skip over
        # all larger suffixes.
        predecessors = members - 1
        pending = (suffix_to_group[predecessors] > group_ids).nonzero()[0]
        while len(pending):
            predecessors[pending] = jump_targets = previous_smaller[
                predecessors[pending]
            ]
            pending = pending[suffix_to_group[jump_targets] > group_ids[pending]]
        # A member whose predecessor is in the same group shares its previous smaller suffix.
        edges = np.append(suffix_to_group[predecessors] < group_ids, True).nonzero()[0]
        parents = predecessors[edges[:-1]]
        n_children = edges[1:] - edges[:-1]
        previous_smaller[members] = parents.repeat(n_children)

        # A parent's Lyndon prefix grows by one copy of this group's prefix for each child.
        in_text = suffix_to_group[parents] != _NO_GROUP
        groups.raise_above(parents[in_text], n_children[in_text])
    return previous_smaller


def _induce_suffix_order(
    suffix_to_group: np.ndarray, previous_smaller: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Induce the final order by scanning the suffix array from left to right.

    For each entry, append the suffixes whose Lyndon prefix ends just before it to their groups.
    """
    suffix_array = np.empty(len(suffix_to_group), np.int64)
    next_free = np.arange(len(suffix_to_group))
    pending_group = suffix_to_group.copy()
    slot, last_slot = offsets[:-1], offsets[1:] - 1
    suffix_array[slot] = last_slot
    suffix = last_slot - 1
    while (is_active := slot < last_slot).any():
        slot = slot[is_active]
        last_slot = last_slot[is_active]
        suffix = suffix[is_active]
        group_ids = pending_group[suffix]
        is_placed = group_ids == _NO_GROUP
        unplaced = (~is_placed).nonzero()[0]
        to_place = suffix[unplaced]
        group_ids = group_ids[unplaced]
        free_slots = next_free[group_ids]
        suffix_array[free_slots], next_free[group_ids], pending_group[to_place] = (
            to_place,
            free_slots + 1,
            _NO_GROUP,
        )
        slot = slot + is_placed
        suffix = suffix_array[slot] - 1
        suffix[unplaced] = previous_smaller[to_place]
    return suffix_array
