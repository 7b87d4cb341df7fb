"""MinHash signatures and an inverted-index similarity join that runs within a single task."""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa

from bidwright.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
)
from bidwright.llm.words import Words

_LISTS_PER_SKIP = 32


@dataclass(frozen=True)
class SimilaritySettings:
    """MinHash settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their word shingle sets is at least `threshold`.
    Only pairs whose signatures agree in at least `min_collisions` coordinates are compared. The
    false negative rate is below `miss_probability` for a pair exactly at the threshold, and far
    lower for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    n_coordinates: int = 128
    miss_probability: float = 1e-7

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word, and the threshold must be in (0, 1]"
            )
        if not self.min_collisions:
            raise ValueError("So low a threshold needs more coordinates")

    @property
    def min_collisions(self) -> int:
        """Collisions required of a candidate pair: the binomial quantile at `miss_probability`."""
        n, p = self.n_coordinates, self.threshold
        pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))

    def sketch(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle count, and a signature for each text with shingles.

        Each signature entry hashes a (coordinate, minimum) pair, so equal entries in two
        signatures come from the same coordinate.
        """
        shingles, offsets = words.shingle_hashes(self.shingle_words)
        text_ids = offsets_to_parent_indices(offsets)
        is_duplicate = pd.Index(shingles + text_ids.view(np.uint64)).duplicated()
        sizes = np.diff(offsets) - np.bincount(
            text_ids[is_duplicate], minlength=len(offsets) - 1
        )
        factors = splitmix64(np.arange(1, self.n_coordinates + 1)) | 1
        starts = offsets[:-1][sizes > 0]
        permuted = np.empty_like(shingles)
        minima = [
            np.minimum.reduceat(np.multiply(shingles, f, permuted), starts)
            for f in factors
        ]
        return sizes, splitmix64(np.column_stack(minima) + factors).view(np.int64)

    def merge_components(self, texts: pa.Array, components: np.ndarray) -> np.ndarray:
        """Merge the components of matching texts, keeping the smallest component id.

        Every text must contain at least one word. Pairs already in the same component are skipped,
        so a cluster of near-duplicates costs about one comparison per text.
        """
        words = Words.between_spaces(texts)
        index = _InvertedIndex(self.sketch(words)[1])
        shingles, offsets = words.shingle_sets(self.shingle_words)
        sizes = np.diff(offsets)
        in_query = np.zeros(len(shingles), bool)
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        components = components.copy()
        min_collisions = self.min_collisions
        for query_id in range(len(texts)):
            is_eligible = components != components[query_id]
            is_eligible[:query_id] = False
            candidates = index.matches(query_id, is_eligible, min_collisions)
            if not len(candidates):
                continue
            query_shingles = shingles[offsets[query_id] : offsets[query_id + 1]]
            in_query[query_shingles] = True
            is_shared = in_query[
                shingles[concat_ranges(offsets[candidates], sizes[candidates])]
            ]
            in_query[query_shingles] = False
            intersection = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
            )
            union = sizes[query_id] + sizes[candidates] - intersection
            matches = candidates[
                threshold.denominator * intersection >= threshold.numerator * union
            ]
            components_to_merge = components[np.append(matches, query_id)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )
        return components


class _InvertedIndex:
    """Maps each (coordinate, value) pair to a sorted posting list of the texts that contain it."""

    def __init__(self, signatures: np.ndarray):
        self._lists_of = pd.factorize(signatures.ravel())[0].reshape(signatures.shape)
        self._entries = np.sort(
            self._lists_of << 32 | np.arange(len(signatures))[:, None], None
        )
        self._sizes = np.bincount(self._lists_of.ravel())
        self._starts = lengths_to_offsets(self._sizes)

    def matches(
        self, query_id: int, is_eligible: np.ndarray, min_collisions: int
    ) -> np.ndarray:
        """Return eligible texts that share at least `min_collisions` posting lists with the query.

        Uses prefix filtering: every match must appear in one of the query's shortest lists (the
        prefix), which are scanned in full to generate candidates. The longer lists are only
        binary-searched for those candidates, pruning any that can no longer reach the threshold.
        """
        list_ids = self._lists_of[query_id]
        list_ids = list_ids[self._sizes[list_ids].argsort()]
        prefix, suffix = np.split(list_ids, [len(list_ids) - min_collisions + 1])
        candidates = (
            self._entries[concat_ranges(self._starts[prefix], self._sizes[prefix])]
            & 0xFFFFFFFF
        )
        candidates, collisions = np.unique(
            candidates[is_eligible[candidates]], return_counts=True
        )
        while len(candidates) and len(suffix):
            probe_keys = suffix[:_LISTS_PER_SKIP, None] << 32 | candidates
            suffix = suffix[_LISTS_PER_SKIP:]
            found_keys = self._entries.take(
                self._entries.searchsorted(probe_keys), mode="clip"
            )
            collisions += (found_keys == probe_keys).sum(axis=0)
            can_match = collisions + len(suffix) >= min_collisions
            candidates = candidates[can_match]
            collisions = collisions[can_match]
        return candidates
