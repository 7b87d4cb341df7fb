"""Bundle features with few bins into one code so that a single pass builds all their histograms.

Bundling is lossless because every combination of the features' bins has its own code. A feature's
histogram is recovered by summing the bundle's histogram over the other features.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Bundles:
    """The bin count of each feature and the feature indices in each bundle."""

    n_bins: Sequence[int]
    members: Sequence[Sequence[int]]

    @classmethod
    def of(cls, n_bins: Sequence[int], max_codes: int) -> "Bundles":
        """Greedily pack features into bundles of at most `max_codes` codes.

        A feature with more than `max_codes` bins gets its own bundle.
        """
        members: list[list[int]] = []
        for feature in sorted(range(len(n_bins)), key=lambda feature: -n_bins[feature]):
            for bundle in reversed(members):
                if (
                    math.prod(n_bins[member] for member in (*bundle, feature))
                    <= max_codes
                ):
                    bundle.append(feature)
                    break
            else:
                members.append([feature])
        return cls(n_bins, members)

    @property
    def widths(self) -> list[int]:
        """The number of possible codes in each bundle."""
        return [self._n_codes(bundle) for bundle in self.members]

    def encode(self, bins: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Combine per-feature bin indices into one code array per bundle."""
        codes = []
        for bundle, width in zip(self.members, self.widths):
            code = 0
            for feature in bundle:
                code = code * self.n_bins[feature] + bins[feature]
            codes.append(code.astype(np.min_scalar_type(width)))
        return codes

    def decode(self, codes: Sequence[np.ndarray], feature: int) -> np.ndarray:
        """Extract one feature's bin indices from the bundle codes."""
        bundle, bins = next(
            pair for pair in zip(self.members, codes) if feature in pair[0]
        )
        position = bundle.index(feature)
        n_bins = self.n_bins[feature]
        if trailing_features := bundle[position + 1 :]:
            bins = bins // self._n_codes(trailing_features)
        # In NumPy, floor division by a constant is many times faster than modulo.
        return bins - bins // n_bins * n_bins if position else bins

    def by_feature(self, bundle_sums: Sequence[np.ndarray]) -> np.ndarray:
        """Convert each bundle's (leaf, code) sums into feature histograms, one row per leaf."""
        histograms = {}
        for bundle, width, sums in zip(self.members, self.widths, bundle_sums):
            n_leaves = sums.size // width
            for feature in bundle:
                sums = sums.reshape(n_leaves, self.n_bins[feature], -1)
                histograms[feature], sums = sums.sum(axis=2), sums.sum(axis=1)
        return np.hstack([histograms[feature] for feature in sorted(histograms)])

    def _n_codes(self, features: Sequence[int]) -> int:
        return math.prod(self.n_bins[feature] for feature in features)
