"""Tests that feature bundling preserves each feature's bins and histograms."""

import numpy as np
import pytest

from bidwright.model.bundles import Bundles

N_BINS = [2, 255, 1, 16, 300, 7, 16, 128, 2, 256]


@pytest.mark.parametrize(("max_codes", "n_bundles"), [(0, 10), (256, 6), (2048, 5)])
def test_bundling_is_lossless(max_codes, n_bundles):
    rng = np.random.default_rng(1)
    bins = [rng.integers(n, size=5000) for n in N_BINS]
    leaves = rng.integers(3, size=5000)
    bundles = Bundles.of(N_BINS, max_codes)
    codes = bundles.encode(bins)

    def build_histogram(column, width):
        return np.bincount(leaves * width + column, minlength=3 * width).reshape(
            3, width
        )

    assert len(codes) == n_bundles
    assert np.array_equal(
        [bundles.decode(codes, feature) for feature in range(len(bins))], bins
    )
    actual = bundles.by_feature(list(map(build_histogram, codes, bundles.widths)))
    assert np.array_equal(actual, np.hstack(list(map(build_histogram, bins, N_BINS))))
