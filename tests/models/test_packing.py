import numpy as np
import pytest

from holdfast.models.packing import (
    NUM_BINS,
    build_histograms,
    get_feature_bins,
    pack_bins,
    unpack_bins,
)


@pytest.mark.parametrize("width", [1, 12, 25])
@pytest.mark.parametrize("count", [0, 50, 20_000])
def test_packed_bins_match_unpacked_values_and_histograms(width, count):
    rng = np.random.default_rng(0)
    bins = rng.integers(NUM_BINS, size=(width, 30_000), dtype=np.uint8)
    values = rng.normal(size=30_000)
    packed = pack_bins(bins)
    row_indices = rng.permutation(30_000)[:count]
    assert (unpack_bins(packed, width) == bins.T).all()
    counts, totals = build_histograms(packed, width, values, row_indices)
    for feature, expected_bins in enumerate(bins[:, row_indices]):
        assert (get_feature_bins(packed, feature, row_indices) == expected_bins).all()
        assert (counts[feature] == np.bincount(expected_bins, minlength=NUM_BINS)).all()
        assert totals[feature] == pytest.approx(
            np.bincount(expected_bins, values[row_indices], NUM_BINS), abs=1e-10
        )
