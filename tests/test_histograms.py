"""Tests for building histograms of large tree nodes two columns at a time."""

import numpy as np
import pytest

from touchline.ml import split_search
from touchline.ml.binned_rows import NUM_BINS
from touchline.ml.split_search import WEIGHT_SCALE, Entries, pack_row_stats


@pytest.mark.parametrize("width", [1, 2, 7])
def test_paired_column_histograms_match_single_column_histograms(monkeypatch, width):
    rng, num_slots = np.random.default_rng(0), 3
    num_entries = 2 * num_slots * split_search.ROWS_FOR_PAIRS
    bin_codes = rng.integers(NUM_BINS, size=(500, width), dtype=np.uint8)
    row_stats = WEIGHT_SCALE * rng.random(num_entries), WEIGHT_SCALE * rng.uniform(
        -1, 1, (2, num_entries)
    )
    indices = rng.integers(len(bin_codes), size=num_entries), rng.choice(
        [0, 2], num_entries
    )
    entries = Entries(bin_codes, *indices, pack_row_stats(*row_stats))
    columns = np.broadcast_to(np.arange(width), (num_slots, width))

    paired_histograms = entries.histograms(columns)

    monkeypatch.setattr(split_search, "ROWS_FOR_PAIRS", num_entries)
    np.testing.assert_array_equal(paired_histograms, entries.histograms(columns))
