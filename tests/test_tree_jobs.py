"""Tests for histogram aggregation and shuffles in tree training jobs."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from touchline.ml import tree_growth
from touchline.ml.binned_rows import BinnedRows, Block
from touchline.ml.boosting import train_boosted_models
from touchline.ml.nodes import Plan, Routes, create_root_nodes
from touchline.ml.split_search import WEIGHT_SCALE, pack_row_stats
from touchline.ml.trees import BoostingSettings


@pytest.mark.parametrize(("parcels_summed", "sent"), [(2, 2), (1, 5)])
def test_task_sums_block_histograms_without_32_bit_overflow(
    monkeypatch, parcels_summed, sent
):
    def sample(_row, _block, trees):
        tree_indices, row_indices = np.divmod(
            np.arange(len(trees) * block_size), block_size
        )
        weights = np.full(len(row_indices), WEIGHT_SCALE)
        return (
            tree_indices,
            row_indices,
            pack_row_stats(weights, np.array([weights, -weights])),
        )

    monkeypatch.setattr(tree_growth, "PARCELS_SUMMED", parcels_summed)
    block_size = 50_000
    roots = create_root_nodes([0, 1])
    block = Block(
        np.arange(block_size),
        *np.zeros((3, block_size)),
        np.zeros((block_size, 1), np.uint8),
    )
    blocks = {"block": range(4), "part": [0] * 4, "content": [pickle.dumps(block)] * 4}
    plans = np.array([Plan(0, 1, 1, False, 3, 2, 1).as_numbers()] * 2)
    level = tree_growth._Level(
        roots, np.arange(3), np.zeros(2, bool), np.ones(2, int), plans, 64
    )

    messages = list(
        level.tally(Routes.of(roots), np.arange(2), sample, [pa.record_batch(blocks)])
    )

    assert len(messages) == sent
    for group_id in (0, 1):
        histogram = level.total(
            group_id, (m for m in messages if m["parcel"][0].as_py() == group_id)
        )
        total_weight = 4 * block_size * WEIGHT_SCALE
        assert histogram[:, 0].ravel().tolist() == [
            4 * block_size,
            total_weight,
            total_weight,
            -total_weight,
        ]


def test_shallow_fit_avoids_shuffle_and_matches_shuffled_fit(spark, monkeypatch):
    def spy_split_search(*args):
        shuffle_calls.append(args)
        return original_split_search(*args)

    def train_and_collect_trees() -> list:
        ((_, fit),) = train_boosted_models(
            [(binned, BoostingSettings(2, 0.3, max_depth=2, subsample=0.9))]
        )
        return fit.ensemble().groves.collect()

    df = spark.range(12_000).selectExpr(
        "id",
        "id % 100 AS x",
        "id % 7 AS y",
        "tinyint(IF(x < 15, 0, IF(y < 1, 1, 2))) AS label",
    )
    binned = BinnedRows.of(df, ["x", "y"])
    shuffle_calls = []
    original_split_search = tree_growth._settled_in_tasks
    monkeypatch.setattr(tree_growth, "_settled_in_tasks", spy_split_search)

    expected_trees = train_and_collect_trees()

    assert not shuffle_calls
    monkeypatch.setattr(tree_growth, "SUMS_COLLECTED", 0)
    assert train_and_collect_trees() == expected_trees and len(shuffle_calls) == 4
