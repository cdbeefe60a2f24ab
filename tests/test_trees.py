"""Tests for tree ensembles: brute-force reference checks, growth limits and scoring."""

import json
import re
from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from pyspark import SparkContext

from tests.support import assert_same_rows, create_df, session_settings
from touchline.functions.outcomes import PROBABILITY_COLUMNS
from touchline.ml import boosting, families, forest, tree_growth
from touchline.ml.binned_rows import NUM_BINS, BinnedRows, SpreadBlocks, feature_values
from touchline.ml.boosting import find_best_round
from touchline.ml.families import UniformRange, encode_examples, fit_model
from touchline.ml.nodes import seeded_random_ints
from touchline.ml.persistence import load_stage
from touchline.ml.tree_model import NODES_PER_PASS_SETTING, Ensemble, TreeModel
from touchline.ml.trees import BoostingSettings, ForestSettings
from touchline.operators import metrics
from touchline.plans import training

FEATURES = ["noise", "x", "y"]


def make_classification_df(
    spark, first_id: int, label_noise: float = 0.1, rows: int = 600
):
    """Generate rows labelled by ``x`` and ``y``; a ``label_noise`` fraction get random labels."""
    uniform = "pmod(hash(id, {}), 1000) / 1000".format
    label_expr = "CASE WHEN x < 0.3 THEN 0 WHEN y < 0.25 THEN 1 ELSE 2 END"
    return (
        spark.range(first_id, first_id + rows)
        .selectExpr("id", f"{uniform(1)} AS x", f"{uniform(2)} AS y")
        .selectExpr(
            "*",
            f"IF({uniform(3)} < 0.8, {uniform(4)}, NULL) AS noise",
            f"tinyint(IF({uniform(5)} < {label_noise}, {uniform(6)} * 3, {label_expr})) AS label",
        )
    )


@pytest.fixture(scope="module")
def train(spark) -> BinnedRows:
    return BinnedRows.of(
        make_classification_df(spark, 0),
        FEATURES,
        validation=make_classification_df(spark, 1000),
    )


@pytest.fixture(scope="module")
def dealt(spark) -> BinnedRows:
    """The ``train`` rows in small blocks, so trees grow several levels before going task-local."""
    return BinnedRows.of(
        make_classification_df(spark, 0).repartition(5),
        FEATURES,
        150,
        make_classification_df(spark, 1000),
    )


class InMemoryDataset:
    """The synthetic dataset collected to the driver, for traversing stored trees with NumPy."""

    def __init__(self, spark, first_id: int = 0) -> None:
        rows = (
            make_classification_df(spark, first_id)
            .select("id", "label", feature_values(FEATURES))
            .collect()
        )
        self.ids, self.labels, self.values = map(np.array, zip(*sorted(rows)))
        self.truth = np.eye(3)[self.labels]

    def trees(self, ensemble: Ensemble) -> Iterator[tuple[list, list, np.ndarray]]:
        """Yield each tree's row indices per split, row indices per leaf and leaf values per row."""
        for tree_group in ensemble.groves.orderBy("grove").collect():
            for root in tree_group.roots:
                splits = []
                leaves = []
                values = np.zeros(self.truth.shape)
                queue = [(root, np.arange(len(self.ids)))]
                for node, rows in queue:
                    if node < 0:
                        leaves.append(rows)
                        values[rows] = tree_group.leaf_values[~node : ~node + 3]
                        continue
                    splits.append(rows)
                    right_mask = (
                        self.values[rows, tree_group.features[node]]
                        > tree_group.thresholds[node]
                    )
                    queue += (tree_group.lefts[node], rows[~right_mask]), (
                        tree_group.rights[node],
                        rows[right_mask],
                    )
                yield splits, leaves, values

    def steps(self, ensemble: Ensemble) -> np.ndarray:
        return np.array([values for _, _, values in self.trees(ensemble)])


@pytest.fixture(scope="module")
def known(spark) -> InMemoryDataset:
    return InMemoryDataset(spark)


def softmax(margins: np.ndarray) -> np.ndarray:
    return np.exp(margins) / np.exp(margins).sum(axis=-1, keepdims=True)


def train_boosted_trees(*fits: tuple[BinnedRows, BoostingSettings]) -> list[Ensemble]:
    completed = dict(boosting.train_boosted_models(fits))
    return [completed[index].ensemble() for index in range(len(fits))]


def train_forests(*fits: tuple[BinnedRows, ForestSettings]) -> list[Ensemble]:
    return [
        ensemble
        for completed in forest.grow_forests(fits)
        for ensemble in completed.values()
    ]


def test_forest_averages_all_trees_in_single_and_multi_pass_scoring(
    spark, train, known, monkeypatch
):
    monkeypatch.setattr(forest, "NODES_PER_GROVE", 1200)
    monkeypatch.setattr(forest, "ROWS_PER_BATCH", 60_000)
    model = fit_model(train, ForestSettings(n_estimators=203, max_depth=3))

    tree_outputs = known.steps(model.ensemble)
    assert (
        len(np.unique(tree_outputs, axis=0)) == 203 and len(model.ensemble.sizes) == 3
    )
    for max_nodes in (10**6, 1500):
        with session_settings(spark, {NODES_PER_PASS_SETTING: max_nodes}):
            scored_df = (
                model.transform(make_classification_df(spark, 0))
                .orderBy("id")
                .select(*PROBABILITY_COLUMNS)
            )
        np.testing.assert_allclose(
            scored_df.collect(), tree_outputs.mean(axis=0), atol=1e-6
        )
    assert model.transform(make_classification_df(spark, 0, rows=0)).isEmpty()
    assert (
        model.transform(
            make_classification_df(spark, 0)
            .union(make_classification_df(spark, 0))
            .drop("id")
        ).count()
        == 1200
    )


def test_oversized_trees_are_stored_in_chunks_with_equivalent_output(
    spark, train, dealt, known, tmp_path, monkeypatch
):
    candidates = (
        ForestSettings(3),
        ForestSettings(9, max_depth=2),
        ForestSettings(2, seed=1),
    )
    unchunked = train_forests(*((train, settings) for settings in candidates))
    monkeypatch.setattr(forest, "NODES_PER_GROVE", 50)
    monkeypatch.setattr(tree_growth, "BRANCH_ROWS_PER_BLOCK", 5)

    chunked = train_forests(*((dealt, settings) for settings in candidates))

    assert (
        min(
            len(splits) + len(leaves) for splits, leaves, _ in known.trees(unchunked[0])
        )
        > 110
    )
    assert max(size.nodes for ensemble in chunked for size in ensemble.sizes) < 110
    for actual, expected, settings in zip(chunked, unchunked, candidates, strict=True):
        tree_outputs = known.steps(actual)
        assert actual.tree_count == settings.n_estimators
        assert (tree_outputs.any(axis=2).sum(axis=0) == settings.n_estimators).all()
        np.testing.assert_array_equal(
            tree_outputs.sum(axis=0), known.steps(expected).sum(axis=0)
        )
    TreeModel(FEATURES, chunked[0], {}).save(f"{tmp_path}/model")
    test_df = make_classification_df(spark, 2000)
    with session_settings(spark, {NODES_PER_PASS_SETTING: 400}):
        scored_df = load_stage(spark, f"{tmp_path}/model").transform(test_df)
    assert_same_rows(
        scored_df, TreeModel(FEATURES, unchunked[0], {}).transform(test_df)
    )


@pytest.mark.parametrize(
    "settings",
    [
        ForestSettings(8, max_depth=6),
        BoostingSettings(4, 0.3, max_depth=3, subsample=0.7),
        families.LOGISTIC.defaults,
    ],
    ids=["forest", "boosting", "logistic"],
)
def test_seeded_training_is_deterministic_across_core_counts(
    spark, monkeypatch, settings
):
    def fit_and_predict(cores: int):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        examples = encode_examples(
            make_classification_df(spark, 0, rows=17_000).repartition(cores),
            FEATURES,
            settings,
        )
        return (
            fit_model(examples, settings)
            .transform(make_classification_df(spark, 20_000))
            .toArrow()
        )

    assert_same_rows(fit_and_predict(1), fit_and_predict(5))


def test_trees_are_independent_of_partitioning_and_local_training_threshold(
    train, dealt, monkeypatch
):
    candidates = [
        BoostingSettings(3, 0.3, max_depth=3, subsample=0.6, colsample_bytree=0.7),
        BoostingSettings(2, 0.3, max_depth=3, min_child_samples=160),
        BoostingSettings(1, 0.3, max_depth=7, min_child_samples=5, subsample=0.9),
        BoostingSettings(
            2, 0.3, None, num_leaves=7, min_child_samples=8, class_weighted=True
        ),
    ]

    def train_and_collect_trees(rows: BinnedRows) -> list:
        ensembles = train_boosted_trees(*((rows, settings) for settings in candidates))
        ensembles += train_forests(
            (rows, ForestSettings(6, max_depth=8, min_samples_split=8))
        )
        assert [ensemble.tree_count for ensemble in ensembles] == [3, 2, 1, 2, 6]
        return [ensemble.groves.collect() for ensemble in ensembles]

    expected = train_and_collect_trees(train)
    assert (train.blocks, dealt.blocks) == (2, 8)
    monkeypatch.setattr(boosting, "JOBS_PER_STINT", 4)
    monkeypatch.setattr(tree_growth, "BLOCKS_PER_MERGE", 3)
    assert train_and_collect_trees(dealt) == expected
    monkeypatch.setattr(tree_growth, "BRANCH_ROWS_PER_BLOCK", 0)
    assert train_and_collect_trees(train) == expected


@pytest.mark.parametrize(("cores", "tasks"), [(1, 2), (3, 3), (64, 10)])
def test_blocks_per_task_are_bounded_and_balanced(
    train, dealt, monkeypatch, cores, tasks
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", cores)

    with SpreadBlocks([train, dealt]) as blocks:
        block_counts_df = (
            blocks.table.selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        sizes = [size for _, size in block_counts_df.collect()]

    assert len(sizes) == tasks and sum(sizes) == 10 and max(sizes) - min(sizes) <= 1


def test_forest_trees_sample_from_all_rows_and_respect_split_and_leaf_minimums(
    dealt, known
):
    min_samples = [(2, 1), (8, 1), (8, 4)]
    candidates = (
        ForestSettings(12, None, *limits, class_weighted=False)
        for limits in min_samples
    )
    in_bag = (
        seeded_random_ints(
            seeded_random_ints(42, np.arange(12))[:, None], known.ids + 1
        )
        / 2**63
        > 1 / np.e
    )

    ensembles = train_forests(*((dealt, settings) for settings in candidates))

    assert in_bag.any(axis=0).all() and in_bag.mean() == pytest.approx(0.632, abs=0.02)
    for ensemble, limits in zip(ensembles, min_samples, strict=True):
        min_node_sizes = [
            [
                min(sample_mask[rows].sum() for rows in nodes)
                for nodes in (splits, leaves)
            ]
            for sample_mask, (splits, leaves, _) in zip(
                in_bag, known.trees(ensemble), strict=True
            )
        ]
        assert tuple(np.min(min_node_sizes, axis=0)) == limits
    is_correct = known.steps(ensembles[0]).argmax(axis=2) == known.labels
    assert is_correct[in_bag].mean() > 0.95 > 0.9 > is_correct[~in_bag].mean()


def test_leaf_limited_tree_matches_brute_force_best_first_growth(
    train, known, monkeypatch
):
    bin_codes = train.bins.codes(known.values)

    def impurity(leaf_rows) -> float:
        return sum(
            len(rows) * known.truth[rows].var(axis=0).sum() for rows in leaf_rows
        )

    def generate_candidate_splits(leaf_rows):
        for index, rows in enumerate(leaf_rows):
            for left_mask in (
                column <= code for column in bin_codes[rows].T for code in set(column)
            ):
                if 5 <= left_mask.sum() <= len(rows) - 5:
                    yield [
                        *leaf_rows[:index],
                        rows[left_mask],
                        rows[~left_mask],
                        *leaf_rows[index + 1 :],
                    ]

    expected_leaves = [np.arange(len(bin_codes))]
    while len(expected_leaves) < 9:
        expected_leaves = min(generate_candidate_splits(expected_leaves), key=impurity)
    monkeypatch.setattr(boosting, "RIDGE", 0)
    settings = BoostingSettings(1, 0.1, None, num_leaves=9, min_child_samples=5)

    ((_, leaves, _),) = known.trees(*train_boosted_trees((train, settings)))

    assert len(leaves) == 9 and impurity(leaves) == pytest.approx(
        impurity(expected_leaves)
    )


def test_boosting_respects_num_leaves_and_min_child_samples(train, known):
    base_settings = BoostingSettings(3, 0.1, max_depth=None, num_leaves=228)
    overrides = [
        {"num_leaves": 7},
        {"min_child_samples": 12},
        {"min_child_samples": 50},
    ]

    sizes_7_leaves, sizes_min_12, sizes_min_50 = (
        [list(map(len, leaves)) for _, leaves, _ in known.trees(ensemble)]
        for ensemble in train_boosted_trees(
            *((train, replace(base_settings, **override)) for override in overrides)
        )
    )

    assert list(map(len, sizes_7_leaves)) == [7, 7, 7]
    assert min(map(min, sizes_min_12)) == 12 and 50 <= min(map(min, sizes_min_50)) < 56


def test_each_boosted_tree_is_newton_step_from_accumulated_margins(
    dealt, known, monkeypatch
):
    monkeypatch.setattr(boosting, "JOBS_PER_STINT", 7)
    learning_rates = (0.3, 0.01)

    ensembles = train_boosted_trees(
        *((dealt, BoostingSettings(5, rate, max_depth=2)) for rate in learning_rates)
    )

    for ensemble, rate in zip(ensembles, learning_rates, strict=True):
        margins = np.tile(np.log(known.truth.mean(axis=0)), (len(known.ids), 1))
        assert ensemble.tree_count == 5 and ensemble.start == pytest.approx(
            margins[0], abs=1e-6
        )
        for _, leaves, values in known.trees(ensemble):
            for rows in leaves:
                probs = softmax(margins[rows])
                neg_gradient = (known.truth[rows] - probs).sum(axis=0)
                newton_step = (
                    2
                    / 3
                    * neg_gradient
                    / ((probs * (1 - probs)).mean(axis=1).sum() + 1)
                )
                assert values[rows[0]] / rate == pytest.approx(newton_step, abs=1e-3)
            margins += values


def test_binning_uses_exact_quantiles_and_drops_duplicate_and_constant_features(spark):
    extra_features = {
        "z1": "(x - 0.5) * y * 1e6",
        "z2_few": "id % 5 - 2",
        "z3_copy": "x",
        "z4_flat": "7",
    }
    df = make_classification_df(spark, 0).selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in extra_features.items())
    )
    values = np.array(
        df.select(feature_values([*FEATURES, *extra_features])).collect()
    )[:, 0]

    bins = BinnedRows.of(df, [*FEATURES, *extra_features]).bins

    assert list(bins.features) == [0, 1, 2, 3, 4]
    for edges, column in zip(bins.edges, values.T):
        quantiles = np.quantile(
            column, np.arange(1, NUM_BINS + 1) / NUM_BINS, method="inverted_cdf"
        )
        np.testing.assert_array_equal(
            edges[np.isfinite(edges)], np.unique(quantiles)[:-1]
        )


def test_class_weights_balance_probabilities_of_root_only_forest(train, known):
    root_only = ForestSettings(n_estimators=50, min_samples_split=2 * train.row_count)

    weighted, unweighted = train_forests(
        (train, root_only), (train, replace(root_only, class_weighted=False))
    )

    for ensemble, expected_probs in (
        (weighted, [1 / 3] * 3),
        (unweighted, known.truth.mean(axis=0)),
    ):
        (probs,) = np.unique(known.steps(ensemble).mean(axis=0), axis=0)
        assert probs == pytest.approx(expected_probs, abs=0.02)


def test_fits_single_row_despite_empty_subsamples(spark):
    df = create_df(spark, "id long, label tinyint, x double", [(-7, 1, None)])
    binned = BinnedRows.of(df, ["x"])

    for settings in (ForestSettings(9), BoostingSettings(3, 0.3, 2, subsample=0.3)):
        (row,) = fit_model(binned, settings).transform(df).collect()
        assert row.prediction == 1 and row.p_draw == pytest.approx(1, abs=1e-5)


@pytest.mark.parametrize(
    ("losses", "expected"),
    [([3, 2, 1], 3), ([1, 1, 1], 1), ([3, 2, 4, 1], 4), ([3, 2, 4, 4, 1], 2)],
)
def test_best_round_ignores_improvements_after_patience_is_exhausted(losses, expected):
    assert find_best_round(losses, patience=2) == expected


def test_early_stopping_keeps_rounds_up_to_best_validation_loss(
    spark, train, monkeypatch
):
    base_settings = BoostingSettings(
        n_estimators=24, learning_rate=0.4, max_depth=4, subsample=0.9
    )
    validation = InMemoryDataset(spark, 1000)
    monkeypatch.setattr(boosting, "JOBS_PER_STINT", 4)

    fits = dict(
        boosting.train_boosted_models(
            [(train, base_settings), (train, replace(base_settings, patience=3))]
        )
    )

    full_ensemble = fits[0].ensemble()
    early_stopped = fits[1].ensemble()
    tree_outputs = validation.steps(full_ensemble)
    probs = softmax(full_ensemble.start + tree_outputs.cumsum(axis=0))
    best_round = find_best_round(
        list(-np.log((probs * validation.truth).sum(axis=2)).sum(axis=1)), 3
    )
    assert (
        4 < early_stopped.tree_count == best_round < 17
        and best_round + 3 <= len(fits[1].trees) < best_round + 7
    )
    np.testing.assert_array_equal(
        validation.steps(early_stopped), tree_outputs[:best_round]
    )


def test_early_stopping_requires_validation_rows(train):
    with pytest.raises(ValueError, match="needs validation rows"):
        fit_model(replace(train, validation_rows=0), families.BOOST_SAMPLED.defaults)


@pytest.mark.parametrize("family", families.FAMILIES, ids=lambda family: family.name)
def test_hyperparameter_samples_are_reproducible_and_within_search_space(family):
    param_samples = family.draw()

    assert len(param_samples) == family.trials
    assert param_samples == family.draw() != family.draw(seed=1)
    for params in param_samples:
        family.settings(**params)
        for name, choices in family.space.items():
            if isinstance(choices, UniformRange):
                assert choices.low <= params[name] <= choices.high
            else:
                assert params[name] in choices


@pytest.mark.parametrize(
    ("job", "family"),
    [
        (training.train_random_forest, families.FOREST),
        (training.train_gradient_boosting, families.GRADIENT_BOOST),
        (training.train_sampled_boosting, families.BOOST_SAMPLED),
        (training.train_leafwise_boosting, families.BOOST_LEAFWISE),
    ],
    ids=["forest", "gradient", "sampled", "leafwise"],
)
def test_training_job_predicts_holdout_seasons_with_given_settings(
    spark, small_dir, matrices, out_dir, job, family
):
    predictions = job(
        spark, small_dir, out_dir, family.settings(n_estimators=2)
    ).toArrow()

    id_columns = ["id", "split", "label"]
    probabilities = np.column_stack([predictions[name] for name in PROBABILITY_COLUMNS])
    holdout_df = matrices.filter("split <> 'train'")
    assert_same_rows(predictions.select(id_columns), holdout_df.select(id_columns))
    assert probabilities.min() >= 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    np.testing.assert_array_equal(
        predictions["prediction"], probabilities.argmax(axis=1)
    )
    assert ("rounds_used" in predictions.column_names) == families.needs_validation(
        family.defaults
    )
    settings_path = Path(training.model_path(out_dir, family.name), "settings.json")
    assert json.loads(settings_path.read_text())["n_estimators"] == 2
