"""Gradient boosting for two or three classes, with any number of fits sharing the same Spark jobs.

Each job grows every fit's current tree by one level, and a fit starts a new tree when it is done.
A tree's splits and leaf values come from the residuals of all training rows under all prior trees.
Each block computes those residuals from checkpointed margins plus the few trees grown since.
After a fixed number of jobs, margins are checkpointed and new rounds are scored on held-out rows.
"""

import pickle
from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.outcomes import LABELS
from touchline.ml.binned_rows import (
    HOLDOUT,
    VALIDATION,
    BinnedRows,
    Block,
    SpreadBlocks,
    iter_rows,
)
from touchline.ml.nodes import (
    Plan,
    Routes,
    seeded_random_ints,
    merge_node_tables,
    create_root_nodes,
    residual_sums,
)
from touchline.ml.split_search import WEIGHT_SCALE, pack_row_stats
from touchline.ml.tree_growth import grow_level
from touchline.ml.tree_model import NODES_PER_GROVE, Ensemble, build_tree_group_row
from touchline.ml.trees import BoostingSettings
from touchline.sources.storage import materialize_columns, scratch_tables

JOBS_PER_STINT = 20
# L2 regularization added to a leaf's Hessian, which shrinks the values of leaves with few rows.
RIDGE = 1.0
# Margins and losses are fixed-point integers at this scale, so their sums are exact.
_FIXED_POINT_SCALE = 2**20
_MARGINS_SCHEMA = """
    place int, margins binary, rounds array<struct<fit long, round long, loss long, correct long>>
"""


def softmax(margins: np.ndarray) -> np.ndarray:
    """Convert fixed-point margins to probabilities. The first axis indexes the labels."""
    exp_margins = np.exp((margins - margins.max(axis=0)) / _FIXED_POINT_SCALE)
    return exp_margins / exp_margins.sum(axis=0)


def find_best_round(losses: Sequence[float], patience: int) -> int:
    """Return the 1-based lowest-loss round, stopping after ``patience`` non-improving rounds."""
    best_round = 1
    for round_number, loss in enumerate(losses, 1):
        if loss < losses[best_round - 1]:
            best_round = round_number
        elif round_number - best_round >= patience:
            break
    return best_round


class _FitState(NamedTuple):
    """Per-fit state sent to tasks: trees since the last checkpoint, and sampling parameters."""

    start: np.ndarray
    recent: Routes
    values: np.ndarray
    seed: int
    subsample: float
    label_weights: np.ndarray

    def margins(self, checkpoint: np.ndarray | None, block: Block) -> np.ndarray:
        """Return the margins before the recent trees and after each, by label, round and row."""
        size = len(block.numbers)
        roots = self.recent.roots[:, None].repeat(size, axis=1)
        steps = self.values.take(
            self.recent.follow(roots, block.codes, np.arange(size)), axis=1
        )
        base = (
            self.start[:, None].repeat(size, axis=1)
            if checkpoint is None
            else checkpoint[:, :size]
        )
        margins = np.concatenate([base[:, None], steps], axis=1)
        for index in range(len(roots)):
            margins[:, index + 1] += margins[:, index]
        return margins


class BoostedFit:
    """One boosting fit: its ``trees`` so far, and the evaluation metrics after each round."""

    def __init__(
        self, rows: BinnedRows, part: int, settings: BoostingSettings, classes: int
    ) -> None:
        if settings.patience and not rows.validation_rows:
            raise ValueError("early stopping needs validation rows")
        self.rows, self.settings = rows, settings
        self.trees: list[np.ndarray] = []
        self.losses: list[int] = []
        self.correct_counts: list[int] = []

        weights = rows.label_weights(settings.class_weighted)[:classes]
        prior = weights * [
            rows.label_totals.get(label) or 1e-6 for label in range(classes)
        ]
        self._start = np.rint(np.log(prior / prior.sum()) * _FIXED_POINT_SCALE).astype(
            np.int32
        )
        scale = WEIGHT_SCALE / (weights.max() * rows.heaviest_row)
        self._label_weights = weights * scale
        self._plan = Plan(
            part,
            settings.seed,
            offered=max(round(settings.colsample_bytree * len(rows.bins.features)), 1),
            draws_per_node=False,
            depth=settings.max_depth,
            rows_to_split=2,
            rows_per_leaf=settings.min_child_samples,
            leaves=settings.num_leaves,
            ridge=max(round(RIDGE * scale), 1),
        )
        self.prepare_round()

    def prepare_round(self) -> None:
        """Refresh ``plan`` and ``progress`` from the current trees and the last checkpoint."""
        (seed,) = seeded_random_ints(self.settings.seed, np.array([len(self.trees)]))
        recent = np.concatenate(
            self.trees[len(self.losses) :] or [create_root_nodes([])]
        )
        self.plan = self._plan._replace(seed=seed).as_numbers()
        sampling = seed, self.settings.subsample, self._label_weights
        self.progress = _FitState(
            self._start, Routes.of(recent), self._values(recent), *sampling
        )

    @property
    def rounds_kept(self) -> int:
        """The number of evaluated rounds included in the model."""
        patience = self.settings.patience
        return find_best_round(self.losses, patience) if patience else len(self.losses)

    @property
    def has_ended(self) -> bool:
        """Whether all rounds have been evaluated or early stopping has triggered."""
        should_stop_early = len(self.losses) - self.rounds_kept >= (
            self.settings.patience or 1
        )
        return should_stop_early or len(self.losses) == self.settings.n_estimators

    @property
    def correct_rows(self) -> int:
        """The number of holdout rows that the model predicts correctly."""
        return self.correct_counts[self.rounds_kept - 1]

    def ensemble(self) -> Ensemble:
        """Materialize the retained trees as an ensemble for scoring."""
        trees = self.trees[: self.rounds_kept]
        size = max(NODES_PER_GROVE // max(map(len, trees)), 1)
        tree_groups = (
            np.concatenate(trees[i : i + size]) for i in range(0, len(trees), size)
        )
        table = pa.concat_tables(
            build_tree_group_row(
                group_id,
                nodes,
                self._values(nodes) / _FIXED_POINT_SCALE,
                self.rows.bins,
            )
            for group_id, nodes in enumerate(tree_groups)
        )
        tree_groups_df = materialize_columns(self.rows.spark.createDataFrame(table))
        return Ensemble.of(
            tree_groups_df, start=(self._start / _FIXED_POINT_SCALE).tolist()
        )

    def _values(self, nodes: np.ndarray) -> np.ndarray:
        """Return Newton steps scaled by the learning rate and Friedman's multiclass factor."""
        num_classes = len(self._start)
        steps = residual_sums(nodes)[:num_classes] / (
            nodes["weight"] + self._plan.ridge
        )
        shrinkage = self.settings.learning_rate * (1 - 1 / num_classes)
        return np.rint(steps * (shrinkage * _FIXED_POINT_SCALE)).astype(np.int32)


def _sample_gradients(
    progress: Mapping[int, _FitState], row: dict, block: Block, fits: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Sample each fit's rows for this round, with negative gradients and mean Hessian as weight."""
    checkpoints = _load_margins(row)
    states = [progress[fit] for fit in fits]
    margins = np.stack(
        [s.margins(checkpoints.get(f), block)[:, -1] for f, s in zip(fits, states)],
        axis=1,
    )
    draws = (
        seeded_random_ints(np.array([[s.seed] for s in states]), block.numbers) / 2**63
    )
    fit, rows = np.nonzero(draws <= [[s.subsample] for s in states])
    probs = softmax(np.array([margin[fit, rows] for margin in margins]))
    labels = block.labels[rows]
    weights = (
        np.array([s.label_weights for s in states])[fit, labels] * block.weights[rows]
    )
    residuals = (labels == np.arange(len(probs))[:, None]) - probs
    hessians = (probs * (1 - probs)).mean(axis=0)
    return fit, rows, pack_row_stats(weights * hessians, weights * residuals)


def _load_margins(row: dict) -> dict[int, np.ndarray]:
    return pickle.loads(row["margins"]) if "margins" in row else {}


def _update_margins(
    progress: Mapping[int, Mapping[int, _FitState]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Apply each fit's recent trees, yielding updated margins and per-round metrics per block."""
    for row in iter_rows(batches):
        block = pickle.loads(row["content"])
        checkpoints = _load_margins(row)
        updated = {}
        rounds = []
        is_val = block.roles == VALIDATION
        is_holdout = block.roles == HOLDOUT
        for fit_id, state in progress[row["part"]].items():
            margins = state.margins(checkpoints.get(fit_id), block)
            updated[fit_id], staged = margins[:, -1].copy(), margins[:, 1:]
            true_probs = np.choose(
                block.labels[is_val], softmax(staged[..., is_val])
            ).clip(min=1e-15)
            loss = (
                np.rint(-np.log(true_probs) * _FIXED_POINT_SCALE)
                .astype(np.int64)
                .sum(axis=1)
            )
            correct = (
                staged[..., is_holdout].argmax(axis=0) == block.labels[is_holdout]
            ).sum(axis=1)
            rounds += [
                (fit_id, index, *scores)
                for index, scores in enumerate(zip(loss, correct))
            ]
        round_type = pa.struct(
            dict.fromkeys(("fit", "round", "loss", "correct"), pa.int64())
        )
        columns = {
            "place": pa.array([row["place"]], pa.int32()),
            "margins": [pickle.dumps(updated)],
            "rounds": pa.array([rounds], pa.list_(round_type)),
        }
        yield pa.record_batch(columns)


def _advance_tree_growth(
    running: Mapping[int, BoostedFit],
    nodes: np.ndarray,
    blocks: SpreadBlocks,
    table: DataFrame,
) -> np.ndarray:
    """Grow trees, append finished ones to their fits, and return the nodes of unfinished ones."""
    plans = np.zeros((max(running) + 1, len(Plan._fields)), np.int64)
    for _ in range(JOBS_PER_STINT):
        active = {
            n: f for n, f in running.items() if len(f.trees) < f.settings.n_estimators
        }
        if not active:
            break
        plans[list(active)] = [fit.plan for fit in active.values()]
        roots = create_root_nodes(
            list(active), [fit.rows.row_count for fit in active.values()]
        )
        nodes = merge_node_tables(nodes[np.isin(nodes["tree"], list(active))], roots)
        sampler = partial(
            _sample_gradients, {fit_id: fit.progress for fit_id, fit in active.items()}
        )
        nodes = grow_level(table, blocks.parts, nodes, nodes["is_open"], plans, sampler)

        is_growing = np.isin(nodes["tree"], nodes["tree"][nodes["is_open"]])
        nodes, finished = nodes.compress(is_growing), nodes.compress(~is_growing)
        for tree in np.split(finished, np.flatnonzero(finished["number"] == 1))[1:]:
            fit = running[tree["tree"][0]]
            fit.trees.append(tree.copy())
            fit.prepare_round()
    return nodes


def _checkpoint_margins(
    running: Mapping[int, BoostedFit],
    blocks: SpreadBlocks,
    table: DataFrame,
    held: ExitStack,
) -> DataFrame:
    """Evaluate the new rounds and return the blocks joined with their updated margins.

    The margins are written to shared storage, so recovering from a lost executor only requires
    rereading its blocks. ``held`` releases the previous checkpoint only after that write.
    """
    states_by_dataset = {
        index: {
            fit_id: fit.progress
            for fit_id, fit in running.items()
            if fit.rows is dataset
        }
        for index, dataset in enumerate(blocks.parts)
    }
    with held.pop_all():
        store = held.enter_context(scratch_tables(blocks.spark))
        margins_df = store(
            table.mapInArrow(
                partial(_update_margins, states_by_dataset), _MARGINS_SCHEMA
            )
        )
    rounds_df = margins_df.select(F.inline("rounds")).repartition(
        len(blocks.parts), "fit"
    )
    for fit_id, _, loss, correct in sorted(
        rounds_df.groupBy("fit", "round").sum("loss", "correct").collect()
    ):
        running[fit_id].losses.append(loss)
        running[fit_id].correct_counts.append(correct)
    for fit in running.values():
        fit.prepare_round()
    joined_df = blocks.table.join(
        blocks.in_place(margins_df.drop("rounds")).hint("merge"), "place"
    )
    held.callback(joined_df.cache().unpersist)
    return joined_df


def train_boosted_models(
    fits: Sequence[tuple[BinnedRows, BoostingSettings]], classes: int = len(LABELS)
) -> Iterator[tuple[int, BoostedFit]]:
    """Train all fits in shared jobs, yielding each with its index as soon as it finishes."""
    with SpreadBlocks(rows for rows, _ in fits) as blocks, ExitStack() as exit_stack:
        running = {
            fit_id: BoostedFit(rows, blocks.parts.index(rows), settings, classes)
            for fit_id, (rows, settings) in enumerate(fits)
        }
        blocks_df, pending_nodes = blocks.table, create_root_nodes([])
        while running:
            pending_nodes = _advance_tree_growth(
                running, pending_nodes, blocks, blocks_df
            )
            blocks_df = _checkpoint_margins(running, blocks, blocks_df, exit_stack)
            for fit_id in [fit_id for fit_id, fit in running.items() if fit.has_ended]:
                yield fit_id, running.pop(fit_id)
