"""Hyperparameters for the tree models."""

from dataclasses import dataclass

UNLIMITED_DEPTH = 30
# Keeps the 32-bit per-block sums from overflowing.
MAX_ROWS_PER_BLOCK = 50_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest settings: ``n_estimators`` trees, each fit on a bootstrap sample of all rows.

    The ``min_samples_*`` limits count distinct rows in the sample. ``rows_per_block`` limits how
    many rows a task holds in memory and does not affect the fitted trees.
    """

    n_estimators: int
    max_depth: int | None = None
    min_samples_split: int = 2
    min_samples_leaf: int = 1
    class_weighted: bool = True
    seed: int = 42
    rows_per_block: int = MAX_ROWS_PER_BLOCK


@dataclass(frozen=True)
class BoostingSettings:
    """Gradient boosting settings: up to ``n_estimators`` rounds of one multi-output tree each.

    ``subsample`` and ``colsample_bytree`` are the fractions of rows and features sampled per round.
    ``patience`` enables early stopping: training stops after that many rounds without improvement
    in validation log loss, and keeps the rounds up to the best one. ``rows_per_block`` limits how
    many rows a task holds in memory and does not affect the fitted trees.
    """

    n_estimators: int
    learning_rate: float
    max_depth: int | None
    subsample: float = 1.0
    colsample_bytree: float = 1.0
    num_leaves: int | None = None
    min_child_samples: int = 1
    patience: int | None = None
    class_weighted: bool = False
    seed: int = 42
    rows_per_block: int = MAX_ROWS_PER_BLOCK
