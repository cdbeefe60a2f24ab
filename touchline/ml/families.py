"""The five model families, with their default hyperparameters and search spaces."""

import random
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame

from touchline.ml.binned_rows import BinnedRows
from touchline.ml.boosting import train_boosted_models
from touchline.ml.forest import grow_forests
from touchline.ml.logistic import LogisticSettings, fit_logistic, encode_pca_examples
from touchline.ml.model import Examples, LinearModel
from touchline.ml.tree_model import TreeModel
from touchline.ml.trees import BoostingSettings, ForestSettings

Settings = LogisticSettings | ForestSettings | BoostingSettings
TrainingRows = Examples | BinnedRows
Model = LinearModel | TreeModel

SEARCH_SEED = 42


@dataclass(frozen=True)
class UniformRange:
    """A continuous range to sample from uniformly."""

    low: float
    high: float


@dataclass(frozen=True)
class Family:
    """A model family. Random search samples ``trials`` settings uniformly from ``space``."""

    name: str
    defaults: Settings
    trials: int
    space: Mapping[str, UniformRange | Sequence[Any]]

    @property
    def is_linear(self) -> bool:
        """Whether the family is linear and therefore needs scaled features."""
        return isinstance(self.defaults, LogisticSettings)

    def draw(self, seed: int = SEARCH_SEED) -> list[dict[str, Any]]:
        """Sample the hyperparameters for each trial, deterministically for a given seed."""
        rng = random.Random(seed)

        def sample_value(choices: UniformRange | Sequence[Any]) -> Any:
            if isinstance(choices, UniformRange):
                return rng.uniform(choices.low, choices.high)
            return rng.choice(choices)

        return [
            {name: sample_value(choices) for name, choices in self.space.items()}
            for _ in range(self.trials)
        ]

    def settings(self, **params: Any) -> Settings:
        """Return the default settings overridden by ``params``."""
        return replace(self.defaults, **params)

    def narrowed(
        self, trials: int, **overrides: UniformRange | Sequence[Any]
    ) -> "Family":
        """Return a copy with the given trial count and search space overrides."""
        return replace(self, trials=trials, space={**self.space, **overrides})


# The defaults are the best settings from a full search on the European league seasons.
LEARNING_RATE_RANGE = UniformRange(0.01, 0.30)
EARLY_STOPPING_ROUNDS = 50

BOOST_LEAFWISE = Family(
    "boost_leafwise",
    BoostingSettings(
        n_estimators=558,
        learning_rate=0.134,
        max_depth=15,
        num_leaves=228,
        min_child_samples=12,
        patience=EARLY_STOPPING_ROUNDS,
        class_weighted=True,
    ),
    trials=50,
    space={
        "num_leaves": range(31, 512),
        "max_depth": (None, 7, 11, 15, 19),
        "learning_rate": LEARNING_RATE_RANGE,
        "n_estimators": range(200, 801),
        "min_child_samples": range(10, 200),
    },
)
BOOST_SAMPLED = Family(
    "boost_sampled",
    BoostingSettings(
        n_estimators=493,
        learning_rate=0.117,
        max_depth=3,
        subsample=0.747,
        colsample_bytree=0.632,
        patience=EARLY_STOPPING_ROUNDS,
    ),
    trials=50,
    space={
        "max_depth": range(3, 12),
        "learning_rate": LEARNING_RATE_RANGE,
        "n_estimators": range(200, 800),
        "subsample": UniformRange(0.6, 1.0),
        "colsample_bytree": UniformRange(0.6, 1.0),
    },
)
FOREST = Family(
    "forest",
    ForestSettings(
        n_estimators=720, max_depth=None, min_samples_split=8, min_samples_leaf=1
    ),
    trials=30,
    space={
        "n_estimators": range(200, 800),
        "max_depth": (None, 10, 20, 30),
        "min_samples_split": range(2, 20),
        "min_samples_leaf": range(1, 10),
    },
)
GRADIENT_BOOST = Family(
    "gradient_boost",
    BoostingSettings(
        n_estimators=180, learning_rate=0.0141, max_depth=4, subsample=0.856
    ),
    trials=30,
    space={
        "learning_rate": LEARNING_RATE_RANGE,
        "n_estimators": range(100, 600),
        "max_depth": range(2, 7),
        "subsample": UniformRange(0.5, 1.0),
    },
)
LOGISTIC = Family(
    "logistic",
    LogisticSettings(C=0.562, penalty="l2"),
    trials=50,
    space={"C": UniformRange(0.01, 100.01), "penalty": ("l2", "none")},
)

# In order of precedence: ties in validation accuracy go to the earlier family.
FAMILIES = (BOOST_LEAFWISE, BOOST_SAMPLED, FOREST, GRADIENT_BOOST, LOGISTIC)

# For smoke testing an installation: the full logistic search, and a few small tree models.
QUICK_FAMILIES = (
    BOOST_LEAFWISE.narrowed(2, n_estimators=range(5, 11)),
    BOOST_SAMPLED.narrowed(2, n_estimators=range(10, 21)),
    FOREST.narrowed(2, n_estimators=range(20, 41)),
    GRADIENT_BOOST.narrowed(2, n_estimators=range(10, 21)),
    LOGISTIC,
)


def needs_validation(settings: Settings) -> bool:
    """Return whether these settings need validation rows for early stopping."""
    return isinstance(settings, BoostingSettings) and bool(settings.patience)


def encode_examples(
    df: DataFrame,
    features: Sequence[str],
    settings: Settings,
    validation_df: DataFrame | None = None,
) -> TrainingRows:
    """Encode labelled rows for these settings, adding ``validation_df`` if they stop early."""
    if isinstance(settings, LogisticSettings):
        return encode_pca_examples(df, features)
    early_stopping_df = validation_df if needs_validation(settings) else None
    return BinnedRows.of(df, features, settings.rows_per_block, early_stopping_df)


def fit_model(train: TrainingRows, settings: Settings) -> Model:
    """Fit the model type given by ``settings`` on training data encoded for those settings."""
    if not train.row_count:
        raise ValueError("there are no training rows")
    if isinstance(settings, LogisticSettings):
        return fit_logistic(train, settings)
    if isinstance(settings, ForestSettings):
        *_, ensembles = grow_forests([(train, settings)])
        return TreeModel(train.features, ensembles[0], asdict(settings))
    ((_, fit),) = train_boosted_models([(train, settings)])
    return TreeModel(train.features, fit.ensemble(), asdict(settings))
