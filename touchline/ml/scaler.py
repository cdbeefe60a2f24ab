"""Feature roles and standardisation of numeric features.

MLlib's scaler divides by the sample standard deviation, always maps a feature that was constant in
training to zero, and scales the entire vector. This scaler uses the population standard deviation
and leaves flags and ordinals unscaled.
"""

from collections.abc import Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql_text import double_literal, quoted
from touchline.ml.persistence import FittedStage
from touchline.operators.reshape import posexplode_columns
from touchline.sources.storage import read_json, write_json

ROLES = ("numeric", "flag", "ordinal")
FLAG_SUFFIX = "_missing"
ORDINAL_FEATURES = ("stage", "match_phase")


def feature_role(name: str, ordinals: Collection[str] = ORDINAL_FEATURES) -> str:
    """Classify a feature as a missing-value flag, ordinal or numeric."""
    if name.endswith(FLAG_SUFFIX):
        return "flag"
    return "ordinal" if name in ordinals else "numeric"


def sort_by_role(
    features: Iterable[str], ordinals: Collection[str] = ORDINAL_FEATURES
) -> list[str]:
    """Sort features into the scaler's output order: numeric, then flags, then ordinals."""
    return sorted(features, key=lambda name: ROLES.index(feature_role(name, ordinals)))


class ScalingParams(NamedTuple):
    """Parameters for ``(value - centre) / spread``. Both are None if the feature was all null."""

    feature_name: str
    feature_role: str
    centre: float | None = 0.0
    spread: float | None = 1.0

    def scaled_sql(self) -> str:
        """Return the SQL expression for the scaled value."""
        column = quoted(self.feature_name)
        if (self.centre, self.spread) == (0.0, 1.0):
            return column
        return f"({column} - {double_literal(self.centre)}) / {double_literal(self.spread)}"


class FeatureScaler(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Computes the mean and standard deviation of the numeric ``inputCols`` in one pass."""

    ordinalCols = Param(
        Params._dummy(),
        "ordinalCols",
        "the features that are ranks, and stay unscaled like the flags",
        TypeConverters.toListString,
    )

    def __init__(
        self,
        inputCols: Sequence[str] = (),
        ordinalCols: Sequence[str] = ORDINAL_FEATURES,
    ) -> None:
        super().__init__()
        self._set(inputCols=inputCols, ordinalCols=ordinalCols)

    def _fit(self, dataset: DataFrame) -> "FeatureScalerModel":
        ordinals = self.getOrDefault(self.ordinalCols)
        names = sort_by_role(self.getInputCols(), ordinals)
        roles = {name: feature_role(name, ordinals) for name in names}
        stats = {
            name: (None, None) for name, role in roles.items() if role == "numeric"
        }
        if stats:
            numeric_columns = list(stats)
            stddev = F.expr("IF(min(_value) = max(_value), 1D, stddev_pop(_value))")
            grouped = posexplode_columns(dataset, [], numeric_columns).groupBy("_place")
            stats_rows = grouped.agg(F.avg("_value"), stddev).collect()
            stats |= {numeric_columns[row[0]]: row[1:] for row in stats_rows}
        return FeatureScalerModel(
            ScalingParams(n, roles[n], *stats.get(n, ())) for n in names
        )


class FeatureScalerModel(FittedStage):
    """Fitted scaler. ``transform`` puts scaled features last, in role order, and preserves nulls."""

    def __init__(self, scales: Iterable[ScalingParams]) -> None:
        super().__init__()
        self.scales = tuple(scales)

    @property
    def features(self) -> list[str]:
        """The feature names in role order."""
        return [scale.feature_name for scale in self.scales]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features = set(self.features)
        return dataset.selectExpr(
            *(quoted(column) for column in dataset.columns if column not in features),
            *(
                f"{scale.scaled_sql()} AS {quoted(scale.feature_name)}"
                for scale in self.scales
            ),
        )

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save the scaling parameters to ``scales.json``."""
        write_json(
            spark, f"{path}/scales.json", [scale._asdict() for scale in self.scales]
        )

    @classmethod
    def load_learned(cls, spark: SparkSession, path: str) -> "FeatureScalerModel":
        """Load the model saved by ``save_learned``."""
        return cls(
            ScalingParams(**scale) for scale in read_json(spark, f"{path}/scales.json")
        )
