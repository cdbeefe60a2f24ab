"""The fitted regression model and its preprocessing, persisted as a single stage."""

import math
from collections.abc import Mapping
from typing import Any, NamedTuple

import numpy as np
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import PCAModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.concurrency import run_concurrently
from touchline.functions.outcomes import LABELS, PROBABILITY_COLUMNS
from touchline.functions.sql_text import quoted
from touchline.ml.persistence import FittedStage
from touchline.ml.scaler import FeatureScalerModel
from touchline.ml.weights import label_counts
from touchline.sources.storage import materialize, read_json, write_json

VECTOR_COLUMN = "features"
SCORE_COLUMNS = ("prediction", *PROBABILITY_COLUMNS)
_PROBABILITIES_COLUMN = "_shares"

# MLlib runs one job per iteration, so partitions should be neither tiny nor too large to cache.
MIN_ROWS_PER_TASK = 8_000
MAX_ROWS_PER_TASK = 100_000
MAX_SMALL_TASKS = 64

STAGE_TYPES = {"regression": LogisticRegressionModel, "rotation": PCAModel}


def with_scores(rows: DataFrame, probability_col: str) -> DataFrame:
    """Replace the probability array with one column per label and the argmax ``prediction``."""
    probabilities = {
        name: F.col(probability_col)[label]
        for label, name in zip(LABELS, PROBABILITY_COLUMNS)
    }
    prediction = F.expr(
        f"tinyint(array_position({probability_col}, array_max({probability_col})) - 1)"
    )
    return rows.withColumns({**probabilities, "prediction": prediction}).drop(
        probability_col
    )


def vector_values() -> Column:
    """Return the values array of a ``FeatureEncoder``'s dense vectors, without a conversion."""
    return F.unwrap_udt(F.col(VECTOR_COLUMN))["values"]


class PCARotation(NamedTuple):
    """A projection onto the first ``rank`` principal components."""

    pca: PCAModel
    rank: int

    @property
    def axes(self) -> np.ndarray:
        """The principal components as the columns of a matrix."""
        return self.pca.pc.toArray()[:, : self.rank]

    def apply(self, vectors: DataFrame) -> DataFrame:
        """Replace the vectors with their projections onto the principal components."""
        output_col = self.pca.getOutputCol()
        projection = F.col(output_col)
        if self.rank < self.pca.getK():
            projection = array_to_vector(
                F.slice(vector_to_array(output_col), 1, self.rank)
            )
        return (
            self.pca.transform(vectors)
            .withColumn(VECTOR_COLUMN, projection)
            .drop(output_col)
        )


class FeatureEncoder(NamedTuple):
    """Assembles scaled features into a vector, filling nulls with 0 and optionally applying PCA."""

    scaler: FeatureScalerModel
    rotation: PCARotation | None = None

    @property
    def size(self) -> int:
        """The length of the encoded vectors."""
        return self.rotation.rank if self.rotation else len(self.scaler.scales)

    def scaled_values(self) -> Column:
        """Return the scaled features as an array column, before any rotation."""
        values_sql = ", ".join(
            f"coalesce({scale.scaled_sql()}, 0D)" for scale in self.scaler.scales
        )
        return F.expr(f"array({values_sql})")

    def encode(self, rows: DataFrame) -> DataFrame:
        """Replace the feature columns with the feature vector."""
        vectors = rows.withColumn(VECTOR_COLUMN, array_to_vector(self.scaled_values()))
        vectors = vectors.drop(*self.scaler.features)
        return self.rotation.apply(vectors) if self.rotation else vectors


class Examples(NamedTuple):
    """Labelled feature vectors, materialized once for reuse across fits."""

    vectors: DataFrame
    encoder: FeatureEncoder
    label_counts: Mapping[int, int]

    @classmethod
    def of(cls, rows: DataFrame, encoder: FeatureEncoder) -> "Examples":
        """Encode rows that have ``id``, ``label`` and the feature columns.

        Partitioning and order depend only on the data, not the cluster, so fits are reproducible.
        """
        counts = label_counts(rows)
        row_count = sum(counts.values())
        num_small_partitions = min(row_count // MIN_ROWS_PER_TASK, MAX_SMALL_TASKS)
        num_partitions = max(
            num_small_partitions, math.ceil(row_count / MAX_ROWS_PER_TASK), 1
        )
        label_metadata = {"ml_attr": {"type": "nominal", "num_vals": len(LABELS)}}
        label = F.col("label").cast("double").alias("label", metadata=label_metadata)
        # Shuffle before encoding, because the raw values compress much better than the vectors.
        raw_df = rows.select("id", "label", *map(quoted, encoder.scaler.features))
        partitioned_df = raw_df.repartition(num_partitions, "id").sortWithinPartitions(
            "id"
        )
        vectors = encoder.encode(partitioned_df).select("id", label, VECTOR_COLUMN)
        return cls(materialize(vectors), encoder, counts)

    @property
    def row_count(self) -> int:
        """The number of examples."""
        return sum(self.label_counts.values())


class LinearModel(FittedStage):
    """Predicts loss, draw or win from imputed features in batch or streaming DataFrames."""

    def __init__(
        self,
        encoder: FeatureEncoder,
        regression: LogisticRegressionModel,
        settings: Mapping[str, Any],
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.regression = regression
        self.settings = dict(settings)
        regression.setProbabilityCol(_PROBABILITIES_COLUMN).setRawPredictionCol(
            ""
        ).setPredictionCol("")

    @property
    def features(self) -> list[str]:
        """The names of the input feature columns."""
        return self.encoder.scaler.features

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.classify(self.encoder.encode(dataset))

    def classify(self, vectors: DataFrame) -> DataFrame:
        """Replace the feature vector with the three class probabilities and the predicted label."""
        scored_df = self.regression.transform(vectors).withColumn(
            _PROBABILITIES_COLUMN, vector_to_array(_PROBABILITIES_COLUMN)
        )
        return with_scores(scored_df.drop(VECTOR_COLUMN), _PROBABILITIES_COLUMN)

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Store the scaling and the regression, and the settings as ``settings.json``."""
        pca, rank = self.encoder.rotation or (None, None)
        stages = {"regression": self.regression, "rotation": pca}
        names = [name for name, stage in stages.items() if stage]
        run_concurrently(spark, lambda name: stages[name].save(f"{path}/{name}"), names)
        self.encoder.scaler.save_learned(spark, path)
        write_json(spark, f"{path}/settings.json", self.settings)
        write_json(spark, f"{path}/layout.json", {"stages": names, "rank": rank})

    @classmethod
    def load_learned(cls, spark: SparkSession, path: str) -> "LinearModel":
        """Load the model saved by ``save_learned``."""
        layout = read_json(spark, f"{path}/layout.json")
        regression, *pca = run_concurrently(
            spark,
            lambda name: STAGE_TYPES[name].load(f"{path}/{name}"),
            layout["stages"],
        )
        scaler = FeatureScalerModel.load_learned(spark, path)
        encoder = FeatureEncoder(
            scaler, PCARotation(*pca, layout["rank"]) if pca else None
        )
        return cls(encoder, regression, read_json(spark, f"{path}/settings.json"))
