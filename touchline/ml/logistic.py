"""Multinomial logistic regression on standardised features."""

import threading
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import PCA, VectorSlicer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame

from touchline.ml.array_sums import ArraySumAggregator, to_design_matrix
from touchline.ml.model import (
    VECTOR_COLUMN,
    FeatureEncoder,
    Examples,
    LinearModel,
    PCARotation,
    vector_values,
)
from touchline.ml.scaler import FeatureScaler, FeatureScalerModel
from touchline.sources.storage import materialize

PENALTIES = ("l2", "none")

# Components below this explained variance ratio are rounding noise from perfectly collinear columns.
VARIANCE_TOLERANCE = 1e-14

# MLlib caches the training rows during a fit. This caps the total across concurrent fits.
MAX_CACHED_ROWS = 2_000_000
_MAX_CONCURRENT_FITS = 8

# Without a native library, Spark's PCA uses a Java LAPACK that is not thread-safe. If a JVM's
# first decompositions overlap, they and all later ones can silently return wrong components.
_DECOMPOSITION_LOCK = threading.Lock()


@dataclass(frozen=True)
class LogisticSettings:
    """Hyperparameters for minimising ``C * sum(log loss) + sum(coefficient ** 2) / 2``."""

    C: float
    penalty: str = "l2"
    max_iter: int = 4000

    def __post_init__(self) -> None:
        if self.penalty not in PENALTIES:
            raise ValueError(
                f"the penalty must be one of {PENALTIES}, not {self.penalty!r}"
            )

    def penalty_weight(self, row_count: int) -> float:
        """Return the regularisation strength relative to the mean loss over ``row_count`` rows."""
        return 1 / (self.C * row_count) if self.penalty == "l2" else 0.0


def encode_scaled_examples(rows: DataFrame, features: Sequence[str]) -> Examples:
    """Fit a scaler on ``rows`` and materialize them as scaled vectors."""
    return Examples.of(rows, FeatureEncoder(FeatureScaler(features).fit(rows)))


def encode_pca_examples(rows: DataFrame, features: Sequence[str]) -> Examples:
    """Fit a scaler on ``rows`` and project the scaled features onto their principal components.

    Six bookmakers price the same match, so the features are nearly collinear and the optimiser
    would need hundreds of passes. A rotation leaves the loss, the penalty and therefore the
    solution unchanged, but lets MLlib converge in a few dozen.
    """
    encoder = FeatureEncoder(FeatureScaler(features).fit(rows))
    rotation = _fit_pca_rotation(rows, encoder.scaled_values(), encoder.size)
    return Examples.of(rows, encoder._replace(rotation=rotation))


def select_example_features(scaled: Examples, features: Collection[str]) -> Examples:
    """Encode a feature subset of ``scaled`` like ``encode_pca_examples``, without copying the data.

    Features are scaled independently, so the materialized vectors can be reused for any subset.
    """
    scales = scaled.encoder.scaler.scales
    indices = [
        index for index, scale in enumerate(scales) if scale.feature_name in features
    ]
    slicer = VectorSlicer(inputCol="_whole", outputCol=VECTOR_COLUMN, indices=indices)
    vectors = slicer.transform(
        scaled.vectors.withColumnRenamed(VECTOR_COLUMN, "_whole")
    ).drop("_whole")
    encoder = FeatureEncoder(FeatureScalerModel(scales[index] for index in indices))
    return _rotated(scaled._replace(vectors=vectors, encoder=encoder))


def encode_holdout(train: Examples, rows: DataFrame) -> DataFrame:
    """Materialize labelled rows encoded like ``train``. They are only scored, so skip the shuffle."""
    return materialize(train.encoder.encode(rows).select("label", VECTOR_COLUMN))


def _rotated(scaled: Examples) -> Examples:
    rotation = _fit_pca_rotation(scaled.vectors, vector_values(), scaled.encoder.size)
    if not rotation:
        return scaled
    encoder = scaled.encoder._replace(rotation=rotation)
    return scaled._replace(vectors=rotation.apply(scaled.vectors), encoder=encoder)


def _products(batch: pa.RecordBatch) -> np.ndarray:
    design_matrix = to_design_matrix(batch["values"])
    return design_matrix.T @ design_matrix


def _fit_pca_rotation(rows: DataFrame, values: Column, size: int) -> PCARotation | None:
    """Fit all components with non-negligible variance; return None unless they are orthonormal.

    MLlib's PCA accumulates products row by row, in two passes. This computes the Gram matrix in
    one batched pass, then fits the PCA on two synthetic points per axis that reproduce the scatter
    matrix of the full dataset.
    """
    gram = ArraySumAggregator(rows.select(values.alias("values"))).of(
        _products, size + 1, size + 1
    )
    sums, count = gram[-1, :-1], gram[-1, -1]
    if count < 2:
        return None
    eigenvalues, eigenvectors = np.linalg.eigh(
        gram[:-1, :-1] - np.outer(sums, sums) / count
    )
    rank = max(
        1,
        int(
            np.count_nonzero(eigenvalues > VARIANCE_TOLERANCE * abs(eigenvalues.sum()))
        ),
    )
    endpoints = (eigenvectors * np.sqrt(eigenvalues.clip(min=0) / 2)).T
    points_df = rows.sparkSession.createDataFrame(
        pa.table({"end": [*endpoints, *-endpoints]})
    ).coalesce(1)
    vectors = points_df.select(array_to_vector("end").alias(VECTOR_COLUMN))
    with _DECOMPOSITION_LOCK:
        model = PCA(k=rank, inputCol=VECTOR_COLUMN, outputCol="_rotated").fit(vectors)
    axes = model.pc.toArray()[:, :rank]
    return (
        PCARotation(model, rank) if np.allclose(axes.T @ axes, np.eye(rank)) else None
    )


def max_concurrent_fits(row_count: int) -> int:
    """Return how many fits of ``row_count`` rows each can run concurrently."""
    return min(max(MAX_CACHED_ROWS // max(row_count, 1), 1), _MAX_CONCURRENT_FITS)


def fit_logistic(train: Examples, settings: LogisticSettings) -> LinearModel:
    """Fit the regression. MLlib averages the loss, so ``regParam`` depends on the row count."""
    regression = LogisticRegression(
        family="multinomial",
        standardization=False,
        regParam=settings.penalty_weight(train.row_count),
        maxIter=settings.max_iter,
    )
    return LinearModel(train.encoder, regression.fit(train.vectors), asdict(settings))


def feature_coefficients(model: LinearModel) -> list[dict[str, float]]:
    """Return the standardised feature coefficients and the ``intercept`` for each label."""
    weights = model.regression.coefficientMatrix.toArray()
    if model.encoder.rotation:
        weights = weights @ model.encoder.rotation.axes.T
    intercepts = model.regression.interceptVector.toArray()
    coefficients = np.column_stack([weights, intercepts - intercepts.mean()])
    names = [*model.encoder.scaler.features, "intercept"]
    return [dict(zip(names, row, strict=True)) for row in coefficients.tolist()]


def final_objective(model: LinearModel, train: Examples) -> float:
    """Return the final objective value. Requires a freshly fitted model's training summary."""
    return (
        model.regression.summary.objectiveHistory[-1]
        * model.settings["C"]
        * train.row_count
    )
