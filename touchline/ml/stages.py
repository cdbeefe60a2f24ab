"""Stateless pipeline transformers. All support streaming DataFrames and ML persistence."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted
from touchline.ml.binned_rows import feature_values
from touchline.ml.scaler import feature_role


class DifferenceTransformer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Sets each output column to the difference of two input columns, or 0 if either is null."""

    operands = Param(
        Params._dummy(), "operands", "per output, the minuend and the subtrahend"
    )

    def __init__(self, operands: Mapping[str, Sequence[str]] | None = None) -> None:
        super().__init__()
        self._set(
            operands={name: list(pair) for name, pair in (operands or {}).items()}
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            {
                name: F.expr(f"coalesce({quoted(minuend)} - {quoted(subtrahend)}, 0D)")
                for name, (minuend, subtrahend) in self.getOrDefault(
                    self.operands
                ).items()
            }
        )


class MissingFlagCounter(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a column counting the missing-value flags set to 1 in each row."""

    def __init__(self, outputCol: str = "imputed_count") -> None:
        super().__init__()
        self._set(outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        flags = [
            f"int({quoted(c)} <=> 1)"
            for c in dataset.columns
            if feature_role(c) == "flag"
        ]
        return dataset.withColumn(
            self.getOutputCol(), F.expr(" + ".join(flags or ["0"]))
        )


class FeatureAssembler(
    Transformer,
    HasInputCols,
    HasOutputCol,
    DefaultParamsReadable,
    DefaultParamsWritable,
):
    """Replaces feature columns with a vector. Unlike ``VectorAssembler``, it treats null as 0."""

    def __init__(
        self, inputCols: Sequence[str] = (), outputCol: str = "features"
    ) -> None:
        super().__init__()
        self._set(inputCols=inputCols, outputCol=outputCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = array_to_vector(feature_values(self.getInputCols()))
        return dataset.withColumn(self.getOutputCol(), vector).drop(
            *self.getInputCols()
        )
