"""Infer the classes of a target column and encode them as label indices.

MLlib's ``StringIndexer`` sorts numbers as strings, so 10 comes before 2.
"""

from collections.abc import Sequence

from pyspark.ml import Estimator
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.sql_text import quoted, text_literal
from touchline.ml.persistence import FittedStage
from touchline.sources.storage import read_json, write_json


class LabelIndexer(
    Estimator, HasInputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Indexes the distinct integer or string values of ``inputCol`` in ascending order."""

    maxClasses = Param(
        Params._dummy(),
        "maxClasses",
        "with more distinct values than this, the column is no target and the fit fails",
        TypeConverters.toInt,
    )

    def __init__(self, inputCol: str = "target", maxClasses: int = 1_000_000) -> None:
        super().__init__()
        self._set(inputCol=inputCol, maxClasses=maxClasses)

    def _fit(self, dataset: DataFrame) -> "LabelIndex":
        max_classes = self.getOrDefault(self.maxClasses)
        distinct_df = (
            dataset.selectExpr(f"{quoted(self.getInputCol())} AS value")
            .dropna()
            .distinct()
        )
        class_rows = (
            distinct_df.orderBy("value")
            .limit(max_classes + 1)
            .selectExpr("string(value)")
            .collect()
        )
        if len(class_rows) > max_classes:
            raise ValueError(
                f"{self.getInputCol()} has more than {max_classes} classes"
            )
        return self._copyValues(LabelIndex([name for (name,) in class_rows]))


class LabelIndex(FittedStage, HasInputCol):
    """Adds ``label``, the index into ``classes``, and ``flags``, a one-hot map keyed by class.

    A null or unseen value gets a null label, and all its flags are 0.
    """

    def __init__(self, classes: Sequence[str]) -> None:
        super().__init__()
        self.classes = list(classes)

    def class_name(self, label: Column) -> Column:
        """Map a label index back to its class value, as a string."""
        return F.get(self._names(), label)

    def _names(self) -> Column:
        return F.expr(f"array({', '.join(map(text_literal, self.classes))})").cast(
            "array<string>"
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self._names()
        value = F.col(quoted(self.getInputCol())).cast("string")
        label = F.nullif(F.array_position(names, value), F.lit(0)).cast("int") - 1
        flags = F.transform_values(
            F.map_from_arrays(names, names),
            lambda name, _: name.eqNullSafe(value).cast("byte"),
        )
        return dataset.withColumns({"label": label, "flags": flags})

    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save the classes to ``classes.json``."""
        write_json(spark, f"{path}/classes.json", self.classes)

    @classmethod
    def load_learned(cls, spark: SparkSession, path: str) -> "LabelIndex":
        """Load the model saved by ``save_learned``."""
        return cls(read_json(spark, f"{path}/classes.json"))
