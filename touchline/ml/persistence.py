"""MLlib-compatible persistence for fitted stages, standalone or within a ``PipelineModel``."""

from abc import abstractmethod
from functools import partial
from typing import Any, Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import SparkSession

from touchline.concurrency import run_concurrently


class FittedStage(Model, MLWritable, MLReadable):
    """A model that saves its params as MLlib metadata and its fitted state alongside them.

    The fitted state may be a table that grows with the data, so it cannot be a param itself.
    """

    @abstractmethod
    def save_learned(self, spark: SparkSession, path: str) -> None:
        """Save all non-param state to the stage's directory."""

    @classmethod
    @abstractmethod
    def load_learned(cls, spark: SparkSession, path: str) -> Self:
        """Load the stage from the state saved by ``save_learned``. Params are set afterwards."""

    def write(self) -> DefaultParamsWriter:
        return _FittedStageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _FittedStageReader(cls)


class _FittedStageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        save_fns = super().saveImpl, partial(self.instance.save_learned, spark)
        run_concurrently(spark, lambda save: save(path), save_fns)


class _FittedStageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        metadata = self.loadMetadata(path, self.sparkSession)
        stage = self.cls.load_learned(self.sparkSession, path)._resetUid(
            metadata["uid"]
        )
        self.getAndSetParams(stage, metadata)
        return stage


def save_stage(spark: SparkSession, stage: MLWritable, path: str) -> None:
    """Save a stage or pipeline, overwriting any existing one at ``path``."""
    stage.write().session(spark).overwrite().save(path)


def load_stage(spark: SparkSession, path: str) -> Any:
    """Load a saved stage or pipeline, resolving its class from the metadata."""
    return DefaultParamsReader.loadParamsInstance(path, spark)
