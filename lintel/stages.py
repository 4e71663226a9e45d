"""Save and load fitted stages through the ``pyspark.ml`` persistence interface."""

from __future__ import annotations

from abc import abstractmethod
from typing import Self

from pyspark.ml import Model
from pyspark.ml.util import (
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import SparkSession


class StoredModel(Model, MLWritable, MLReadable):
    """A fitted stage with ``save(path)`` and ``load(path)``, standalone or in a ``PipelineModel``.

    To support persistence, subclasses only implement ``write_state`` and ``read_state``. Composite
    models delegate to the same methods on their submodels.
    """

    @abstractmethod
    def write_state(self, spark: SparkSession, directory: str) -> None:
        """Write the fitted state to new files in ``directory``."""

    @classmethod
    @abstractmethod
    def read_state(cls, spark: SparkSession, directory: str) -> Self:
        """Load a model from the state that ``write_state`` saved in ``directory``."""

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader(cls)


class _StateWriter(MLWriter):
    def __init__(self, model: StoredModel) -> None:
        super().__init__()
        self._model = model

    def saveImpl(self, path: str) -> None:
        self._model.write_state(self.sparkSession, path)
        DefaultParamsWriter.saveMetadata(self._model, path, self.sparkSession)


class _StateReader(MLReader):
    def __init__(self, model_class: type[StoredModel]) -> None:
        super().__init__()
        self._model_class = model_class

    def load(self, path: str) -> StoredModel:
        return self._model_class.read_state(self.sparkSession, path)
