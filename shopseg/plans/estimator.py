"""The segmentation model as a stage of ``pyspark.ml`` pipelines.

``CustomerSegmentation`` fits scaling, layout and clusters on baseline rows with
the columns ``customer_unique_id``, ``recency``, ``frequency``, ``monetary`` and
``review_score``. The fitted stage adds a place in the layout and a cluster to
later rows, and is saved and loaded like any other stage.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from . import model


class _Settings(Params):
    neighbours = Param(Params._dummy(), "neighbours", "neighbours of each customer in the graph", TypeConverters.toInt)
    eps = Param(Params._dummy(), "eps", "reach of a cluster's core points in the layout", TypeConverters.toFloat)
    minSamples = Param(Params._dummy(), "minSamples", "customers within reach that make a core point", TypeConverters.toInt)
    seed = Param(Params._dummy(), "seed", "seed of the layout", TypeConverters.toInt)

    def __init__(self):
        super().__init__()
        self._setDefault(neighbours=model.K, eps=0.6, minSamples=5, seed=12)


class CustomerSegmentation(Estimator, _Settings, DefaultParamsReadable, DefaultParamsWritable):
    """Fits the segmentation model; settings are given by name."""

    def __init__(self, **settings):
        super().__init__()
        self._set(**settings)

    def _fit(self, dataset: DataFrame) -> "CustomerSegmentationModel":
        get = self.getOrDefault
        fitted = model.fit_model(dataset, get(self.neighbours), get(self.eps), get(self.minSamples), get(self.seed))
        return self._copyValues(CustomerSegmentationModel(fitted))


class CustomerSegmentationModel(Model, _Settings, MLReadable, MLWritable):
    """Adds ``y0``, ``y1``, ``y2`` and ``cluster`` to rows of a later period; ``fitted`` holds the baseline."""

    def __init__(self, fitted: model.SegmentationModel):
        super().__init__()
        self.fitted = fitted

    def _transform(self, dataset: DataFrame) -> DataFrame:
        placed = model.score_rows(self.fitted, dataset).drop("features")
        return dataset.join(placed, "customer_unique_id", "left")

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, instance: CustomerSegmentationModel):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession)
        self.instance.fitted.save(f"{path}/fitted")


class _Reader(MLReader):
    def load(self, path: str) -> CustomerSegmentationModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        loaded = CustomerSegmentationModel(model.SegmentationModel.load(self.sparkSession, f"{path}/fitted"))
        loaded._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(loaded, metadata)
        return loaded
