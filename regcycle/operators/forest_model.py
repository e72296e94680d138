"""A fitted forest as a stage of a Spark ML pipeline."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasFeaturesCol, HasPredictionCol
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, SparkSession

#: Arrays over the nodes of a tree; ``following`` has two entries for each: the left and the right child, or a leaf itself.
_COLUMNS = {"feature": pa.int64(), "threshold": pa.float64(), "following": pa.int64(), "value": pa.float64(), "gain": pa.float64()}


class HistogramForestModel(Model, HasFeaturesCol, HasPredictionCol, MLWritable, MLReadable):
    """Regression trees whose mean is the prediction.

    A row goes left where its feature is at most the threshold.  ``nodes`` has
    for each tree the arrays named in ``_COLUMNS``; a saved model keeps them as
    a Parquet table of one row per tree.
    """

    def __init__(self, nodes: list[dict[str, np.ndarray]] | None = None, n_features: int = 0):
        super().__init__()
        self.nodes, self.n_features = nodes or [], n_features

    @classmethod
    def of(cls, trees: list[np.ndarray], bounds: list[np.ndarray]) -> "HistogramForestModel":
        """The model of trees that split at the ``bounds`` of bins."""
        starts, flat = np.cumsum([0, *map(len, bounds)]), np.append(np.concatenate(bounds), 0.0)
        nodes = []
        for t in trees:
            leaf = t["left"] == np.arange(len(t))
            threshold = np.where(leaf, np.inf, flat[np.where(leaf, 0, starts[t["feature"]] + t["cut"])])
            following = np.stack([t["left"], t["left"] + ~leaf], axis=1).ravel().astype(np.int64)
            nodes.append({"feature": t["feature"].astype(np.int64), "threshold": threshold, "following": following, "value": t["value"].copy(), "gain": t["gain"].copy()})
        return cls(nodes, len(bounds))

    def setFeaturesCol(self, value: str) -> "HistogramForestModel":
        return self._set(featuresCol=value)

    def setPredictionCol(self, value: str) -> "HistogramForestModel":
        return self._set(predictionCol=value)

    @property
    def getNumTrees(self) -> int:
        return len(self.nodes)

    @property
    def totalNumNodes(self) -> int:
        return sum(len(t["value"]) for t in self.nodes)

    @property
    def trees(self) -> list["HistogramForestModel"]:
        """Each tree as a model of its own."""
        params = {"featuresCol": self.getFeaturesCol(), "predictionCol": self.getPredictionCol()}
        return [HistogramForestModel([t], self.n_features)._set(**params) for t in self.nodes]

    @cached_property
    def depths(self) -> list[int]:
        """Levels below the root of each tree."""
        found = []
        for t in self.nodes:
            depth, level, pairs = 0, np.zeros(1, int), t["following"].reshape(-1, 2)
            while len(level := pairs[level[pairs[level, 0] != level]].ravel()):
                depth += 1
            found.append(depth)
        return found

    @property
    def depth(self) -> int:
        return max(self.depths)

    @property
    def featureImportances(self) -> DenseVector:
        """Each feature's share in the error reduction by the splits, every tree counting alike."""
        shares = np.zeros(self.n_features)
        for t in self.nodes:
            own = np.bincount(t["feature"], t["gain"], self.n_features)
            shares += own / (own.sum() or 1.0)
        return DenseVector(shares / (shares.sum() or 1.0))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from regcycle.operators.forest import mean_of_forests

        return dataset.withColumn(self.getPredictionCol(), mean_of_forests(self, [self], dataset.sparkSession)(vector_to_array(self.getFeaturesCol())))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, model: HistogramForestModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        spark, nodes = SparkSession.active(), self.model.nodes
        DefaultParamsWriter.saveMetadata(self.model, path, spark, {"numFeatures": self.model.n_features})
        columns = {c: pa.array([t[c] for t in nodes], pa.list_(kind)) for c, kind in _COLUMNS.items()}
        spark.createDataFrame(pa.table({"tree": pa.array(range(len(nodes)), pa.int64()), **columns})).coalesce(1).write.parquet(f"{path}/data")


class _Reader(MLReader):
    def load(self, path: str) -> HistogramForestModel:
        spark = SparkSession.active()
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        table = spark.read.parquet(f"{path}/data").toArrow().sort_by("tree").combine_chunks()
        nodes = [{c: table[c][i].values.to_numpy() for c in _COLUMNS} for i in range(len(table))]
        model = HistogramForestModel(nodes, metadata["numFeatures"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
