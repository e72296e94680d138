"""Scaled random forests: fit, store, load, predict and evaluate.

A model is a ``PipelineModel`` of three stages:

1. ``VectorAssembler`` binds the features by name (extra columns such as the
   key, batch id or label are ignored; a NULL feature fails);
2. ``MinMaxScaler`` holds the exact min and max of every feature over the fit
   rows;
3. ``HistogramForestModel`` holds bagged variance-impurity trees; a prediction
   is the mean of all the trees' predictions.

Models stored with Spark's own forests, one stage for each of a few
sub-forests, load and score as well.

Spark's scaler maps a feature that was constant on the fit rows to 0.5
rather than ``x - min``.  For a forest that makes no difference: a feature
constant on the fit rows never splits a node, so its scaled value cannot
change a prediction.  Non-constant features get ``(x - min) / (max - min)``.

Fitting is repeatable: the rows are repartitioned by key into a set number of
partitions and sorted before the fit, and the forest has a fixed seed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml import Model, PipelineModel
from pyspark.ml.feature import MinMaxScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.config import FEATURES, KEY, LABEL, PRED, ForestParams
from regcycle.functions.metrics import error_aggs, finish_errors, is_valid
from regcycle.operators.forest_model import HistogramForestModel
from regcycle.operators.tree_growth import grow

RAW_VEC = "__raw_features"
SCALED_VEC = "__scaled_features"
RAW_PRED = "__prediction"
#: Up to so many fit rows, 24 MB of bins and labels for eight features, a task grows whole trees.
WHOLE_TREE_ROWS = 1_000_000
#: Scoring functions of the models in use, as reading their trees takes seconds.
_SCORERS: WeakKeyDictionary[Model, Callable[[Column], Column]] = WeakKeyDictionary()


def fit_partitions(rows: int) -> int:
    """Partitions for so many fit rows: no more than a few, as each may send statistics of every node of every tree."""
    return min(math.ceil(rows / 100_000), 4)


def _fit_input(df: DataFrame, rows: int, key: str = KEY) -> DataFrame:
    """Fit rows in a partitioning and order that only the rows decide, so a seed repeats the forest."""
    if key in df.columns:
        return df.repartition(fit_partitions(rows), key).sortWithinPartitions(key)
    return df


def require_labels(df: DataFrame, label: str = LABEL) -> tuple[int, float, float]:
    """The number of fit rows and their least and greatest label; fails when there are none or a label is NULL or NaN."""
    y = F.col(label)
    row = df.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(~is_valid(y), F.lit(1))).alias("bad"), F.min(y).alias("low"), F.max(y).alias("high")).first()
    if row["n"] == 0:
        raise ValueError("no rows to fit on")
    if row["bad"]:
        raise ValueError(f"{row['bad']} fit rows have a NULL or NaN label")
    return row["n"], float(row["low"]), float(row["high"])


def fit_scaled_forest(df: DataFrame, params: ForestParams = ForestParams(), features: Sequence[str] = FEATURES, label: str = LABEL) -> PipelineModel:
    """Fit scaler and forest as one unit on the fit rows."""
    rows, low, high = require_labels(df, label)
    keep = [KEY] if KEY in df.columns else []
    assembler = VectorAssembler(inputCols=list(features), outputCol=RAW_VEC, handleInvalid="error")
    assembled = assembler.transform(df.select(*keep, *features, label))
    scaler = MinMaxScaler(inputCol=RAW_VEC, outputCol=SCALED_VEC).fit(assembled)
    scaled = scaler.transform(assembled).select(*keep, vector_to_array(SCALED_VEC).alias("features"), F.col(label).cast("double").alias("label"))
    parts = 1 if rows <= WHOLE_TREE_ROWS else fit_partitions(rows)
    trees, bounds = grow(_fit_input(scaled, rows), params, parts, low, high)
    forest = HistogramForestModel.of(trees, bounds).setFeaturesCol(SCALED_VEC).setPredictionCol(RAW_PRED)
    return PipelineModel(stages=[assembler, scaler, forest])


def forests_of(model: PipelineModel) -> list[HistogramForestModel | RandomForestRegressionModel]:
    """The forest of a fitted unit, or its sub-forests."""
    return [s for s in model.stages if isinstance(s, (HistogramForestModel, RandomForestRegressionModel))]


def stored_ranges(model: PipelineModel) -> list[tuple[str, float, float]]:
    """(feature, min, max) held by the scaler of a fitted unit."""
    assembler, scaler = model.stages[0], model.stages[1]
    lo, hi = scaler.originalMin.toArray(), scaler.originalMax.toArray()
    return [(f, float(a), float(b)) for f, a, b in zip(assembler.getInputCols(), lo, hi)]


def importances(model: PipelineModel) -> list[tuple[str, float]]:
    """(feature, share in the error reduction by the splits), the mean over all trees."""
    forests = forests_of(model)
    total = sum(f.featureImportances.toArray() * f.getNumTrees for f in forests)
    return list(zip(model.stages[0].getInputCols(), (total / (total.sum() or 1.0)).tolist()))


def forest_stats(model: PipelineModel) -> tuple[int, int, int]:
    """(number of trees, depth of the deepest tree, total nodes) over all sub-forests."""
    forests = forests_of(model)
    return (
        sum(f.getNumTrees for f in forests),
        max(t.depth for f in forests for t in f.trees),
        sum(f.totalNumNodes for f in forests),
    )


def spread_for_scoring(df: DataFrame, key: str = KEY) -> DataFrame:
    """Rows spread by key over the session's shuffle partitions.

    Every row walks every tree, which costs far more than moving the row, so a
    small table in one file is scored by all cores.  Streams are left as they
    are.
    """
    if df.isStreaming:
        return df
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(parts, key) if key in df.columns else df.repartition(parts)


def tree_arrays(forest: HistogramForestModel | RandomForestRegressionModel) -> list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, int]]:
    """Every tree as arrays over its nodes: feature, threshold, next node (two entries: left and right) and prediction; and its depth.

    A leaf leads to itself.
    """
    if isinstance(forest, HistogramForestModel):
        return [(*(t[c] for c in ("feature", "threshold", "following", "value")), depth) for t, depth in zip(forest.nodes, forest.depths)]
    trees = []
    for text in re.split(r"\n *Tree \d+ ", forest.toDebugString)[1:]:
        # Nodes come parents first, left before right.
        nodes = re.findall(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)", text)
        feature, threshold, value = (np.array([x[k] or 0 for x in nodes], float) for k in range(3))
        following = np.repeat(np.arange(len(nodes)), 2)
        waiting, deepest = [], 0
        for i, node in enumerate(nodes):
            if i and not nodes[i - 1][0]:  # after a leaf comes the right side of the last node without one
                following[2 * waiting.pop() + 1] = i
            if node[0]:
                following[2 * i] = i + 1
                waiting.append(i)
        level = np.zeros(1, int)
        while len(level := np.setdiff1d(following.reshape(-1, 2)[level], level)):
            deepest += 1
        trees.append((feature.astype(int), threshold, following, value, deepest))
    return trees


def mean_of_forests(model: Model, forests: Sequence[Model], spark: SparkSession) -> Callable[[Column], Column]:
    """A function of scaled features (an array column): the mean of all trees' predictions.

    Rows go through one tree after another, many at a time.  A single tree
    stays in the processor's cache, which the whole forest exceeds.
    """
    if model in _SCORERS:
        return _SCORERS[model]
    forests = [tree_arrays(f) for f in forests]
    total, shared = float(sum(map(len, forests))), spark.sparkContext.broadcast(forests)

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        width = len(features[0]) if len(features) else 1
        values, means = features.flatten().to_numpy(), []
        for begin in range(0, len(features), 4096):
            block = values[begin * width : (begin + 4096) * width]
            rows, mean = np.arange(0, len(block), width), 0.0
            for trees in shared.value:
                summed = np.zeros(len(rows))
                for feature, threshold, following, value, depth in trees:
                    node = np.zeros(len(rows), int)
                    for _ in range(depth):  # "wrap" spares a check of places that are known to exist
                        right = block.take(rows + feature.take(node, mode="wrap"), mode="wrap") > threshold.take(node, mode="wrap")
                        node = following.take(2 * node + right, mode="wrap")
                    summed += value.take(node)
                mean = mean + summed / len(trees) * (len(trees) / total)
            means.append(mean)
        return pa.array(np.concatenate(means) if means else np.zeros(0))

    _SCORERS[model] = score
    return score


def predict(model: PipelineModel, df: DataFrame, pred_col: str = PRED) -> DataFrame:
    """All input columns plus ``pred_col``, the mean of the trees' predictions.

    The model's working columns are dropped, so a second model can score
    the result again.
    """
    assembler, scaler = model.stages[:2]
    scaled = scaler.transform(assembler.transform(spread_for_scoring(df)))
    return scaled.withColumn(pred_col, mean_of_forests(model, forests_of(model), df.sparkSession)(vector_to_array(SCALED_VEC))).drop(RAW_VEC, SCALED_VEC)


def evaluation(scored: DataFrame, label: str = LABEL, pred: str = PRED, by: Sequence[str] = ()) -> DataFrame:
    """n, mae, mse, r2, loss of scored rows, one row (or one per group of ``by``).

    Empty input or a NULL or NaN label makes the result fail when computed,
    so a metric is never silently taken over fewer rows.
    """
    y = F.col(label)
    aggs = [
        *error_aggs(label, pred, F.lit(True)),
        F.count(F.when(~is_valid(y), F.lit(1))).alias("__bad"),
        F.count(F.lit(1)).alias("__rows"),
    ]
    agg = scored.groupBy(*by).agg(*aggs) if by else scored.agg(*aggs)
    done = finish_errors()
    guard = (
        F.when(F.col("__rows") == 0, F.raise_error(F.lit("no rows to evaluate")))
        .when(F.col("__bad") > 0, F.raise_error(F.lit("a label to evaluate against is NULL or NaN")))
    )
    return agg.select(
        *by,
        F.coalesce(guard.cast("long"), done["n"]).alias("n"),
        *(F.coalesce(guard.cast("double"), done[m]).alias(m) for m in ("mae", "mse", "r2", "loss")),  # each fails when read alone
    )


def evaluate(model: PipelineModel, df: DataFrame, label: str = LABEL) -> DataFrame:
    """Score a labelled table and measure the errors in one pass."""
    return evaluation(predict(model, df), label)
