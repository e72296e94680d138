"""Declared schemas of every table the lifecycle reads or owns.

Tables are always read with these schemas, never inferred, so a batch id
'1' stays a string and a timestamp keeps its type whatever the files say.
"""

from __future__ import annotations

from pyspark.sql import types as T

from regcycle.config import FEATURES, LABEL

_D = T.DoubleType()


def _features() -> list[T.StructField]:
    return [T.StructField(f, _D) for f in FEATURES]


HOUSING_SOURCE = T.StructType(
    [
        T.StructField("block_id", T.LongType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("delivered_at", T.TimestampType()),
        *_features(),
        T.StructField(LABEL, _D),
    ]
)

HOUSING_BATCHES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        *_features(),
        T.StructField(LABEL, _D),
        T.StructField("series", T.StringType()),
    ]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("pred", _D),
        T.StructField("series", T.StringType()),
        T.StructField("model_version", T.IntegerType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

LABEL_DELIVERIES = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField(LABEL, _D),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MODEL_EVENTS = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

RUN_PARAMS = T.StructType(
    [
        T.StructField("bootstrap", T.BooleanType()),
        T.StructField("criterion", T.StringType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("max_features", T.IntegerType()),
        T.StructField("min_samples_leaf", T.IntegerType()),
        T.StructField("min_samples_split", T.IntegerType()),
        T.StructField("n_estimators", T.IntegerType()),
        T.StructField("random_state", T.IntegerType()),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField(m, _D)
        for m in (
            "mae",
            "mse",
            "r2",
            "loss",
            "training_mae",
            "training_mse",
            "training_rmse",
            "training_r2",
        )
    ]
)

TRAINING_RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("params", RUN_PARAMS),
        T.StructField("metrics", RUN_METRICS),
        T.StructField("model_path", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
    ]
)

TABLES = {
    "housing_source": HOUSING_SOURCE,
    "housing_batches": HOUSING_BATCHES,
    "prediction_log": PREDICTION_LOG,
    "label_deliveries": LABEL_DELIVERIES,
    "model_events": MODEL_EVENTS,
    "training_runs": TRAINING_RUNS,
}

# Labelled rows without a batch id: the training and validation tables.
LABELLED = T.StructType([f for f in HOUSING_BATCHES.fields if f.name != "series"])

PREDICTIONS = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("pred", _D),
        T.StructField("series", T.StringType()),
    ]
)
