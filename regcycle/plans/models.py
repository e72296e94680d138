"""Model and monitoring jobs on the given tables, as ``(spark, data_dir)`` functions.

The model jobs fit on batch '1' by default: its training split (about 80%,
by key hash) and, for training runs, an exact 20% holdout inside it.  The
runs table and event log are copied into a fresh registry store first, since
jobs append to them and the given tables are read-only.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import BATCH, FEATURES, KEY, LABEL, ForestParams
from regcycle.functions.timefn import stamp_time
from regcycle.operators import accuracy, features, forest, sampling
from regcycle.plans import lifecycle
from regcycle.plans.batches import split_batch
from regcycle.session import fresh_path
from regcycle.plans.registry_reports import new_store
from regcycle.sources.tables import load, scan_batch


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "housing_batches")


def _fit_on_batch(spark: SparkSession, data_dir: str, series: str, params: ForestParams) -> tuple[PipelineModel, DataFrame]:
    rows = scan_batch(_batches(spark, data_dir), series)
    return forest.fit_scaled_forest(rows, params), rows


def minmax_ranges(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Range of every feature over one batch: the scaler's state."""
    return features.minmax_ranges(scan_batch(_batches(spark, data_dir), series))


def minmax_scale(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Every row scaled with the ranges of one batch."""
    batches = _batches(spark, data_dir)
    ranges = features.collect_ranges(features.minmax_ranges(scan_batch(batches, series)))
    ordered = {f: ranges[f] for f in FEATURES}
    return features.minmax_apply(batches.select(*FEATURES, KEY, LABEL, BATCH), ordered)


def fit_forest(spark: SparkSession, data_dir: str, series: str = "1", num_trees: int = 700) -> DataFrame:
    """Fit the project's forest on one batch; report its size and fit-row R²."""
    params = ForestParams(num_trees=num_trees)
    model, rows = _fit_on_batch(spark, data_dir, series, params)
    n_trees, depth, nodes = forest.forest_stats(model)
    fit_r2 = forest.evaluate(model, rows).first()["r2"]
    schema = "num_trees int, max_tree_depth int, total_nodes long, fit_r2 double"
    return spark.createDataFrame([(n_trees, depth, nodes, fit_r2)], schema)


def fit_scaled_forest(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Fit scaler and forest as one saved unit; report the ranges it stores."""
    training, _ = split_batch(_batches(spark, data_dir), series)
    fit_rows, _ = sampling.holdout_split(training.select(KEY, *FEATURES, LABEL))
    model = forest.fit_scaled_forest(fit_rows)
    path = fresh_path(spark, "model")
    model.write().overwrite().save(path)
    stored = forest.stored_ranges(PipelineModel.load(path))
    schema = T.StructType([T.StructField(c, t) for c, t in (("feature", T.StringType()), ("min", T.DoubleType()), ("max", T.DoubleType()))])
    return spark.createDataFrame(stored, schema)


def predict_forest(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Every batch row scored by the forest fitted on one batch."""
    model, _ = _fit_on_batch(spark, data_dir, series, ForestParams())
    return forest.predict(model, _batches(spark, data_dir)).select(KEY, BATCH, "pred")


def evaluate_model(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Errors on the validation split of a forest fitted on the training split."""
    training, validation = split_batch(_batches(spark, data_dir), series)
    model = forest.fit_scaled_forest(training)
    return forest.evaluate(model, validation)


def train_register_model(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Train on the training split, log the run and register the next version."""
    training, _ = split_batch(_batches(spark, data_dir), series)
    result, _, _ = lifecycle.train_job(spark, training, new_store(spark, data_dir))
    return result


def training_summary(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Fit-row errors of a trained model, as merged into its run's metrics."""
    training, _ = split_batch(_batches(spark, data_dir), series)
    store = new_store(spark, data_dir)
    result, _, _ = lifecycle.train_job(spark, training, store)
    first = result.first()
    logged = store.runs(spark).where(F.col("run_id") == F.lit(first["run_id"]))
    return logged.select(
        F.lit(first["n_fit"]).cast("long").alias("n_fit"),
        F.col("metrics.training_mae").alias("training_mae"),
        F.col("metrics.training_mse").alias("training_mse"),
        F.col("metrics.training_rmse").alias("training_rmse"),
        F.col("metrics.training_r2").alias("training_r2"),
    )


def monitor_batch_prod(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """R² of one batch's stored production predictions, overwriting the prod record."""
    return lifecycle.monitor_prod(
        load(spark, data_dir, "prediction_log"), _batches(spark, data_dir), series, fresh_path(spark, "prod_monitoring")
    )


def monitor_validation_staging(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """R² of staging predictions against the validation labels of a batch.

    The staging predictions are the log rows of the batch, every row kept.
    """
    log = scan_batch(load(spark, data_dir, "prediction_log"), series)
    validation = scan_batch(_batches(spark, data_dir), series)
    return lifecycle.monitor_staging(log, validation, fresh_path(spark, "staging_monitoring"))


def monitor_all_batches(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """Accuracy of every batch in one pass, appended to the history at ``history_path`` (by default a new one).

    Returns this run's rows; earlier ones stay in the history.
    """
    metrics = accuracy.kept_metrics_by_batch(load(spark, data_dir, "prediction_log"), _batches(spark, data_dir))
    cols = [BATCH, "n_log", "n_kept", "n_unlabelled", "mae", "mse", "r2"]
    path = fresh_path(spark, "monitoring_run")
    metrics.select(*cols, stamp_time().alias("ts")).write.parquet(path)
    run = spark.read.parquet(path)
    run.write.mode("append").parquet(history_path or fresh_path(spark, "monitoring_history"))
    return run.select(*cols)


def roll_back_worse_production(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restores the previous production version of the model if it predicted the same rows better."""
    return lifecycle.roll_back_job(spark, new_store(spark, data_dir), load(spark, data_dir, "prediction_log"), _batches(spark, data_dir))
