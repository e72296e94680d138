"""Reports on the prediction log, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regcycle.operators import accuracy, labels, reports
from regcycle.sources.tables import load


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "prediction_log")


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "housing_batches")


def label_arrival_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long after scoring each batch's labels arrived, and since when it has them all."""
    return labels.label_arrival(_log(spark, data_dir), load(spark, data_dir, "label_deliveries"))


def distinct_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (row_id, pred, series) of the log with how many rows carry each."""
    return accuracy.kept_predictions(_log(spark, data_dir))


def join_predictions_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored prediction with its label, NULL where the label is missing."""
    return reports.join_predictions_labels(_log(spark, data_dir), _batches(spark, data_dir))


def mae_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of kept predictions per batch."""
    m = accuracy.kept_metrics_by_batch(_log(spark, data_dir), _batches(spark, data_dir))
    return m.select("series", "n", "n_unlabelled", "mae")


def mse_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of kept predictions per batch."""
    m = accuracy.kept_metrics_by_batch(_log(spark, data_dir), _batches(spark, data_dir))
    return m.select("series", "n", "n_unlabelled", "mse")


def r2_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of kept predictions for every batch in one pass."""
    m = accuracy.kept_metrics_by_batch(_log(spark, data_dir), _batches(spark, data_dir))
    return m.select("series", "n", "n_unlabelled", "r2")


def error_metrics_by_batch_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, MSE, R² and loss for every batch and model version at once."""
    return reports.error_metrics_by_batch_version(_log(spark, data_dir), _batches(spark, data_dir))


def prediction_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One residual per kept, labelled prediction."""
    return reports.prediction_residuals(_log(spark, data_dir), _batches(spark, data_dir))


def worst_errors_topk(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k largest errors of each batch."""
    return reports.worst_errors_topk(_log(spark, data_dir), _batches(spark, data_dir), k)


def error_by_location_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per one-degree map cell."""
    return reports.error_by_location_cell(_log(spark, data_dir), _batches(spark, data_dir))


def prediction_drift_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prediction distribution against label distribution, per batch."""
    return reports.prediction_drift_by_batch(_log(spark, data_dir), _batches(spark, data_dir))


def local_scoring_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring instants as Asia/Taipei wall-clock time."""
    return reports.local_scoring_time(_log(spark, data_dir))


def daily_prediction_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored predictions per UTC day and batch."""
    return reports.daily_prediction_volume(_log(spark, data_dir))


def prediction_coverage_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored share of every batch, with scoring times and versions."""
    return reports.prediction_coverage_by_batch(_batches(spark, data_dir), _log(spark, data_dir))


def rescored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose stored predictions disagree."""
    return reports.rescored_keys(_log(spark, data_dir))


def repeated_log_rows_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact repeats in the log per batch."""
    return reports.repeated_log_rows_by_batch(_log(spark, data_dir))


def version_comparison_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² of every pair of versions on the keys both scored."""
    return reports.version_comparison_by_batch(_log(spark, data_dir), _batches(spark, data_dir))


def approx_prediction_quantiles_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate prediction percentiles per batch."""
    return reports.approx_prediction_quantiles_by_batch(_log(spark, data_dir))


def approx_distinct_scored_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct keys per batch and version."""
    return reports.approx_distinct_scored_keys(_log(spark, data_dir))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every feature."""
    return reports.approx_feature_quantiles(_batches(spark, data_dir))


def feature_profile_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch profile of every feature and the label."""
    return reports.feature_profile_by_batch(_batches(spark, data_dir))


def feature_drift_psi(spark: SparkSession, data_dir: str, baseline: str = "1") -> DataFrame:
    """Population stability index of every feature of every batch against batch '1'."""
    return reports.feature_drift_psi(_batches(spark, data_dir), baseline)


def daily_r2_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch and scoring day, the R² monitoring would have recorded then."""
    return reports.daily_r2_history(_log(spark, data_dir), _batches(spark, data_dir))


def label_readiness_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled share of every batch and whether its predictions can be monitored."""
    return reports.label_readiness_by_batch(_batches(spark, data_dir), _log(spark, data_dir))
