"""Streaming jobs run to the end of their input, as ``(spark, data_dir)`` functions.

Each runs with an available-now trigger and a fresh checkpoint, then returns
the table it keeps current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regcycle.session import fresh_path
from regcycle.sources.tables import load
from regcycle.streaming import predictions, registry

LOG_FILE = "prediction_log.parquet"
EVENTS_FILE = "model_events.parquet"
LABELS_FILE = "label_deliveries.parquet"


def stream_dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prediction log streamed with repeated rows dropped."""
    work = fresh_path(spark, "stream_dedupe")
    return predictions.dedupe_stream(spark, data_dir, f"{work}/out", f"{work}/_checkpoint", LOG_FILE)


def stream_monitor_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-batch accuracy kept current over the streamed prediction log."""
    batches = load(spark, data_dir, "housing_batches")
    return predictions.monitor_stream(spark, data_dir, batches, fresh_path(spark, "stream_monitor"), LOG_FILE)


def stream_prediction_volume_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly prediction counts per batch over the streamed log."""
    return predictions.volume_windows_stream(spark, data_dir, fresh_path(spark, "stream_volume"), LOG_FILE)


def stream_promotion_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts for every promotion in the streamed registry events."""
    return registry.alerts_stream(spark, data_dir, fresh_path(spark, "stream_alerts"), EVENTS_FILE)


def stream_match_late_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streamed predictions with their labels, which stream in as well, before or after them."""
    return predictions.match_labels_stream(spark, data_dir, data_dir, fresh_path(spark, "stream_labels"), LOG_FILE, LABELS_FILE)
