"""Where runs, registry events and fitted models are kept.

A store is three locations: the runs table, the model event log (both
Parquet, append-only) and a folder of saved models, one per run id.  Model
units are ``PipelineModel`` folders and load with ``PipelineModel.load``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.schemas import MODEL_EVENTS, TRAINING_RUNS


@dataclass(frozen=True)
class RegistryStore:
    """Paths of the runs table, the event log and the model folder."""

    runs_path: str
    events_path: str
    models_root: str

    @classmethod
    def create(cls, root: str, runs: DataFrame, events: DataFrame) -> "RegistryStore":
        """A store under ``root`` holding the given runs and events."""
        store = cls(f"{root}/runs", f"{root}/model_events", f"{root}/models")
        runs.select(*TRAINING_RUNS.fieldNames()).write.mode("overwrite").parquet(store.runs_path)
        events.select(*MODEL_EVENTS.fieldNames()).write.mode("overwrite").parquet(store.events_path)
        return store

    def runs(self, spark: SparkSession) -> DataFrame:
        """The runs table."""
        return spark.read.schema(TRAINING_RUNS).parquet(self.runs_path)

    def events(self, spark: SparkSession) -> DataFrame:
        """The model event log."""
        return spark.read.schema(MODEL_EVENTS).parquet(self.events_path)

    def model_path(self, run_id: str) -> str:
        """Where the model of run ``run_id`` is saved."""
        return f"{self.models_root}/{run_id}"

    def append_new_events(self, events: DataFrame) -> DataFrame:
        """Append events computed from the log itself; returns them as stored.

        New events are derived from the current log (next seq and version), so
        they are first written to a staging folder: the appended rows and the
        returned rows are then the same rows, even if a task is recomputed.
        """
        staged_path = f"{self.events_path}_staged/{uuid.uuid4().hex}"
        if "ts" not in events.columns:
            events = events.withColumn("ts", F.current_timestamp())
        events.select(*[F.col(f.name).cast(f.dataType) for f in MODEL_EVENTS.fields]).coalesce(1).write.parquet(staged_path)
        staged = events.sparkSession.read.schema(MODEL_EVENTS).parquet(staged_path)
        staged.write.mode("append").parquet(self.events_path)
        return staged


def model_path_of(runs: DataFrame, run_id: str) -> str:
    """The stored model path of a run; fails when the run or path is missing."""
    row = runs.where(F.col("run_id") == F.lit(run_id)).select("model_path").first()
    if row is None or row["model_path"] is None:
        raise LookupError(f"run {run_id} has no stored model")
    return row["model_path"]


def load_model(runs: DataFrame, run_id: str) -> PipelineModel:
    """Load the model unit stored for a run."""
    return PipelineModel.load(model_path_of(runs, run_id))
