"""Scoring batch rows as they arrive as files.

The production version is resolved once when the run starts; its fitted
unit scores each micro-batch.  The Parquet sink commits each micro-batch in
its metadata log and the checkpoint records processed files, so rows are
written exactly once however often the job is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.config import BATCH, KEY, MODEL_NAME, PRED, VERSION
from regcycle.operators import forest
from regcycle.plans.lifecycle import production_model
from regcycle.schemas import HOUSING_BATCHES
from regcycle.sources.registry_store import RegistryStore
from regcycle.streaming.core import file_stream, run_to_end


def run_stream_scoring(
    spark: SparkSession,
    store: RegistryStore,
    source: str,
    work_dir: str,
    name: str = MODEL_NAME,
    max_files: int | None = None,
) -> DataFrame:
    """Score every row of the batch files under ``source`` once; returns the output table.

    ``source`` is a folder of batch files, or a single file, whose name then
    filters the folder holding it.
    """
    folder, glob = source, None
    if source.endswith(".parquet") and "/" in source:
        folder, glob = source.rsplit("/", 1)
    version, model = production_model(spark, store, name)
    rows = file_stream(spark, folder, HOUSING_BATCHES, glob, max_files)
    scored = forest.predict(model, rows.drop("med_house_val")).select(KEY, BATCH, F.lit(int(version)).cast("int").alias(VERSION), PRED)
    out = f"{work_dir}/predictions"
    query = (
        scored.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy(BATCH)
        .option("checkpointLocation", f"{work_dir}/_checkpoint")
        .trigger(availableNow=True)
        .start(out)
    )
    run_to_end(query)
    schema = "row_id long, pred double, model_version int, series string"
    return spark.read.schema(schema).parquet(out).select(KEY, BATCH, VERSION, PRED)
