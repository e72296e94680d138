"""Promotion alerts over a stream of registry events.

Events may arrive out of order, and a late event with a lower seq can change
which version an earlier-seen promotion replaced.  Each micro-batch therefore
adds its events to an event table (one ``batch_id=N`` folder per micro-batch,
overwritten on replay) and recomputes the alerts from all distinct events.
The registry is small (it grows with the number of model names, not with
the data), so the recomputation stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regcycle.operators.registry import promotion_alerts
from regcycle.schemas import MODEL_EVENTS
from regcycle.streaming.core import file_stream, run_to_end


def alerts_stream(spark: SparkSession, events_dir: str, state_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Keep the alert table current as events stream in; returns the alerts."""
    events_path = f"{state_dir}/events"
    alerts_path = f"{state_dir}/alerts"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{events_path}/batch_id={batch_id}")
        seen = spark.read.schema(MODEL_EVENTS).parquet(events_path)
        promotion_alerts(seen).write.mode("overwrite").parquet(alerts_path)

    stream = file_stream(spark, events_dir, MODEL_EVENTS, glob, max_files)
    query = stream.writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{state_dir}/_checkpoint").trigger(availableNow=True).start()
    run_to_end(query)
    return spark.read.parquet(alerts_path)
