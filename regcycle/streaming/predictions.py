"""Streaming jobs over the prediction log.

The log is read as a stream of files.  Late rows -- backfills with old
``scored_at`` -- are never dropped: no watermark bounds the state, because a
backfill may arrive days after newer rows.  Deduplication state therefore
grows with the number of distinct rows; on a cluster it belongs in the
RocksDB state store provider, which keeps state on local disk and in the
checkpoint rather than in executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.config import BATCH, KEY, LABEL, PRED
from regcycle.functions.metrics import is_valid
from regcycle.operators.accuracy import KEPT, batch_errors, pair_with_labels
from regcycle.schemas import LABEL_DELIVERIES, PREDICTION_LOG
from regcycle.streaming.core import file_stream, latest_state, run_to_end, run_update

LOG_COLS = PREDICTION_LOG.fieldNames()


def dedupe_stream(spark: SparkSession, log_dir: str, out_path: str, checkpoint: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Append each distinct whole log row once to ``out_path``; returns the table.

    The Parquet sink records committed micro-batches in its own log, and the
    checkpoint records processed files, so a restart emits no row twice.
    """
    log = file_stream(spark, log_dir, PREDICTION_LOG, glob, max_files)
    query = (
        log.dropDuplicates(LOG_COLS)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(out_path)
    )
    run_to_end(query)
    return spark.read.schema(PREDICTION_LOG).parquet(out_path)


def volume_windows_stream(spark: SparkSession, log_dir: str, state_dir: str, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Hourly row and key counts per batch, kept current over the log stream.

    One query counts the rows of each (hour, batch, key).  Both figures come
    from its state, so they always cover the same files.
    """
    log = file_stream(spark, log_dir, PREDICTION_LOG, glob, max_files)
    keys = ["window_start", BATCH, KEY]
    counts = log.select(F.window("scored_at", "1 hour")["start"].alias("window_start"), BATCH, KEY).groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    run_update(counts, f"{state_dir}/keys", f"{state_dir}/_checkpoint", keys)
    now = latest_state(spark, f"{state_dir}/keys", keys, counts.schema)
    return now.groupBy("window_start", BATCH).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_keys"))


def monitor_stream(
    spark: SparkSession, log_dir: str, batches: DataFrame, state_dir: str, glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Per-batch accuracy of kept predictions, kept current as the log grows.

    One query counts the log rows of each kept prediction (distinct row_id,
    pred, series).  Row counts, kept counts and errors all come from its state,
    so they cover the same files, and labels are those known now.
    """
    log = file_stream(spark, log_dir, PREDICTION_LOG, glob, max_files)
    kept = log.groupBy(*KEPT).agg(F.count(F.lit(1)).alias("n"))
    run_update(kept, f"{state_dir}/kept", f"{state_dir}/_checkpoint", KEPT)
    paired = pair_with_labels(latest_state(spark, f"{state_dir}/kept", KEPT, kept.schema), batches)
    found = batch_errors(paired, extra=[F.sum("n").alias("n_log"), F.count(F.lit(1)).alias("n_kept")])
    return found.select(BATCH, "n_log", "n_kept", "n_unlabelled", "mae", "mse", "r2")


def match_labels_stream(spark: SparkSession, log_dir: str, label_dir: str, state_dir: str, log_glob: str | None = None, label_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Each distinct prediction with the latest label of its key, whichever of the two comes first.

    Predictions and labels are one stream grouped by key.  The state of a key is its distinct
    predictions and its latest valid label; a key that changes is
    given out again as a whole, so a corrected label replaces the earlier one
    in every row.  Repeats change nothing, and nothing is too late.
    """
    log = file_stream(spark, log_dir, PREDICTION_LOG, log_glob, max_files)
    labels = file_stream(spark, label_dir, LABEL_DELIVERIES, label_glob, max_files).where(is_valid(F.col(LABEL)))
    prediction, label = F.struct(BATCH, PRED), F.struct("arrived_at", LABEL)
    both = log.select(KEY, prediction.alias("prediction"), F.lit(None).cast("struct<arrived_at:timestamp,med_house_val:double>").alias("label")).unionByName(
        labels.select(KEY, F.lit(None).cast("struct<series:string,pred:double>").alias("prediction"), label.alias("label"))
    )
    matched = both.groupBy(KEY).agg(F.collect_set("prediction").alias("predictions"), F.max("label").alias("label"))
    run_update(matched, f"{state_dir}/keys", f"{state_dir}/_checkpoint", [KEY])
    now = latest_state(spark, f"{state_dir}/keys", [KEY], matched.schema).where("label is not null")
    return now.select(KEY, F.explode("predictions").alias("p"), "label").select(
        KEY, f"p.{BATCH}", f"p.{PRED}", f"label.{LABEL}", "label.arrived_at", (F.col(f"p.{PRED}") - F.col(f"label.{LABEL}")).alias("error")
    )
