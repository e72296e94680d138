"""Accuracy of stored predictions: deduplicate, pair with labels, measure.

The prediction log is append-only: a stopped and restarted run leaves whole
rows twice, and a batch rescored by another version leaves a second
prediction per key.  Monitoring counts a prediction once per distinct
(row_id, pred, series), so repeats drop out but rescored keys with a
different pred all count.

The log is dealt by (row_id, series) once: repeats are merged there, and labels
join on the same columns without another shuffle of the log.  Both sides grow
with the data, so neither is broadcast unchecked.
Per-batch metrics come from one ``agg`` with partial aggregation, so a batch
holding a large share of the log is not a hot task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regcycle.config import BATCH, KEY, LABEL, PRED
from regcycle.functions.metrics import error_aggs, error_columns, finish_errors, is_valid

KEPT = (KEY, PRED, BATCH)


def kept_predictions(log: DataFrame, cols: Sequence[str] = KEPT, count_col: str = "n") -> DataFrame:
    """One row per distinct ``cols`` with the number of log rows carrying it."""
    return log.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_col))


def pair_with_labels(kept: DataFrame, batches: DataFrame, on: Sequence[str] = (KEY, BATCH), label: str = LABEL) -> DataFrame:
    """Left join predictions to the label of the same key and batch.

    Adds ``labelled``: true when a batch row exists and its label is neither
    NULL nor NaN.
    """
    labels = batches.select(*on, label)
    return kept.join(labels, list(on), "left").withColumn("labelled", is_valid(F.col(label)))


def batch_errors(
    paired: DataFrame,
    by: Sequence[str] = (BATCH,),
    label: str = LABEL,
    pred: str = PRED,
    null_when_unlabelled: bool = True,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """n, n_unlabelled, mae, mse, r2 and loss per group of paired predictions.

    With ``null_when_unlabelled`` a group holding any unlabelled prediction
    gets NULL metrics: a batch with missing labels has no valid metric.
    """
    lab = F.col("labelled")
    agg = paired.groupBy(*by).agg(
        *error_aggs(label, pred, lab),
        F.count(F.when(~lab, F.lit(1))).alias("n_unlabelled"),
        *extra,
    )
    done = finish_errors()
    cols = {"n": done["n"], "n_unlabelled": F.col("n_unlabelled")}
    for m in ("mae", "mse", "r2", "loss"):
        val = done[m]
        if null_when_unlabelled:
            val = F.when(F.col("n_unlabelled") == 0, val)
        cols[m] = val
    return agg.withColumns(cols).drop(*error_columns())


def kept_metrics_by_batch(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Per batch of the log: n_log, n_kept and the error metrics of kept rows."""
    kept = kept_predictions(log.repartition(KEY, BATCH))
    paired = pair_with_labels(kept, batches)
    return batch_errors(
        paired,
        extra=[F.sum("n").alias("n_log"), F.count(F.lit(1)).alias("n_kept")],
    )


def residuals(log: DataFrame, batches: DataFrame, label: str = LABEL, pred: str = PRED, cap: float | None = None) -> DataFrame:
    """One row per kept, labelled prediction with its error and absolute error."""
    kept = kept_predictions(log.repartition(KEY, BATCH)).drop("n")
    labels = batches.select(KEY, BATCH, label).where(is_valid(F.col(label)))
    out = kept.join(labels, [KEY, BATCH], "inner").withColumn("error", F.col(pred) - F.col(label))
    out = out.withColumn("abs_error", F.abs(F.col("error")))
    if cap is not None:
        out = out.withColumn("censored", F.col(label) >= F.lit(cap))
    return out
