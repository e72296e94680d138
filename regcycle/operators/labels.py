"""Labels that arrive after their rows were stored: late ones and corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regcycle.config import BATCH, KEY, LABEL
from regcycle.functions.metrics import is_valid

HOUR = 3_600_000_000  # microseconds


def delivered_labels(deliveries: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """(key, delivered): the usable label that arrived last for each key; of several at once, the greatest."""
    last = F.max(F.struct("arrived_at", label))
    return deliveries.where(is_valid(F.col(label))).groupBy(key).agg(last[label].alias("delivered"))


def apply_deliveries(batches: DataFrame, deliveries: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Every row of ``batches`` with its delivered label, if there is one, and what that changed.

    ``status`` is 'filled' where a label was missing, 'corrected' where it was
    another number, else 'unchanged'.  Repeats and the order of deliveries do
    not matter, and applying them again changes nothing.
    """
    old, new = F.col(label), F.col("delivered")
    status = F.when(new.isNull() | old.eqNullSafe(new), "unchanged").when(is_valid(old), "corrected").otherwise("filled")
    joined = batches.join(delivered_labels(deliveries, key, label), key, "left").withColumn("status", status)
    return joined.withColumn(label, F.coalesce(new, old)).select(*batches.columns, "status")


def _median(lags: DataFrame) -> DataFrame:
    """Per batch, the smallest lag that at least half of its lags do not exceed.

    Lags are counted by the hour first, so only those of one hour of each batch
    are put in order.
    """
    hours = lags.withColumn("hour", F.floor(F.col("lag") / HOUR))
    batch = Window.partitionBy(BATCH)
    upto = F.sum("here").over(batch.orderBy("hour"))
    sizes = hours.groupBy(BATCH, "hour").agg(F.count("*").alias("here")).withColumn("upto", upto).withColumn("half", F.ceil(F.sum("here").over(batch) / 2))
    middle = sizes.where("upto >= half and upto - here < half").select(F.col(BATCH).alias("b"), F.col("hour").alias("h"), (F.col("half") - F.col("upto") + F.col("here")).alias("place"))
    within = hours.join(middle, F.col(BATCH).eqNullSafe(F.col("b")) & (F.col("hour") == F.col("h")))
    ranked = within.withColumn("rank", F.row_number().over(Window.partitionBy("b", "h").orderBy("lag")))
    return ranked.where("rank = place").select("b", (F.col("lag") / 1e6).alias("median_lag"))


def label_arrival(log: DataFrame, deliveries: DataFrame, key: str = KEY, label: str = LABEL) -> DataFrame:
    """Per batch of ``log``: how many keys have their label, and how long after the first scoring it came, in seconds."""
    keys = log.groupBy(BATCH, key).agg(F.min("scored_at").alias("scored"))
    arrivals = deliveries.where(is_valid(F.col(label))).groupBy(key).agg(F.min("arrived_at").alias("arrived"))
    lags = keys.join(arrivals, key, "left").withColumn("lag", F.unix_micros("arrived") - F.unix_micros("scored"))
    seconds = F.col("lag") / 1e6
    totals = lags.groupBy(BATCH).agg(
        F.count("*").alias("n_keys"),
        F.count("arrived").alias("n_labelled"),
        F.count(F.when(F.col("lag") > 0, 1)).alias("n_after"),
        F.min(seconds).alias("min_lag"),
        F.avg(seconds).alias("mean_lag"),
        F.max(seconds).alias("max_lag"),
        F.max("arrived").alias("last"),
    )
    complete = F.when(F.col("n_labelled") == F.col("n_keys"), F.col("last"))
    return totals.join(_median(lags.where("lag is not null")), F.col(BATCH).eqNullSafe(F.col("b")), "left").select(
        BATCH, "n_keys", "n_labelled", "n_after", "min_lag", "median_lag", "mean_lag", "max_lag", complete.alias("complete_at")
    )
