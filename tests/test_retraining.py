"""Retraining batch after batch, tuning, cuts without a sort, and labels that stream in late.  All rows are made up for the tests."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from regcycle.config import FEATURES, ForestParams
from regcycle.functions.hashing import key_hash
from regcycle.operators import registry, sampling
from regcycle.plans.batches import split_batch
from regcycle.schemas import LABEL_DELIVERIES, MODEL_EVENTS, PREDICTION_LOG, TRAINING_RUNS
from regcycle.sources.registry_store import RegistryStore
from regcycle.streaming import predictions

SMALL = ForestParams(num_trees=8, max_depth=4, parallel_fits=2)


def batch_rows(series, first, n, label):
    rng = random.Random(series)
    rows = []
    for i in range(n):
        x = [rng.uniform(0, 10) for _ in FEATURES]
        rows.append((first + i, *x, label(x, rng), series))
    return rows


@pytest.fixture
def store(spark, tmp_path):
    return RegistryStore.create(str(tmp_path / "registry"), spark.createDataFrame([], TRAINING_RUNS), spark.createDataFrame([], MODEL_EVENTS))


def test_cuts_equal_sorted_positions(spark):
    rows = spark.range(0, 30_000).select(F.col("id").alias("row_id"))
    sorted_way = sampling.slice_batches(sampling.shuffle_positions(rows), (7, 12_345)).drop("pos")
    assert sampling.cut_batches(rows, rows, (7, 12_345)).exceptAll(sorted_way).count() == 0
    for share in (0.0, 0.2, 1 / 3, 1.0):
        assert sampling.holdout_flags(rows, test_size=share).where("holdout").count() == math.ceil(share * 30_000)
    few = rows.limit(5)
    assert {r[0] for r in sampling.cut_batches(few, few, (10, 20)).select("series").collect()} == {"1"}
    assert sampling.holdout_flags(rows.limit(0)).count() == 0


def test_repeated_keys_on_the_cut_keep_the_share_exact(spark):
    rows = spark.range(0, 10).select((F.col("id") % 2).alias("row_id"))
    assert sampling.cut_by_hash(rows, rows, "row_id", "holdout", 24, lambda n: [2]) is None
    assert sampling.holdout_flags(rows).where("holdout").count() == 2
    least = rows.select(key_hash("row_id", "holdout", 24).alias("h"), "row_id").orderBy("h").first()["row_id"]
    assert {r["row_id"] for r in sampling.holdout_flags(rows, test_size=0.5).where("holdout").collect()} == {least}


@pytest.mark.parametrize("labels_first", [True, False])
def test_late_labels_in_any_order_and_over_restarts(spark, tmp_path, labels_first):
    day = lambda n: datetime(2026, 1, 1) + timedelta(days=n)
    log = [(1, 2.0, "a", 1, day(1)), (1, 2.0, "a", 2, day(2)), (1, 3.0, "a", 2, day(3)), (2, 5.0, "a", 1, day(1)), (3, 1.0, "b", None, day(1))]
    labels = [[(1, 9.0, day(5)), (1, 1.0, day(9)), (2, None, day(9))], [(1, 4.0, day(7)), (4, 1.0, day(1)), (2, float("nan"), day(10))], [(3, 1.5, day(0)), (3, 2.5, day(0)), (1, 1.0, day(9))]]
    folders = {True: str(tmp_path / "labels"), False: str(tmp_path / "log")}
    parts = {True: [spark.createDataFrame(x, LABEL_DELIVERIES) for x in labels], False: [spark.createDataFrame(x, PREDICTION_LOG) for x in (log[:2], log[2:], log[:1])]}
    for which in (True, False):
        spark.createDataFrame([], parts[which][0].schema).write.parquet(folders[which])
    for which in (labels_first, not labels_first):
        for part in parts[which]:
            part.coalesce(1).write.mode("append").parquet(folders[which])
            found = predictions.match_labels_stream(spark, folders[False], folders[True], str(tmp_path / "state"), max_files=1)
    got = sorted((r["row_id"], r["series"], r["pred"], r["med_house_val"], r["arrived_at"], r["error"]) for r in found.collect())
    assert got == [(1, "a", 2.0, 1.0, day(9), 1.0), (1, "a", 3.0, 1.0, day(9), 2.0), (3, "b", 1.0, 2.5, day(0), -1.5)]
