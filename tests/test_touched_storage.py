"""Jobs that touch only the storage they need, and measure what they stored.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from regcycle.config import FEATURES, ForestParams
from regcycle.operators import forest
from regcycle.operators.reports import daily_r2_history
from regcycle.plans import batches, lifecycle
from regcycle.plans.registry_reports import new_store
from regcycle.schemas import HOUSING_SOURCE, PREDICTION_LOG
from regcycle.sources import deliveries
from regcycle.sources.tables import load

AT = dt.datetime(2026, 3, 1)


def _delivered(spark, rows):
    """Rows of (block, file, hours after the first, label)."""
    fixed = {f: 1.0 for f in FEATURES}
    made = [{"block_id": b, "source_file": f, "delivered_at": AT + dt.timedelta(hours=h), "med_house_val": y, **fixed} for b, f, h, y in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in HOUSING_SOURCE.fieldNames()) for r in made], HOUSING_SOURCE)


def test_a_merge_rewrites_only_the_partitions_of_its_blocks(spark, tmp_path):
    source = _delivered(spark, [*((b, "first", 0, 1.0) for b in range(200)), (7, "second", 1, 2.0), (7, "old", -1, 3.0), (None, "second", 1, 4.0)])
    offer = lambda *files: spark.createDataFrame([(f,) for f in files], "source_file string")
    folders = lambda: {os.path.join(d, x) for d, inner, _ in os.walk(tmp_path / "current") for x in inner if x.startswith("__part=")}
    assert deliveries.merge_deliveries(source, offer(), str(tmp_path), parts=16).count() == 0
    deliveries.merge_deliveries(source, offer("first"), str(tmp_path), parts=16)
    before = folders()
    out = deliveries.merge_deliveries(source, offer("second", "first"), str(tmp_path))
    assert len(before) == 16 and 1 <= len(folders() - before) <= 2
    os.makedirs(tmp_path / "current" / "3-stopped" / "__part=0")  # what a run leaves that was stopped before its record
    last = deliveries.merge_deliveries(source, offer("old", "absent"), str(tmp_path))
    want = {(b, 2.0 if b == 7 else 1.0) for b in range(200)} | {(None, 4.0)}
    for merged in (out, last):
        got = [(r["block_id"], r["med_house_val"]) for r in merged.collect()]
        assert len(got) == 201 and set(got) == want


def test_daily_history_of_large_close_labels(spark):
    labels = spark.createDataFrame([(k, "1", 1e9 + k % 2) for k in range(40)], "row_id long, series string, med_house_val double")
    log = [(k, 1e9 + 0.5 + (k % 2) * 0.5, "1", 1, AT + dt.timedelta(days=k // 10)) for k in range(40)]
    got = daily_r2_history(spark.createDataFrame(log, PREDICTION_LOG), labels).orderBy("day").collect()
    assert [r["r2"] for r in got] == pytest.approx([0.5] * 4, abs=1e-6)


@pytest.fixture(scope="module")
def store(spark, sf0001):
    made = new_store(spark, sf0001)
    training, validation = batches.split_batch(load(spark, sf0001, "housing_batches"), "1")
    lifecycle.train_job(spark, training, made, name="trial", params=ForestParams(num_trees=5, max_depth=3))
    lifecycle.promote_job(spark, made, validation, name="trial", env="prod")
    return made


@pytest.mark.parametrize("env", ["prod", "staging"])
def test_scoring_again_leaves_what_is_measured(spark, sf0001, store, tmp_path, env):
    rows = load(spark, sf0001, "housing_batches").where("series = '1' and med_house_val is not null")
    first, second = (lifecycle.score_and_monitor_job(spark, store, env, rows, str(tmp_path), "1", name="trial", now=AT.replace(tzinfo=dt.timezone.utc)).collect()[-1] for _ in range(2))
    n = rows.count()
    assert (first["n_scored"], first["n_stored"], first["n_kept"]) == (n, n, n)
    assert (second["n_scored"], second["n_stored"], second["n_kept"]) == (n, 2 * n if env == "prod" else n, n)
    assert second["r2"] == pytest.approx(first["r2"]) and 0 < first["r2"] < 1


def test_scoring_opens_only_the_files_of_its_run(spark, sf0001, store, tmp_path):
    rows = load(spark, sf0001, "housing_batches").where("series in ('1', '2')")
    lifecycle.score_job(spark, store, rows, str(tmp_path), "prod", name="trial")
    broken = tmp_path / "series=1" / "earlier.parquet"
    broken.write_text("not a table")
    os.utime(broken, (0, 0))
    assert lifecycle.score_job(spark, store, rows, str(tmp_path), "prod", name="trial").count() == rows.count()


def test_registered_predictions_are_those_of_the_stored_model(spark, sf0001, store):
    rows = load(spark, sf0001, "housing_batches").where("series = '2'")
    version, model = lifecycle.production_model(spark, store, "trial")
    want = {r["row_id"]: r["pred"] for r in forest.predict(model, rows).collect()}
    found = lifecycle.predict_registered(spark, store, rows, "trial", stage="Production").collect()
    assert {r["row_id"]: r["pred"] for r in found} == pytest.approx(want) and len(found) == len(want) > 1
    with pytest.raises(LookupError):
        lifecycle.predict_registered(spark, store, rows, "no such model", stage="Production")


def test_staging_is_measured_against_validation_labels(spark, tmp_path):
    labels = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 6.0), (4, 9.0)], "row_id long, med_house_val double")
    predictions = spark.createDataFrame([(1, 2.0), (2, 2.0), (3, 5.0)], "row_id long, pred double")
    got = lifecycle.monitor_staging(predictions, labels, str(tmp_path / "record")).collect()
    assert [r["r2"] for r in got] == pytest.approx([1 - 2 / 14])
    with pytest.raises(Exception):
        lifecycle.monitor_staging(predictions.unionByName(spark.createDataFrame([(5, 1.0)], predictions.schema)), labels, str(tmp_path / "failed"))
    assert not (tmp_path / "failed").exists()


def test_training_uses_every_feature_column_of_the_table(spark, sf0001, tmp_path):
    rows = load(spark, sf0001, "housing_batches").where("series = '1' and med_house_val is not null")
    table = rows.select("row_id", "med_inc", F.expr("med_house_val > 2").alias("dear"), F.lit(1).alias("same"), "med_house_val", "series")
    made = new_store(spark, sf0001)
    got = lifecycle.train_on_table_job(spark, table, "1", made, str(tmp_path), name="wider", params=ForestParams(num_trees=5, max_depth=3)).collect()
    share = {r["feature"]: r["importance"] for r in got}
    assert {r["feature"]: r["data_type"] for r in got} == {"med_inc": "double", "dear": "boolean", "same": "int"}
    assert sum(share.values()) == pytest.approx(1) and share["same"] == 0 and share["dear"] > share["med_inc"]
    assert spark.read.parquet(str(tmp_path / "predictions")).count() == rows.count()
