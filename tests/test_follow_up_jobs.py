"""Jobs that follow up on stored predictions: rolling back, catching up, histories.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from regcycle.operators.accuracy import kept_metrics_by_batch
from regcycle.plans import batches, lifecycle, models, registry_reports
from regcycle.plans.source_reports import accepted_path, ingest_labelled, quarantine_path
from regcycle.schemas import HOUSING_SOURCE, MODEL_EVENTS, PREDICTION_LOG, TRAINING_RUNS
from regcycle.sources.registry_store import RegistryStore

AT = dt.datetime(2026, 3, 1)


def _store(spark, path, stages):
    events = [("housing", i + 1, v, stage, f"run{v}", AT) for i, (v, stage) in enumerate(stages)]
    return RegistryStore.create(str(path), spark.createDataFrame([], TRAINING_RUNS), spark.createDataFrame(events, MODEL_EVENTS))


@pytest.mark.parametrize(("old_error", "restored"), [(0.1, True), (0.5, False), (float("nan"), False)])
def test_worse_production_is_rolled_back(spark, tmp_path, old_error, restored):
    store = _store(spark, tmp_path, [(1, "Production"), (1, "Archived"), (2, "Production")])
    log = [(k, k + e, "1", v, AT) for k in range(4) for v, e in ((1, old_error), (2, 0.3))] + [(9, 50.0, "1", 2, AT)]
    labels = spark.createDataFrame([(k, float(k), "1") for k in range(10)], "row_id long, med_house_val double, series string")
    row = lifecycle.roll_back_job(spark, store, spark.createDataFrame(log, PREDICTION_LOG), labels).first()
    assert (row["current"], row["previous"], row["n_common"], row["roll_back"]) == (2, 1, 4, restored)
    assert row["current_r2"] == pytest.approx(1 - 4 * 0.09 / 5)
    added = sorted((r["seq"], r["version"], r["stage"]) for r in store.events(spark).where("seq > 3").collect())
    assert added == ([(4, 1, "Production"), (5, 2, "Archived")] if restored else [])


def test_nothing_to_roll_back_to_fails(spark, tmp_path):
    store = _store(spark, tmp_path, [(1, "None"), (1, "Production")])
    empty = spark.createDataFrame([], PREDICTION_LOG)
    with pytest.raises(LookupError):
        lifecycle.roll_back_job(spark, store, empty, empty)


def test_listed_runs_take_the_next_versions(spark, sf0001):
    listed = [("housing", "b"), ("Housing ", "c"), ("housing", "a")]
    found = {r["run_id"]: r for r in registry_reports.register_versions(spark, sf0001, listed).collect()}
    assert found["a"]["version"] == found["b"]["version"] + 1 and found["a"]["seq"] == found["b"]["seq"] + 1
    assert (found["c"]["name"], found["c"]["version"], found["c"]["seq"], found["c"]["stage"]) == ("Housing ", 1, 1, "None")


def test_text_features_are_named_before_fitting(spark, tmp_path):
    table = spark.createDataFrame([(1, 1.0, "x", "y", 2.0)], "row_id long, size double, town string, street string, med_house_val double")
    with pytest.raises(ValueError, match="town.*street"):
        lifecycle.train_job(spark, table, _store(spark, tmp_path, [(1, "None")]))


def test_monitoring_runs_add_to_one_history(spark, sf0001, tmp_path):
    path = str(tmp_path / "history")
    runs = [models.monitor_all_batches(spark, sf0001, path).count() for _ in range(2)]
    assert runs[0] == runs[1] > 0 and spark.read.parquet(path).count() == sum(runs)


def test_both_ingest_tables_exist_with_all_columns(spark, tmp_path):
    spark.createDataFrame([(1, "f", AT, *[1.0] * 9)], HOUSING_SOURCE).write.parquet(str(tmp_path / "in"))
    rows = ingest_labelled(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    accepted, rejected = (spark.read.parquet(p(str(tmp_path / "out"))) for p in (accepted_path, quarantine_path))
    assert (rows.count(), accepted.count(), rejected.count()) == (1, 1, 0)
    assert accepted.columns == rejected.columns == rows.columns and "valid" in rows.columns


def test_applied_labels_stay_applied(spark, sf0001):
    from regcycle.operators.labels import apply_deliveries
    from regcycle.sources.tables import load

    applied = batches.apply_label_deliveries(spark, sf0001)
    again = apply_deliveries(applied.drop("status"), load(spark, sf0001, "label_deliveries"))
    assert applied.where("status <> 'unchanged'").count() > 0 == again.where("status <> 'unchanged'").count()


def test_the_log_is_shuffled_once_before_labels_join(spark, sf0001):
    from regcycle.sources.tables import load

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = kept_metrics_by_batch(load(spark, sf0001, "prediction_log"), load(spark, sf0001, "housing_batches"))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert plan.count("Exchange hashpartitioning") == 3  # the log, the labels, the totals of each batch
