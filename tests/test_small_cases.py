"""Small hand-built cases with known answers, including odd rows."""

from __future__ import annotations

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from regcycle.config import ForestParams
from regcycle.operators import features, forest, registry, sampling
from regcycle.plans import lifecycle

LABEL = "med_house_val"


def _metrics(spark, labels, preds):
    df = spark.createDataFrame([(float(y), float(p)) for y, p in zip(labels, preds)], f"{LABEL} double, pred double")
    return forest.evaluation(df).first()


@pytest.mark.parametrize(
    "labels,preds,mae,mse,r2",
    [
        ([3, -0.5, 2, 7], [2.5, 0, 2, 8], 0.5, 0.375, 0.948608),
        ([1, 2, 3], [11, 12, 13], 10, 100, -149),
        ([2, 2], [2, 2], 0, 0, 1),
        ([2, 2], [1, 3], 1, 1, 0),
        ([1], [2], 1, 1, None),
    ],
)
def test_error_metrics(spark, labels, preds, mae, mse, r2):
    row = _metrics(spark, labels, preds)
    assert math.isclose(row["mae"], mae) and math.isclose(row["mse"], mse)
    if r2 is None:
        assert row["r2"] is None and row["loss"] is None
    else:
        assert round(row["r2"], 6) == r2 and row["loss"] == -row["r2"]


def test_metrics_fail_on_empty_or_missing_label(spark):
    empty = spark.createDataFrame([], f"{LABEL} double, pred double")
    with pytest.raises(Exception):
        forest.evaluation(empty).first()
    holes = spark.createDataFrame([(1.0, 1.0), (None, 2.0), (float("nan"), 1.0)], f"{LABEL} double, pred double")
    with pytest.raises(Exception):
        forest.evaluation(holes).first()


def test_minmax_fit_and_apply(spark):
    fit = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0)], "a double, b double")
    ranges = features.collect_ranges(features.minmax_ranges(fit, ["a", "b"]))
    rows = spark.createDataFrame([(1.0, 5.0), (3.0, 5.0), (5.0, 7.0), (None, float("nan"))], "a double, b double")
    out = features.minmax_apply(rows, ranges).collect()
    got = sorted([(r.a, r.b) for r in out[:3]])
    assert got == [(0.0, 0.0), (1.0, 0.0), (2.0, 2.0)]
    assert out[3].a is None and math.isnan(out[3].b)


def test_holdout_is_exact_and_batches_cut_at_bounds(spark):
    rows = spark.createDataFrame([(i,) for i in range(11)], "row_id long")
    flags = sampling.holdout_flags(rows, "row_id", 0.2, 24).collect()
    assert sum(r.holdout for r in flags) == 3 and len(flags) == 11
    positioned = sampling.shuffle_positions(rows, "row_id", 24)
    cut = sampling.slice_batches(positioned, (4, 8)).groupBy("series").count().collect()
    assert {r.series: r["count"] for r in cut} == {"1": 4, "2": 4, "3": 3}


def test_positions_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 5000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.pos for r in sampling.shuffle_positions(rows.repartition(7), "row_id", 24).collect()}
    b = {r.row_id: r.pos for r in sampling.shuffle_positions(rows.repartition(3).orderBy(F.desc("row_id")), "row_id", 24).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(5000))
    c = {r.row_id: r.pos for r in sampling.shuffle_positions(rows, "row_id", 25).collect()}
    assert c != a
    # A row keeps its relative order when other rows are added.
    more = spark.range(0, 6000).withColumnRenamed("id", "row_id")
    d = {r.row_id: r.pos for r in sampling.shuffle_positions(more, "row_id", 24).collect()}
    order_a = sorted(a, key=a.get)
    order_d = [k for k in sorted(d, key=d.get) if k < 5000]
    assert order_a == order_d


def test_random_split_is_repeatable_and_sized(spark):
    rows = spark.range(0, 20000).withColumnRenamed("id", "row_id")
    a = {r.row_id: r.part for r in sampling.random_split(rows.repartition(5), "row_id", (0.8, 0.2)).collect()}
    b = {r.row_id: r.part for r in sampling.random_split(rows.repartition(2), "row_id", (0.8, 0.2)).collect()}
    assert a == b
    n = len(a)
    train = sum(1 for v in a.values() if v == 0)
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def _events(spark, rows, name="m"):
    ts = datetime(2026, 1, 1)
    return registry.events_frame(spark, [(name, seq, ver, stage, f"run{ver}", ts) for seq, ver, stage in rows])


def test_registry_history(spark):
    ev = _events(spark, [(1, 1, "None"), (2, 1, "Production"), (3, 2, "None"), (4, 3, "None"), (5, 4, "None"), (6, 4, "Archived"), (6, 4, "Archived")])
    assert [r.version for r in registry.production_versions(ev).collect()] == [1]
    assert [r.version for r in registry.latest_candidates(ev).collect()] == [3]
    new = spark.createDataFrame([("m", "runX", 0)], "name string, run_id string, pos long")
    reg = registry.register_versions(ev, new).first()
    assert (reg.version, reg.seq, reg.stage) == (5, 7, "None")
    decisions = spark.createDataFrame([("m", 3, True)], "name string, candidate int, promote boolean")
    moves = sorted((r.seq, r.version, r.stage) for r in registry.transition_events(ev, decisions).collect())
    assert moves == [(7, 3, "Production"), (8, 1, "Archived")]
    after = ev.unionByName(registry.transition_events(ev, decisions).withColumn("ts", F.lit(datetime(2026, 1, 2))).select(*ev.columns))
    assert [r.version for r in registry.production_versions(after).collect()] == [3]
    assert [r.version for r in registry.latest_candidates(after).collect()] == [2]


def test_registry_integrity_and_timeline(spark):
    ev = _events(spark, [(1, 1, "None"), (2, 1, "Production"), (3, 2, "None"), (4, 2, "Production"), (4, 2, "Production"), (6, 3, "Production")])
    check = registry.registry_integrity_check(ev).first()
    assert (check.n_rows, check.n_events, check.n_repeated, check.seq_gaps, check.n_unregistered, check.n_production) == (6, 5, 1, 1, 1, 3)
    assert check.ok is False
    periods = sorted((r.version, r.from_seq, r.to_ts is None) for r in registry.production_timeline(ev).collect())
    assert periods == [(1, 2, True), (2, 4, True), (3, 6, True)]
    alerts = sorted((r.seq, r.replaced) for r in registry.promotion_alerts(ev).collect())
    assert alerts == [(2, None), (4, 1), (6, 2)]


def test_replay_on_logged_scores(spark):
    from regcycle.schemas import TRAINING_RUNS

    ev = _events(spark, [(1, 1, "None"), (2, 2, "None"), (3, 3, "None"), (4, 4, "None")])
    def run(i, r2):
        return (f"run{i}", "e", None, {"mae": None, "mse": None, "r2": r2, "loss": None, "training_mae": None, "training_mse": None, "training_rmse": None, "training_r2": None}, None, "FINISHED", datetime(2026, 1, 1), None)
    runs = spark.createDataFrame([run(1, 0.5), run(2, float("nan")), run(3, 0.6), run(4, 0.55)], TRAINING_RUNS)
    out = sorted((r.version, r.promoted, r.champion_after) for r in registry.replay_promotions(ev, runs).collect())
    assert out == [(1, True, 1), (2, False, 1), (3, True, 3), (4, False, 3)]


def test_forest_recovers_a_stump(spark):
    df = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (2.0, 5.0), (3.0, 5.0)], f"x double, {LABEL} double")
    params = ForestParams(num_trees=1, max_depth=1, features_per_split=1, bootstrap=False)
    model = forest.fit_scaled_forest(df, params, features=["x"])
    preds = sorted(r.pred for r in forest.predict(model, df).collect())
    assert preds == [1.0, 1.0, 5.0, 5.0]


def test_monitoring_small_case(spark, tmp_path):
    labels = spark.createDataFrame([(i, float(i), "1") for i in range(1, 5)], f"row_id long, {LABEL} double, series string")
    log = spark.createDataFrame(
        [(1, 1.0, "1"), (1, 1.0, "1"), (2, 2.0, "1"), (2, 3.0, "1"), (3, 3.0, "1"), (9, 5.0, "2")],
        "row_id long, pred double, series string",
    ).withColumn("model_version", F.lit(None).cast("int")).withColumn("scored_at", F.current_timestamp())
    out = lifecycle.monitor_prod(log, labels, "1", str(tmp_path / "m1")).first()
    assert math.isclose(out.r2, 0.5)
    with pytest.raises(ValueError):
        lifecycle.monitor_prod(log, labels, "2", str(tmp_path / "m2"))


def test_ingest_reads_csv_with_declared_schema(spark, tmp_path):
    from regcycle.plans.source_reports import accepted_path, ingest_labelled, quarantine_path

    # Made-up delivery rows for the test, one per check.
    lines = [
        "block_id,source_file,delivered_at,med_inc,house_age,ave_rooms,ave_bedrms,population,ave_occup,latitude,longitude,med_house_val",
        "1,f.csv,2026-01-01T00:00:00Z,1,2,3,1,10,2,34.1,-118.2,2.5",
        ",f.csv,2026-01-01T00:00:00Z,1,2,3,1,10,2,34.1,-118.2,2.5",
        "3,f.csv,2026-01-01T00:00:00Z,NaN,2,3,1,10,2,34.1,-118.2,2.5",
        "4,f.csv,2026-01-01T00:00:00Z,1,2,3,1,10,2,34.1,-118.2,",
        "5,f.csv,2026-01-01T00:00:00Z,1,2,3,1,10,2,0.0,0.0,2.5",
    ]
    src = tmp_path / "in.csv"
    src.write_text("\n".join(lines) + "\n")
    root = str(tmp_path / "ingested")
    out = ingest_labelled(spark, str(src), root, "csv", {"header": "true"})
    got = sorted((r.block_id or 0, r.valid, r.reason) for r in out.collect())
    assert got == [(0, False, "null_key"), (1, True, None), (3, False, "missing_feature"), (4, False, "missing_label"), (5, False, "bad_location")]
    assert spark.read.parquet(accepted_path(root)).count() == 1
    assert spark.read.parquet(quarantine_path(root)).count() == 4


def test_append_rejects_extra_columns_and_writes_nothing(spark, tmp_path):
    from regcycle.schemas import PREDICTIONS
    from regcycle.sources.tables import write_output

    path = str(tmp_path / "preds")
    rows = spark.createDataFrame([(1, 0.5, "1")], "row_id long, pred double, series string")
    write_output(rows, path, "append", PREDICTIONS)
    with pytest.raises(ValueError):
        write_output(rows.withColumn("extra", F.lit(1)), path, "append", PREDICTIONS)
    assert spark.read.parquet(path).count() == 1
    write_output(rows.select("series", "pred", "row_id"), path, "append", PREDICTIONS)
    assert sorted(spark.read.parquet(path).columns) == ["pred", "row_id", "series"]
    assert spark.read.parquet(path).where("row_id = 1 AND pred = 0.5 AND series = '1'").count() == 2


def test_local_time_and_utc_day_ignore_session_time_zone(spark, sf0001):
    from regcycle.plans import log_reports

    def snapshot():
        local = sorted((r.row_id, r.scored_local) for r in log_reports.local_scoring_time(spark, sf0001).limit(50).collect())
        days = sorted((str(r.day), r.series, r.n_rows) for r in log_reports.daily_prediction_volume(spark, sf0001).collect())
        return local, days

    before = snapshot()
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        after = snapshot()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert before == after


def test_every_metric_fails_on_a_missing_label(spark):
    import pytest

    from regcycle.operators.forest import evaluation

    scored = spark.createDataFrame([(1.0, 1.5), (None, 2.0), (3.0, 2.5)], "med_house_val double, pred double")
    for name in ("n", "mae", "mse", "r2", "loss"):
        with pytest.raises(Exception, match="NULL or NaN"):
            evaluation(scored).select(name).collect()


def test_drift_counts_bins_that_the_baseline_lacks(spark):
    import math

    from regcycle.operators.reports import feature_drift_psi

    rows = [("1", float(i % 2)) for i in range(100)] + [("2", 5.0) for _ in range(100)]
    found = {r["series"]: r["psi"] for r in feature_drift_psi(spark.createDataFrame(rows, "series string, x double"), features=["x"]).collect()}
    assert found["1"] == 0 and found["2"] > math.log(100)


def test_scored_rows_without_a_stored_row_are_not_ready(spark):
    from regcycle.operators.reports import label_readiness_by_batch

    batches = spark.createDataFrame([(1, "7", 2.0)], "row_id long, series string, med_house_val double")
    log = spark.createDataFrame([(1, "7"), (2, "7")], "row_id long, series string")
    row = label_readiness_by_batch(batches, log).first()
    assert (row["n_rows"], row["n_scored"], row["n_scored_unlabelled"], row["monitorable"]) == (1, 2, 1, False)
