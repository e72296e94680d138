"""Lifecycle jobs end to end on the smallest data, plus their laws."""

from __future__ import annotations

import math
import random
import uuid
from datetime import datetime, timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from regcycle.config import FEATURES, ForestParams
from regcycle.operators import forest, registry, tree_growth
from regcycle.plans import batches, lifecycle, models
from regcycle.plans.registry_reports import new_store
from regcycle.schemas import HOUSING_SOURCE
from regcycle.sources import deliveries
from regcycle.sources.tables import load, scan_batch

SMALL = ForestParams(num_trees=20, max_depth=5)


@pytest.fixture(scope="module")
def batch1(spark, sf001):
    return scan_batch(load(spark, sf001, "housing_batches"), "1").cache()


@pytest.fixture(scope="module")
def small_model(batch1):
    return forest.fit_scaled_forest(batch1, SMALL)


def test_forest_laws(spark, batch1, small_model, tmp_path):
    ys = batch1.agg(F.min("med_house_val"), F.max("med_house_val")).first()
    scored = forest.predict(small_model, batch1)
    lo, hi = scored.agg(F.min("pred"), F.max("pred")).first()
    assert ys[0] <= lo <= hi <= ys[1]
    assert scored.count() == batch1.count()
    path = str(tmp_path / "unit")
    small_model.write().overwrite().save(path)
    again = forest.predict(PipelineModel.load(path), batch1.select(*FEATURES, "row_id"))
    a = {r.row_id: r.pred for r in scored.select("row_id", "pred").collect()}
    b = {r.row_id: r.pred for r in again.select("row_id", "pred").collect()}
    assert a == b
    n_trees, depth, _ = forest.forest_stats(small_model)
    assert n_trees == 20 and depth <= 5
    ranges = {f: (lo_, hi_) for f, lo_, hi_ in forest.stored_ranges(small_model)}
    exact = batch1.agg(*[F.min(f).alias(f + "_lo") for f in FEATURES], *[F.max(f).alias(f + "_hi") for f in FEATURES]).first()
    assert all(ranges[f] == (exact[f + "_lo"], exact[f + "_hi"]) for f in FEATURES)


def test_same_seed_same_forest(batch1, small_model):
    again = forest.fit_scaled_forest(batch1, SMALL)
    a = {r.row_id: r.pred for r in forest.predict(small_model, batch1).collect()}
    b = {r.row_id: r.pred for r in forest.predict(again, batch1).collect()}
    assert a == b


def test_scores_equal_those_of_the_stored_stages(spark, batch1, small_model):
    one_label = spark.createDataFrame([(i, 2.5, *[float(i)] * len(FEATURES)) for i in range(20)], ["row_id", "med_house_val", *FEATURES])
    for model, rows in ((small_model, batch1), (forest.fit_scaled_forest(one_label, SMALL), one_label)):
        a = {r.row_id: r[forest.RAW_PRED] for r in model.transform(rows).select("row_id", forest.RAW_PRED).collect()}
        assert a == {r.row_id: r.pred for r in forest.predict(model, rows).select("row_id", "pred").collect()}
    assert forest.predict(small_model, batch1.limit(0)).count() == 0


def test_node_statistics_sent_do_not_grow_with_the_rows():
    assert forest.fit_partitions(1) == 1
    assert forest.fit_partitions(4_000_000) == forest.fit_partitions(400_000)


def test_parts_and_tasks_do_not_change_the_trees(spark):
    rows = spark.range(0, 600).selectExpr("id", "array(id / 599, (id * 7 % 600) / 599) features", "cast(id % 100 > 40 as double) + floor(id / 150) label")
    grown = []
    for parts, tasks in ((1, 1), (3, 2)):
        params = ForestParams(num_trees=5, max_depth=4, features_per_split=1, bootstrap=False, parallel_fits=tasks)
        grown.append(tree_growth.grow(rows.repartition(parts, "id").sortWithinPartitions("id"), params, parts, 0.0, 4.0)[0])
    for one, several in zip(*grown):
        assert len(one) > 7 and (one[["feature", "cut", "left"]] == several[["feature", "cut", "left"]]).all()
        assert one["value"] == pytest.approx(several["value"])


def test_deeper_trees_take_no_more_jobs_where_tasks_hold_all_rows(spark):
    rows = spark.range(0, 600).selectExpr("array(id / 599, (id * 7 % 600) / 599) features", "cast(id % 97 as double) label").coalesce(1)
    jobs = []
    for depth in (1, 6):
        group = f"grow-{depth}"
        spark.sparkContext.setJobGroup(group, group)
        trees, _ = tree_growth.grow(rows, ForestParams(num_trees=3, max_depth=depth, parallel_fits=2), 1, 0.0, 96.0)
        jobs.append(len(spark.sparkContext.statusTracker().getJobIdsForGroup(group)))
        assert min(map(len, trees)) > depth
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[0] == jobs[1] > 0


def test_mean_over_trees(batch1, small_model):
    tree_sum = None
    trees = [t for f in forest.forests_of(small_model) for t in f.trees]
    feats = small_model.stages[1].transform(small_model.stages[0].transform(batch1))
    for i, tree in enumerate(trees):
        t = tree.copy()
        t.setFeaturesCol("__scaled_features").setPredictionCol(f"t{i}")
        feats = t.transform(feats)
        tree_sum = F.col(f"t{i}") if tree_sum is None else tree_sum + F.col(f"t{i}")
    got = feats.select("row_id", (tree_sum / len(trees)).alias("m"))
    ref = forest.predict(small_model, batch1).select("row_id", "pred")
    diffs = got.join(ref, "row_id").select(F.max(F.abs(F.col("m") - F.col("pred")))).first()[0]
    assert diffs < 1e-9


def test_train_promote_score_monitor(spark, sf0001, tmp_path):
    store = new_store(spark, sf0001)
    name = "trial model"
    training, validation = batches.split_batch(load(spark, sf0001, "housing_batches"), "1")
    result, _, metrics = lifecycle.train_job(spark, training, store, name=name, params=SMALL)
    row = result.first()
    assert row.version == 1 and row.stage == "None"
    assert row.n_fit + row.n_holdout == training.count()
    assert row.n_holdout == math.ceil(0.2 * training.count())
    assert row.mse >= row.mae ** 2 and row.r2 <= 1 and row.loss == -row.r2
    logged = store.runs(spark).where(F.col("run_id") == row.run_id).first()
    assert logged.metrics.training_r2 == metrics["training_r2"] and logged.model_path
    first = lifecycle.promote_job(spark, store, validation, name=name, env="prod").first()
    assert (first.candidate, first.production, first.promote) == (1, None, True)
    second, _, _ = lifecycle.train_job(spark, training, store, name=name, params=ForestParams(num_trees=5, max_depth=1))
    assert second.first().version == 2
    with pytest.raises(RuntimeError):
        lifecycle.promote_job(spark, store, validation, name=name, env="staging")
    events = store.events(spark).where(F.col("name") == name)
    stages = {r.version: r.stage for r in registry.current_stage_per_version(events).collect()}
    assert stages == {1: "Production", 2: "Archived"}
    rows = scan_batch(load(spark, sf0001, "housing_batches"), "2")
    out = lifecycle.score_job(spark, store, rows, str(tmp_path / "log"), "prod", "2", name=name)
    again = lifecycle.score_job(spark, store, rows, str(tmp_path / "log"), "prod", "2", name=name)
    assert out.count() == rows.count() == again.count()
    assert spark.read.parquet(str(tmp_path / "log")).count() == 2 * rows.count()
    assert {r.model_version for r in out.select("model_version").distinct().collect()} == {1}
    staged = lifecycle.score_job(spark, store, validation, str(tmp_path / "staging"), "staging", name=name)
    assert staged.columns == ["row_id", "pred"] and staged.count() == validation.count()


def _files(spark, rows):
    return spark.createDataFrame(rows, HOUSING_SOURCE)


def _source_row(block, name, at, val):
    return (block, name, at, 1.0, 2.0, 3.0, 1.0, 100.0, 2.0, 34.0, -118.0, val)


def test_late_delivery_files_against_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2026, 1, 1)
    files = [(f"landing/x/delivery_{i:04d}_a.csv", base + timedelta(days=i + rnd.choice([0, 0, 0, -5, 9, 20]), hours=rnd.randint(0, 3))) for i in range(40)]
    files += [("landing/x/no_number.csv", base), ("landing/delivery_0007/extra.csv", base)]
    rows = [_source_row(k, name, at, 1.0) for k, (name, at) in enumerate(files)]
    got = {r.source_file: (r.n_overtaking, r.max_lag) for r in deliveries.late_delivery_files(_files(spark, rows)).collect()}
    numbered = [(n, int(n.split("delivery_")[1][:4]), at) for n, at in files if "/delivery_" in n and n.rsplit("/", 1)[1].startswith("delivery_")]
    want = {}
    for n, no, at in numbered:
        over = [at2 for _, no2, at2 in numbered if no2 > no and at2 < at]
        if over:
            want[n] = (len(over), int((at - min(over)).total_seconds()))
    assert got == want and want


def test_merge_is_order_free_and_restartable(spark, tmp_path):
    rnd = random.Random(3)
    base = datetime(2026, 3, 1)
    rows = []
    for f in range(6):
        for b in range(30):
            if rnd.random() < 0.5:
                rows.append(_source_row(b, f"landing/delivery_{f}.csv", base + timedelta(days=rnd.randint(0, 10)), rnd.choice([None, 1.0, 2.0, float("nan")])))
    rows.append(rows[0])
    source = _files(spark, rows)
    names = sorted({r[1] for r in rows})
    rnd.shuffle(names)
    state = str(tmp_path / "state")
    offer = lambda files: spark.createDataFrame([(f,) for f in files], "source_file string")
    deliveries.merge_deliveries(source, offer(names[:2]), state)
    deliveries.merge_deliveries(source, offer(names[:4]), state)
    out = deliveries.merge_deliveries(source, offer(names), state)
    again = deliveries.merge_deliveries(source, offer(names), state)
    want = deliveries.latest_delivery_per_block(source)

    def as_set(df):
        return {tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()}

    assert as_set(out) == as_set(want) == as_set(again)


def test_read_one_batch_prunes_partitions(spark, sf0001, tmp_path):
    from regcycle.sources.tables import read_batch, write_batches

    path = str(tmp_path / "batches")
    write_batches(load(spark, sf0001, "housing_batches"), path)
    df = read_batch(spark, path, "1")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(series" in plan and "(series#" in plan
    assert df.count() == scan_batch(load(spark, sf0001, "housing_batches"), "1").count()
    assert read_batch(spark, path, "01").count() == 0


def test_write_env_output_modes(spark, sf0001):
    prod = batches.write_env_output(spark, sf0001, "prod", "1").count()
    staging = batches.write_env_output(spark, sf0001, "staging", "1").count()
    assert prod == 2 * staging > 0
    with pytest.raises(ValueError):
        batches.rows_for_env(spark, sf0001, "dev", "1")


def test_fit_scaled_forest_stores_fit_ranges(spark, sf0001):
    out = {r.feature: (r.min, r.max) for r in models.fit_scaled_forest(spark, sf0001).collect()}
    assert set(out) == set(FEATURES)
    assert all(lo <= hi for lo, hi in out.values())
