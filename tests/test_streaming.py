"""Streaming jobs: restarts emit nothing twice and the end state equals the batch result."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from regcycle.operators import accuracy, registry
from regcycle.plans import streams
from regcycle.schemas import MODEL_EVENTS
from regcycle.streaming import core, predictions
from regcycle.streaming import registry as stream_registry
from regcycle.sources.tables import load


def _write_parts(df, folder, parts):
    """Write ``df`` as ``parts`` files, one write per file so each lands separately."""
    tagged = df.withColumn("__p", F.abs(F.xxhash64(*df.columns)) % parts)
    for p in range(parts):
        tagged.where(F.col("__p") == p).drop("__p").coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    rows = [tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect()]
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_dedupe_stream_survives_restart(spark, sf0001, tmp_path):
    log = load(spark, sf0001, "prediction_log")
    src = str(tmp_path / "log")
    early = log.where(F.col("series") == "1")
    _write_parts(early, src, 2)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    predictions.dedupe_stream(spark, src, out, ckpt, max_files=1)
    # A restart that sees new files, holding repeats of rows already emitted.
    _write_parts(log, src, 3)
    result = predictions.dedupe_stream(spark, src, out, ckpt, max_files=1)
    assert _rows(result) == _rows(log.distinct())


def test_monitor_stream_matches_batch(spark, sf0001, tmp_path):
    log = load(spark, sf0001, "prediction_log")
    batches = load(spark, sf0001, "housing_batches")
    src = str(tmp_path / "log")
    _write_parts(log, src, 4)
    _write_parts(log.where(F.col("series") == "1"), src, 1)
    state = str(tmp_path / "state")
    got = predictions.monitor_stream(spark, src, batches, state, max_files=2)
    full = log.unionByName(log.where(F.col("series") == "1"))
    want = accuracy.kept_metrics_by_batch(full, batches).select(*got.columns)
    a = {r.series: r for r in got.collect()}
    b = {r.series: r for r in want.collect()}
    assert a.keys() == b.keys()
    for k in a:
        for c in got.columns[1:]:
            x, y = a[k][c], b[k][c]
            assert (x is None and y is None) or math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-12), (k, c, x, y)


def test_volume_windows_count_late_rows(spark, sf0001, tmp_path):
    log = load(spark, sf0001, "prediction_log")
    src = str(tmp_path / "log")
    late = log.where(F.col("series") == "1").withColumn("scored_at", F.col("scored_at") - F.expr("INTERVAL 30 DAYS"))
    _write_parts(log, src, 2)
    _write_parts(late, src, 1)
    got = predictions.volume_windows_stream(spark, src, str(tmp_path / "state"), max_files=1)
    full = log.unionByName(late)
    want = full.groupBy(F.date_trunc("hour", "scored_at").alias("window_start"), "series").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("row_id").alias("n_keys")
    )
    assert _rows(got.select(*want.columns)) == _rows(want)


def test_readers_open_nothing_before_the_last_whole_state(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(core, "WHOLE_EVERY", 3)
    src, state = str(tmp_path / "in"), tmp_path / "state"
    rows = [[("a", 1), (None, 5)], [("b", 2)], [("a", 3)], [("c", 4), ("b", 1)], [("a", 1)], [(None, 1)], [("d", 7)]]
    for k, part in enumerate(rows):
        spark.createDataFrame(part, "name string, n long").coalesce(1).write.mode("append").parquet(src)
        sums = core.file_stream(spark, src, "name string, n long").groupBy("name").agg(F.sum("n").alias("total"))
        core.run_update(sums, str(state), str(tmp_path / "ckpt"), ["name"])
        want = {}
        for name, n in sum(rows[: k + 1], []):
            want[name] = want.get(name, 0) + n
        for old in range((k + 1) // 3 * 3 - 1):  # whatever lies before the last whole state must not be needed
            for file in (state / f"batch_id={old}").glob("*.parquet"):
                file.write_text("not a table")
        got = core.latest_state(spark, str(state), ["name"], sums.schema).collect()
        assert len(got) == len(want) and {r["name"]: r["total"] for r in got} == want


def test_a_table_streams_as_one_file_or_as_a_folder_of_files(spark, sf0001, tmp_path):
    events = load(spark, sf0001, "model_events")
    _write_parts(events, str(tmp_path / "model_events.parquet"), 3)
    want = _rows(registry.promotion_alerts(events))
    assert want
    for folder in (sf0001, str(tmp_path)):
        assert _rows(streams.stream_promotion_alerts(spark, folder)) == want


def test_promotion_alerts_place_late_events_by_seq(spark, tmp_path):
    ts = datetime(2026, 1, 1)
    rows = [("m", 1, 1, "None"), ("m", 2, 1, "Production"), ("m", 3, 2, "None"), ("m", 4, 2, "Production"), ("m", 5, 1, "Archived"), ("m", 6, 3, "Production"), ("m", 6, 3, "Production")]
    events = spark.createDataFrame([(n, s, v, st, f"r{v}", ts + timedelta(hours=s)) for n, s, v, st in rows], MODEL_EVENTS)
    src = str(tmp_path / "events")
    events.where("seq >= 4").coalesce(1).write.parquet(src)
    events.where("seq < 4").coalesce(1).write.mode("append").parquet(src)
    got = stream_registry.alerts_stream(spark, src, str(tmp_path / "state"), max_files=1)
    assert sorted((r.seq, r.replaced) for r in got.collect()) == [(2, None), (4, 1), (6, 2)]
    assert _rows(got) == _rows(registry.promotion_alerts(events))


def test_stream_scoring_writes_each_row_once_across_restarts(spark, sf0001, tmp_path):
    from regcycle.config import ForestParams
    from regcycle.operators import forest
    from regcycle.plans import batches, lifecycle
    from regcycle.plans.registry_reports import new_store
    from regcycle.streaming.scoring import run_stream_scoring

    store = new_store(spark, sf0001)
    name = "stream trial"
    training, validation = batches.split_batch(load(spark, sf0001, "housing_batches"), "1")
    lifecycle.train_job(spark, training, store, name=name, params=ForestParams(num_trees=10, max_depth=4))
    lifecycle.promote_job(spark, store, validation, name=name)
    rows = load(spark, sf0001, "housing_batches")
    src = str(tmp_path / "incoming")
    rows.where("series <= '2'").coalesce(1).write.parquet(src)
    work = str(tmp_path / "work")
    run_stream_scoring(spark, store, src, work, name=name, max_files=1)
    rows.where("series > '2'").coalesce(2).write.mode("append").parquet(src)
    out = run_stream_scoring(spark, store, src, work, name=name, max_files=1)
    assert out.count() == rows.count()
    assert out.select("row_id").distinct().count() == rows.count()
    assert {r.series for r in out.select("series").distinct().collect()} == {r.series for r in rows.select("series").distinct().collect()}
    version, model = lifecycle.production_model(spark, store, name)
    direct = {r.row_id: r.pred for r in forest.predict(model, rows).collect()}
    assert all(abs(direct[r.row_id] - r.pred) < 1e-12 and r.model_version == version for r in out.collect())
