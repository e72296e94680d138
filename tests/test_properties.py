"""Laws of the queries without exact SQL, checked on sf0.01 against brute force."""

from __future__ import annotations

import bisect
import math

from pyspark.sql import functions as F

from regcycle.config import FEATURES
from regcycle.plans import batches, log_reports
from regcycle.sources.tables import load


def _rank_ok(values: list[float], v: float, p: float, slack: float) -> bool:
    values = sorted(values)
    n = len(values)
    target = math.ceil(p * n)
    below = bisect.bisect_left(values, v)
    at_most = bisect.bisect_right(values, v)
    return v in set(values) and below <= target + slack * n and at_most >= target - slack * n


def test_prediction_quantiles_within_rank_error(spark, sf001):
    kept = load(spark, sf001, "prediction_log").select("row_id", "pred", "series").distinct()
    preds: dict[str, list[float]] = {}
    for r in kept.collect():
        preds.setdefault(r.series, []).append(r.pred)
    for r in log_reports.approx_prediction_quantiles_by_batch(spark, sf001).collect():
        assert r.n == len(preds[r.series])
        for p, v in ((0.5, r.q50), (0.9, r.q90), (0.99, r.q99)):
            assert _rank_ok(preds[r.series], v, p, 0.01), (r.series, p, v)


def test_feature_quartiles_within_rank_error(spark, sf001):
    rows = load(spark, sf001, "housing_batches").collect()
    for r in log_reports.approx_feature_quantiles(spark, sf001).collect():
        vals = [x[r.feature] for x in rows if x[r.feature] is not None and not math.isnan(x[r.feature])]
        assert r.n == len(vals)
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert _rank_ok(vals, v, p, 0.001), (r.feature, p, v)


def test_distinct_key_estimates(spark, sf001):
    log = load(spark, sf001, "prediction_log")
    exact = {(r.series, r.model_version): (r.n, r.k) for r in log.groupBy("series", "model_version").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("row_id").alias("k")).collect()}
    got = log_reports.approx_distinct_scored_keys(spark, sf001).collect()
    assert len(got) == len(exact)
    for r in got:
        n, k = exact[(r.series, r.model_version)]
        assert r.n_rows == n and abs(r.approx_keys - k) <= 0.05 * k + 1


def test_holdout_and_split_laws(spark, sf001):
    rows = load(spark, sf001, "housing_batches").where("series = '1'")
    n = rows.count()
    flags = batches.holdout_split_exact(spark, sf001).collect()
    assert len(flags) == n and sum(r.holdout for r in flags) == math.ceil(0.2 * n)
    split = batches.prepare_split_tables(spark, sf001).collect()
    assert sorted(r.row_id for r in split) == sorted(r.row_id for r in rows.collect())
    train = sum(1 for r in split if r.split == "training")
    assert abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1


def test_seed_batches_sizes_and_values(spark, sf001):
    src = load(spark, sf001, "housing_source")
    n = src.select("block_id").distinct().count()
    out = batches.seed_batches(spark, sf001)
    sizes = {r.series: r["count"] for r in out.groupBy("series").count().collect()}
    want = {"1": min(n, 6000), "2": min(max(n - 6000, 0), 6000), "3": max(n - 12000, 0)}
    assert sizes == {k: v for k, v in want.items() if v}
    latest = {r.block_id: r for r in _latest_rows(spark, sf001)}
    for r in out.limit(200).collect():
        assert all(r[f] == latest[r.row_id][f] or (r[f] != r[f] and latest[r.row_id][f] != latest[r.row_id][f]) for f in FEATURES)


def _latest_rows(spark, data_dir):
    from regcycle.plans import source_reports

    return source_reports.latest_delivery_per_block(spark, data_dir).collect()


def test_assign_row_ids_follow_delivery_order(spark, sf001):
    out = batches.assign_row_ids(spark, sf001).collect()
    assert sorted(r.pos for r in out) == list(range(len(out)))
    ordered = sorted(out, key=lambda r: r.pos)
    keys = [(r.delivered_at, r.source_file, r.block_id) for r in ordered]
    assert keys == sorted(keys)


def test_feature_drift_psi_against_brute_force(spark):
    from regcycle.operators.reports import feature_drift_psi

    rows = [(i, float(i % 50), "1") for i in range(500)]
    rows += [(1000 + i, float(i % 50) + (20.0 if i % 3 == 0 else 0.0), "2") for i in range(300)]
    rows += [(5000, None, "2"), (5001, float("nan"), "2")]
    df = spark.createDataFrame(rows, "row_id long, x double, series string")
    got = {(r.series): r for r in feature_drift_psi(df, "1", ("x",), bins=5).collect()}
    edges = df.where("series = '1'").agg(F.percentile_approx("x", [0.2, 0.4, 0.6, 0.8], 10000)).first()[0]

    def shares(vals):
        counts = [0] * 5
        for v in vals:
            counts[sum(1 for e in edges if e < v)] += 1
        return [c / len(vals) for c in counts]

    ref = shares([r[1] for r in rows if r[2] == "1"])
    cur = shares([r[1] for r in rows if r[2] == "2" and r[1] is not None and r[1] == r[1]])
    want = sum((max(p, 1e-4) - max(q, 1e-4)) * math.log(max(p, 1e-4) / max(q, 1e-4)) for p, q in zip(cur, ref))
    assert math.isclose(got["2"].psi, want, rel_tol=1e-9)
    assert got["1"].psi == 0.0 and got["2"].n == 300 and got["2"].n_missing == 2


def _numpy_metrics(y, p):
    import numpy as np

    y, p = np.asarray(y, float), np.asarray(p, float)
    mae, mse = float(np.mean(np.abs(y - p))), float(np.mean((y - p) ** 2))
    if len(y) < 2:
        r2 = None
    elif y.min() == y.max():
        r2 = 1.0 if mse == 0 else 0.0
    else:
        r2 = 1 - float(np.sum((y - p) ** 2)) / float(np.sum((y - y.mean()) ** 2))
    return mae, mse, r2


def test_metrics_match_numpy_on_generated_rows(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from regcycle.operators import forest

    values = st.floats(min_value=-5, max_value=5, allow_nan=False).map(lambda v: round(v, 3))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(st.tuples(values, values), min_size=1, max_size=30), st.booleans())
    def check(pairs, constant):
        if constant:
            pairs = [(1.5, p) for _, p in pairs]
        df = spark.createDataFrame(pairs, "med_house_val double, pred double")
        row = forest.evaluation(df).first()
        mae, mse, r2 = _numpy_metrics([a for a, _ in pairs], [b for _, b in pairs])
        assert math.isclose(row.mae, mae, rel_tol=1e-9, abs_tol=1e-12)
        assert math.isclose(row.mse, mse, rel_tol=1e-9, abs_tol=1e-12)
        if r2 is None:
            assert row.r2 is None
        else:
            assert math.isclose(row.r2, r2, rel_tol=1e-6, abs_tol=1e-9)

    check()
