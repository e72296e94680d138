"""Reports over the prediction log and the batch table.

Each function takes DataFrames and returns the report as a DataFrame.  Wide
statistics are computed in one ``agg`` per grouping and reshaped afterwards,
so a table is scanned once however many columns are profiled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcycle.config import BATCH, FEATURES, INCOME_CAP, KEY, LABEL, LABEL_CAP, PRED, VERSION
from regcycle.functions.metrics import error_aggs, finish_errors, is_valid, merged_r2
from regcycle.functions.timefn import to_local_time
from regcycle.operators.accuracy import kept_predictions, pair_with_labels, residuals


def join_predictions_labels(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Every log row with the label of its key; NULL when missing."""
    return log.join(batches.select(KEY, LABEL), KEY, "left").select(*log.columns, LABEL)


def local_scoring_time(log: DataFrame) -> DataFrame:
    """Each prediction's scoring instant as local wall-clock time."""
    return log.select(KEY, BATCH, "scored_at", to_local_time("scored_at").alias("scored_local"))


def error_metrics_by_batch_version(log: DataFrame, batches: DataFrame) -> DataFrame:
    """MAE, MSE, R² and loss per (batch, model version); NULL version is a group."""
    kept = kept_predictions(log, (KEY, PRED, BATCH, VERSION)).drop("n")
    paired = pair_with_labels(kept, batches)
    lab = F.col("labelled")
    agg = paired.groupBy(BATCH, VERSION).agg(
        *error_aggs(LABEL, PRED, lab),
        F.count(F.when(~lab, F.lit(1))).alias("n_unlabelled"),
    )
    done = finish_errors()
    return agg.select(
        BATCH,
        VERSION,
        done["n"].alias("n"),
        "n_unlabelled",
        done["mae"].alias("mae"),
        done["mse"].alias("mse"),
        done["r2"].alias("r2"),
        done["loss"].alias("loss"),
    )


def prediction_residuals(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Residual of every kept, labelled prediction, flagging top-coded labels."""
    return residuals(log, batches, cap=LABEL_CAP).select(KEY, BATCH, PRED, LABEL, "error", "abs_error", "censored")


def worst_errors_topk(log: DataFrame, batches: DataFrame, k: int = 10) -> DataFrame:
    """Per batch, the k kept predictions furthest from their labels.

    The rank filter over a per-batch window is planned with a partial group
    limit before the shuffle, so each task forwards at most k rows per batch.
    """
    res = residuals(log, batches)
    w = Window.partitionBy(BATCH).orderBy(F.col("abs_error").desc(), F.col(KEY).asc(), F.col(PRED).asc())
    return (
        res.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= F.lit(int(k)))
        .select(BATCH, F.col("rank").cast("int").alias("rank"), KEY, PRED, LABEL, "abs_error")
    )


def error_by_location_cell(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Accuracy of kept, labelled predictions per one-degree map cell."""
    kept = kept_predictions(log).drop("n")
    rows = batches.select(KEY, BATCH, LABEL, "latitude", "longitude").where(is_valid(F.col(LABEL)))
    paired = kept.join(rows, [KEY, BATCH], "inner")
    cells = paired.withColumns(
        {
            "lat_cell": F.floor("latitude").cast("int"),
            "lon_cell": F.floor("longitude").cast("int"),
            "labelled": F.lit(True),
        }
    )
    agg = cells.groupBy("lat_cell", "lon_cell").agg(
        *error_aggs(LABEL, PRED, F.col("labelled")),
        F.avg(F.col(PRED) - F.col(LABEL)).alias("mean_error"),
    )
    done = finish_errors()
    return agg.select("lat_cell", "lon_cell", done["n"].alias("n"), done["mae"].alias("mae"), "mean_error", done["r2"].alias("r2"))


def prediction_drift_by_batch(log: DataFrame, batches: DataFrame) -> DataFrame:
    """Distribution of kept predictions against that of labels, per batch."""
    kept = kept_predictions(log).drop("n")
    preds = kept.groupBy(BATCH).agg(
        F.count(F.lit(1)).alias("n_pred"),
        F.avg(PRED).alias("mean_pred"),
        F.stddev_pop(PRED).alias("std_pred"),
        F.min(PRED).alias("min_pred"),
        F.max(PRED).alias("max_pred"),
    )
    y = F.when(is_valid(F.col(LABEL)), F.col(LABEL))
    labels = batches.groupBy(BATCH).agg(
        F.count(y).alias("n_label"),
        F.avg(y).alias("mean_label"),
        F.stddev_pop(y).alias("std_label"),
    )
    # Both sides hold one row per batch; the join is between two small aggregates.
    out = preds.join(labels, BATCH, "left")
    return out.select(
        BATCH,
        "n_pred",
        "mean_pred",
        "std_pred",
        "min_pred",
        "max_pred",
        F.coalesce(F.col("n_label"), F.lit(0)).cast("long").alias("n_label"),
        "mean_label",
        "std_label",
        (F.col("mean_pred") - F.col("mean_label")).alias("bias"),
    )


def _stack(df: DataFrame, keys: Sequence[str], names: Sequence[str], fields: Sequence[str], name_col: str) -> DataFrame:
    """Reshape wide aggregate columns ``{name}__{field}`` into one row per name."""
    structs = [
        F.struct(F.lit(n).alias(name_col), *[F.col(f"{n}__{f}").alias(f) for f in fields]) for n in names
    ]
    return df.select(*keys, F.explode(F.array(*structs)).alias("__s")).select(*keys, "__s.*")


def feature_profile_by_batch(batches: DataFrame, columns: Sequence[str] = (*FEATURES, LABEL)) -> DataFrame:
    """Per batch and column: counts of rows, NULLs and NaNs, and value statistics.

    One aggregation pass computes every column's statistics side by side; the
    small result is then reshaped to one row per (batch, column).
    """
    caps = {LABEL: LABEL_CAP, "med_inc": INCOME_CAP}
    aggs: list[Column] = [F.count(F.lit(1)).alias("__n")]
    for c in columns:
        x = F.col(c)
        v = F.when(is_valid(x), x)
        cap = caps.get(c)
        aggs += [
            F.count(F.when(x.isNull(), F.lit(1))).alias(f"{c}__n_null"),
            F.count(F.when(F.isnan(x), F.lit(1))).alias(f"{c}__n_nan"),
            F.min(v).alias(f"{c}__min"),
            F.max(v).alias(f"{c}__max"),
            F.avg(v).alias(f"{c}__mean"),
            F.stddev_pop(v).alias(f"{c}__std"),
            (F.count(F.when(v >= F.lit(cap), F.lit(1))) if cap is not None else F.lit(0).cast("long")).alias(f"{c}__n_at_cap"),
        ]
    wide = batches.groupBy(BATCH).agg(*aggs)
    fields = ["n_null", "n_nan", "min", "max", "mean", "std", "n_at_cap"]
    long = _stack(wide, [BATCH, "__n"], columns, fields, "column")
    return long.select(BATCH, "column", F.col("__n").alias("n"), *fields)


def daily_prediction_volume(log: DataFrame) -> DataFrame:
    """Predictions stored per UTC day and batch, late backfills included."""
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("scored_at")))
    # Repeats of a (day, batch, key, version) collapse map-side first.
    per_key = log.groupBy(day.alias("day"), BATCH, KEY, VERSION).agg(
        F.count(F.lit(1)).alias("c"), F.min("scored_at").alias("lo"), F.max("scored_at").alias("hi")
    )
    return per_key.groupBy("day", BATCH).agg(
        F.sum("c").alias("n_rows"),
        F.countDistinct(KEY).alias("n_keys"),
        F.countDistinct(VERSION).alias("n_versions"),
        F.min("lo").alias("first_at"),
        F.max("hi").alias("last_at"),
    )


def prediction_coverage_by_batch(batches: DataFrame, log: DataFrame) -> DataFrame:
    """How many of each batch's rows were scored, how often and when."""
    sizes = batches.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n_rows"))
    per_key = log.groupBy(BATCH, KEY, VERSION).agg(
        F.count(F.lit(1)).alias("c"), F.min("scored_at").alias("lo"), F.max("scored_at").alias("hi")
    )
    matched = per_key.join(batches.select(KEY, BATCH), [KEY, BATCH], "inner")
    stats = matched.groupBy(BATCH).agg(
        F.countDistinct(KEY).alias("n_scored"),
        F.sum("c").alias("n_log_rows"),
        F.min("lo").alias("first_scored_at"),
        F.max("hi").alias("last_scored_at"),
        F.countDistinct(VERSION).alias("n_versions"),
    )
    out = sizes.join(stats, BATCH, "left")
    zero = F.lit(0).cast("long")
    return out.select(
        BATCH,
        "n_rows",
        F.coalesce("n_scored", zero).alias("n_scored"),
        (F.col("n_rows") - F.coalesce("n_scored", zero)).alias("n_unscored"),
        F.coalesce("n_log_rows", zero).alias("n_log_rows"),
        "first_scored_at",
        "last_scored_at",
        F.coalesce("n_versions", zero).alias("n_versions"),
    )


def rescored_keys(log: DataFrame) -> DataFrame:
    """Keys of a batch with more than one distinct stored prediction."""
    per_pred = log.groupBy(BATCH, KEY, PRED).agg(F.collect_set(VERSION).alias("vs"))
    per_key = per_pred.groupBy(BATCH, KEY).agg(
        F.count(F.lit(1)).alias("n_preds"),
        F.min(PRED).alias("min_pred"),
        F.max(PRED).alias("max_pred"),
        F.size(F.array_distinct(F.flatten(F.collect_list("vs")))).cast("long").alias("n_versions"),
    )
    return per_key.where(F.col("n_preds") > 1).select(
        BATCH, KEY, "n_preds", "min_pred", "max_pred", (F.col("max_pred") - F.col("min_pred")).alias("spread"), "n_versions"
    )


def repeated_log_rows_by_batch(log: DataFrame) -> DataFrame:
    """How many log rows are exact repeats, per batch."""
    whole = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("c"))
    out = whole.groupBy(BATCH).agg(
        F.sum("c").alias("n_rows"),
        F.count(F.lit(1)).alias("n_distinct_rows"),
        F.count(F.when(F.col("c") > 1, F.lit(1))).alias("n_repeated_groups"),
    )
    return out.select(BATCH, "n_rows", "n_distinct_rows", (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeats"), "n_repeated_groups")


def approx_prediction_quantiles_by_batch(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """n and approximate 50th, 90th and 99th percentiles of kept predictions per batch."""
    kept = kept_predictions(log).drop("n")
    q = F.percentile_approx(PRED, [0.5, 0.9, 0.99], accuracy)
    out = kept.groupBy(BATCH).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(BATCH, "n", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def approx_feature_quantiles(batches: DataFrame, features: Sequence[str] = FEATURES, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quartiles of each feature over all rows."""
    aggs: list[Column] = []
    for f in features:
        v = F.when(is_valid(F.col(f)), F.col(f))
        aggs += [F.count(v).alias(f"{f}__n"), F.percentile_approx(v, [0.25, 0.5, 0.75], accuracy).alias(f"{f}__q")]
    wide = batches.agg(*aggs)
    long = _stack(wide, [], features, ["n", "q"], "feature")
    return long.select("feature", "n", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))


def approx_distinct_scored_keys(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact row count and approximate distinct keys per (batch, version)."""
    return log.groupBy(BATCH, VERSION).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct(KEY, rsd).alias("approx_keys"),
    )


def version_comparison_by_batch(log: DataFrame, batches: DataFrame) -> DataFrame:
    """R² of every pair of versions over the labelled keys both scored in a batch.

    Pairs are never formed per key.  Keys are grouped by the set of versions
    that scored them; sufficient statistics are summed per (batch, version
    set, version), and only then are the versions of each set paired.  The
    number of distinct version sets is small, so the pairing works on a small
    aggregate whatever the number of keys.
    """
    scored = log.where(F.col(VERSION).isNotNull())
    # One shuffle by key: the distinct (version, pred) pairs of each key,
    # merged map-side, give both the per-version mean of distinct preds and
    # the key's version set.
    per_key = scored.groupBy(BATCH, KEY).agg(F.collect_set(F.struct(F.col(VERSION).alias("v"), F.col(PRED).alias("p"))).alias("vp"))
    labels = batches.select(KEY, BATCH, F.col(LABEL).alias("y")).where(is_valid(F.col(LABEL)))
    per_key = per_key.join(labels, [KEY, BATCH], "inner")
    per_key = per_key.withColumn("vset", F.array_sort(F.array_distinct(F.transform("vp", lambda x: x["v"])))).where(F.size("vset") > 1)

    def mean_of(v):
        preds = F.transform(F.filter("vp", lambda x: x["v"] == v), lambda x: x["p"])
        return F.aggregate(preds, F.lit(0.0), lambda acc, x: acc + x) / F.size(preds)

    tagged = per_key.select(
        BATCH, KEY, "y", "vset",
        F.explode(F.transform("vset", lambda v: F.struct(v.alias(VERSION), mean_of(v).alias("p")))).alias("e"),
    ).select(BATCH, KEY, "y", "vset", F.col(f"e.{VERSION}").alias(VERSION), F.col("e.p").alias("p"))
    # Label statistics per (batch, version set): every key counts once.
    keys = tagged.where(F.col(VERSION) == F.element_at("vset", 1))
    label_stats = keys.groupBy(BATCH, "vset").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("y").alias("sy"),
        (F.var_pop("y") * F.count(F.lit(1))).alias("m2"),
        F.min("y").alias("ymin"),
        F.max("y").alias("ymax"),
    )
    err_stats = tagged.groupBy(BATCH, "vset", VERSION).agg(
        F.sum((F.col("y") - F.col("p")) * (F.col("y") - F.col("p"))).alias("sse")
    )
    a = err_stats.select(BATCH, "vset", F.col(VERSION).alias("version_a"), F.col("sse").alias("sse_a"))
    b = err_stats.select(BATCH, "vset", F.col(VERSION).alias("version_b"), F.col("sse").alias("sse_b"))
    pairs = a.join(b, [BATCH, "vset"]).where(F.col("version_a") < F.col("version_b")).join(label_stats, [BATCH, "vset"])
    # Merge groups: SStot = sum of group M2 + sum n_g (mean_g - mean)^2.
    g = pairs.withColumn("mean_g", F.col("sy") / F.col("n"))
    wk = Window.partitionBy(BATCH, "version_a", "version_b")
    g = g.withColumn("mean_all", F.sum("sy").over(wk) / F.sum("n").over(wk))
    g = g.withColumn("m2_part", F.col("m2") + F.col("n") * (F.col("mean_g") - F.col("mean_all")) * (F.col("mean_g") - F.col("mean_all")))
    merged = g.groupBy(BATCH, "version_a", "version_b").agg(
        F.sum("n").alias("n_common"),
        F.sum("sse_a").alias("sse_a"),
        F.sum("sse_b").alias("sse_b"),
        F.sum("m2_part").alias("m2"),
        F.sum("sy").alias("sy"),
        F.min("ymin").alias("ymin"),
        F.max("ymax").alias("ymax"),
    )
    n = F.col("n_common")
    r2a = merged_r2(n, F.col("sse_a"), F.col("sy"), F.col("m2"), F.col("ymin"), F.col("ymax"))
    r2b = merged_r2(n, F.col("sse_b"), F.col("sy"), F.col("m2"), F.col("ymin"), F.col("ymax"))
    return merged.select(
        BATCH,
        F.col("version_a").cast("int"),
        F.col("version_b").cast("int"),
        "n_common",
        r2a.alias("r2_a"),
        r2b.alias("r2_b"),
    ).withColumn("b_better", F.when(F.col("r2_a").isNotNull() & F.col("r2_b").isNotNull(), F.col("r2_b") > F.col("r2_a")))



def feature_drift_psi(
    batches: DataFrame,
    baseline: str = "1",
    features: Sequence[str] = FEATURES,
    bins: int = 10,
    accuracy: int = 10000,
    floor: float = 1e-4,
) -> DataFrame:
    """Population stability index of every feature of every batch against a baseline batch.

    Bin edges are the approximate deciles (``bins`` quantiles) of each feature
    over the baseline batch, learned in one aggregation.  Every row of every
    batch is binned by counting the edges below its value; bin shares per
    (batch, feature) come from one aggregation over the exploded
    (feature, bin) pairs, merged map-side.  PSI = sum over bins of
    (p - q) * ln(p / q), with p the batch's share, q the baseline share, both
    floored at ``floor`` so empty bins stay finite.  NULL and NaN values are
    left out and counted in ``n_missing``.
    """
    probs = [i / bins for i in range(1, bins)]
    base = batches.where(F.col(BATCH) == F.lit(baseline))
    edge_row = base.agg(
        *[F.percentile_approx(F.when(is_valid(F.col(f)), F.col(f)), probs, accuracy).alias(f) for f in features]
    )
    # One row of bins - 1 edges per feature reaches the driver.
    edges = edge_row.first().asDict()
    binned = []
    for f in features:
        e = F.array(*[F.lit(float(x)) for x in (edges[f] or [])])
        x = F.col(f)
        b = F.when(is_valid(x), F.size(F.filter(e, lambda t: t < x)))
        binned.append(F.struct(F.lit(f).alias("feature"), b.alias("bin")))
    cells = batches.select(BATCH, F.explode(F.array(*binned)).alias("c")).select(BATCH, "c.feature", "c.bin")
    counts = cells.groupBy(BATCH, "feature", "bin").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy(BATCH, "feature")
    valid = counts.where(F.col("bin").isNotNull())
    shares = valid.withColumn("p", F.col("k") / F.sum("k").over(w))
    base_shares = shares.where(F.col(BATCH) == F.lit(baseline)).select("feature", "bin", F.col("p").alias("q"))
    # Every bin counts, also one that is empty in the baseline or in the batch.
    grid = shares.select(BATCH, "feature").distinct().withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    full = grid.join(shares.select(BATCH, "feature", "bin", "p"), [BATCH, "feature", "bin"], "left").join(base_shares, ["feature", "bin"], "left")
    p = F.greatest(F.coalesce(F.col("p"), F.lit(0.0)), F.lit(floor))
    q = F.greatest(F.coalesce(F.col("q"), F.lit(0.0)), F.lit(floor))
    psi = full.groupBy(BATCH, "feature").agg(F.sum((p - q) * F.log(p / q)).alias("psi"))
    sizes = counts.groupBy(BATCH, "feature").agg(
        F.sum(F.when(F.col("bin").isNotNull(), F.col("k")).otherwise(F.lit(0))).alias("n"),
        F.sum(F.when(F.col("bin").isNull(), F.col("k")).otherwise(F.lit(0))).alias("n_missing"),
    )
    return sizes.join(psi, [BATCH, "feature"], "left").select(BATCH, "feature", "n", "n_missing", "psi")


def daily_r2_history(log: DataFrame, batches: DataFrame) -> DataFrame:
    """The R² daily prod monitoring would have recorded, per batch and scoring day.

    For each batch and each UTC day with stored predictions, the kept
    predictions (distinct row_id, pred, series) stored up to the end of that
    day are measured against the labels, as monitoring does: NULL metrics
    while any of them lacks a label.  Each kept prediction counts from the
    day it was first stored.  Per-day sufficient statistics are summed with a
    running window over days within a batch (one row per day, never per
    prediction), and r2_change is the difference from the batch's previous
    day.
    """
    day = F.to_date(F.convert_timezone(None, F.lit("UTC"), F.col("scored_at")))
    first = log.groupBy(KEY, PRED, BATCH).agg(F.min(day).alias("day"))
    labels = batches.select(KEY, BATCH, F.col(LABEL).alias("y"))
    paired = first.join(labels, [KEY, BATCH], "left").withColumn("lab", is_valid(F.col("y")))
    yv = F.when(F.col("lab"), F.col("y"))
    err = F.when(F.col("lab"), F.col("y") - F.col(PRED))
    daily = paired.groupBy(BATCH, "day").agg(
        F.count(F.lit(1)).alias("k"),
        F.count(F.when(~F.col("lab"), F.lit(1))).alias("u"),
        F.count(yv).alias("n"),
        F.avg(yv).alias("mean"),
        F.var_pop(yv).alias("var"),
        F.sum(err * err).alias("see"),
        F.sum(F.abs(err)).alias("sae"),
        F.min(yv).alias("lo"),
        F.max(yv).alias("hi"),
    )
    upto = Window.partitionBy(BATCH).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    # Squared deviations within the days add up; those between days are taken around the first day's mean, which keeps large labels exact.
    off = F.col("mean") - F.first("mean", ignorenulls=True).over(upto)
    daily = daily.withColumns({"sy": F.col("n") * off, "syy": F.col("n") * (F.col("var") + off * off)})
    run = daily.select(
        BATCH,
        "day",
        F.sum("k").over(upto).alias("n_kept"),
        F.sum("u").over(upto).alias("n_unlabelled"),
        F.sum("n").over(upto).alias("n"),
        F.sum("sy").over(upto).alias("sy"),
        F.sum("syy").over(upto).alias("syy"),
        F.sum("see").over(upto).alias("see"),
        F.sum("sae").over(upto).alias("sae"),
        F.min("lo").over(upto).alias("lo"),
        F.max("hi").over(upto).alias("hi"),
    )
    n = F.col("n")
    sstot = F.col("syy") - F.col("sy") * F.col("sy") / n
    r2 = (
        F.when((F.col("n_unlabelled") > 0) | (n < 2), F.lit(None).cast("double"))
        .when(F.col("lo") == F.col("hi"), F.when(F.col("see") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(F.col("see"), sstot))
    )
    ok = (F.col("n_unlabelled") == 0) & (n > 0)
    out = run.select(
        BATCH,
        "day",
        "n_kept",
        "n_unlabelled",
        F.when(ok, F.col("sae") / n).alias("mae"),
        F.when(ok, F.col("see") / n).alias("mse"),
        r2.alias("r2"),
    )
    prev = F.lag("r2").over(Window.partitionBy(BATCH).orderBy("day"))
    return out.withColumn("r2_change", F.col("r2") - prev)


def label_readiness_by_batch(batches: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch: how many rows have their label, and whether monitoring can run.

    A batch is monitorable when it has stored predictions and every scored
    key has a labelled row; until then prod monitoring of the batch would fail.
    A stored prediction without a row in the batch table is unlabelled.
    """
    scored = log.select(KEY, BATCH).distinct().withColumn("__scored", F.lit(True))
    rows = batches.select(KEY, BATCH, is_valid(F.col(LABEL)).alias("__lab")).withColumn("__row", F.lit(True)).join(scored, [KEY, BATCH], "full")
    s, labelled = F.coalesce(F.col("__scored"), F.lit(False)), F.coalesce(F.col("__lab"), F.lit(False))
    out = rows.groupBy(BATCH).agg(
        F.count("__row").alias("n_rows"),
        F.count(F.when(labelled, F.lit(1))).alias("n_labelled"),
        F.count(F.when(s, F.lit(1))).alias("n_scored"),
        F.count(F.when(s & ~labelled, F.lit(1))).alias("n_scored_unlabelled"),
    )
    return out.select(
        BATCH,
        "n_rows",
        "n_labelled",
        F.try_divide("n_labelled", "n_rows").alias("labelled_share"),
        "n_scored",
        "n_scored_unlabelled",
        ((F.col("n_scored") > 0) & (F.col("n_scored_unlabelled") == 0)).alias("monitorable"),
    )
