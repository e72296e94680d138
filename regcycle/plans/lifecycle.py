"""The model lifecycle jobs: train, promote, score and monitor.

Each job takes DataFrames and a :class:`RegistryStore`, writes what the
lifecycle prescribes (runs, registry events, predictions, monitoring rows)
and returns its result as a DataFrame.  The ``(spark, data_dir)`` functions
in :mod:`regcycle.plans.models` run them on the given tables.
"""

from __future__ import annotations

import math
import time
import uuid
from datetime import datetime, timedelta, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import BATCH, KEY, LABEL, MODEL_NAME, PRED, STAGE_ARCHIVED, STAGE_NONE, STAGE_PRODUCTION, VERSION, ForestParams, env_config
from regcycle.functions.columns import model_features
from regcycle.functions.metrics import error_aggs, finish_errors, is_valid
from regcycle.functions.timefn import stamp_time
from regcycle.operators import forest, promotion, registry, runs as runs_ops, sampling
from regcycle.operators.accuracy import kept_predictions
from regcycle.plans.batches import prepare_job
from regcycle.sources.registry_store import RegistryStore, load_model
from regcycle.schemas import PREDICTION_LOG
from regcycle.sources.tables import read_table, write_output

STAGING_PREDICTIONS = T.StructType([T.StructField(KEY, T.LongType()), T.StructField(PRED, T.DoubleType())])
MONITORING = T.StructType([T.StructField("r2", T.DoubleType()), T.StructField("ts", T.TimestampNTZType())])
#: How far the clock of the storage may be behind that of a scoring run.
CLOCK_MARGIN = timedelta(hours=1)

TRAIN_RESULT = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("n_fit", T.LongType()),
        T.StructField("n_holdout", T.LongType()),
        T.StructField("mae", T.DoubleType()),
        T.StructField("mse", T.DoubleType()),
        T.StructField("r2", T.DoubleType()),
        T.StructField("loss", T.DoubleType()),
    ]
)


def experiment_of(spark: SparkSession, store: RegistryStore, name: str) -> str:
    """The experiment runs of ``name`` are logged under (from earlier runs)."""
    ev = store.events(spark).where(F.col("name") == F.lit(name)).select("run_id")
    row = store.runs(spark).join(ev, "run_id").groupBy("experiment").count().orderBy(F.col("count").desc(), "experiment").first()
    return row["experiment"] if row else f"/experiments/{name}"


def fit_job(
    spark: SparkSession, training: DataFrame, store: RegistryStore, params: ForestParams = ForestParams(), test_size: float = 0.2
) -> tuple[str, PipelineModel, dict, datetime]:
    """Fit a scaled forest and save it for a run that is not logged yet: its id, the model, its errors and the start.

    Features are all columns but the key, the batch id and the label.
    Holds out exactly ceil(test_size * n) rows, fits scaler and forest on the
    rest and measures holdout and fit-row errors, the latter prefixed ``training_``.
    """
    started = datetime.now(timezone.utc)
    features = model_features(training)
    flagged = sampling.holdout_flags(training.select(KEY, *features, LABEL), KEY, test_size, params.seed)
    fit_rows = flagged.where(~F.col("holdout")).drop("holdout")
    model = forest.fit_scaled_forest(fit_rows, params, features)
    run_id = uuid.uuid4().hex
    model.write().overwrite().save(store.model_path(run_id))
    # Holdout and fit-row errors from one scoring pass over all training rows.
    by_part = {r["holdout"]: r for r in forest.evaluation(forest.predict(model, flagged), by=["holdout"]).collect()}
    hold, fit = by_part[True], by_part[False]
    metrics = {
        "mae": hold["mae"],
        "mse": hold["mse"],
        "r2": hold["r2"],
        "loss": hold["loss"],
        "training_mae": fit["mae"],
        "training_mse": fit["mse"],
        "training_rmse": math.sqrt(fit["mse"]) if fit["mse"] is not None else None,
        "training_r2": fit["r2"],
        "n_fit": fit["n"],
        "n_holdout": hold["n"],
    }
    return run_id, model, metrics, started


def register_job(
    spark: SparkSession, store: RegistryStore, run_id: str, metrics: dict, started: datetime, name: str = MODEL_NAME, params: ForestParams = ForestParams()
) -> DataFrame:
    """Log the run of a model saved by :func:`fit_job` and register it as the next version, in stage 'None'."""
    logged = {m: v for m, v in metrics.items() if not m.startswith("n_")}
    experiment = experiment_of(spark, store, name)
    runs_ops.append_runs(store.runs_path, runs_ops.run_row(spark, run_id, experiment, params, logged, store.model_path(run_id), started))
    new = spark.createDataFrame([(name, run_id, 0)], "name string, run_id string, pos long")
    event = store.append_new_events(registry.register_versions(store.events(spark), new))
    measured = (metrics[m] for m in ("n_fit", "n_holdout", "mae", "mse", "r2", "loss"))
    return spark.createDataFrame([(run_id, name, event.first()["version"], STAGE_NONE, *measured)], TRAIN_RESULT)


def train_job(
    spark: SparkSession,
    training: DataFrame,
    store: RegistryStore,
    name: str = MODEL_NAME,
    params: ForestParams = ForestParams(),
    test_size: float = 0.2,
) -> tuple[DataFrame, PipelineModel, dict]:
    """Fit a scaled forest, log the run and register the next version.

    See :func:`fit_job` and :func:`register_job`.  Returns the result row, the
    model and the metrics.
    """
    run_id, model, metrics, started = fit_job(spark, training, store, params, test_size)
    return register_job(spark, store, run_id, metrics, started, name, params), model, metrics


def _resolve(events: DataFrame, name: str, stage: str | None = None, version: int | None = None):
    """(name, version, run_id) of a version given by number or stage, or None."""
    return registry.resolve_version(events, name, version=version, stage=stage).first()


def _at_hand(models: dict[str, PipelineModel] | None, runs: DataFrame, run_id: str) -> PipelineModel:
    """The model of a run, loaded unless ``models`` has it."""
    return models[run_id] if models and run_id in models else load_model(runs, run_id)


def promote_job(
    spark: SparkSession,
    store: RegistryStore,
    validation: DataFrame,
    name: str = MODEL_NAME,
    env: str = "prod",
    models: dict[str, PipelineModel] | None = None,
) -> DataFrame:
    """Compare the newest pending version with production and record the decision.

    Promotion appends 'Production' for the candidate and 'Archived' for the
    old production version in one write; otherwise the candidate is archived.
    In staging a candidate that does not win fails the job after the events
    are written.  ``models`` may hold models at hand, by run id.
    """
    cfg = env_config(env)
    events = store.events(spark)
    runs = store.runs(spark)
    cand = _resolve(events, name, stage=STAGE_NONE)
    if cand is None:
        raise LookupError(f"model {name!r} has no version waiting in stage 'None'")
    prod = _resolve(events, name, stage=STAGE_PRODUCTION)
    cand_model = _at_hand(models, runs, cand["run_id"])
    prod_model = _at_hand(models, runs, prod["run_id"]) if prod is not None else None
    new_r2, prod_r2, promote, reason = promotion.compare_models(cand_model, prod_model, validation)
    decisions = spark.createDataFrame([(name, cand["version"], promote)], "name string, candidate int, promote boolean")
    store.append_new_events(registry.transition_events(events, decisions))
    out = spark.createDataFrame(
        [(name, cand["version"], prod["version"] if prod is not None else None, new_r2, prod_r2, promote)],
        "name string, candidate int, production int, new_r2 double, prod_r2 double, promote boolean",
    )
    if cfg.name == "staging" and not promote:
        raise RuntimeError(f"candidate version {cand['version']} of {name!r} does not outperform production ({reason})")
    return out


def compare_job(spark: SparkSession, store: RegistryStore, validation: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """The champion/challenger decision and the branch taken, without recording it."""
    events, runs = store.events(spark), store.runs(spark)
    cand = _resolve(events, name, stage=STAGE_NONE)
    if cand is None:
        raise LookupError(f"model {name!r} has no version waiting in stage 'None'")
    prod = _resolve(events, name, stage=STAGE_PRODUCTION)
    cand_model = load_model(runs, cand["run_id"])
    prod_model = load_model(runs, prod["run_id"]) if prod is not None else None
    return promotion.decision_frame(spark, *promotion.compare_models(cand_model, prod_model, validation))


def predict_registered(
    spark: SparkSession, store: RegistryStore, rows: DataFrame, name: str = MODEL_NAME, version: int | None = None, stage: str | None = None
) -> DataFrame:
    """Resolve a stored model by version number or stage and score rows with it.

    A stage resolves to the version now in it (the highest for 'None');
    nothing found fails.
    """
    found = _resolve(store.events(spark), name, stage=stage, version=version)
    if found is None:
        raise LookupError(f"model {name!r} has no version {version if version is not None else stage!r}")
    model = load_model(store.runs(spark), found["run_id"])
    return score_rows(model, rows, found["version"]).select(KEY, VERSION, PRED)


def production_model(spark: SparkSession, store: RegistryStore, name: str = MODEL_NAME, models: dict[str, PipelineModel] | None = None) -> tuple[int, PipelineModel]:
    """The version now in production and its loaded model; none fails."""
    prod = _resolve(store.events(spark), name, stage=STAGE_PRODUCTION)
    if prod is None:
        raise LookupError(f"model {name!r} has no version in production")
    return prod["version"], _at_hand(models, store.runs(spark), prod["run_id"])


def score_rows(model: PipelineModel, rows: DataFrame, version: int) -> DataFrame:
    """Keyed predictions of a version; the label, if present, is not read."""
    scored = forest.predict(model, rows.drop(LABEL))
    return scored.select(KEY, PRED, *([BATCH] if BATCH in rows.columns else []), F.lit(int(version)).cast("int").alias(VERSION))


def score_job(
    spark: SparkSession, store: RegistryStore, rows: DataFrame, out_path: str, env: str = "prod", series: str | None = None, name: str = MODEL_NAME,
    models: dict[str, PipelineModel] | None = None,
) -> DataFrame:
    """Score rows with the production model and write them as the env prescribes.

    prod appends (row_id, pred, series, model_version, scored_at) to the
    prediction log, partitioned by batch; staging overwrites the staging
    predictions with (row_id, pred).  Returns the rows this run wrote.
    """
    cfg = env_config(env)
    version, model = production_model(spark, store, name, models)
    scored = score_rows(model, rows, version)
    if cfg.tag_batch:
        if series is not None:
            scored = scored.withColumn(BATCH, F.lit(str(series)))
        # An instant, whatever the time zones of this process and of the session.
        begun = time.time_ns() // 1000
        run_ts = F.timestamp_micros(F.lit(begun))
        scored = scored.withColumn("scored_at", run_ts)
        write_output(scored, out_path, cfg.predictions_mode, PREDICTION_LOG, (BATCH,))
        # Files of earlier runs stay closed; the margin allows for a storage clock that is behind.
        since = datetime.fromtimestamp(begun / 1e6, timezone.utc) - CLOCK_MARGIN
        back = read_table(spark, out_path, PREDICTION_LOG, since).where(F.col("scored_at") == run_ts)
        if series is not None:
            back = back.where(F.col(BATCH) == str(series))  # only this batch's folder is read
        return back.select(KEY, PRED, BATCH, VERSION)
    write_output(scored.select(KEY, PRED), out_path, cfg.predictions_mode, STAGING_PREDICTIONS)
    return read_table(spark, out_path, STAGING_PREDICTIONS)


def r2_record(pairs: DataFrame, label: str = LABEL, pred: str = PRED, now: datetime | None = None) -> DataFrame:
    """One monitoring row (r2, ts) over all pairs, failing on any missing label.

    The metric row is computed first, so a failure writes nothing.
    """
    y = F.col(label)
    agg = pairs.agg(
        *error_aggs(label, pred, F.lit(True)),
        F.count(F.when(~is_valid(y), F.lit(1))).alias("__bad"),
        F.count(F.lit(1)).alias("__rows"),
    )
    row = agg.select(finish_errors()["r2"].alias("r2"), "__bad", "__rows").first()
    if row["__rows"] == 0:
        raise ValueError("no predictions to monitor")
    if row["__bad"]:
        raise ValueError(f"{row['__bad']} predictions have no label")
    spark = pairs.sparkSession
    return spark.createDataFrame([(row["r2"],)], "r2 double").select("r2", stamp_time(now).alias("ts"))


def monitor_prod(log: DataFrame, batches: DataFrame, series: str, out_path: str, now: datetime | None = None) -> DataFrame:
    """R² of the kept production predictions of one batch, stored with a local time."""
    kept = kept_predictions(log.where(F.col(BATCH) == F.lit(series))).drop("n")
    labels = batches.where(F.col(BATCH) == F.lit(series)).select(KEY, LABEL)
    record = r2_record(kept.join(labels, KEY, "left"), now=now)
    write_output(record, out_path, env_config("prod").monitoring_mode, MONITORING)
    return read_table(log.sparkSession, out_path, MONITORING)


def monitor_staging(predictions: DataFrame, validation: DataFrame, out_path: str, now: datetime | None = None) -> DataFrame:
    """R² of every staging prediction against the validation labels, stored with a local time."""
    pairs = predictions.select(KEY, PRED).join(validation.select(KEY, LABEL), KEY, "left")
    record = r2_record(pairs, now=now)
    write_output(record, out_path, env_config("staging").monitoring_mode, MONITORING)
    return read_table(predictions.sparkSession, out_path, MONITORING)


def log_run_job(
    spark: SparkSession,
    store: RegistryStore,
    run_id: str,
    experiment: str,
    params: ForestParams | dict,
    mae: float,
    mse: float,
    r2: float,
) -> DataFrame:
    """Append one finished run with its settings and holdout errors; returns it as stored.

    loss is logged as -r2.  A run id already in the table fails before
    anything is written.
    """
    metrics = {"mae": mae, "mse": mse, "r2": r2, "loss": -r2 if r2 is not None else None}
    row = runs_ops.run_row(spark, run_id, experiment, params, metrics)
    back = runs_ops.append_runs(store.runs_path, row)
    return back.select(
        "run_id",
        "experiment",
        F.col("params.max_depth").alias("max_depth"),
        F.col("params.n_estimators").alias("n_estimators"),
        F.col("params.max_features").alias("max_features"),
        F.col("metrics.mae").alias("mae"),
        F.col("metrics.mse").alias("mse"),
        F.col("metrics.r2").alias("r2"),
        F.col("metrics.loss").alias("loss"),
        "status",
    )


def monitor_job(
    spark: SparkSession,
    env: str,
    predictions: DataFrame,
    labels: DataFrame,
    out_path: str,
    series: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Record the R² of stored predictions as the env prescribes.

    prod: the prediction log rows of batch ``series``, repeats removed, against
    that batch's labels.  staging: every staging prediction against the
    validation table.  Either way a prediction without a label fails the job
    before anything is written.
    """
    cfg = env_config(env)
    if cfg.name == "prod":
        if series is None:
            raise ValueError("prod monitoring needs a batch id")
        return monitor_prod(predictions, labels, series, out_path, now)
    return monitor_staging(predictions, labels, out_path, now)


def score_and_monitor_job(
    spark: SparkSession, store: RegistryStore, env: str, rows: DataFrame, root: str, series: str, name: str = MODEL_NAME, now: datetime | None = None
) -> DataFrame:
    """Score an env's labelled rows, then measure what its predictions table under ``root`` holds.

    Returns one row: the model's version, the rows scored now, stored in all
    and measured, and the stored monitoring record.  A missing label fails
    the job before a record is written.
    """
    cfg = env_config(env)
    path = f"{root}/{cfg.predictions_table}"
    version = registry.resolve_version(store.events(spark), name, stage=STAGE_PRODUCTION).select("version")
    scored = score_job(spark, store, rows, path, env, series if cfg.tag_batch else None, name).count()
    held = read_table(spark, path, PREDICTION_LOG if cfg.tag_batch else STAGING_PREDICTIONS)
    record = monitor_job(spark, env, held, rows, f"{root}/{cfg.monitoring_table}", series, now)
    kept = kept_predictions(held.where(F.col(BATCH) == series)) if cfg.tag_batch else held
    counts = {"n_scored": scored, "n_stored": held.count(), "n_kept": kept.count()}
    return record.select(
        F.lit(env).alias("env"), F.lit(version.first()["version"]).alias("model_version"), *(F.lit(n).cast("long").alias(c) for c, n in counts.items()), "r2", "ts"
    )


def score_missing_job(spark: SparkSession, store: RegistryStore, batches: DataFrame, log_path: str, name: str = MODEL_NAME) -> DataFrame:
    """Score the batch rows that the log lacks for the production version, and append them to it."""
    version, _ = production_model(spark, store, name)
    done = read_table(spark, log_path, PREDICTION_LOG).where(F.col(VERSION) == version).select(F.col(KEY).alias("k"), F.col(BATCH).alias("b"))
    missing = batches.join(done, F.col(KEY).eqNullSafe(F.col("k")) & F.col(BATCH).eqNullSafe(F.col("b")), "left_anti")
    return score_job(spark, store, missing, log_path, "prod", name=name).select(KEY, BATCH, VERSION, PRED)


def train_on_table_job(
    spark: SparkSession, table: DataFrame, series: str, store: RegistryStore, root: str, name: str = MODEL_NAME, params: ForestParams = ForestParams()
) -> DataFrame:
    """Split, train and register on whatever feature columns ``table`` has, then score all its rows.

    The split tables and predictions are written under ``root``.  Returns each
    feature of the stored model with its type and importance.
    """
    training, _ = prepare_job(table, series, f"{root}/training", f"{root}/validation")
    result, _, _ = train_job(spark, training, store, name, params)
    run = result.first()
    model = load_model(store.runs(spark), run["run_id"])
    score_rows(model, table, run["version"]).write.parquet(f"{root}/predictions")
    rows = [(f, table.schema[f].dataType.simpleString(), share) for f, share in forest.importances(model)]
    return spark.createDataFrame(rows, "feature string, data_type string, importance double")


def roll_back_job(spark: SparkSession, store: RegistryStore, log: DataFrame, batches: DataFrame, name: str = MODEL_NAME) -> DataFrame:
    """Restore the previous production version if it predicted the rows that both have scored better.

    Both events of a roll-back are appended in one write.  Without a current
    and a previous production version the job fails and writes nothing.
    """
    events = registry.distinct_events(store.events(spark)).where(F.col("name") == name)
    in_production = F.col("stage") == STAGE_PRODUCTION
    now = registry.current_stages(events).where(in_production).orderBy(F.col("last_seq").desc()).first()
    if now is None:
        raise LookupError(f"model {name!r} has no version in production")
    current = now["version"]
    before = events.where(in_production & (F.col("seq") < now["last_seq"]) & (F.col("version") != current)).orderBy(F.col("seq").desc()).first()
    if before is None:
        raise LookupError(f"model {name!r} has no previous production version")
    previous = before["version"]
    mean_of = lambda v: F.avg(F.when(F.col(VERSION) == v, F.col(PRED)))
    scored = log.where(F.col(VERSION).isin(current, previous)).repartition(KEY, BATCH).select(KEY, BATCH, VERSION, PRED).distinct()
    both = scored.groupBy(KEY, BATCH).agg(mean_of(current).alias("now"), mean_of(previous).alias("then")).where("now is not null and then is not null")
    pairs = both.join(batches.where(is_valid(F.col(LABEL))).select(KEY, BATCH, LABEL), [KEY, BATCH])
    errors = pairs.agg(*error_aggs(LABEL, "now", prefix="now_"), *error_aggs(LABEL, "then", prefix="then_"))
    row = errors.select(F.col("now_n").alias("n"), finish_errors("now_")["r2"].alias("now"), finish_errors("then_")["r2"].alias("then")).first()
    worse = None not in (row["now"], row["then"]) and row["then"] > row["now"]  # never true for NaN
    if worse:
        last = events.agg(F.max("seq")).first()[0]
        changes = [(name, last + 1, previous, STAGE_PRODUCTION, before["run_id"]), (name, last + 2, current, STAGE_ARCHIVED, now["run_id"])]
        store.append_new_events(spark.createDataFrame(changes, "name string, seq long, version int, stage string, run_id string"))
    return spark.createDataFrame(
        [(current, previous, row["n"], row["now"], row["then"], worse)],
        "current int, previous int, n_common long, current_r2 double, previous_r2 double, roll_back boolean",
    )
