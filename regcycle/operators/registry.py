"""The model registry as an append-only event log.

Parquet tables cannot be updated in place, so a version's stage is never
stored as mutable state: every registration and stage change is a new event
row ``(name, seq, version, stage, run_id, ts)``, and a version's current
stage is the stage of its event with the highest ``seq``.  Repeated event
rows (equal in name and seq) are copies and count once.

All operators work on every model name at once; windows are partitioned by
name (and version), never global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import STAGE_ARCHIVED, STAGE_NONE, STAGE_PRODUCTION
from regcycle.functions.metrics import is_valid

EVENT_COLS = ("name", "seq", "version", "stage", "run_id", "ts")


def distinct_events(events: DataFrame) -> DataFrame:
    """One row per (name, seq); repeated copies collapse."""
    return events.dropDuplicates(["name", "seq"])


def current_stages(events: DataFrame) -> DataFrame:
    """Current stage of every (name, version), from its highest-seq event.

    Columns: name, version, stage, stage_ts, run_id, n_events, first_seq,
    first_ts, first_stage, first_run_id, last_seq.
    """
    ev = distinct_events(events)
    last = F.max_by(F.struct("stage", "ts", "run_id", "seq"), F.col("seq"))
    first = F.min_by(F.struct("stage", "ts", "run_id", "seq"), F.col("seq"))
    agg = ev.groupBy("name", "version").agg(last.alias("l"), first.alias("f"), F.count(F.lit(1)).alias("n_events"))
    return agg.select(
        "name",
        "version",
        F.col("l.stage").alias("stage"),
        F.col("l.ts").alias("stage_ts"),
        F.col("l.run_id").alias("run_id"),
        "n_events",
        F.col("l.seq").alias("last_seq"),
        F.col("f.seq").alias("first_seq"),
        F.col("f.ts").alias("first_ts"),
        F.col("f.stage").alias("first_stage"),
        F.col("f.run_id").alias("first_run_id"),
    )


def current_stage_per_version(events: DataFrame) -> DataFrame:
    """Snapshot of the registry: stage, its time and run of every version."""
    return current_stages(events).select("name", "version", "stage", "stage_ts", "run_id", "n_events")


def latest_candidates(events: DataFrame) -> DataFrame:
    """Per name, the highest version whose current stage is 'None'."""
    cur = current_stages(events).where(F.col("stage") == F.lit(STAGE_NONE))
    best = cur.groupBy("name").agg(F.max_by(F.struct("version", "run_id", "first_ts"), F.col("version")).alias("c"))
    return best.select("name", F.col("c.version").alias("version"), F.col("c.run_id").alias("run_id"), F.col("c.first_ts").alias("registered_at"))


def production_versions(events: DataFrame) -> DataFrame:
    """Versions whose current stage is 'Production', with the time they got it."""
    cur = current_stages(events).where(F.col("stage") == F.lit(STAGE_PRODUCTION))
    return cur.select("name", "version", "run_id", F.col("stage_ts").alias("since"))


def next_numbers(events: DataFrame) -> DataFrame:
    """Per name, the highest version and seq so far."""
    return events.groupBy("name").agg(F.max("version").alias("max_version"), F.max("seq").alias("max_seq"))


def register_versions(events: DataFrame, new_runs: DataFrame, order_col: str = "pos") -> DataFrame:
    """Events registering new runs' models as the next versions, in stage 'None'.

    ``new_runs`` has (name, run_id, ``order_col``); within a name the runs take
    consecutive versions and seqs after the name's current maxima, in
    ``order_col`` order.  Names are matched exactly.
    """
    rank = F.row_number().over(Window.partitionBy("name").orderBy(F.col(order_col), F.col("run_id")))
    ranked = new_runs.withColumn("__rank", rank)
    joined = ranked.join(next_numbers(events), "name", "left")
    return joined.select(
        "name",
        (F.coalesce(F.col("max_seq"), F.lit(0)) + F.col("__rank")).cast("long").alias("seq"),
        (F.coalesce(F.col("max_version"), F.lit(0)) + F.col("__rank")).cast("int").alias("version"),
        F.lit(STAGE_NONE).alias("stage"),
        "run_id",
    )


def transition_events(events: DataFrame, decisions: DataFrame) -> DataFrame:
    """Stage-change events for promotion decisions.

    ``decisions`` has (name, candidate, promote).  A promotion sets the
    candidate to 'Production' at seq m + 1 and archives every other version
    now in production at m + 2, m + 3, ... in ascending version order; a
    rejection archives the candidate at m + 1.  m is the name's highest seq.
    """
    cur = current_stages(events)
    runs = cur.select("name", "version", "run_id")
    prod = cur.where(F.col("stage") == F.lit(STAGE_PRODUCTION)).select("name", F.col("version").alias("incumbent"))
    maxes = next_numbers(events).select("name", "max_seq")
    d = decisions.join(maxes, "name", "left").withColumn("m", F.coalesce(F.col("max_seq"), F.lit(0)))
    head = d.select(
        "name",
        (F.col("m") + 1).cast("long").alias("seq"),
        F.col("candidate").cast("int").alias("version"),
        F.when(F.col("promote"), F.lit(STAGE_PRODUCTION)).otherwise(F.lit(STAGE_ARCHIVED)).alias("stage"),
    )
    archived = (
        d.where(F.col("promote"))
        .join(prod, "name")
        .where(F.col("incumbent") != F.col("candidate"))
        .withColumn("__i", F.row_number().over(Window.partitionBy("name").orderBy("incumbent")))
        .select(
            "name",
            (F.col("m") + 1 + F.col("__i")).cast("long").alias("seq"),
            F.col("incumbent").cast("int").alias("version"),
            F.lit(STAGE_ARCHIVED).alias("stage"),
        )
    )
    out = head.unionByName(archived)
    return out.join(runs, ["name", "version"], "left")


def production_timeline(events: DataFrame) -> DataFrame:
    """Periods in which each version served as production.

    A period starts at an event setting a version to 'Production' and ends at
    the next event of that version setting another stage (open if none).
    """
    ev = distinct_events(events)
    w = Window.partitionBy("name", "version").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("stage") != F.lit(STAGE_PRODUCTION), F.struct("seq", "ts"))).over(w)
    return (
        ev.withColumn("__end", nxt)
        .where(F.col("stage") == F.lit(STAGE_PRODUCTION))
        .select("name", "version", F.col("seq").alias("from_seq"), F.col("ts").alias("from_ts"), F.col("__end.ts").alias("to_ts"))
    )


def registry_integrity_check(events: DataFrame) -> DataFrame:
    """Per name: repeats, conflicting seqs, gaps, unregistered versions, production count."""
    whole = events.groupBy(*EVENT_COLS).agg(F.count(F.lit(1)).alias("c"))
    per_seq = whole.groupBy("name", "seq").agg(F.count(F.lit(1)).alias("variants"), F.sum("c").alias("rows"))
    seq_stats = per_seq.groupBy("name").agg(
        F.sum("rows").alias("n_rows"),
        F.count(F.lit(1)).alias("n_events"),
        F.sum("variants").alias("n_distinct_rows"),
        F.count(F.when(F.col("variants") > 1, F.lit(1))).alias("n_conflicts"),
        F.max("seq").alias("max_seq"),
    )
    # Version stages over one row per (name, seq); conflicting copies resolve
    # to the smallest stage so the result is deterministic.
    ev = whole.groupBy("name", "seq").agg(F.min(F.struct("stage", "version")).alias("e")).select("name", "seq", "e.stage", "e.version")
    versions = ev.groupBy("name", "version").agg(
        F.min_by("stage", "seq").alias("first_stage"), F.max_by("stage", "seq").alias("last_stage")
    )
    ver_stats = versions.groupBy("name").agg(
        F.count(F.lit(1)).alias("n_versions"),
        F.count(F.when(F.col("first_stage") != F.lit(STAGE_NONE), F.lit(1))).alias("n_unregistered"),
        F.count(F.when(F.col("last_stage") == F.lit(STAGE_PRODUCTION), F.lit(1))).alias("n_production"),
    )
    out = seq_stats.join(ver_stats, "name", "left")
    return out.select(
        "name",
        "n_rows",
        "n_events",
        (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_repeated"),
        "n_conflicts",
        (F.col("max_seq") - F.col("n_events")).alias("seq_gaps"),
        "n_versions",
        "n_unregistered",
        "n_production",
        (
            (F.col("n_conflicts") == 0)
            & (F.col("max_seq") - F.col("n_events") == 0)
            & (F.col("n_unregistered") == 0)
            & (F.col("n_production") <= 1)
        ).alias("ok"),
    )


def replay_promotions(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Replay champion/challenger on each version's logged holdout R².

    Versions of a name are taken in ascending order; the first is promoted,
    later ones only when their score beats the champion's (NULL or NaN on
    either side: not promoted).  Because a promotion needs a strictly higher
    score, the champion's score before a version is the running maximum of
    the valid scores before it -- unless the first version's score is
    invalid, in which case nothing after it is ever promoted.  That makes
    the replay a pair of running aggregates over a window per name.
    """
    cur = current_stages(events)
    scores = runs.select("run_id", F.col("metrics.r2").alias("score"))
    v = cur.join(scores, cur["first_run_id"] == scores["run_id"], "left").select(
        "name", "version", "score", F.col("stage").alias("actual_stage")
    )
    valid = is_valid(F.col("score"))
    w_all = Window.partitionBy("name").orderBy("version")
    w_before = w_all.rowsBetween(Window.unboundedPreceding, -1)
    first_valid = F.first(valid).over(w_all.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    best_before = F.max(F.when(valid, F.col("score"))).over(w_before)
    is_first = F.row_number().over(w_all) == 1
    promoted = F.when(is_first, F.lit(True)).otherwise(
        F.coalesce(first_valid & valid & (F.col("score") > best_before), F.lit(False))
    )
    out = v.withColumn("promoted", promoted)
    champ = F.max(F.when(F.col("promoted"), F.col("version"))).over(w_all.rowsBetween(Window.unboundedPreceding, 0))
    return out.withColumn("champion_after", champ.cast("int")).select("name", "version", "score", "promoted", "champion_after", "actual_stage")


def production_model_params(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Settings and logged errors of every version now in production."""
    prod = production_versions(events)
    r = runs.select(
        "run_id",
        "experiment",
        F.col("params.criterion").alias("criterion"),
        F.col("params.max_depth").alias("max_depth"),
        F.col("params.max_features").alias("max_features"),
        F.col("params.n_estimators").alias("n_estimators"),
        F.col("metrics.r2").alias("r2"),
        F.col("metrics.mae").alias("mae"),
        F.col("metrics.loss").alias("loss"),
    )
    return prod.join(r, "run_id", "left").select(
        "name", "version", "run_id", "experiment", "criterion", "max_depth", "max_features", "n_estimators", "r2", "mae", "loss", "since"
    )


def resolve_version(events: DataFrame, name: str, version: int | None = None, stage: str | None = None) -> DataFrame:
    """The version of ``name`` given by number or by current stage.

    A stage resolves to the version now in it, the highest one for 'None'.
    Returns at most one row (name, version, run_id).
    """
    cur = current_stages(events).where(F.col("name") == F.lit(name))
    if version is not None:
        cur = cur.where(F.col("version") == F.lit(int(version)))
    elif stage is not None:
        cur = cur.where(F.col("stage") == F.lit(stage))
    else:
        raise ValueError("give a version number or a stage")
    return cur.orderBy(F.col("version").desc()).limit(1).select("name", "version", "run_id")


def pending_runs(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Finished runs that have a stored model but no registered version yet.

    Each run's model name is the name other runs of its experiment were
    registered under; ``pos`` orders the runs by start time.
    """
    ev = distinct_events(events)
    names = (
        ev.select("name", "run_id")
        .join(runs.select("run_id", "experiment"), "run_id")
        .groupBy("experiment")
        .agg(F.min("name").alias("name"))
    )
    done = runs.where((F.col("status") == "FINISHED") & F.col("model_path").isNotNull())
    fresh = done.join(ev.select("run_id").distinct(), "run_id", "left_anti")
    return fresh.join(names, "experiment").select(
        "name", "run_id", F.unix_micros(F.col("started_at")).alias("pos")
    )


def decisions_from_logged_r2(events: DataFrame, runs: DataFrame) -> DataFrame:
    """Promotion decisions for each name's pending candidate by logged holdout R².

    promote is true without a production version, or when the candidate's
    logged R² beats production's; NULL or NaN on either side gives false.
    """
    cand = latest_candidates(events).select("name", F.col("version").alias("candidate"), F.col("run_id").alias("c_run"))
    prod = production_versions(events).groupBy("name").agg(F.max_by("run_id", "version").alias("p_run"))
    r2 = runs.select("run_id", F.col("metrics.r2").alias("r2"))
    d = cand.join(prod, "name", "left")
    d = d.join(r2.withColumnRenamed("run_id", "c_run").withColumnRenamed("r2", "c_r2"), "c_run", "left")
    d = d.join(r2.withColumnRenamed("run_id", "p_run").withColumnRenamed("r2", "p_r2"), "p_run", "left")
    both_valid = is_valid(F.col("c_r2")) & is_valid(F.col("p_r2"))
    promote = F.when(F.col("p_run").isNull(), F.lit(True)).otherwise(
        F.coalesce(both_valid & (F.col("c_r2") > F.col("p_r2")), F.lit(False))
    )
    return d.select("name", "candidate", promote.alias("promote"))


def events_frame(spark: SparkSession, rows: Sequence[tuple]) -> DataFrame:
    """Build event rows (name, seq, version, stage, run_id, ts) from tuples."""
    schema = T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("seq", T.LongType()),
            T.StructField("version", T.IntegerType()),
            T.StructField("stage", T.StringType()),
            T.StructField("run_id", T.StringType()),
            T.StructField("ts", T.TimestampType()),
        ]
    )
    return spark.createDataFrame(list(rows), schema)


def production_periods(events: DataFrame) -> DataFrame:
    """(name, version, from_seq, to_seq) of every period in production; to_seq NULL if open."""
    ev = distinct_events(events)
    w = Window.partitionBy("name", "version").orderBy("seq").rowsBetween(1, Window.unboundedFollowing)
    nxt = F.min(F.when(F.col("stage") != F.lit(STAGE_PRODUCTION), F.col("seq"))).over(w)
    return ev.withColumn("to_seq", nxt).where(F.col("stage") == F.lit(STAGE_PRODUCTION)).select(
        "name", "version", F.col("seq").alias("from_seq"), "to_seq"
    )


def promotion_alerts(events: DataFrame) -> DataFrame:
    """One row per distinct 'Production' event with the version it replaced.

    ``replaced`` is the highest other version that was in production just
    before the event in seq order (NULL if none).  Events of a name are
    matched with that name's production periods, so the work is per name.
    """
    ev = distinct_events(events)
    prod = ev.where(F.col("stage") == F.lit(STAGE_PRODUCTION)).select("name", "seq", "version", "ts")
    periods = production_periods(events).select(
        "name", F.col("version").alias("p_version"), "from_seq", "to_seq"
    )
    cond = (
        (prod["name"] == periods["name"])
        & (periods["p_version"] != prod["version"])
        & (periods["from_seq"] < prod["seq"])
        & (periods["to_seq"].isNull() | (periods["to_seq"] > prod["seq"]))
    )
    joined = prod.join(periods, cond, "left")
    return joined.groupBy(prod["name"], prod["seq"], prod["version"], prod["ts"]).agg(
        F.max("p_version").cast("int").alias("replaced")
    ).select("name", "seq", "version", "ts", "replaced")
