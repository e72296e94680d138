"""Registry and runs-table reports, each a function of ``(spark, data_dir)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from regcycle.operators import registry
from regcycle.session import fresh_path
from regcycle.sources.registry_store import RegistryStore
from regcycle.sources.tables import load


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "model_events")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "training_runs")


def current_stage_per_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current stage of every model version."""
    return registry.current_stage_per_version(_events(spark, data_dir))


def latest_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest version still in stage 'None', per model name."""
    return registry.latest_candidates(_events(spark, data_dir))


def production_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Versions now in production, per model name."""
    return registry.production_versions(_events(spark, data_dir))


def production_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Periods each version served as production."""
    return registry.production_timeline(_events(spark, data_dir))


def registry_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeats, gaps, missing registrations and double production, per name."""
    return registry.registry_integrity_check(_events(spark, data_dir))


def replay_promotions_on_logged_r2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which versions the promotion rule would have promoted on logged R²."""
    return registry.replay_promotions(_events(spark, data_dir), _runs(spark, data_dir))


def production_model_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings and logged errors of each production model."""
    return registry.production_model_params(_events(spark, data_dir), _runs(spark, data_dir))


def new_store(spark: SparkSession, data_dir: str) -> RegistryStore:
    """A fresh registry store seeded with the given runs and events."""
    return RegistryStore.create(fresh_path(spark, "registry"), _runs(spark, data_dir), _events(spark, data_dir))


def register_versions(spark: SparkSession, data_dir: str, models: Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Register new runs' models, given as (name, run_id), as the next versions of their names.

    Within a name the list's order counts.  Without a list, every finished run
    that has a stored model but no version yet is registered, in start order.
    The events are appended to a copy of the event log in one write and
    returned as read back.
    """
    store = new_store(spark, data_dir)
    events = store.events(spark)
    if models is None:
        new = registry.pending_runs(events, store.runs(spark))
    else:
        new = spark.createDataFrame([(*m, i) for i, m in enumerate(models)], "name string, run_id string, pos long")
    added = store.append_new_events(registry.register_versions(events, new))
    return added.select("name", "seq", "version", "stage", "run_id")


def transition_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide every pending candidate on logged R² and record the stage changes.

    The events of all decisions are appended in one write and returned as read back.
    """
    store = new_store(spark, data_dir)
    events, run_table = store.events(spark), store.runs(spark)
    decisions = registry.decisions_from_logged_r2(events, run_table)
    added = store.append_new_events(registry.transition_events(events, decisions))
    return added.select("name", "seq", "version", "stage")
