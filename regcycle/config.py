"""Names, roles and settings shared by the jobs.

The constants here are the defaults of the lifecycle: which columns are the
key, batch id, label and features, the forest settings, and where each env
writes its outputs.  Every job takes them as arguments so another dataset or
deployment can override them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

KEY = "row_id"
BATCH = "series"
LABEL = "med_house_val"
PRED = "pred"
VERSION = "model_version"

# The eight features of the housing layout, in table order.
FEATURES = (
    "med_inc",
    "house_age",
    "ave_rooms",
    "ave_bedrms",
    "population",
    "ave_occup",
    "latitude",
    "longitude",
)

# Top-coded values: the label is censored at 5.00001 and median income at 15.0001.
LABEL_CAP = 5.00001
INCOME_CAP = 15.0001

MODEL_NAME = "housing"
LOCAL_TZ = "Asia/Taipei"
DEFAULT_SEED = 24
DEFAULT_BOUNDS = (6000, 12000)

# Registry stage names; 'None' is a string, never NULL.
STAGE_NONE = "None"
STAGE_STAGING = "Staging"
STAGE_PRODUCTION = "Production"
STAGE_ARCHIVED = "Archived"


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings, named after what they control.

    The defaults are the project's production settings: 700 bagged trees of
    depth at most 9, 4 features tried per split, leaves of at least one row,
    variance impurity and a fixed seed so retraining on the same rows and
    partitioning gives the same forest.
    """

    num_trees: int = 700
    max_depth: int = 9
    features_per_split: int = 4
    bootstrap: bool = True
    min_rows_per_leaf: int = 1
    min_info_gain: float = 0.0
    max_bins: int = 32
    seed: int = DEFAULT_SEED
    # Trees are dealt to this many tasks, which does not change them.
    parallel_fits: int = 24

    def as_logged(self) -> dict:
        """The settings as recorded in the runs table."""
        return {
            "bootstrap": self.bootstrap,
            "criterion": "squared_error",
            "max_depth": self.max_depth,
            "max_features": self.features_per_split,
            "min_samples_leaf": self.min_rows_per_leaf,
            "min_samples_split": 2,
            "n_estimators": self.num_trees,
            "random_state": self.seed,
        }


@dataclass(frozen=True)
class EnvConfig:
    """Where an env writes scoring and monitoring output, and how.

    prod appends predictions (the log keeps every run, tagged with the batch
    id); staging overwrites them with one run over the validation table.
    """

    name: str
    predictions_table: str
    predictions_mode: str
    monitoring_table: str
    monitoring_mode: str
    tag_batch: bool
    extra: dict = field(default_factory=dict)


ENVS = {
    "staging": EnvConfig(
        name="staging",
        predictions_table="staging_predictions",
        predictions_mode="overwrite",
        monitoring_table="staging_monitoring",
        monitoring_mode="overwrite",
        tag_batch=False,
    ),
    "prod": EnvConfig(
        name="prod",
        predictions_table="prod_predictions",
        predictions_mode="append",
        monitoring_table="prod_monitoring",
        monitoring_mode="overwrite",
        tag_batch=True,
    ),
}


def env_config(env: str) -> EnvConfig:
    """The settings of env 'prod' or 'staging'; any other name fails."""
    try:
        return ENVS[env]
    except KeyError:
        raise ValueError(f"unknown env {env!r}; expected one of {sorted(ENVS)}") from None
