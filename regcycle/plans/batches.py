"""Keying, shuffling, cutting and storing batches, as ``(spark, data_dir)`` jobs.

The seed job turns delivered rows into numbered batches; the prepare job
splits one batch into training and validation tables.  Both are repeatable:
every random choice hashes the seed with the row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import BATCH, DEFAULT_BOUNDS, DEFAULT_SEED, FEATURES, KEY, LABEL, env_config
from regcycle.functions import columns
from regcycle.operators import labels, sampling
from regcycle.schemas import HOUSING_BATCHES, HOUSING_SOURCE, PREDICTIONS
from regcycle.session import fresh_path
from regcycle.sources import deliveries
from regcycle.sources.tables import load, read_table, replace_table, scan_batch, table_path, write_batches, write_output

LABELLED_COLS = [KEY, *FEATURES, LABEL]


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "housing_batches")


# -- seeding ---------------------------------------------------------------


def seed(source: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS, seed: int = DEFAULT_SEED) -> DataFrame:
    """Delivered rows to keyed, shuffled, numbered batches.

    One row per block (its latest delivery), keyed by ``row_id = block_id``,
    placed by a seeded hash of the key and cut at ``bounds``.
    """
    current = deliveries.latest_delivery_per_block(source).withColumnRenamed("block_id", KEY)
    keys = source.select(F.col("block_id").alias(KEY)).distinct()
    return sampling.cut_batches(current.select(*LABELLED_COLS), keys, bounds, KEY, seed)


def seed_job(spark: SparkSession, source_path: str, batches_path: str, bounds: Sequence[int] = DEFAULT_BOUNDS, seed_value: int = DEFAULT_SEED) -> DataFrame:
    """Read the source with its declared schema, write the batch table, read it back."""
    source = read_table(spark, source_path, HOUSING_SOURCE)
    write_batches(seed(source, bounds, seed_value), batches_path)
    return read_table(spark, batches_path, HOUSING_BATCHES)


def seed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batches seeded from the delivered rows, stored partitioned by batch id."""
    return seed_job(spark, table_path(data_dir, "housing_source"), fresh_path(spark, "batches"))


def shuffle_positions(spark: SparkSession, data_dir: str, seed_value: int = DEFAULT_SEED) -> DataFrame:
    """Seeded permutation of all batch rows, kept as ``pos``."""
    return sampling.shuffle_positions(_batches(spark, data_dir).select(KEY, BATCH), KEY, seed_value)


def slice_batches(spark: SparkSession, data_dir: str, bounds: Sequence[int] = DEFAULT_BOUNDS) -> DataFrame:
    """Rows cut into batches by the rank of their key."""
    positioned, _ = sampling.global_positions(_batches(spark, data_dir).select(KEY), [F.col(KEY)], "pos")
    return sampling.slice_batches(positioned, bounds, "pos", "batch").select(KEY, "pos", "batch")


def assign_row_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based positions of delivered rows in delivery order."""
    source = load(spark, data_dir, "housing_source")
    order = [F.col("delivered_at"), F.col("source_file"), F.col("block_id")]
    positioned, _ = sampling.global_positions(source, order, "pos")
    return positioned.select("pos", *HOUSING_SOURCE.fieldNames())


# -- splits ------------------------------------------------------------------


def split_batch(batches: DataFrame, series: str, seed_value: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(training, validation) rows of one batch, about 80/20 by key hash."""
    rows = scan_batch(batches, series)
    training, validation = sampling.split_frames(rows, KEY, (0.8, 0.2), seed_value)
    return training, validation


def prepare_job(batches: DataFrame, series: str, training_path: str, validation_path: str, seed_value: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """Write the training and validation tables of one batch with all its columns, replacing both."""
    spark = batches.sparkSession
    training, validation = split_batch(batches, series, seed_value)
    training, validation = training.drop(BATCH), validation.drop(BATCH)
    replace_table(training, training_path)
    replace_table(validation, validation_path)
    return read_table(spark, training_path, training.schema), read_table(spark, validation_path, training.schema)


def prepare_split_tables(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Training and validation tables of a batch, read back and tagged by split."""
    training, validation = prepare_job(
        _batches(spark, data_dir), series, fresh_path(spark, "training"), fresh_path(spark, "validation")
    )
    return training.withColumn("split", F.lit("training")).unionByName(validation.withColumn("split", F.lit("validation")))


def random_split_by_key(spark: SparkSession, data_dir: str, weights: Sequence[float] = (0.8, 0.2), seed_value: int = DEFAULT_SEED) -> DataFrame:
    """Every row tagged with the index of its part."""
    return sampling.random_split(_batches(spark, data_dir).select(KEY, BATCH), KEY, weights, seed_value)


def holdout_split_exact(spark: SparkSession, data_dir: str, series: str = "1", test_size: float = 0.2, seed_value: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ceil(test_size * n) rows of a batch flagged as holdout."""
    rows = scan_batch(_batches(spark, data_dir), series).select(KEY)
    return sampling.holdout_flags(rows, KEY, test_size, seed_value)


def rows_for_env(spark: SparkSession, data_dir: str, env: str = "prod", series: str = "1") -> DataFrame:
    """Rows a scoring or monitoring run uses: the batch in prod, validation in staging."""
    cfg = env_config(env)
    batches = _batches(spark, data_dir)
    if cfg.name == "prod":
        return scan_batch(batches, series).select(*LABELLED_COLS)
    _, validation = split_batch(batches, series)
    return validation.select(*LABELLED_COLS)


# -- columns ------------------------------------------------------------------


def features_and_label(spark: SparkSession, data_dir: str, series: str = "1", with_label: bool = True) -> DataFrame:
    """The eight features, then the label, of one batch."""
    return columns.features_and_label(scan_batch(_batches(spark, data_dir), series), FEATURES, LABEL, with_label)


def batch_labels(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Key and label of one batch."""
    return columns.select_labels(scan_batch(_batches(spark, data_dir), series))


def tag_batch_series(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """Keys of one batch tagged with the batch id as given."""
    return columns.tag_batch(scan_batch(_batches(spark, data_dir), series).select(KEY), series)


def numeric_feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature columns with their types and whether the scaler applies."""
    info = columns.numeric_feature_columns(spark.read.parquet(f"{data_dir}/housing_batches.parquet"))
    schema = T.StructType(
        [
            T.StructField("column", T.StringType()),
            T.StructField("data_type", T.StringType()),
            T.StructField("scaled", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(info, schema)


def attach_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and target aligned on the key, keeping keys missing either side."""
    batches = _batches(spark, data_dir)
    feats = batches.select(KEY, *FEATURES)
    target = batches.select(KEY, LABEL).where(F.col(LABEL).isNotNull())
    return feats.join(target, KEY, "full").select(KEY, *FEATURES, LABEL)


# -- storage ------------------------------------------------------------------


def write_batches_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table stored with one folder per batch, read back."""
    path = fresh_path(spark, "batches")
    write_batches(_batches(spark, data_dir), path)
    return read_table(spark, path, HOUSING_BATCHES).select(*HOUSING_BATCHES.fieldNames())


def apply_label_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch table with late and corrected labels, stored by batch; returns each row with what changed."""
    changes = fresh_path(spark, "label_changes")
    labels.apply_deliveries(_batches(spark, data_dir), load(spark, data_dir, "label_deliveries")).write.parquet(changes)
    applied = spark.read.parquet(changes)
    write_batches(applied.drop("status"), fresh_path(spark, "batches"))
    return applied


def replace_table_schema(spark: SparkSession, data_dir: str, series: str = "1") -> DataFrame:
    """A table overwritten with rows of a different schema, read back."""
    path = fresh_path(spark, "replaced")
    batches = _batches(spark, data_dir)
    replace_table(batches, path)
    replace_table(scan_batch(batches, series).select(KEY, "med_inc", LABEL), path)
    return spark.read.parquet(path)


def write_env_output(spark: SparkSession, data_dir: str, env: str = "prod", series: str = "1") -> DataFrame:
    """Predictions written twice in the env's mode, read back."""
    cfg = env_config(env)
    rows = scan_batch(load(spark, data_dir, "prediction_log"), series).select(KEY, "pred", BATCH)
    path = fresh_path(spark, cfg.predictions_table)
    for _ in range(2):
        write_output(rows, path, cfg.predictions_mode, PREDICTIONS)
    return read_table(spark, path, PREDICTIONS)
