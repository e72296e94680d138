"""Jobs and reports over delivered labelled files, as ``(spark, data_dir)`` functions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.schemas import HOUSING_SOURCE
from regcycle.session import fresh_path
from regcycle.sources import deliveries
from regcycle.sources.tables import load, table_path


def _source(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "housing_source")


def ingest_labelled(
    spark: SparkSession,
    source_path: str,
    out_root: str,
    file_format: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Read delivered files with the declared schema and split them by validity.

    Any Spark file format works (Parquet, CSV with a header, JSON, ...); the
    schema is always declared, never inferred.  One pass validates every row
    and writes it to one of two tables under ``out_root``: usable rows to the
    accepted one, the others, with their reason, to the quarantine.  Both have
    all columns and exist even without rows.  Returns every row, read back, so
    each input row appears exactly once.
    """
    reader = spark.read.format(file_format).schema(HOUSING_SOURCE)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    rows = deliveries.validate(reader.load(source_path))
    rows.withColumn("accepted", F.col("valid")).write.mode("overwrite").partitionBy("accepted").parquet(out_root)
    paths = [accepted_path(out_root), quarantine_path(out_root)]
    for path in paths:
        spark.createDataFrame([], rows.schema).write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(*paths)


def accepted_path(out_root: str) -> str:
    """The accepted table of an ingest run."""
    return f"{out_root}/accepted=true"


def quarantine_path(out_root: str) -> str:
    """The quarantine table of an ingest run."""
    return f"{out_root}/accepted=false"


def ingest_labelled_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every delivered row into accepted and quarantine tables."""
    return ingest_labelled(spark, table_path(data_dir, "housing_source"), fresh_path(spark, "ingested"))


def latest_delivery_per_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current state of each block over all deliveries."""
    return deliveries.latest_delivery_per_block(_source(spark, data_dir))


def drop_repeated_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct delivered rows with their repeat counts."""
    return deliveries.drop_repeated_rows(_source(spark, data_dir))


def source_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One quality line per delivery file."""
    return deliveries.source_file_summary(_source(spark, data_dir))


def late_delivery_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that landed after higher-numbered files."""
    return deliveries.late_delivery_files(_source(spark, data_dir))


def corrected_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks delivered again with different values."""
    return deliveries.corrected_blocks(_source(spark, data_dir))


def merge_source_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery files upserted into a current-state table in two restartable runs.

    The first run merges about half of the files; the second is offered every
    file and merges only those not yet merged.
    """
    source = _source(spark, data_dir)
    files = source.select("source_file").distinct()
    state = fresh_path(spark, "current_state")
    deliveries.merge_deliveries(source, files.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0), state)
    return deliveries.merge_deliveries(source, files, state)
