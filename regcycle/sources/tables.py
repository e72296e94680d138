"""Reading and writing the lifecycle's tables.

All tables are Parquet folders read with a declared schema.  Batches are
stored partitioned by ``series`` so that reading one batch touches only its
own folder; predictions in prod are appended, in staging overwritten.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import BATCH
from regcycle.schemas import HOUSING_BATCHES, TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the lifecycle's input tables with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None, since: datetime | None = None) -> DataFrame:
    """Read a Parquet table by path, with a declared schema when given.

    Files last changed before ``since`` (a time with its zone) are not opened.
    """
    reader = spark.read
    if since is not None:
        reader = reader.option("modifiedAfter", since.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")).option("timeZone", "UTC")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def scan_batch(df: DataFrame, series: str) -> DataFrame:
    """Rows of one batch, compared as an exact string ('1' is not '01')."""
    return df.where(F.col(BATCH) == F.lit(series).cast("string"))


def read_batch(spark: SparkSession, path: str, series: str, schema: T.StructType = HOUSING_BATCHES) -> DataFrame:
    """Read one batch of a table stored partitioned by ``series``.

    The declared schema keeps ``series`` a string, and the equality on the
    partition column lets the scan list only that batch's folder.
    """
    return scan_batch(read_table(spark, path, schema), series)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace a table's rows and schema in one overwrite."""
    df.write.mode("overwrite").parquet(path)


def write_batches(df: DataFrame, path: str) -> None:
    """Store a batch table with one storage partition per batch id.

    Rows are clustered by batch with a rebalance, so each task writes few
    files while adaptive execution splits a batch too large for one task
    (and merges small ones); the overwrite replaces earlier contents.
    """
    df.hint("rebalance", BATCH).write.mode("overwrite").partitionBy(BATCH).parquet(path)


def write_output(df: DataFrame, path: str, mode: str, schema: T.StructType, partition_by: tuple[str, ...] = ()) -> None:
    """Write job output in the env's mode: 'append' or 'overwrite'."""
    if mode not in ("append", "overwrite"):
        raise ValueError(f"unknown write mode {mode!r}")
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns {extra} are not in the table at {path}")
    out = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields if f.name in df.columns])
    if partition_by:
        out = out.hint("rebalance", *partition_by)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
