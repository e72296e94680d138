"""Small helpers for intermediate tables and column names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from regcycle.session import fresh_path


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores in front until no column in ``taken`` has it (case aside)."""
    taken = {x.lower() for x in taken}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the cluster's shared folder and read again.

    What follows neither repeats the work nor depends on the executors that
    did it, and Spark plans joins with the table's real size.
    """
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
