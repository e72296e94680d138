"""Shared plumbing of the streaming jobs.

Sources are folders of Parquet files read with a declared schema.  Results
of update-mode aggregations go to a state table through ``foreachBatch``:
each micro-batch writes its updated groups to its own ``batch_id=N`` folder
with an overwrite, so a micro-batch replayed after a failure replaces its own
output instead of adding to it, and the current value of a group is its row
from the highest batch id.  At regular intervals a micro-batch stores the
whole state, so a reader opens a bounded number of folders however long the stream has run.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files in ``folder``, or of its entries that match ``glob``: files, or folders of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", int(max_files))
    # In braces any name is a pattern, and only a pattern may lead to a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{glob}}}" if glob else folder)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")


#: The last of every so many micro-batches stores all groups, not only the updated ones; readers open nothing older.
WHOLE_EVERY = 20


def _since_whole(spark: SparkSession, path: str, schema: T.StructType, done: int | None = None) -> DataFrame:
    """Rows of a state table from its last whole state on, after the first ``done`` micro-batches (by default all)."""
    table = spark.read.schema(T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])).parquet(path)
    if done is None:
        done = max((int(n) + 1 for f in table.inputFiles() for n in re.findall(r"/batch_id=(\d+)/", f)), default=0)
    return table.where(F.col("batch_id").between(done // WHOLE_EVERY * WHOLE_EVERY - 1, done - 1))


def _latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the latest micro-batch for every group."""
    cols = [c for c in rows.columns if c not in (*keys, "batch_id")]
    return rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("__s")).select(*keys, "__s.*")


def state_writer(path: str, keys: Sequence[str]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to ``path/batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id and (batch_id + 1) % WHOLE_EVERY == 0:
            earlier = _since_whole(batch.sparkSession, path, batch.schema, batch_id)
            batch = _latest(earlier.unionByName(batch.withColumn("batch_id", F.lit(batch_id).cast("long"))), keys)
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def run_update(df: DataFrame, path: str, checkpoint: str, keys: Sequence[str]) -> None:
    """Run an update-mode aggregation by ``keys`` into the state table at ``path``, to the end of its input."""
    writer = df.writeStream.outputMode("update").foreachBatch(state_writer(path, keys)).option("checkpointLocation", checkpoint)
    run_to_end(writer.trigger(availableNow=True).start())


def latest_state(spark: SparkSession, path: str, keys: Sequence[str], schema: T.StructType) -> DataFrame:
    """The current row of every group of a state table: the one of the latest batch."""
    try:
        return _latest(_since_whole(spark, path, schema), keys)
    except AnalysisException as err:  # a stream that saw no input wrote no state yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
