"""Token ids in Parquet files that a training job can read in part.

Ids are a list column next to their document's id and length.  Dictionary
encoding stores an id in as many bits as the file's own vocabulary needs; small
row groups and pages with an index let a reader fetch the documents it wants,
or only the lengths, without the rest.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from regcycle.llm.byte_bpe import encode

ENCODINGS = {
    "dictionary": {"parquet.enable.dictionary": "true", "parquet.dictionary.page.size": str(1 << 20)},
    "delta": {"parquet.enable.dictionary": "false"},  # with version 2 pages, numbers are then stored as packed differences
}


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text",
    encoding: str = "dictionary", row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10,
) -> None:
    """Writes the token ids of every text of ``docs`` to ``path`` in ascending ``id_col`` order.

    Columns: ``part`` (the file's place in that order), ``id_col``,
    ``n_tokens`` and ``ids``.  Texts are ordered before they are encoded, as
    they are smaller than their ids.  A null text is empty, null ids come
    first, and rows with the same id stand together.  An empty table gives an
    empty folder of files with the same columns.
    """
    ordered = docs.select(F.col(f"`{id_col}`").alias(id_col), F.col(f"`{text_col}`").alias("text")).repartitionByRange(id_col).sortWithinPartitions(id_col)
    encode(ordered, tokenizer, end_id=end_id).select(
        F.spark_partition_id().alias("part"), F.col(id_col), F.size("ids").alias("n_tokens"), "ids"
    ).write.options(
        **ENCODINGS[encoding], **{"parquet.writer.version": "PARQUET_2_0", "parquet.block.size": str(row_group_bytes), "parquet.page.size": str(page_bytes), "compression": "zstd"}
    ).parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The files of ``write_tokens``; select and filter to read only what is needed."""
    return spark.read.parquet(path)


def document_starts(tokens: DataFrame, lengths: DataFrame | None = None, id_col: str = "doc_id") -> DataFrame:
    """``tokens`` without its ids, plus ``start``: the ids of all documents before each one.

    Each file is summed by itself; only one total for each file is compared
    with the others.  Totals come from ``lengths``, the same rows with no more
    than ``part`` and ``n_tokens``, if ``tokens`` is costly to read twice.
    """
    kept = tokens.drop("ids")
    before = Window.partitionBy("part").orderBy(id_col, "n_tokens").rowsBetween(Window.unboundedPreceding, -1)
    totals = (tokens if lengths is None else lengths).groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = totals.withColumn("skipped", F.coalesce(F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return kept.join(F.broadcast(earlier.select("part", "skipped")), "part").withColumn(
        "start", F.col("skipped") + F.coalesce(F.sum("n_tokens").over(before), F.lit(0))
    ).drop("skipped", "part")


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32``, of the ids as little-endian 32-bit numbers, in place of ``ids``."""
    names = [c for c in tokens.columns if c != "ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(len(names))
            values, at = ids.values.to_numpy().astype("<u4", copy=False), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    schema = tokens.select(*names).schema.add("ids_crc32", "long")
    return tokens.select(*names, "ids").mapInArrow(run, schema)
