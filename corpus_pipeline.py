"""From raw documents to token ids: the stages of a training corpus.

Each stage takes (spark, docs, data_dir) and returns a DataFrame.  ``run``
writes every stage's rows as Parquet to the shared folder and hands them to the
next one.  All stages but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regcycle.llm import byte_bpe, decontamination, language_id, near_duplicates, quality_rules
from regcycle.llm.queries import table, tokenizer_path
from regcycle.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return quality_rules.assess(docs).where("kept").select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that read like none of the languages labelled among them."""
    found = language_id.identify(docs, docs)
    return found.where(f"lang_pred <> '{language_id.UNDETERMINED}' and score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares four fifths of its five-word shingles."""
    return near_duplicates.first_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that hold a benchmark item."""
    return decontamination.without_passages(docs, table(spark, data_dir, "benchmark"))


def to_token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document that is left."""
    return byte_bpe.encode(docs, tokenizer_path()).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality rules", keep_good_quality),
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``data_dir``."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
