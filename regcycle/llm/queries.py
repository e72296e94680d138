"""The corpus operators as jobs over a folder of tables: functions of (spark, data_dir)."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from regcycle.llm import byte_bpe, chosen_path, decontamination, html_text, interpolated_lm, language_id, near_duplicates, quality_rules, token_counts, token_files, toxicity
from regcycle.llm.tables import stored
from regcycle.session import fresh_path


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def in_fold(key: str, folds: int, fold: int):
    """Whether a row belongs to one of ``folds`` parts, by the checksum of its key."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return quality_rules.assess(table(spark, data_dir, "documents")).select(
        "doc_id", *(f"measures.{x}" for x in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")), "base_failed", "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, data_dir, "documents").withColumn("held_out", in_fold("doc_id", 4, 2))
    found = language_id.identify(docs.select("doc_id", "held_out", "text"), docs.where("not held_out"))
    return found.select("doc_id", "held_out", "lang_pred", "score")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return near_duplicates.near_duplicates(table(spark, data_dir, "documents"), shingle_words=3, percent=90)


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids, and of the text decoded from them."""
    tokenizer = tokenizer_path()
    encoded = byte_bpe.encode(table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer).select("doc_id", "ids")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = byte_bpe.load(tokenizer)
        for batch in batches:
            ids = [np.asarray(x.values) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(map(len, ids), pa.int64()),
                    pa.array([hashlib.sha256(x.astype("<u4", copy=False)).hexdigest() for x in ids]),
                    pa.array([hashlib.sha256(codec.decode(x).encode()).hexdigest() for x in ids]),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    return encoded.mapInArrow(digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token files of all documents, reads them back, and returns where each document lies."""
    path = fresh_path(spark, "tokens")
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_path(), end_id=2)
    tokens = token_files.read_tokens(spark, path)
    return token_files.document_starts(token_files.with_checksums(tokens), tokens).select("doc_id", "start", F.col("n_tokens").cast("long"), "ids_crc32")


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, edited by up to a fifth of its words, with the passage found."""
    return decontamination.find_passages(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    found = html_text.extract(table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def corpus_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is, to a language model of six sevenths of them."""
    return interpolated_lm.score(table(spark, data_dir, "documents").withColumn("held_out", in_fold("doc_id", 7, 2)))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document.

    The labels say only whether a text is toxic and whether its quality is
    low; toxic texts of low quality stand in for the highest grade.
    """
    docs, labels = table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "labels")
    grades = labels.where("toxic is not null").select("doc_id", F.when(F.col("toxic") == 0, 0).when(F.col("quality") == 0, 2).otherwise(1).alias("grade"))
    labelled = stored(docs.join(F.broadcast(toxicity.some_labels(grades)), "doc_id"), "graded-texts")
    return toxicity.grade(docs, labelled).drop("text")


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary, whose probabilities all documents teach."""
    docs, tokenizer = table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer_path()
    return token_counts.count_tokens(docs, tokenizer, token_counts.learn_scores(docs, tokenizer)).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their two-word shingles, and which document of each stays."""
    return chosen_path.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)
