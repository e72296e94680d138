"""Severity of toxic language by cumulative-link ordinal regression.

Severity is an ordered grade.  One set of word weights gives every text a place
on a line, and ordered thresholds cut the line into grades: the probability of
a grade of at most ``k`` is the logistic function of threshold ``k`` less the
text's place.  The severity of a text is the grade expected from that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.llm.words import by_size, words_of

_BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct words of each text as (row, slot of the word's hash); case and punctuation aside."""
    words = words_of(texts, marks=True)
    row = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    both = np.unique(row << _BITS | (words.hashes >> np.uint64(64 - _BITS)).astype(np.int64))
    return both >> _BITS, both & (1 << _BITS) - 1


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class OrdinalModel:
    """Word weights and ordered thresholds, fitted to graded texts by gradient steps on their likelihood; ``copies`` says how often each text stands."""

    def __init__(self, rows: np.ndarray, slots: np.ndarray, grades: np.ndarray, copies: np.ndarray, least_texts: int = 5, penalty: float = 3e-4, steps: int = 150):
        self.weights, top = np.zeros(1 << _BITS), int(grades.max())
        # A word in few texts says nothing about others.
        kept = np.bincount(slots, copies[rows], 1 << _BITS)[slots] >= least_texts
        rows, (used, slots) = rows[kept], np.unique(slots[kept], return_inverse=True)
        below = np.cumsum(np.bincount(grades, copies, top + 1))[:-1] / copies.sum()
        below = np.clip(below, 1e-4, 1 - 1e-4)
        first = np.log(below / (1 - below))
        # The first threshold, then the logarithms of the gaps, which keep the thresholds in order.
        x = np.concatenate([np.zeros(len(used)), first[:1], np.log(np.maximum(np.diff(first), 1e-3))])
        mean, square = np.zeros_like(x), np.zeros_like(x)
        for step in range(1, steps + 1):
            w, gaps = x[: len(used)], np.exp(x[len(used) + 1 :])
            edges = np.concatenate([[-np.inf], x[len(used)] + np.concatenate([[0.0], np.cumsum(gaps)]), [np.inf]])
            place = np.bincount(rows, w[slots], len(grades))
            high, low = _logistic(edges[grades + 1] - place), _logistic(edges[grades] - place)
            share = np.maximum(high - low, 1e-12)
            up, down = copies * high * (1 - high) / share, copies * low * (1 - low) / share
            by_edge = np.bincount(grades, -up, top + 1)[:top] + np.bincount(grades, down, top + 1)[1:]
            slope = np.concatenate([np.bincount(slots, (up - down)[rows], len(used)), [by_edge.sum()], gaps * np.cumsum(by_edge[::-1])[::-1][1:]]) / copies.sum()
            slope[: len(used)] += penalty * w
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            x = x - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
        self.weights[used] = x[: len(used)]
        self.thresholds = x[len(used)] + np.concatenate([[0.0], np.cumsum(np.exp(x[len(used) + 1 :]))])

    def above(self, texts: pa.Array) -> np.ndarray:
        """For each text and grade but the last, the probability of a higher grade; 0 for a text without words."""
        rows, slots = features(texts)
        place = np.bincount(rows, self.weights[slots], len(texts))
        some = np.bincount(rows, minlength=len(texts)) > 0
        return _logistic(place[:, None] - self.thresholds[None, :]) * some[:, None]


def some_labels(labels: DataFrame, most_rows: int = 12_000, id_col: str = "doc_id") -> DataFrame:
    """About ``most_rows`` rows of ``labels`` at most, picked by the hash of ``id_col``: enough to fit, and few enough to send to every task."""
    share = most_rows / max(labels.count(), 1)
    return labels.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(1_000_000 * min(1.0, share)))


def grade(
    docs: DataFrame, labelled: DataFrame, text_col: str = "text", grade_col: str = "grade", sample_rows: int = 8_000, toxic_from: float = 0.5
) -> DataFrame:
    """``docs`` plus ``severity`` and ``toxic``.

    ``labelled`` holds texts with grades 0, 1, 2 and so on; about
    ``sample_rows`` different ones at most, picked by the hash of the text, fit
    the model, each with the weight of all its copies, and whole texts are graded.  ``severity`` is the expected grade;
    ``toxic`` tells whether a grade above 0 has a probability of ``toxic_from``
    or more.  Texts that are null or have no word have severity 0, as have all
    if no grade above 0 is labelled.  Input columns named like a result are
    replaced.
    """
    docs = docs.drop("severity", "toxic")
    labelled = labelled.select(F.col(f"`{grade_col}`").cast("int").alias("grade"), F.col(f"`{text_col}`").alias("text")).where("text is not null and grade >= 0")
    rows = labelled.select("grade", F.xxhash64("text")).distinct().count()
    parts = 1_000_000
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(parts)) < int(parts * min(1.0, sample_rows / max(rows, 1))) + 1).groupBy("grade", "text").count()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 1)):
            row, slots = features(batch.column(1))
            own = np.split(slots.astype(np.int32), np.searchsorted(row, np.arange(1, len(batch))))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([x.tobytes() for x in own], pa.binary()), batch.column(2)], ["grade", "slots", "copies"])

    found = sorted((r["grade"], bytes(r["slots"]), r["copies"]) for r in sample.mapInArrow(read, "grade int, slots binary, copies long").collect())
    if not found or not found[-1][0]:
        return docs.withColumns({"severity": F.lit(0.0), "toxic": F.lit(False)})
    slots = [np.frombuffer(x, np.int32) for _, x, _ in found]
    model = OrdinalModel(np.repeat(np.arange(len(slots)), [len(x) for x in slots]), np.concatenate(slots), np.array([g for g, _, _ in found]), np.array([n for _, _, n in found]))
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2 MB, whatever the corpus
    column, names = docs.columns.index(text_col), [*docs.columns, "severity", "toxic"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, column)):
            above = shared.value.above(batch.column(column))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(above.sum(1)), pa.array(above[:, 0] >= toxic_from)], names)

    return docs.mapInArrow(judge, T.StructType([*docs.schema.fields, T.StructField("severity", T.DoubleType()), T.StructField("toxic", T.BooleanType())]))
