"""Similarity join of documents on word shingles with parity sketches.

A sketch has one bit for each of many places; every shingle flips the bit its
hash names.  Two sketches therefore differ in at most as many bits as the two
sets have shingles that only one of them holds.  Sets that are similar enough
differ in at most ``d`` shingles, so if a sketch is cut into ``d + k`` blocks,
some ``k`` blocks are equal in both.  Documents meet on those blocks, within
bands of similar size; bit counts then rule out most false meetings, and the
shingles themselves decide within the groups that are left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regcycle.llm.components import components
from regcycle.llm.exact_groups import close_links, group_labels, similar_links
from regcycle.llm.tables import free_name, stored
from regcycle.llm.words import by_size, mix, shingles, words_of

_MOST_KEYS = 48
_FLIPS = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Bands:
    """Sizes of sets, in bands; ``percent``: the least similarity."""

    percent: int

    def differ(self, a: int, b: int) -> int:
        """The most shingles in which similar sets of these sizes can differ."""
        return (100 - self.percent) * (a + b) // (100 + self.percent)

    def bounds(self, band: int) -> tuple[int, int]:
        return _bounds(band)

    def of(self, n: int) -> range:
        """Bands where a set of ``n`` may meet one of its own size or larger."""
        return range(band_of(n), band_of(n * 100 // self.percent) + 1)

    def layout(self, band: int) -> tuple[int, int, int]:
        """Blocks of a sketch, how many are equal in similar sets, and how many of those make a key."""
        return _layout(self.percent, band)

    def shared(self, n: int, band: int) -> int:
        """How many blocks a set of ``n`` has in common, at least, with any similar set that it meets in ``band``."""
        blocks, equal, k = self.layout(band)
        return equal if k > 1 else blocks - self.differ(n, min(n * 100 // self.percent, self.bounds(band)[1]))


@lru_cache(None)
def _bounds(band: int) -> tuple[int, int]:
    least = 1 if band == 0 else _bounds(band - 1)[1] + 1
    return least, least + least // 2


def band_of(n: int) -> int:
    band = 0
    while _bounds(band)[1] < n:
        band += 1
    return band


@lru_cache(None)
def _layout(percent: int, band: int) -> tuple[int, int, int]:
    most = Bands(percent).differ(*[_bounds(band)[1]] * 2)
    if most == 0:
        return 0, 0, 0  # such small sets are similar only if they are equal
    k = max(k for k in range(1, 5) if k == 1 or comb(most + k, k) <= _MOST_KEYS)
    spare = 2 + most // 16 if k == 1 else 0
    return most + k + spare, k + spare, k


def sketch(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """Blocks of 64 bits for sorted ``hashes``.

    Each hash flips one of the lower 32 bits of its block, by which sketches
    are compared, and is added without carry to the upper 32, which keep blocks
    of different shingles apart.
    """
    block = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
    flips = np.uint64(1) << (hashes & np.uint64(31)) | hashes >> np.uint64(5) << np.uint64(32)
    so_far = np.append(np.uint64(0), np.bitwise_xor.accumulate(flips))[np.searchsorted(block, np.arange(blocks + 1, dtype=np.uint64))]
    return so_far[1:] ^ so_far[:-1]


def bits(parts: np.ndarray) -> np.ndarray:
    """How many of the flipped bits are set in each block."""
    return np.bitwise_count(parts & _FLIPS)


def shortened(parts: np.ndarray) -> np.ndarray:
    """The flipped bits of every four blocks laid over each other.

    Such sketches differ in no more bits than whole ones, and those of
    unrelated texts still differ in far more than similar sets can.
    """
    flips = (parts & _FLIPS).astype(np.uint32)
    return np.bitwise_xor.reduce(np.append(flips, np.zeros(-len(flips) % 4, np.uint32)).reshape(-1, 4), axis=1)


def keys(parts: np.ndarray, band: int, equal: int, k: int) -> np.ndarray:
    """What two similar sets share at least one of, if at least ``equal`` blocks are the same in both.

    Blocks with hardly a bit set are alike in unrelated texts.  All sets rank
    blocks in the same way, emptiest first, and leave out one fewer than must be
    equal: the last of the equal blocks then stays on both sides.  The last eight bits are the band.
    """
    own = mix(parts + mix(np.arange(len(parts), dtype=np.uint64) + np.uint64(band << 32)))
    if k == 1:
        rank = bits(parts).astype(np.uint64) << np.uint64(58) | own >> np.uint64(6)
        own = own[np.argpartition(rank, equal - 1)[equal - 1 :]]
    else:
        own = mix(own[np.array(list(combinations(range(len(parts)), k)))].sum(1, dtype=np.uint64))
    return own & np.uint64(2**64 - 256) | np.uint64(band)


def _sketched(docs: DataFrame, text_col: str, size: int, bands: Bands | None) -> DataFrame:
    """Number of shingles, their digest and, with ``bands``, the sketches of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 1)):
            words, out = words_of(batch.column(1)), ([], [], [], [])
            for i in range(len(batch)):
                own = shingles(words.of(i), size)
                out[0].append(len(own))
                out[1].append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                parts = [sketch(own, bands.layout(b)[0]) for b in bands.of(len(own)) if bands.layout(b)[0]] if bands and len(own) else []
                out[2].append(b"".join(x.tobytes() for x in parts))
                out[3].append(b"".join(shortened(x).tobytes() for x in parts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out[0], pa.int64()), pa.array(out[1], pa.binary()), pa.array(out[2], pa.binary()), pa.array(out[3], pa.binary())], ["id", "n", "print", "sketch", "short"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n long, print binary, sketch binary, short binary")


def _blocks(data: bytes, n: int, band: int, bands: Bands) -> np.ndarray:
    """The sketch for ``band`` out of those that ``_sketched`` has joined."""
    skip = sum(bands.layout(b)[0] for b in range(band_of(n), band))
    return np.frombuffer(data, np.uint64)[skip : skip + bands.layout(band)[0]]


def _short_blocks(data: bytes, n: int, band: int, bands: Bands) -> np.ndarray:
    """The same for shortened sketches."""
    size = lambda b: -(-bands.layout(b)[0] // 4)
    skip = sum(map(size, range(band_of(n), band)))
    return np.frombuffer(data, np.uint32)[skip : skip + size(band)]


def _meetings(classes: DataFrame, bands: Bands) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(i, 500) for i in range(0, len(whole), 500)):
                found, who = [np.zeros(0, np.uint64)], []
                for no, n, data in zip(*(c.to_pylist() for c in batch.columns)):
                    own = [keys(_blocks(data, n, b, bands), b, bands.shared(n, b), bands.layout(b)[2]) for b in bands.of(n) if bands.layout(b)[0]]
                    found += own
                    who.append((no, sum(map(len, own))))
                numbers = np.repeat(np.array([x for x, _ in who], np.int64), [x for _, x in who])
                sizes = np.repeat(batch.column(1).to_numpy(), [x for _, x in who])
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found).view(np.int64)), pa.array(numbers), pa.array(sizes)], ["key", "no", "n"])

    return classes.select("no", "n", "sketch").mapInArrow(run, "key long, no long, n long")


def _own_sketches(members: DataFrame, bands: Bands) -> DataFrame:
    """Members of meetings with the one of their shortened sketches that is meant for the meeting's band."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [_short_blocks(data, n, key & 255, bands).tobytes() for key, n, data in zip(*(batch.column(i).to_pylist() for i in (4, 3, 5)))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(own, pa.binary())], ["task", "no", "part_of", "n", "sketch"])

    return members.select("task", "no", "part_of", "n", "group", "short").mapInArrow(run, "task long, no long, part_of long, n long, sketch binary")


def _distinct_meetings(met: DataFrame) -> DataFrame:
    """Meetings of two or more, one for each set of members and band: similar texts meet on many blocks."""
    who, meeting = F.xxhash64("no"), Window.partitionBy("key")
    met = met.withColumns({"members": F.count("*").over(meeting), "low": F.sum(who.bitwiseAND(2**31 - 1)).over(meeting), "high": F.sum(F.shiftrightunsigned(who, 33)).over(meeting)})
    alike = F.xxhash64("members", "low", "high").bitwiseAND(-256).bitwiseOR(F.col("key").bitwiseAND(255))
    return met.where("members > 1").select(alike.alias("key"), "no", "n", "members").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """The group of similar documents each row of ``docs`` belongs to.

    Returns ``id_col``, ``n_shingles`` and ``component_id`` for every row.  Two
    texts are linked when the distinct ``shingle_words``-word shingles they
    share are at least ``percent`` percent of all those of both; A-Z count as
    a-z, and a text with fewer words is one shingle.  ``component_id`` is the
    smallest id that links lead to.  Every link counts, however large a group.

    A text that is null or has no word has no shingles and is linked with
    nothing.  Rows with equal sets, repeated rows included, share a component;
    a null id is never the smallest, unless a group has no other.
    """
    bands = Bands(percent)
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    # Sketches are made again for the classes: that takes less than keeping those of all documents.
    prints = stored(_sketched(docs, "text", shingle_words, None).select("id", "n", "print"), "prints")
    # Documents with equal sets are one class from here on, so thousands of copies cost as much as one.
    classes = stored(
        _sketched(docs, "text", shingle_words, bands).where("n > 0").groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("docs"), F.first("n").alias("n"), F.first("sketch").alias("sketch"), F.first("short").alias("short"))
        .withColumn("no", F.monotonically_increasing_id()),
        "classes",
    )
    met = stored(_distinct_meetings(_meetings(classes, bands)), "meetings")
    short = classes.select("no", "short").hint("merge")
    sketches = lambda members: _own_sketches(members.join(short, "no"), bands)

    def close(x: np.ndarray, n: np.ndarray, y: np.ndarray, m: np.ndarray) -> np.ndarray:
        fits = np.minimum(n, m) * 100 >= np.maximum(n, m) * percent
        return fits & (np.bitwise_count(x ^ y).sum(1, dtype=np.int64) <= bands.differ(n, m))

    # First each text in the largest of its meetings, which connects most groups; then meetings that still have several.
    largest = met.groupBy("no").agg(F.max_by("key", F.struct("members", "key")).alias("key"), F.first("n").alias("n"))
    links = close_links(largest.select("key", "no", "n"), close, attach=sketches)
    groups = components(links)
    mixed = (
        met.join(groups, met["no"] == groups["node"], "left").withColumn("now", F.coalesce("component", "no"))
        .groupBy("key").agg(F.min("now").alias("least"), F.max("now").alias("most")).where("least < most").select("key")
    )
    links = links.unionByName(close_links(met.join(mixed, "key").select("key", "no", "n"), close, attach=sketches))
    labels = group_labels(classes, similar_links(links, classes, docs, shingle_words, percent))
    return prints.join(labels, "print", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )


def first_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row left of each group of similar texts: the first of them.

    Rows are told apart by their place in the table, so repeated rows and rows
    with the same or no id are thinned out like any others.  Texts without
    words stay.
    """
    row = free_name(docs.columns, "row_number")
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    groups = near_duplicates(numbered, row, text_col, shingle_words, percent)
    repeats = groups.where(F.col("component_id") != F.col(row)).select(row)
    return numbered.join(repeats, row, "left_anti").select(*(f"`{c}`" for c in docs.columns))
