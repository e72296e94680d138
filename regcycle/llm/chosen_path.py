"""Near duplicates by chosen paths: trees that branch texts by their minwise tokens.

A text's minwise token at a place is the shingle that comes first in that
place's order of all shingles; two texts share it as often as their sets are
similar.  A node of a tree chooses places and deals its texts to children by
their tokens there, so similar texts tend to stay together and others part
soon.  Nodes small enough are compared member by member; larger ones branch
again.  Independent trees are repeated until similar texts meet as surely as
asked for.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcycle.llm.components import components
from regcycle.llm.exact_groups import MOST_MEMBERS, close_links, group_labels, similar_links
from regcycle.llm.tables import stored
from regcycle.llm.words import by_size, mix, shingles, words_of

#: Minwise tokens of a text.
PLACES = 64
_FACTORS = mix(np.arange(1, 2 * PLACES + 1, dtype=np.uint64)).reshape(2, PLACES) | np.uint64(1)
#: Trees are laid out for nodes this deep; few texts need more.
_DEPTH = 3


def meet(similarity: float, branches: int, depth: int) -> float:
    """How likely two texts are to share a node ``depth`` levels down one tree."""
    return 1.0 if not depth else 1 - (1 - similarity * meet(similarity, branches, depth - 1)) ** branches


def least_shared(similarity: float, miss: float = 2e-4) -> int:
    """Tokens that similar texts share at least, but for a chance of ``miss``."""
    chance, k = 0.0, -1
    while chance <= miss:
        k += 1
        chance += math.comb(PLACES, k) * similarity**k * (1 - similarity) ** (PLACES - k)
    return k


def minwise(own: list[np.ndarray]) -> np.ndarray:
    """The minwise tokens of each set of ``own``, none of which is empty, as rows of 32-bit numbers."""
    flat = np.concatenate(own)
    begins = np.cumsum([0, *map(len, own[:-1])])
    out = np.empty((len(own), PLACES), np.uint32)
    for place in range(PLACES):
        x = (flat ^ _FACTORS[0, place]) * _FACTORS[1, place]
        x ^= x >> np.uint64(32)
        x *= _FACTORS[1, place]
        out[:, place] = np.minimum.reduceat(x, begins) >> np.uint64(32)
    return out


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """Number of shingles, their digest and the minwise tokens of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 1, 1 << 20)):
            words = words_of(batch.column(1))
            own = [shingles(words.of(i), size) for i in range(len(batch))]
            filled = [x for x in own if len(x)]
            tokens = iter(minwise(filled) if filled else ())
            rows = [(hashlib.blake2b(x, digest_size=16).digest(), next(tokens).tobytes()) if len(x) else (None, None) for x in own]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, own), pa.int64()), pa.array([x for x, _ in rows], pa.binary()), pa.array([x for _, x in rows], pa.binary())],
                ["id", "n", "print", "tokens"],
            )

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, print binary, tokens binary")


def _children(rows: DataFrame, branches: int) -> DataFrame:
    """The members of nodes (``key``, ``no``, ``n``, ``tokens``) dealt to the nodes' children; of each token one byte stays to compare them by."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node = batch.column(0).to_numpy().view(np.uint64)
            tokens = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint32).reshape(-1, PLACES)
            sketches = pa.array([x.tobytes() for x in tokens.astype(np.uint8)], pa.binary())
            for branch in range(branches):
                # The node alone decides on the place, so all of its members look at the same one.
                place = (mix(node) + np.uint64(branch * (PLACES // branches))) % np.uint64(PLACES)
                token = tokens[np.arange(len(node)), place.astype(np.int64)]
                key = mix(mix(node + place) + token)
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), *batch.columns[1:3], sketches], ["key", "no", "n", "sketch"])

    return rows.select("key", "no", "n", "tokens").mapInArrow(run, "key long, no long, n long, sketch binary")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, percent: int = 80,
    target_recall: float = 0.999, most_members: int = MOST_MEMBERS,
) -> DataFrame:
    """The group of similar documents each row of ``docs`` belongs to, and whether it is the one to keep.

    Returns ``id_col``, ``n_shingles``, ``component_id`` and ``kept`` for every
    row.  Two texts are linked when the distinct ``shingle_words``-word
    shingles they share are at least ``percent`` percent of all those of both; A-Z
    count as a-z, and a text with fewer words is one shingle.  ``component_id``
    is the smallest id that links lead to; the row with that id is ``kept``.
    Trees are repeated until two texts of just that similarity meet with a
    chance of ``target_recall``; links are confirmed on the full sets.

    A text that is null or has no word has no shingles and is linked with
    nothing.  Rows with equal sets, repeated rows included, share a component
    at any length.  A null id is never the smallest unless a group has no
    other, and such rows are kept if nothing else of their group is.  An empty
    table gives an empty result; other columns are not looked at.
    """
    similarity = percent / 100
    branches = max(1, math.ceil(1 / similarity))
    repeats = math.ceil(math.log(1 - target_recall) / math.log(1 - meet(similarity, branches, _DEPTH)))
    docs = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").cast("string").alias("text"))
    sketched = stored(_sketched(docs, shingle_words), "sketches")
    # Documents with equal sets are one class from here on, so thousands of copies cost as much as one.
    classes = stored(
        sketched.where("n > 0").groupBy("print").agg(F.min("id").alias("first"), F.count("*").alias("docs"), F.first("n").alias("n"), F.first("tokens").alias("tokens")).withColumn("no", F.monotonically_increasing_id()),
        "classes",
    )
    shared = least_shared(similarity)

    def close(x: np.ndarray, n: np.ndarray, y: np.ndarray, m: np.ndarray) -> np.ndarray:
        fits = np.minimum(n, m) * 100 >= np.maximum(n, m) * percent
        return fits & ((x.view(np.uint8) == y.view(np.uint8)).sum(1) >= shared)

    trees = F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    nodes = _children(classes.select(trees.alias("tree"), "no", "n", "tokens").withColumn("key", F.xxhash64("tree")), branches)
    links = []
    while True:
        members = stored(nodes, "nodes")
        sized = members.join(members.groupBy("key").agg(F.count("*").alias("members")).where("members > 1"), "key")
        # A node too large for one task is dealt to several, and branches again below.
        part = F.xxhash64("key", F.pmod(F.xxhash64("no", "key"), F.ceil(F.col("members") / most_members)))
        links.append(close_links(sized.withColumn("key", F.when(F.col("members") > most_members, part).otherwise(F.col("key"))).drop("members"), close, 2 * most_members))
        large = stored(sized.where(F.col("members") > most_members).select("key", "no", "n"), "large-nodes")
        if large.isEmpty():
            break
        groups = components(reduce(DataFrame.unionByName, links))
        grouped = large.join(groups, large["no"] == groups["node"], "left").select("key", F.coalesce("component", "no").alias("group"))
        mixed = grouped.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
        nodes = _children(large.join(mixed, "key").join(classes.select("no", "tokens"), "no"), branches)
    labels = group_labels(classes, similar_links(reduce(DataFrame.unionByName, links), classes, docs, shingle_words, percent, most_members))
    component = F.coalesce("component_id", "id")
    return sketched.join(labels, "print", "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept")
    )
