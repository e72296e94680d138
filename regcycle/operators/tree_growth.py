"""Growing the trees of a forest level by level, from histograms of the fit rows.

The value of every feature is replaced by the number of its bin, so a row
takes a few bytes.  Rows in one part go to every task, which grows its share of
the trees to the end.  Rows in several parts meet level by level: tasks sum the
labels by node and bin, each for a part of the rows and a share of the trees,
and the best split of every node follows from the sums over all parts.  What is
sent then depends on the number of nodes, not on that of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import groupby, islice
from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcycle.config import ForestParams

_CHUNK = 16_384
_BLOCK = 64
_LEAF = 2**15
#: How often a bootstrap sample holds a row, for each of 65,536 equally likely draws.
_TIMES = np.searchsorted(np.cumsum([exp(-1) / factorial(k) for k in range(9)]), (np.arange(65536) + 0.5) / 65536).astype(float)

# One entry per node: the feature and the last bin that go left, the left child (the right one follows it), and statistics.
NODE = np.dtype([("feature", "i4"), ("cut", "i4"), ("left", "i4"), ("value", "f8"), ("gain", "f8")])
_SPLIT = np.dtype([("feature", "i4"), ("cut", "i4"), ("n", "f8"), ("total", "f8"), ("left_n", "f8"), ("left_total", "f8"), ("gain", "f8")])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def bin_bounds(rows: DataFrame, most: int) -> list[np.ndarray]:
    """For each feature the upper bounds of all its bins but the last, at most ``most`` bins of similar size.

    ``rows`` has an array column ``features`` of values from 0 to 1.  Values
    that agree in their first 13 binary digits count as one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, x in enumerate(_matrix(batch.column(0)).T if len(batch) else []):
                x = np.sort(x) + 0.0
                cell, first, n = np.unique(x.view(np.int64) >> 40, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(cell), i)), pa.array(cell), pa.array(n), pa.array(x[first]), pa.array(x[first + n - 1])], ["feature", "cell", "n", "low", "high"])

    cells = rows.select("features").mapInArrow(run, "feature long, cell long, n long, low double, high double")
    found = cells.groupBy("feature", "cell").agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    feature, n, low, high = (found[c].to_numpy() for c in ("feature", "n", "low", "high"))
    bounds = []
    for i in range(int(feature.max()) + 1):
        own = np.flatnonzero(feature == i)
        own = own[np.argsort(low[own])]
        between = (high[own][:-1] + low[own][1:]) / 2
        if len(own) > most:
            upto = np.cumsum(n[own])
            between = between[np.unique(np.searchsorted(upto[:-1], upto[-1] * np.arange(1, most) / most).clip(max=len(between) - 1))]
        bounds.append(between)
    return bounds


def _binned(rows: DataFrame, bounds: list[np.ndarray], middle: float, parts: int) -> DataFrame:
    """Chunks of rows: bins and labels, the latter less ``middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, chunk = TaskContext.get().partitionId(), 0
        for whole in batches:
            for batch in (whole.slice(i, _CHUNK) for i in range(0, len(whole), _CHUNK)):
                bins = np.stack([np.searchsorted(b, x) for b, x in zip(bounds, _matrix(batch.column(0)).T)], axis=1).astype(np.uint16)
                labels = batch.column(1).to_numpy() - middle
                yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in ((place % parts, pa.int64()), (place << 32 | chunk, pa.int64()), (bins.tobytes(), pa.binary()), (labels.tobytes(), pa.binary()))], ["part", "chunk", "bins", "labels"])
                chunk += 1

    return rows.select("features", "label").mapInArrow(run, "part long, chunk long, bins binary, labels binary")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The task, number, bins and labels of each chunk."""
    for batch in batches:
        for task, chunk, bins, labels in zip(*(c.to_pylist() for c in batch.columns)):
            yield task, chunk, np.frombuffer(bins, np.uint16), np.frombuffer(labels)


def _tried(seed: int, tree: int, level: int, nodes: int, features: int, k: int) -> np.ndarray:
    """The features tried at each node of a level."""
    return np.random.default_rng((seed, tree, level)).random((nodes, features)).argsort(axis=1)[:, :k]


def _best_splits(n: np.ndarray, total: np.ndarray, tried: np.ndarray, params: ForestParams) -> np.ndarray:
    """The best split of each node, from row counts and label sums by node, tried feature and bin."""
    left_n, left = n.cumsum(axis=2), total.cumsum(axis=2)
    all_n, every = left_n[:, :1, -1:], left[:, :1, -1:]
    right_n, right = all_n - left_n, every - left
    fits = np.minimum(left_n, right_n) >= max(params.min_rows_per_leaf, 1)
    score = np.where(fits, left**2 / np.maximum(left_n, 1) + right**2 / np.maximum(right_n, 1), -np.inf).reshape(len(n), -1)
    best, node = score.argmax(axis=1), np.arange(len(n))
    out, which = np.zeros(len(n), _SPLIT), np.divmod(best, n.shape[2])
    out["n"], out["total"] = all_n.ravel(), every.ravel()
    out["left_n"], out["left_total"] = left_n[node, which[0], which[1]], left[node, which[0], which[1]]
    whole = out["total"] ** 2 / np.maximum(out["n"], 1)
    gain = score[node, best] - whole
    out["gain"] = gain / np.maximum(out["n"], 1)
    # Sums of equal labels differ by rounding alone.
    split = (gain > 1e-11 * (whole + 1e-3)) & (out["gain"] >= params.min_info_gain)
    out["feature"], out["cut"] = np.where(split, tried[node, which[0]], -1), which[1]
    return out


def _sample(bins: np.ndarray, labels: np.ndarray, chunk: int, number: int, params: ForestParams) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What a tree's sample takes from a chunk: where each row's bins begin, how often it has the row, and the label times that."""
    if not params.bootstrap:
        return np.arange(0, len(bins), len(bins) // len(labels)), np.ones(len(labels)), labels
    times = _TIMES[np.random.default_rng((params.seed, number, chunk)).integers(0, 65536, len(labels), np.uint16)]
    rows = np.flatnonzero(times)
    times = times[rows]
    return rows * (len(bins) // len(labels)), times, times * labels[rows]


def _paths(tree: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What rows need to know of a tree to go down in it."""
    return tree["feature"].astype(np.int64), tree["cut"].astype(np.uint16), tree["left"].astype(np.int64)


def _next(bins: np.ndarray, at: np.ndarray, node: np.ndarray, paths: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """The node below ``node`` for each row; a leaf leads to itself."""
    feature, cut, left = paths  # "wrap" spares a check of places that are known to exist
    return left.take(node, mode="wrap") + (bins.take(at + feature.take(node, mode="wrap"), mode="wrap") > cut.take(node, mode="wrap"))


def _add_histograms(n: np.ndarray, total: np.ndarray, bins: np.ndarray, at: np.ndarray, node: np.ndarray, times: np.ndarray, weighted: np.ndarray, tried: np.ndarray) -> None:
    """Add the row counts and label sums of a chunk by node of a level, tried feature and bin."""
    nodes, k, width = n.shape
    begin = node * width
    for j in range(k):
        cell = bins.take(at + tried[:, j].take(node, mode="wrap"), mode="wrap") + begin
        n[:, j] += np.bincount(cell, times, nodes * width).reshape(nodes, width)
        total[:, j] += np.bincount(cell, weighted, nodes * width).reshape(nodes, width)


def _add_sums(n: np.ndarray, total: np.ndarray, bins: np.ndarray, labels: np.ndarray, chunk: int, number: int, tree: np.ndarray, level: int, tried: np.ndarray, params: ForestParams) -> None:
    """Add the histograms of a chunk for the last level of a tree."""
    at, times, weighted = _sample(bins, labels, chunk, number, params)
    node, paths = np.zeros(len(at), np.int64), _paths(tree)
    for _ in range(level):
        node = _next(bins, at, node, paths)
    node -= len(tree) - len(n)
    open_ = np.flatnonzero(node >= 0)
    _add_histograms(n, total, bins, at[open_], node[open_], times[open_], weighted[open_], tried)


def _grown(chunks: list[tuple[int, np.ndarray, np.ndarray]], number: int, tree: np.ndarray, features: int, width: int, params: ForestParams, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A whole tree from all fit rows; each row's node is kept from level to level."""
    held = [(bins, *_sample(bins, labels, chunk, number, params)) for chunk, bins, labels in chunks]
    held = [(bins, at, np.zeros(len(at), np.int64), times, weighted) for bins, at, times, weighted in held]
    first = 0
    for level in range(params.max_depth):
        tried = _tried(params.seed, number, level, len(tree) - first, features, min(params.features_per_split, features))
        n, total = np.zeros((2, *tried.shape, width))
        for rows in held:
            _add_histograms(n, total, *rows, tried)
        above, first = first, len(tree)
        tree = _extended(tree, _best_splits(n, total, tried, params), value)
        if len(tree) == first:
            break
        paths = _paths(tree)
        for i, (bins, at, node, times, weighted) in enumerate(held if level + 1 < params.max_depth else []):
            node = _next(bins, at, node + above, paths) - first
            if len(node) and node.min() < 0:  # some rows are in leaves
                open_ = np.flatnonzero(node >= 0)
                at, node, times, weighted = at[open_], node[open_], times[open_], weighted[open_]
            held[i] = bins, at, node, times, weighted
    return tree


def grow(rows: DataFrame, params: ForestParams, parts: int, low: float, high: float) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The trees, as arrays of ``NODE``, and the bounds of the bins they split at.

    ``rows`` has the columns ``features`` (an array of values from 0 to 1) and
    ``label`` (from ``low`` to ``high``).  A seed repeats the trees when rows
    come in the same partitions and order.
    """
    spark, middle, params = rows.sparkSession, low / 2 + high / 2, replace(params, seed=params.seed % 2**63)
    bounds = bin_bounds(rows, params.max_bins)
    width, features = max(map(len, bounds)) + 1, len(bounds)
    k, groups = min(params.features_per_split, features), min(params.parallel_fits, params.num_trees)
    tasks = (
        _binned(rows, bounds, middle, parts).withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
        .withColumn("task", F.col("part") * groups + F.col("share"))
        .repartitionById(parts * groups, F.col("task").cast("int")).sortWithinPartitions("task", "chunk").select("task", "chunk", "bins", "labels")
    )
    root, value = np.array([(0, _LEAF, 0, middle, 0.0)], NODE), lambda mean: np.clip(mean + middle, low, high)

    def whole_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, own in groupby(_chunks(batches), lambda x: x[0]):
            held = [x[1:] for x in own]
            for t in range(task, params.num_trees, groups):
                yield pa.RecordBatch.from_arrays([pa.array([t]), pa.array([_grown(held, t, root, features, width, params, value).tobytes()], pa.binary())], ["tree", "nodes"])

    if parts == 1:
        found = tasks.mapInArrow(whole_trees, "tree long, nodes binary").toArrow().sort_by("tree")
        return [np.frombuffer(x, NODE) for x in found["nodes"].to_pylist()], bounds
    tasks = tasks.persist(StorageLevel.MEMORY_AND_DISK)
    trees, first = [root] * params.num_trees, [0] * params.num_trees

    def level_of(level: int) -> DataFrame:
        shared = spark.sparkContext.broadcast((trees, first))

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trees, first = shared.value
            for task, own in groupby(_chunks(batches), lambda x: x[0]):
                numbers = [t for t in range(task % groups, len(trees), groups) if first[t] < len(trees[t])]
                tried = {t: _tried(params.seed, t, level, len(trees[t]) - first[t], features, k) for t in numbers}
                found = {t: np.zeros((2, *tried[t].shape, width)) for t in numbers}
                while block := list(islice(own, _BLOCK)):  # so many chunks for one tree, whose sums then stay in the processor's cache
                    for t in numbers:
                        for _, chunk, bins, labels in block:
                            _add_sums(*found[t], bins, labels, chunk, t, trees[t], level, tried[t], params)
                for t in numbers:
                    n, total = found.pop(t)
                    yield pa.RecordBatch.from_arrays([pa.array([task // groups]), pa.array([t]), pa.array([n.astype(np.uint32).tobytes()], pa.binary()), pa.array([total.tobytes()], pa.binary())], ["part", "tree", "n", "total"])

        def joined(table: pa.Table) -> pa.Table:
            table = table.sort_by("part")  # sums are rounded alike in every run
            t, shape = table["tree"][0].as_py(), (-1, k, width)
            n = sum(np.frombuffer(x.as_py(), np.uint32).astype(float) for x in table["n"]).reshape(shape)
            total = sum(np.frombuffer(x.as_py()) for x in table["total"]).reshape(shape)
            splits = _best_splits(n, total, _tried(params.seed, t, level, len(n), features, k), params)
            return pa.table({"tree": pa.array([t]), "splits": pa.array([splits.tobytes()], pa.binary())})

        return tasks.mapInArrow(sums, "part long, tree long, n binary, total binary").groupBy("tree").applyInArrow(joined, "tree long, splits binary")

    try:
        for level in range(params.max_depth):
            found = level_of(level).toArrow()
            first = [len(t) for t in trees]
            for t, splits in zip(found["tree"].to_pylist(), found["splits"].to_pylist()):
                trees[t] = _extended(trees[t], np.frombuffer(splits, _SPLIT), value)
            if all(len(t) == n for t, n in zip(trees, first)):
                break
    finally:
        tasks.unpersist()
    return trees, bounds


def _extended(tree: np.ndarray, splits: np.ndarray, value: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """A tree with the nodes of its last level split."""
    tree, begin = tree.copy(), len(tree) - len(splits)
    if begin == 0:
        tree["value"] = value(splits["total"] / np.maximum(splits["n"], 1))
    done = np.flatnonzero(splits["feature"] >= 0)
    own, at = splits[done], begin + done
    new = np.zeros(2 * len(own), NODE)
    new["cut"], new["left"] = _LEAF, len(tree) + np.arange(len(new))
    new["value"][::2] = value(own["left_total"] / own["left_n"])
    new["value"][1::2] = value((own["total"] - own["left_total"]) / (own["n"] - own["left_n"]))
    tree["feature"][at], tree["cut"][at], tree["left"][at] = own["feature"], own["cut"], new["left"][::2]
    tree["gain"][at] = own["gain"] * own["n"]
    return np.concatenate([tree, new])
