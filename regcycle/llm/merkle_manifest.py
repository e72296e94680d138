"""A manifest of a dataset whose root digest vouches for every row.

Every row is a leaf.  Runs of three consecutive digests are hashed to one, per
group of rows until one is left, and then over the groups.  Nodes are stored by
content: a record names a node by its digest and lists its children, packed
with the records of the levels right below it.  A leaf's proof is found from
the root down: the digits of its rank say which child to enter, the others are
its siblings there.  Read from the leaf up, they let anyone recompute the root.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regcycle.llm.tables import stored

#: Children of a node.
FAN = 3
#: Levels whose records are stored together.
LEVELS = 6
_PACK = FAN**LEVELS
_PATH = "path array<struct<left:string,right:string>>"


def leaf_digest(columns: Sequence[str]) -> Column:
    """SHA-256 of the values in order: ``-`` for null, else the number of UTF-8 bytes, a colon and the value."""
    text = [F.col(f"`{c}`").cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in text)).cast("binary"), 256)


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with ``rank`` and ``size`` within their ``tree``, though no task holds a whole tree."""
    by = ["tree", *order, "digest"]
    placed = leaves.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("part", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id())
    placed = stored(placed, "sorted-leaves")
    whole = Window.partitionBy("tree")
    before = F.coalesce(F.sum("n").over(whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counts = placed.groupBy("part", "tree").agg(F.min("at").alias("begin"), F.count("*").alias("n"))
    counts = counts.select("part", "tree", (before - F.col("begin")).alias("shift"), F.sum("n").over(whole).alias("size"))
    return placed.join(counts, ["part", "tree"]).withColumn("rank", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _parents(level: Column) -> Column:
    """The children of each node over a level of digests."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(level) - 1) / FAN).cast("int")), lambda i: F.slice(level, i * FAN + 1, FAN))


def _digests(children: Column) -> Column:
    return F.transform(children, lambda run: F.sha2(F.concat_ws("", run).cast("binary"), 256))


@dataclass(frozen=True)
class Trees:
    """``roots``: tree, digest and how many packs lie between root and leaf; ``records``: digest and nodes, for each layer of packs from below."""

    roots: DataFrame
    records: list[DataFrame]


def _grow(leaves: DataFrame) -> Trees:
    """The trees over ``leaves`` (``tree``, ``size`` of the tree, ``rank`` and ``digest``)."""
    roots, records, layer = [], [], leaves
    while True:
        roots.append(layer.where("size = 1").select("tree", "digest", F.lit(len(records)).alias("packs")))
        layer = layer.where("size > 1")
        if layer.isEmpty():
            return Trees(stored(reduce(DataFrame.unionByName, roots), "roots"), records)
        level = F.transform(F.array_sort(F.collect_list(F.struct("rank", "digest"))), lambda x: x["digest"])
        packs = layer.groupBy("tree", "size", F.floor(F.col("rank") / _PACK).alias("pack")).agg(level.alias("level"))
        packs = packs.withColumn("nodes", F.array().cast("array<struct<digest:string,children:array<string>>>"))
        for below in range(LEVELS):
            more = F.col("size") > FAN**below  # else one node is left, the root
            packs = packs.withColumn("children", F.when(more, _parents(F.col("level")))).withColumn("above", _digests(F.col("children")))
            nodes = F.zip_with("above", "children", lambda digest, children: F.struct(digest.alias("digest"), children.alias("children")))
            packs = packs.withColumn("nodes", F.when(more, F.concat("nodes", nodes)).otherwise(F.col("nodes"))).withColumn("level", F.coalesce("above", "level"))
        packs = stored(packs.select("tree", F.ceil(F.col("size") / _PACK).alias("size"), F.col("pack").alias("rank"), F.col("level")[0].alias("digest"), "nodes"), "digest-records")
        records.append(packs.select("digest", "nodes"))
        layer = packs.drop("nodes")


def _descend(asked: DataFrame, records: DataFrame) -> DataFrame:
    """Follows requests down one pack.

    ``asked`` has the ``digest`` a pack begins with, the ``path`` from there to
    the root, the tree's ``top``, the ``size`` of the pack's lowest level and
    ``requests``, each with a ``rank`` there.  Returns the requests' fields with the
    ``digest`` each ends at, the tree's top and the path from that to the root.
    """
    wanted = asked.schema["requests"].dataType.elementType
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in wanted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 8) for whole in batches for i in range(0, len(whole), 8)):
            asked_of, of = pc.list_flatten(batch["requests"]), pc.list_parent_indices(batch["requests"])
            ends, left, right, stops = [], [], [], [0]
            for path, size, ranks, nodes in zip(batch["path"].to_pylist(), batch["size"].to_pylist(), batch["requests"], batch["nodes"].to_pylist()):
                children, top = {x["digest"]: x["children"] for x in nodes}, nodes[-1]["digest"]
                depth = next(d for d in range(LEVELS + 1) if FAN**d >= min(size, _PACK))
                above = [x["left"] for x in path], [x["right"] for x in path]
                for rank in ranks.values.field("rank").to_pylist():
                    at, segment = top, []
                    for level in reversed(range(depth)):
                        digit = rank // FAN**level % FAN
                        siblings = children[at]
                        segment.append(("".join(siblings[:digit]), "".join(siblings[digit + 1 :])))
                        at = siblings[digit]
                    segment.reverse()
                    ends.append(at)
                    left += [x for x, _ in segment] + above[0]
                    right += [x for _, x in segment] + above[1]
                    stops.append(len(left))
            steps = pa.StructArray.from_arrays([pa.array(left, pa.string()), pa.array(right, pa.string())], ["left", "right"])
            paths = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), steps)
            yield pa.RecordBatch.from_arrays([*asked_of.flatten(), pa.array(ends, pa.string()), batch["top"].take(of), paths], [*(f.name for f in asked_of.type), "digest", "top", "path"])

    joined = asked.join(records.dropDuplicates(["digest"]), "digest").select("top", "path", "size", "requests", "nodes")
    return joined.mapInArrow(run, f"{fields}, digest string, top string, {_PATH}")


def _paths(trees: Trees, starts: DataFrame, leaves: DataFrame) -> DataFrame:
    """``leaves`` with their ``path`` and the ``top`` of their tree; the paths of the tops are in ``starts`` (``tree``, ``path``)."""
    roots = stored(trees.roots.join(starts, "tree").withColumn("top", F.col("digest")), "root-paths")
    alone = leaves.where("size = 1").join(roots.select("tree", "top", "path"), "tree")
    above = None
    for layer in reversed(range(len(trees.records))):
        here = roots.where(F.col("packs") == layer + 1).select("tree", F.lit(0).cast("long").alias("pack"), "digest", "top", "path")
        above = here if above is None else here.unionByName(above.select("tree", F.col("place").alias("pack"), "digest", "top", "path"))
        place = F.floor(F.col("rank") / _PACK**layer)
        # Requests for leaves of one pack go down to it as one.
        asked = leaves.where(F.col("size") > _PACK**layer).withColumn("place", place).withColumn("width", F.ceil(F.col("size") / _PACK**layer))
        if layer:
            asked = asked.select("tree", "width", "place").distinct()
        carried = [c for c in asked.columns if c not in ("digest", "width")]
        request = F.struct((F.col("place") % _PACK).alias("rank"), *(F.col(c).alias("leaf_rank" if c == "rank" else c) for c in carried))
        asked = asked.groupBy("tree", F.floor(F.col("place") / _PACK).alias("pack"), F.col("width").alias("size")).agg(F.collect_list(request).alias("requests"))
        above = _descend(asked.join(above, ["tree", "pack"]), trees.records[layer]).drop("rank")
        if layer:
            above = stored(above, "upper-paths")
    if above is None:
        return alone
    return above.withColumnRenamed("leaf_rank", "rank").drop("place").unionByName(alone)


def prove(docs: DataFrame, columns: Sequence[str], group_col: str, order: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Builds the manifest of ``docs`` and proves every row's place in it.

    Leaves are digests of ``columns``; they stand in the order of ``order``
    within their group, and the groups in the order of ``group_col``, null first.
    Returns ``order`` and ``carry`` unchanged, and ``leaf``, ``subroot`` (of the group),
    ``root`` and ``path``: for each level from the leaf up, the digests ``left`` and
    ``right`` of it (see ``folded``).

    Null is told apart from the empty text, in values and in ``group_col``.  Rows
    that tie in ``order`` stand in the order of their digests; repeated rows are
    leaves of their own.  A table of one row has its leaf for a root and an
    empty path; an empty table gives an empty result.  Texts of any length
    count in full, and no column name is reserved.
    """
    own = [*dict.fromkeys([*order, *carry])]
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group_col}`").cast("string")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), leaf_digest(columns).alias("digest"), *(F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(own)))
    leaves = stored(_ranked(stored(leaves, "leaves"), [f"own_{own.index(c)}" for c in order]), "ranked-leaves")
    groups = _grow(leaves.select("tree", "size", "rank", "digest"))
    tops = stored(_ranked(groups.roots.select(F.lit("").alias("tree"), "digest", F.col("tree").alias("group")), ["group"]), "group-roots")
    whole = _grow(tops.select("tree", "size", "rank", "digest"))
    start = whole.roots.select("tree", F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    starts = _paths(whole, start, tops).select(F.col("group").alias("tree"), "path")
    root = whole.roots.first()  # a single digest, or none for an empty table
    return _paths(groups, starts, leaves).select(
        *(F.col(f"own_{i}").alias(c) for i, c in enumerate(own)),
        F.col("digest").alias("leaf"), F.col("top").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"), "path",
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda at, step: F.sha2(F.concat(step["left"], at, step["right"]).cast("binary"), 256))
