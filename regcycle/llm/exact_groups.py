"""From pairs that only seem similar to groups of texts that are.

Similarity joins find pairs whose sketches are close.  ``close_links`` compares
the members of many meetings by sketch and keeps no more links than it takes to
hold together what is close.  ``similar_links`` then compares full shingle sets
within each group that those links form; every set moves once, however many
meetings its text was in.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regcycle.llm.components import components
from regcycle.llm.tables import stored
from regcycle.llm.words import by_size, gather, shingles, words_of

#: Most members, and most shingles, that one task compares with each other.
MOST_MEMBERS = 4096
MOST_SHINGLES = 4_000_000


class Forest:
    """Disjoint groups of 0 to n - 1, joined pair by pair."""

    def __init__(self, groups: np.ndarray):
        self.root = groups

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Joins the groups of each pair; returns which pairs were needed for it."""
        parent: dict[int, int] = {}

        def top(x: int) -> int:
            while x in parent:
                x = parent[x]
            return x

        needed = np.zeros(len(a), bool)
        for i, (x, y) in enumerate(zip(self.root[a].tolist(), self.root[b].tolist())):
            x, y = top(x), top(y)
            if x != y:
                parent[max(x, y)] = min(x, y)
                needed[i] = True
        if parent:
            old = np.array(sorted(parent))
            new = np.array([top(x) for x in old.tolist()])
            at = np.minimum(np.searchsorted(old, self.root), len(old) - 1)
            self.root = np.where(old[at] == self.root, new[at], self.root)
        return needed


def whole_groups(batches: Iterator[pa.RecordBatch], rows: int = 20_000) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables of about ``rows`` that never part equal values."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if len(batch):
            waiting.append(batch)
        if sum(map(len, waiting)) < rows:
            continue
        table = pa.Table.from_batches(waiting)
        keys = table.column(0).to_numpy()
        cut = int(np.flatnonzero(keys != keys[-1])[-1]) + 1 if keys[0] != keys[-1] else 0
        if cut:
            yield table.slice(0, cut)
        waiting = table.slice(cut).to_batches()
    if waiting:
        yield pa.Table.from_batches(waiting)


def close_links(
    meetings: DataFrame, close: Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray],
    most_members: int = MOST_MEMBERS, attach: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Links (a, b) that hold together the close members of each meeting.

    ``meetings`` has one row per member: ``key``, ``no``, ``n`` (size of its
    set) and ``sketch``, 32-bit numbers as bytes, equally many within a
    meeting.  ``attach`` may add the sketches later, by ``group`` (the key) and ``no``.  ``close(x, n, y, m)`` tells which sketches ``x`` and ``y`` (one a
    row) of sets of sizes ``n`` and ``m`` are close.  Members that others
    already connect are not compared again, so copies by the thousand make
    as many links, not as many as there are pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches):
            key, no, part_of, n = (table.column(i).to_numpy() for i in range(4))
            sketches = table.column(4).combine_chunks()
            at = np.frombuffer(sketches.buffers()[1], np.int32)[sketches.offset : sketches.offset + len(key) + 1] // 4
            data = np.frombuffer(sketches.buffers()[2] or b"", np.uint8)
            data = data[: len(data) // 4 * 4].view(np.uint32)
            forest, found = Forest(np.unique(np.stack([key, part_of]), axis=1, return_inverse=True)[1].reshape(-1)), []
            first = np.arange(len(key) - 1)
            for step in range(1, len(key)):
                first = first[first + step < len(key)]
                first = first[key[first] == key[first + step]]
                if not len(first):
                    break
                a = first[forest.root[first] != forest.root[first + step]]
                for width in np.unique(at[a + 1] - at[a]):
                    i = a[at[a + 1] - at[a] == width]
                    for i in np.array_split(i, len(i) * int(width) // 2**20 + 1):
                        places = np.arange(width)
                        i = i[close(data[at[i][:, None] + places], n[i], data[at[i + step][:, None] + places], n[i + step])]
                        i = i[forest.join(i, i + step)]
                        found.append(np.stack([no[i], no[i + step]]))
            links = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(links[0]), pa.array(links[1])], ["a", "b"])

    def compare(members: DataFrame) -> DataFrame:
        dealt = attach(members).select("task", "no", "part_of", "n", "sketch").repartition("task").sortWithinPartitions("task", "no")
        return stored(dealt.mapInArrow(run, "a long, b long").distinct(), "close-links")

    return _linked(meetings.withColumnRenamed("key", "group"), compare, most_members, None)


def _links_of_sets(table: pa.Table, percent: int) -> pa.RecordBatch:
    """Links between members whose sets are similar, no more than it takes to join their groups."""
    no, group, sets = table["no"].to_numpy(), table["part_of"].to_numpy(), table["own"].combine_chunks()
    sizes = np.diff(np.frombuffer(sets.buffers()[1], np.int32)[sets.offset : sets.offset + len(no) + 1]) // 8
    member = np.repeat(np.arange(len(no)), sizes)
    values = np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in sets])
    # Where each shingle occurs: members in order, one shingle after another.
    order = np.argsort(values, kind="stable")
    ranked = values[order]
    begins = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
    counts = np.diff(np.append(begins, len(ranked)))
    shingle = np.empty(len(values), np.int64)
    shingle[order] = np.repeat(np.arange(len(begins)), counts)
    holders, ends = member[order], np.append(0, np.cumsum(sizes))
    forest, links = Forest(np.unique(group, return_inverse=True)[1]), []
    for i in range(len(no)):
        if (forest.root == forest.root[0]).all():
            break
        own = shingle[ends[i] : ends[i + 1]]
        own = own[counts[own] > 1]
        common = np.bincount(holders[gather(begins[own], counts[own])], minlength=len(no))
        like = np.flatnonzero((100 * common >= percent * (sizes + sizes[i] - common)) & (forest.root != forest.root[i]))
        like = like[forest.join(np.full(len(like), i), like)]
        links.append(np.stack([np.full(len(like), no[i]), no[like]]))
    found = np.concatenate(links, axis=1) if links else np.zeros((2, 0), np.int64)
    return pa.RecordBatch.from_arrays([pa.array(found[0]), pa.array(found[1])], ["a", "b"])


def _compared(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the members of each task that are similar and not yet in one part.

    ``members`` has ``task``, ``no``, ``part_of`` and, to find its text in ``docs``, ``first`` and ``print``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for batch in batches for part in by_size(batch, 4)):
            words = words_of(batch.column(4))
            own = [shingles(words.of(i), shingle_words).tobytes() for i in range(len(batch))]
            # An id can stand on several texts.
            same = pa.array([hashlib.blake2b(x, digest_size=16).digest() == y for x, y in zip(own, batch.column(3).to_pylist())], pa.bool_())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(own, pa.binary())], ["task", "no", "part_of", "own"]).filter(same)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, 500):
            task = table["task"].to_numpy()
            cuts = [0, *(np.flatnonzero(task[1:] != task[:-1]) + 1).tolist(), len(task)]
            for begin, end in zip(cuts, cuts[1:]):
                yield _links_of_sets(table.slice(begin, end - begin), percent)

    # What is wanted grows with the corpus, so it is not broadcast, however small it is now.
    wanted = members.select("task", "no", "part_of", "first", "print").hint("merge")
    sets = docs.join(wanted, docs["id"].eqNullSafe(wanted["first"])).select("task", "no", "part_of", "print", "text").mapInArrow(read, "task long, no long, part_of long, own binary")
    return stored(sets.repartition("task").dropDuplicates(["task", "no"]).sortWithinPartitions("task").mapInArrow(compare, "a long, b long"), "similar-links")


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    """``members`` with the part of its group that each belongs to by ``links``."""
    parts = components(links)
    return members.drop("part_of").join(parts, members["no"] == parts["node"], "left").withColumn("part_of", F.coalesce("component", "no")).drop("node", "component")


def _linked(members: DataFrame, compare: Callable[[DataFrame], DataFrame], most_members: int, most_shingles: int | None) -> DataFrame:
    """What ``compare`` finds within each ``group`` of ``members``, enough links to connect all that it can.

    ``compare`` takes members with a ``task`` and the ``part_of`` the group they
    are known to belong to, and compares the parts within each task.  A group
    that fits one task is compared there.  A larger one is dealt to several
    tasks, twice by different rules, which connects nearly all of it; what
    then stands outside its largest part is compared with every member.
    """

    def tasks_for(count: Column, size: Column) -> Column:
        by_count = F.ceil(count / most_members)
        return (F.greatest(by_count, F.ceil(size / most_shingles)) if most_shingles else by_count).cast("int")

    task = lambda *by: F.xxhash64("group", *by)
    room = members.groupBy("group").agg(F.count("*").alias("members"), tasks_for(F.count("*"), F.sum("n")).alias("tasks")).where("members > 1").drop("members")
    dealt = stored(members.join(room, "group").withColumn("part_of", F.col("no")), "members")
    found = compare(dealt.withColumn("task", task(F.pmod(F.xxhash64("no"), "tasks"))))
    large = stored(dealt.where("tasks > 1"), "large-groups")
    if large.isEmpty():
        return found
    found = found.unionByName(compare(_labelled(large, found).withColumn("task", task(F.pmod(F.xxhash64("no", F.lit(1)), "tasks"), F.lit(1)))))
    parts = stored(_labelled(large, found), "parts")
    main = parts.groupBy("group", "part_of").count().groupBy("group").agg(F.max_by("part_of", F.struct("count", "part_of")).alias("main"))
    apart = parts.join(main, "group").withColumn("outside", F.col("part_of") != F.col("main"))
    split = apart.groupBy("group").agg(
        tasks_for(2 * F.count_if("outside"), 2 * F.sum(F.when(F.col("outside"), F.col("n")).otherwise(0))).alias("rows"),
        tasks_for(2 * F.count("*"), 2 * F.sum("n")).alias("columns"),
    )
    # Each share of the members outside meets each share of all members in a task of its own.
    shared = apart.join(split.where("rows > 0"), "group").withColumn("row", F.pmod(F.xxhash64("no", F.lit(2)), "rows")).withColumn("column", F.pmod(F.xxhash64("no", F.lit(3)), "columns"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n).cast("long") - 1))
    last = shared.where("outside").withColumn("column", every("columns")).unionByName(shared.withColumn("row", every("rows")))
    return found.unionByName(compare(last.withColumn("task", task("row", "column", F.lit(2))).dropDuplicates(["task", "no"])))


def similar_links(
    links: DataFrame, classes: DataFrame, docs: DataFrame, shingle_words: int, percent: int, most_members: int = MOST_MEMBERS, most_shingles: int = MOST_SHINGLES
) -> DataFrame:
    """Links (a, b) between similar texts, enough to connect all that are similar within the groups that ``links`` form.

    ``classes`` has ``no``, ``n`` (shingles), ``print`` (their digest) and ``first``, an
    id in ``docs`` (``id``, ``text``), of every text.
    """
    groups = components(links)
    members = groups.join(classes.select("no", "n", "first", "print"), groups["node"] == F.col("no")).withColumnRenamed("component", "group").drop("node")
    return _linked(members, lambda dealt: _compared(dealt, docs, shingle_words, percent), most_members, most_shingles)


def group_labels(classes: DataFrame, links: DataFrame) -> DataFrame:
    """The smallest id (``component_id``) behind every digest (``print``) that ``links`` or equal sets connect."""
    groups = components(links)
    named = classes.join(groups, classes["no"] == groups["node"], "left").select("print", "first", "docs", "component")
    least = named.where("component is not null").groupBy("component").agg(F.min("first").alias("component_id"))
    return named.join(least, "component").select("print", "component_id").unionByName(
        named.where("component is null and docs > 1").select("print", F.col("first").alias("component_id"))
    )
