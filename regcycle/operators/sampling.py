"""Shuffles, positions, batch cuts and splits that repeat exactly.

Every random choice is a function of (salt, seed, key), so results do not
depend on partitioning, row order or executor loss.

Global positions never use an unpartitioned ``row_number()`` (which sends
every row to one task).  Rows are range-partitioned by the ordering and
sorted (Spark's distributed sort), each row takes its index inside its sorted
partition, and the per-partition row counts -- one small row per partition --
give each partition its offset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from regcycle.config import BATCH, DEFAULT_BOUNDS, DEFAULT_SEED, KEY
from regcycle.functions.hashing import key_hash, unit_hash
from regcycle.session import shared_dir

_PID = "__part"
_MID = "__mono"
_OFF = "__offset"


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> tuple[DataFrame, int]:
    """Add a 0-based position in ``order`` and return the row count with it.

    The sorted rows are checkpointed to the shared folder, which fixes which
    partition and index each row has, so the counts and the positions come
    from the same data and a lost executor cannot shift them.  Rows tied on
    the whole ordering take their positions in any order among themselves.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (
        df.sort(*order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("n")).collect()
    # One row per partition: the offsets are bounded by the partition count.
    offsets, total = [], 0
    for row in sorted(counts, key=lambda r: r[_PID]):
        offsets.append((row[_PID], total))
        total += row["n"]
    schema = T.StructType([T.StructField(_PID, T.IntegerType()), T.StructField(_OFF, T.LongType())])
    offsets_df = spark.createDataFrame(offsets, schema)
    in_part = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = (
        tagged.join(F.broadcast(offsets_df), _PID)
        .withColumn(pos_col, (F.col(_OFF) + in_part).cast("long"))
        .drop(_PID, _MID, _OFF)
    )
    return out, total


def shuffle_positions(df: DataFrame, key: str = KEY, seed: int = DEFAULT_SEED, pos_col: str = "pos", salt: str = "shuffle") -> DataFrame:
    """Seeded random permutation: ``pos`` runs over 0..n-1, ordered by a key hash.

    A row's place depends only on the seed and its key; adding rows never
    reorders the ones already there.
    """
    out, _ = global_positions(df, [key_hash(key, salt, seed), F.col(key)], pos_col)
    return out


def slice_batches(df: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS, pos_col: str = "pos", batch_col: str = BATCH) -> DataFrame:
    """Cut positions into numbered batches by half-open ranges.

    With bounds (b1, b2, ...) batch '1' takes pos < b1, batch '2' takes
    b1 <= pos < b2, and the last batch takes the rest.  Ids are strings.
    """
    bounds = list(bounds)
    if any(a > b for a, b in zip(bounds, bounds[1:])):
        raise ValueError(f"bounds must not decrease: {bounds}")
    expr = None
    for i, b in enumerate(bounds):
        cond = F.col(pos_col) < F.lit(int(b))
        expr = F.when(cond, F.lit(str(i + 1))) if expr is None else expr.when(cond, F.lit(str(i + 1)))
    last = F.lit(str(len(bounds) + 1))
    return df.withColumn(batch_col, last if expr is None else expr.otherwise(last))


def split_part(key: str, weights: Sequence[float], seed: int = DEFAULT_SEED, salt: str = "split") -> Column:
    """Index of the weight whose share of [0, 1) the key's hash falls in."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError(f"weights must be non-negative with a positive sum: {weights}")
    u = unit_hash(key, salt, seed)
    expr = None
    acc = 0.0
    for i, w in enumerate(weights[:-1]):
        acc += w / total
        expr = F.when(u < F.lit(acc), F.lit(i)) if expr is None else expr.when(u < F.lit(acc), F.lit(i))
    last = F.lit(len(weights) - 1)
    return (last if expr is None else expr.otherwise(last)).cast("int")


def random_split(df: DataFrame, key: str = KEY, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED, part_col: str = "part") -> DataFrame:
    """Tag each row with the index of its part; sizes are about weight * n.

    Needs no shuffle: the part is a function of the key alone.
    """
    return df.withColumn(part_col, split_part(key, weights, seed))


def split_frames(df: DataFrame, key: str = KEY, weights: Sequence[float] = (0.8, 0.2), seed: int = DEFAULT_SEED) -> list[DataFrame]:
    """The parts of :func:`random_split` as separate frames."""
    part = split_part(key, weights, seed)
    return [df.where(part == F.lit(i)) for i in range(len(weights))]


def _cut(df: DataFrame, place: Column, key: str, position: int, counts: dict[int, int]) -> tuple[int, object] | None:
    """The (hash, key) at ``position`` of the hash order, or None if repeated keys stand on both sides of it.

    ``counts`` has the rows per value of the hash's highest 16 bits.  Only the
    range with the cut is looked at more closely, until few rows are left.
    """
    shift = 48
    while True:
        for bucket in sorted(counts):
            if position < counts[bucket]:
                break
            position -= counts[bucket]
        df = df.where(F.shiftright(place, shift) == bucket)
        if not shift or counts[bucket] <= 10_000:
            break
        shift -= 16
        counts = {r[0]: r[1] for r in df.groupBy(F.shiftright(place, shift)).count().collect()}
    near = df.select(place.alias("place"), F.col(key)).orderBy("place", key).offset(max(position - 1, 0)).limit(2 if position else 1).collect()
    return None if position and near[0] == near[1] else (near[-1][0], near[-1][1])


def cut_by_hash(df: DataFrame, keys: DataFrame, key: str, salt: str, seed: int, bounds: Callable[[int], Sequence[int]]) -> Column | None:
    """Which part each row of ``df`` falls in when its hash order is cut at ``bounds``, without sorting it.

    ``keys`` has every key of ``df`` once for each row, ``bounds`` gives the
    positions to cut at for a number of rows.  At most 65,536 counts and the rows
    next to each cut reach the driver.  None: repeated keys stand on a cut,
    so that no rule on keys can part the rows.
    """
    place = key_hash(key, salt, seed)
    counts = {r[0]: r[1] for r in keys.groupBy(F.shiftright(place, 48)).count().collect()}
    total, part = sum(counts.values()), F.lit(0)
    for position in bounds(total):
        if position < total:
            cut = _cut(keys, place, key, position, counts)
            if cut is None:
                return None
            part = part + F.when((place > cut[0]) | (place == cut[0]) & (F.col(key) >= F.lit(cut[1])), 1).otherwise(0)
    return part


def cut_batches(df: DataFrame, keys: DataFrame, bounds: Sequence[int] = DEFAULT_BOUNDS, key: str = KEY, seed: int = DEFAULT_SEED, batch_col: str = BATCH) -> DataFrame:
    """Shuffled rows in numbered batches, as :func:`shuffle_positions` and :func:`slice_batches` give them."""
    part = cut_by_hash(df, keys, key, "shuffle", seed, lambda _: bounds)
    if part is None:
        return slice_batches(shuffle_positions(df, key, seed, "__pos"), bounds, "__pos", batch_col).drop("__pos")
    return df.withColumn(batch_col, (part + 1).cast("string"))


def holdout_flags(df: DataFrame, key: str = KEY, test_size: float = 0.2, seed: int = DEFAULT_SEED, flag_col: str = "holdout") -> DataFrame:
    """Flag exactly ceil(test_size * n) rows as held out, chosen by a key hash.

    They are the first ones in the order of the salted key hash.  Rows are
    only sorted if repeated keys stand right on the cut.
    """
    if not 0.0 <= test_size <= 1.0:
        raise ValueError(f"test_size must be within [0, 1]: {test_size}")
    part = cut_by_hash(df, df.select(key), key, "holdout", seed, lambda n: [math.ceil(test_size * n)])
    if part is not None:
        return df.withColumn(flag_col, part == 0)
    positioned, n = global_positions(df, [key_hash(key, "holdout", seed), F.col(key)], "__pos")
    return positioned.withColumn(flag_col, F.col("__pos") < math.ceil(test_size * n)).drop("__pos")


def balanced_folds(df: DataFrame, k: int, key: str = KEY, seed: int = DEFAULT_SEED, fold_col: str = "fold") -> DataFrame:
    """Deal rows to ``k`` folds whose sizes differ by one at most, by a key hash."""
    return shuffle_positions(df, key, seed, "__pos", "folds").withColumn(fold_col, (F.col("__pos") % k).cast("int")).drop("__pos")


def holdout_split(df: DataFrame, key: str = KEY, test_size: float = 0.2, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(fit rows, holdout rows) with exactly ceil(test_size * n) held out."""
    flagged = holdout_flags(df, key, test_size, seed)
    return flagged.where(~F.col("holdout")).drop("holdout"), flagged.where(F.col("holdout")).drop("holdout")


def running_count(df: DataFrame, group: Sequence[str], order: Sequence[Column], flag: Column, out_col: str = "running") -> DataFrame:
    """Per row, how many rows of its group up to and including it satisfy ``flag``.

    Rows are range-partitioned and sorted by (group, order) -- Spark's
    distributed sort splits a large group over many partitions -- and
    checkpointed so every later step sees the same placement.  Each row then
    adds its count inside its (partition, group) slice to the counts of the
    same group in earlier partitions, which come from one small row per
    (partition, group).  No group is ever gathered into a single task.
    """
    spark = df.sparkSession
    shared_dir(spark)
    tagged = (
        df.withColumn("__flag", flag.cast("long"))
        .sort(*[F.col(g) for g in group], *order)
        .withColumn(_PID, F.spark_partition_id())
        .withColumn(_MID, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    keys = [_PID, *group]
    local = tagged.withColumn(
        "__local",
        F.sum("__flag").over(Window.partitionBy(*keys).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)),
    )
    slices = tagged.groupBy(*keys).agg(F.sum("__flag").alias("__slice"))
    before = Window.partitionBy(*group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.withColumn(_OFF, F.coalesce(F.sum("__slice").over(before), F.lit(0))).drop("__slice")
    out = local.join(offsets, keys).withColumn(out_col, (F.col("__local") + F.col(_OFF)).cast("long"))
    return out.drop(_PID, _MID, _OFF, "__flag", "__local")
