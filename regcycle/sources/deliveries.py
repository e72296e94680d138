"""Delivered labelled files: validation, deduplication and current state.

Rows arrive in delivery files.  A file may repeat rows (a restarted export),
a block may be delivered again later with corrected values, and files may
land out of order.  The current state of a block is its row that is last in
the delivery order: latest ``delivered_at``, then greatest ``source_file``,
then greatest values of the remaining columns in table order (NULL lowest,
NaN highest).  That order is exactly Spark's ordering of a struct of those
columns, so "the latest row" is a ``max`` of a struct -- an aggregate with
map-side partial aggregation, safe for a block delivered very many times.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regcycle.config import FEATURES, LABEL
from regcycle.functions.metrics import is_valid
from regcycle.operators.sampling import global_positions, running_count

SOURCE_KEY = "block_id"
ORDER_HEAD = ("delivered_at", "source_file")

REASONS = ("null_key", "missing_feature", "missing_label", "bad_location")


def delivery_order(df: DataFrame, key: str = SOURCE_KEY) -> Column:
    """A struct whose ordering is the delivery order of a block's rows."""
    rest = [c for c in df.columns if c not in (key, *ORDER_HEAD)]
    return F.struct(*[F.col(c) for c in (*ORDER_HEAD, *rest)])


def reject_reason(features: tuple[str, ...] = FEATURES, label: str = LABEL, key: str = SOURCE_KEY) -> Column:
    """The first failed check of a delivered row, or NULL when it is usable."""
    feature_bad = None
    for f in features:
        bad = ~is_valid(F.col(f))
        feature_bad = bad if feature_bad is None else feature_bad | bad
    return (
        F.when(F.col(key).isNull(), F.lit(REASONS[0]))
        .when(feature_bad, F.lit(REASONS[1]))
        .when(~is_valid(F.col(label)), F.lit(REASONS[2]))
        .when((F.col("latitude") == 0.0) & (F.col("longitude") == 0.0), F.lit(REASONS[3]))
    )


def validate(df: DataFrame) -> DataFrame:
    """All columns plus ``valid`` and ``reason`` (NULL when valid)."""
    return df.withColumn("reason", reject_reason()).withColumn("valid", F.col("reason").isNull()).select(*df.columns, "valid", "reason")


def latest_delivery_per_block(df: DataFrame, key: str = SOURCE_KEY) -> DataFrame:
    """Current state of each block: its row last in the delivery order."""
    latest = df.groupBy(key).agg(F.max(delivery_order(df, key)).alias("__r"))
    return latest.select(key, "__r.*").select(*df.columns)


def drop_repeated_rows(df: DataFrame, count_col: str = "n") -> DataFrame:
    """One row per distinct whole row, with its number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))


def source_file_summary(df: DataFrame) -> DataFrame:
    """One quality line per delivery file."""
    whole = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("c"))
    invalid = reject_reason().isNotNull()
    return whole.groupBy("source_file").agg(
        F.min("delivered_at").alias("delivered_at"),
        F.sum("c").alias("n_rows"),
        F.countDistinct(SOURCE_KEY).alias("n_blocks"),
        (F.sum("c") - F.count(F.lit(1))).alias("n_repeats"),
        F.sum(F.when(invalid, F.col("c")).otherwise(F.lit(0))).alias("n_invalid"),
        F.sum(F.when(F.col(LABEL).isNull(), F.col("c")).otherwise(F.lit(0))).alias("n_null_label"),
    )


def corrected_blocks(df: DataFrame, key: str = SOURCE_KEY) -> DataFrame:
    """Blocks delivered with more than one version of their values."""
    values = F.struct(*[F.col(c) for c in (*FEATURES, LABEL)])
    order = delivery_order(df, key)
    out = df.groupBy(key).agg(
        F.countDistinct(values).alias("n_versions"),
        F.countDistinct("source_file").alias("n_deliveries"),
        F.min("delivered_at").alias("first_delivered_at"),
        F.max("delivered_at").alias("last_delivered_at"),
        F.min(order).alias("__first"),
        F.max(order).alias("__last"),
    )
    return out.where(F.col("n_versions") >= 2).select(
        key,
        "n_versions",
        "n_deliveries",
        "first_delivered_at",
        "last_delivered_at",
        F.col(f"__first.{LABEL}").alias("first_label"),
        F.col(f"__last.{LABEL}").alias("last_label"),
        (~F.col(f"__first.{LABEL}").eqNullSafe(F.col(f"__last.{LABEL}"))).alias("label_changed"),
    )


def delivery_files(df: DataFrame) -> DataFrame:
    """One row per file with its delivery number and landing time.

    The number is the run of digits right after 'delivery_' in the last path
    segment; files without one are left out.
    """
    last_segment = F.regexp_extract(F.col("source_file"), r"([^/]*)$", 1)
    digits = F.regexp_extract(last_segment, r"delivery_(\d+)", 1)
    files = df.groupBy("source_file").agg(F.min("delivered_at").alias("delivered_at"))
    return files.withColumn("delivery_no", F.when(digits != "", digits.cast("decimal(38,0)"))).where(F.col("delivery_no").isNotNull())


def late_delivery_files(df: DataFrame) -> DataFrame:
    """Files that landed after at least one file with a higher delivery number.

    For a file f, the overtaking files are those with a higher number and an
    earlier landing.  Counting them is a two-dimensional dominance count,
    done here without pairing files.  Distinct delivery numbers get dense
    ranks; the ranks above r split into at most log2(F) aligned rank blocks
    (one per zero bit of r, the sibling block at that level).  Each (file,
    block) question is answered by a running count over that block ordered
    by landing time, computed with a distributed running count so that even
    the largest block is spread over many tasks.  The largest lag is the
    landing time minus the earliest landing among all files of a higher
    number: the minimum of the same blocks' minima.
    """
    files = delivery_files(df)
    numbers = files.select("delivery_no").distinct()
    ranked_numbers, n_numbers = global_positions(numbers, [F.col("delivery_no")], "r")
    ranked = files.join(ranked_numbers, "delivery_no")
    levels = max(1, int(max(n_numbers - 1, 1)).bit_length())
    lvl = F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("lvl")
    # Data rows: each file sits in one block per level.
    data = ranked.select("delivered_at", "r", lvl).select(
        "lvl", F.expr("shiftright(r, lvl)").alias("blk"), "delivered_at",
        F.lit(1).alias("kind"), F.lit(None).cast("string").alias("q"),
    )
    # Question rows: at each level where bit lvl of r is 0, the sibling block
    # above holds only higher ranks; together these blocks are all of them.
    quest = ranked.select("source_file", "delivered_at", "r", lvl).where(
        F.expr("shiftright(r, lvl)").bitwiseAND(F.lit(1)) == 0
    ).select(
        "lvl", (F.expr("shiftright(r, lvl)") + 1).alias("blk"), "delivered_at",
        F.lit(0).alias("kind"), F.col("source_file").alias("q"),
    )
    # At equal landing times questions sort first, so the running count of
    # data rows before a question counts strictly earlier landings only.
    running = running_count(
        data.unionByName(quest), ["lvl", "blk"], [F.col("delivered_at"), F.col("kind")], F.col("kind") == 1, "__earlier"
    )
    block_min = data.groupBy("lvl", "blk").agg(F.min("delivered_at").alias("__bmin"))
    answers = (
        running.where(F.col("kind") == 0)
        .join(block_min, ["lvl", "blk"], "left")
        .groupBy(F.col("q").alias("source_file"))
        .agg(F.sum("__earlier").alias("n_overtaking"), F.min("__bmin").alias("__first_higher"))
    )
    out = files.join(answers, "source_file").where(F.col("n_overtaking") > 0)
    lag = F.floor((F.unix_micros("delivered_at") - F.unix_micros("__first_higher")) / F.lit(1_000_000))
    return out.select(
        "source_file",
        F.col("delivery_no").cast("long").alias("delivery_no"),
        "delivered_at",
        F.col("n_overtaking").cast("long").alias("n_overtaking"),
        lag.cast("long").alias("max_lag"),
    )


def merge_deliveries(source: DataFrame, offered: DataFrame, state_dir: str, key: str = SOURCE_KEY, parts: int = 64) -> DataFrame:
    """Upsert the rows of the ``offered`` delivery files (``source_file``) into a current-state table.

    The state is stored in ``parts`` hash partitions of the block id, a number
    that stays as it was when the state began.  A merge reads and rewrites only
    the partitions that its rows fall into.  It then records the merged files
    and the rewritten partitions in one file; a stop before that leaves the
    state as it was, and the next run merges the same files again.

    A file already recorded is skipped, so offering it again changes nothing.
    A row replaces the stored row of its block only if it is later in the
    delivery order; since that order is total, the result does not depend on
    the order files are merged in.  Returns the current table.
    """
    spark = source.sparkSession
    log_path = f"{state_dir}/merges"
    log_schema = "version long, parts int, part int, folder string, source_file string"
    try:
        log = spark.read.schema(log_schema).parquet(log_path)
    except AnalysisException as err:  # no file has been merged yet
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        log = spark.createDataFrame([], log_schema)
    version, stored_parts = log.agg(F.max("version"), F.max("parts")).first()
    version, parts = (version or 0) + 1, stored_parts or parts
    # One row for each partition, whatever the number of files and merges.
    latest = log.where("part is not null").groupBy("part").agg(F.max_by("folder", "version").alias("folder")).collect()
    folders = {r["part"]: r["folder"] for r in latest}

    pending = offered.select("source_file").distinct().join(log.select("source_file"), "source_file", "left_anti")
    rows = source.join(pending, "source_file", "left_semi").withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int"))
    touched = [r["__part"] for r in rows.select("__part").distinct().collect()]
    if touched:
        folder = f"{state_dir}/current/{version}-{uuid.uuid4().hex[:12]}"
        held = _read_parts(source, {p: folders[p] for p in touched if p in folders})
        merged = latest_delivery_per_block(held.unionByName(rows.drop("__part")), key)
        merged.withColumn("__part", F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).write.partitionBy("__part").parquet(folder)
        record = spark.createDataFrame([(p, f"{folder}/__part={p}") for p in touched], "part int, folder string")
        entry = record.unionByName(pending, allowMissingColumns=True).withColumns({"version": F.lit(version), "parts": F.lit(parts)})
        entry.select("version", "parts", "part", "folder", "source_file").coalesce(1).write.mode("append").parquet(log_path)
        folders |= {r["part"]: r["folder"] for r in record.collect()}
    return _read_parts(source, folders)


def _read_parts(like: DataFrame, folders: dict[int, str]) -> DataFrame:
    """The rows stored in ``folders``, with the columns of ``like``."""
    if not folders:
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(*folders.values())
