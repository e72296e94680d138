"""Min-max scaling: learn each feature's range, apply it to any rows.

The scaler's state is a (feature, min, max) table learned in one aggregation
over the fit rows.  Applying it is column arithmetic, so scaling stays inside
whole-stage code generation.  A constant feature (max = min) maps to
``x - min`` -- 0 on the fit rows -- never 0.5, and values are not clipped, so
other batches may fall outside [0, 1].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regcycle.config import FEATURES


def minmax_ranges(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(feature, min, max, n) of every feature over the rows, in one pass.

    NULLs are ignored; NaN counts as greater than every number, as in Spark's
    ordering of doubles.  ``n`` is the number of rows.
    """
    aggs = [F.count(F.lit(1)).alias("__n")]
    for f in features:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.col(f"{f}__min").alias("min"), F.col(f"{f}__max").alias("max")) for f in features]
    return wide.select(F.explode(F.array(*rows)).alias("r"), "__n").select("r.*", F.col("__n").alias("n"))


def collect_ranges(ranges: DataFrame) -> dict[str, tuple[float, float]]:
    """The ranges table as a dict; one small row per feature reaches the driver."""
    return {r["feature"]: (r["min"], r["max"]) for r in ranges.select("feature", "min", "max").collect()}


def minmax_apply(df: DataFrame, ranges: dict[str, tuple[float, float]], passthrough_after: bool = True) -> DataFrame:
    """Scale the ranged features; other columns follow them unchanged.

    ``(x - min) / (max - min)``, or ``x - min`` when max = min.
    """
    scaled = []
    for f, (lo, hi) in ranges.items():
        lo_c, hi_c = F.lit(lo).cast("double"), F.lit(hi).cast("double")
        span = F.when(hi_c == lo_c, F.lit(1.0)).otherwise(hi_c - lo_c)
        scaled.append(((F.col(f) - lo_c) / span).alias(f))
    rest = [F.col(c) for c in df.columns if c not in ranges]
    cols = [*scaled, *rest] if passthrough_after else [*rest, *scaled]
    return df.select(*cols)
