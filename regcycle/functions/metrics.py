"""Regression error formulas as Spark aggregate expressions.

All metrics of one grouping come out of one ``agg``: the counts, the mean
absolute and squared error, and R².  R² follows the usual definition
``1 - SSres / SStot`` with three guards that the built-ins lack:

* all labels equal (SStot = 0): 1 when every prediction is exact, else 0;
* fewer than two labelled rows: NULL;
* NULL instead of NaN, so a comparison such as ``r2 > other`` can never be
  true by accident (in Spark NaN is greater than every number).

``regr_r2`` is the squared correlation, not this, and the ML evaluator
returns NaN or -inf on constant labels, so neither is used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid(col: Column) -> Column:
    """True for a value that is neither NULL nor NaN."""
    return col.isNotNull() & ~F.isnan(col)


def error_aggs(label: str, pred: str, labelled: Column | None = None, prefix: str = "_") -> list[Column]:
    """Aggregate expressions over the rows where ``labelled`` holds.

    Produces ``{prefix}n``, ``{prefix}sae`` (sum of absolute errors),
    ``{prefix}mse``, ``{prefix}var`` (population variance of the label),
    ``{prefix}ymin`` and ``{prefix}ymax``.  Finish them with
    :func:`finish_errors`.
    """
    y, p = F.col(label), F.col(pred)
    ok = is_valid(y) if labelled is None else labelled
    yv = F.when(ok, y)
    err = F.when(ok, y - p)
    return [
        F.count(yv).alias(f"{prefix}n"),
        F.sum(F.abs(err)).alias(f"{prefix}sae"),
        F.avg(err * err).alias(f"{prefix}mse"),
        F.var_pop(yv).alias(f"{prefix}var"),
        F.min(yv).alias(f"{prefix}ymin"),
        F.max(yv).alias(f"{prefix}ymax"),
    ]


def r2_from(n: Column, mse: Column, var: Column, ymin: Column, ymax: Column) -> Column:
    """R² from the count, mean squared error and label variance of a group."""
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ymin == ymax, F.when(mse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(mse, var))
    )


def finish_errors(prefix: str = "_") -> dict[str, Column]:
    """Columns n, mae, mse, r2 and loss from the output of :func:`error_aggs`."""
    n = F.col(f"{prefix}n")
    mse = F.col(f"{prefix}mse")
    r2 = r2_from(n, mse, F.col(f"{prefix}var"), F.col(f"{prefix}ymin"), F.col(f"{prefix}ymax"))
    return {
        "n": n,
        "mae": F.try_divide(F.col(f"{prefix}sae"), n.cast("double")),
        "mse": mse,
        "r2": r2,
        "loss": -r2,
    }


def error_columns(prefix: str = "_") -> list[str]:
    """Working column names produced by :func:`error_aggs`."""
    return [f"{prefix}{s}" for s in ("n", "sae", "mse", "var", "ymin", "ymax")]


def merged_r2(n: Column, sse: Column, sum_y: Column, m2: Column, ymin: Column, ymax: Column) -> Column:
    """R² from merged sufficient statistics (used when groups are combined).

    ``m2`` is the sum of squared deviations of the label from its mean.
    """
    return (
        F.when(n < 2, F.lit(None).cast("double"))
        .when(ymin == ymax, F.when(sse == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(F.lit(1.0) - F.try_divide(sse, m2))
    )
