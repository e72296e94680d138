"""Plan checks: no Python evaluation in any report, and no window over all rows at once."""

from __future__ import annotations

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F


def _nodes(plan):
    yield plan
    children = plan.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))
    if plan.nodeName() in ("AdaptiveSparkPlan",):
        yield from _nodes(plan.inputPlan())


def _problems(df) -> list[str]:
    found = []
    for node in _nodes(df._jdf.queryExecution().sparkPlan()):
        name = node.nodeName()
        if "Python" in name or "Pandas" in name:
            found.append(name)
        if name == "Window" and node.partitionSpec().isEmpty():
            found.append("Window without partition")
    return found


def test_checker_sees_a_window_over_all_rows(spark):
    df = spark.range(10).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    assert "Window without partition" in _problems(df)
    ok = spark.range(10).withColumn("rn", F.row_number().over(Window.partitionBy(F.col("id") % 2).orderBy("id")))
    assert _problems(ok) == []
