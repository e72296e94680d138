"""Every query with reference SQL returns the rows the SQL states, at sf0.01."""

from __future__ import annotations

import pytest

from regcycle.plans import batches, log_reports, models, reference_sql, reference_sql_names, registry_reports, source_reports, streams
from tests.reference import diff, duck_rows

MODULES = (log_reports, registry_reports, source_reports, batches, models, streams)


def query_of(name: str):
    for mod in MODULES:
        fn = getattr(mod, name, None)
        if fn is not None:
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql(spark, sf001, name):
    df = query_of(name)(spark, sf001)
    cols, expected = duck_rows(reference_sql(name), sf001)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (df.columns, cols)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem


@pytest.mark.parametrize("name", reference_sql_names())
def test_query_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    df = query_of(name)(spark, odd_dir)
    _, expected = duck_rows(reference_sql(name), odd_dir)
    problem = diff([tuple(r) for r in df.collect()], expected)
    assert problem is None, problem
