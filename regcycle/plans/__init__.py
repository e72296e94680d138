"""Jobs and reports, each a function of ``(spark, data_dir)``.

``data_dir`` is a folder holding the lifecycle's tables as Parquet
(``housing_source``, ``housing_batches``, ``prediction_log``,
``model_events``, ``training_runs``).  Jobs that write tables put them in a
fresh folder under the session's shared checkpoint folder and return what
they wrote, read back.

Where a report can be stated as SQL, the SQL sits beside the plans as
``<name>.sql``; :func:`reference_sql` returns it.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """SQL text that states what report ``name`` returns, for checking it."""
    return (_HERE / "sql" / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.stem for p in (_HERE / "sql").glob("*.sql"))
