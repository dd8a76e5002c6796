"""Every job with reference SQL returns what the SQL returns.

Runs at sf0.01 and on the ``odd`` tables (NULLs, repeated deliveries,
unknown codes).  The SQL shares no code with the Spark jobs.
"""

from __future__ import annotations

import pytest

from compare import ORDERED, duckdb_over, same_rows
from conftest import data_dir
from dutyroll.plans import (analysis_jobs, change_jobs, history_jobs, ingest, insight_jobs, report_jobs, rollup_jobs,
                            stream_jobs, upkeep_jobs)
from dutyroll.plans.reference_sql import REFERENCE_SQL

MODULES = [ingest, rollup_jobs, change_jobs, report_jobs, analysis_jobs, stream_jobs, history_jobs, upkeep_jobs, insight_jobs]


def job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


_connections: dict[str, object] = {}


def _con(folder: str):
    if folder not in _connections:
        _connections[folder] = duckdb_over(folder)
    return _connections[folder]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, name, folder):
    source = data_dir(folder)
    got = [tuple(r) for r in job(name)(spark, source).collect()]
    expected = _con(source).sql(REFERENCE_SQL[name]).fetchall()
    ok, message = same_rows(got, expected, ordered=name in ORDERED)
    assert ok, f"{name} on {folder}: {message}"
