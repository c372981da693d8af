"""Every job that has a DuckDB statement returns the same rows as that statement."""

from __future__ import annotations

import pytest

from compare import data_dir, diff_rows, duck_rows, duckdb_for, spark_rows
from ledgerlens.plans import entity_jobs, ledger_jobs, reference_sql, reference_sql_names, sheet_jobs

JOBS = {}
for module in (ledger_jobs, sheet_jobs, entity_jobs):
    for name in reference_sql_names():
        if hasattr(module, name):
            JOBS[name] = getattr(module, name)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_reference_sql(spark, name, scale):
    """sf0.01 is a regular sample; odd holds nulls, repeated rows and repeated keys."""
    folder = data_dir(scale)
    con = duckdb_for(folder)
    cols, expected = duck_rows(con, reference_sql(name))
    got = spark_rows(JOBS[name](spark, folder), cols)
    problem = diff_rows(got, expected)
    assert problem is None, f"{name} on {scale}: {problem}"
