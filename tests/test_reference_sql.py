"""Every job with a SQL statement of its result matches DuckDB on small tables.

``sf0.001`` is the smallest regular table set; ``odd`` adds NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import pytest

from adyield.plans import jobs, reference_sql
from compare import diff, duckdb_over, rows_of_duckdb, rows_of_spark
from folders import data_dir

CASES = [(folder, name) for folder in ("sf0.001", "odd") for name in sorted(reference_sql.BY_QUERY)]


@pytest.fixture(scope="module")
def connections():
    return {folder: duckdb_over(data_dir(folder)) for folder in ("sf0.001", "odd")}


@pytest.mark.parametrize("folder,name", CASES)
def test_job_matches_sql(spark, connections, folder, name):
    result = getattr(jobs, name)(spark, data_dir(folder))
    problems = diff(rows_of_spark(result), rows_of_duckdb(connections[folder], reference_sql.BY_QUERY[name]))
    assert not problems, "\n".join(problems)
