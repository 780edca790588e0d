"""Compare each warehouse job that has a SQL equivalent with the output of that query."""

import pytest

from tablevet.metering.restated import load_sql_statements
from tests.support import assert_matches_sql, run_selected_jobs, warehouse_views

STATEMENTS = load_sql_statements()


@pytest.fixture(scope="module")
def runs(request, spark, warehouse):
    return run_selected_jobs(request, spark, warehouse)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(runs, warehouse, name):
    assert_matches_sql(
        runs[name].result(), warehouse_views(warehouse).sql(STATEMENTS[name])
    )
