"""Empty input tables: report jobs raise EmptyScopeError and all other jobs succeed."""

import pytest

from tablevet import EmptyScopeError
from tablevet.metering.warehouse import TABLE_SPECS
from tests.awkward import generate_edge_case_rows, write_warehouse
from tests.support import JOBS, run_selected_jobs

JOBS_REJECTING_EMPTY_INPUT = {
    "check_rerun",
    "quality_report",
    "quality_report_keys_only",
    "quality_report_latest_load",
    "quality_report_mixed_types",
    "quality_report_partial",
    "quality_report_scope_list",
    "quality_report_subquery_scope",
    "quality_report_text_table",
    "report_json",
}

# Jobs that return one row per table, column or comparison side, even for empty input.
EXPECTED_ROW_COUNTS = {
    "audited_write": 2,
    "blank_value_profile": 10,
    "key_null_check": 6,
    "key_null_counts": 3,
    "null_cause_drilldown": 1,
    "suggest_check_config": len(TABLE_SPECS) + 1,
    "uniqueness_check": 3,
    "wide_table_profile": 288,
}


@pytest.fixture(scope="module")
def runs(request, spark, data_root, tmp_path_factory):
    empty_tables = {name: [] for name in generate_edge_case_rows()}
    path = write_warehouse(
        tmp_path_factory.mktemp("empty"), data_root / "sf0.001", empty_tables
    )
    return run_selected_jobs(request, spark, str(path))


@pytest.mark.parametrize("name", sorted(JOBS.keys() - JOBS_REJECTING_EMPTY_INPUT))
def test_job_handles_empty_input(runs, name):
    assert len(runs[name].result().collect()) == EXPECTED_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(JOBS_REJECTING_EMPTY_INPUT))
def test_report_raises_on_empty_input(runs, name):
    assert isinstance(runs[name].exception(), EmptyScopeError)
