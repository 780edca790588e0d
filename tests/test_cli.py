"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from tablevet.cli import main


@pytest.fixture
def command(spark, data_root):
    path = str(data_root / "sf0.001" / "meter_readings.parquet")
    base_args = [
        "utility",
        "readings",
        "--parquet",
        path,
        "--key-columns",
        "account_id",
        "meter_code",
    ]
    return lambda *options: main([*base_args, *options])


def test_failed_check_is_reported_without_failing_run(command, capsys):
    assert (
        command("--lud-column", "load_date", "--partition", "district=miller's vale")
        == 0
    )
    report = json.loads(capsys.readouterr().out)
    assert len(report) == 6 and report["find_duplicates"]["status"] == "Failed"


def test_strict_mode_exits_nonzero_on_failed_check(command, tmp_path):
    output = tmp_path / "report.json"
    assert (
        command("--strict", "--checks", "find_duplicates", "--output", str(output)) == 1
    )
    assert list(json.loads(output.read_text())) == ["find_duplicates"]
    assert (
        command("--strict", "--checks", "check_completeness", "--max-null-pct", "100")
        == 0
    )


def test_existing_report_is_not_overwritten(command, tmp_path):
    output = tmp_path / "report.json"
    output.write_text("yesterday")
    assert command("--checks", "find_nulls", "--output", str(output)) == 2
    assert output.read_text() == "yesterday"


def test_per_key_filter_matches_row_filter(command, capsys):
    def get_details(*options):
        assert command("--checks", "key_density", *options) == 0
        return json.loads(capsys.readouterr().out)["key_density"]["details"]

    predicate = "account_id IN (SELECT account_id FROM utility.readings WHERE district = 'north')"
    per_key_details = get_details("--where-per-key", "account_id", predicate)
    assert per_key_details == get_details("--where", predicate) != get_details()


def test_empty_scope_produces_no_report(command, capsys):
    assert command("--where", "false") == 2
    assert capsys.readouterr().out == ""
