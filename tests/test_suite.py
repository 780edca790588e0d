"""Tests for the six data quality checks on small tables, covering both sides of each threshold."""

import json
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import month

from tablevet import (
    CHECK_NAMES,
    CheckSpec,
    EmptyScopeError,
    Limits,
    UnreadableTableError,
    check_table,
    emit_json,
    metric_rows,
    plan_checks,
    run_checks,
    to_dict,
)
from tablevet.operators import profile
from tablevet.plans.checks import COLUMN_CHECKS
from tests.support import assert_rows, executed_plan


def check(df, name, keys=("id",), load_column=None, **options):
    """Run a single check and return its status and details."""
    entry = to_dict(run_checks(df, CheckSpec(keys, load_column, **options), [name]))[
        name
    ]
    return entry["status"], entry["details"]


def get_statuses(report):
    return [entry["status"] for entry in to_dict(report).values()]


def make_loads_df(frame, sizes, days_apart=1):
    """Build a DataFrame with one load per row count in `sizes`, oldest first."""
    days = [date(2025, 1, 1) + timedelta(i * days_apart) for i in range(len(sizes))]
    rows = [
        (row_id, day)
        for day, size in zip(days, sizes, strict=True)
        for row_id in range(size)
    ]
    return frame("id int, day date", rows)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_emit_json_prints_full_report(frame, setting, capsys, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    rows = [(i, 10.0 * i, date(2025, 1, i)) for i in range(1, 8)]
    df = frame("id int, price double, day date", [*rows, (1, None, date(2025, 1, 7))])
    emit_json(run_checks(df, CheckSpec(["id"], "day")))

    output = capsys.readouterr().out
    report = json.loads(output)
    assert output.startswith('{\n    "find_duplicates": {\n        "status": "Failed",')
    assert tuple(report) == CHECK_NAMES
    assert all(
        list(entry) == ["status", "timestamp", "details"] for entry in report.values()
    )
    checked_at = datetime.fromisoformat(report["find_nulls"]["timestamp"])
    assert abs(datetime.now().astimezone() - checked_at) < timedelta(minutes=10)

    density_stats = {"avg_count": str(8 / 7), "distinct_values": "7"}
    assert [entry["details"] for entry in report.values()] == [
        {"duplicated_rows_count": 1},
        {"total_null_count": 0, "nulls_by_column": {"id": 0}},
        {"nulls_percentage_by_column": {"price": "12%", "day": "0%"}},
        {
            "values_range_details": {
                "price": {"max": "70.0", "min": "10.0", "avg": "40.0"}
            }
        },
        {
            "key_density_details": {
                "id": {
                    "max_count": {"value": "1", "count": "2"},
                    "min_count": {"value": "2", "count": "1"},
                    **density_stats,
                    "total_records": "8",
                }
            }
        },
        {
            "max_count": {"value": "2025-01-07", "count": "2"},
            "min_count": {"value": "2025-01-01", "count": "1"},
            **density_stats,
            "moving_average": {
                "last_luds_avg": "1.0",
                "current_count": "2",
                "ratio_to_average": "2.0",
                "below_acceptable_average": False,
                "dates_analyzed": {
                    "current_date": "2025-01-07",
                    "analyzed_dates": [f"2025-01-0{day}" for day in range(6, 0, -1)],
                },
            },
        },
    ]


def test_find_duplicates_counts_keys_and_treats_nulls_as_equal(frame):
    df = frame("id int", [(1,), (1,), (1,), (2,), (None,), (None,)])
    assert check(df, "find_duplicates") == ("Failed", {"duplicated_rows_count": 2})
    assert check(df.distinct(), "find_duplicates") == (
        "Passed",
        {"duplicated_rows_count": 0},
    )
    assert check(df, "check_completeness") == (
        "Skipped",
        "Every column is a key column",
    )


def test_find_nulls_counts_null_values_per_key_column(frame):
    df = frame("a int, b string", [(None, None), (1, None), (2, "")])
    details = {"total_null_count": 3, "nulls_by_column": {"a": 1, "b": 2}}
    assert check(df, "find_nulls", ["a", "b"]) == ("Failed", details)


@pytest.mark.parametrize(
    ("nulls", "limit", "status", "label"),
    [
        (50, 5, "Passed", "5%"),
        (51, 5, "Failed", "5%"),
        (290, 29, "Passed", "29%"),
        (7, 0.7, "Passed", "0%"),
    ],
)
def test_completeness_at_threshold(spark, nulls, limit, status, label):
    df = spark.range(1000).selectExpr(
        "id", f"IF(id < {nulls}, NULL, double('nan')) AS x"
    )
    result = check(df, "check_completeness", limits=Limits(max_null_pct=limit))
    assert result == (status, {"nulls_percentage_by_column": {"x": label}})


def test_ignored_columns_cannot_fail_completeness(frame):
    df = frame("id int, x int, unused int", [(1, 1, None)])
    assert check(df, "check_completeness")[0] == "Failed"
    assert check(df, "check_completeness", ignored=["unused"])[0] == "Passed"


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checks_support_all_column_types(spark, setting, ansi):
    setting("spark.sql.ansi.enabled", ansi)
    df = spark.range(3).selectExpr(
        "id",
        f"CAST('{'9' * 38}' AS DECIMAL(38, 0)) AS huge",
        "1.5e308D AS nearly_infinite",
        "array('9', '10', '100')[id] AS digits",
        "array('1', 'x', NULL)[id] AS words",
        "int(NULL) AS unfilled",
        "NULL AS untyped",
        "now() AS moment",
        "localtimestamp() AS wall_clock",
        "current_date() AS day",
        "id = 0 AS flag",
        "X'FF' AS bytes",
        "INTERVAL 1 DAY AS days",
        "INTERVAL 1 YEAR AS years",
        "array(id) AS list",
        "struct(id) AS pair",
        "map(id, id) AS lookup",
        "parse_json('1') AS anything",
    )
    report = to_dict(run_checks(df, CheckSpec(["id"])))
    ranges = report["values_range"]["details"]["values_range_details"]
    assert "Error" not in [entry["status"] for entry in report.values()]
    assert list(ranges) == ["huge", "nearly_infinite", "digits"]
    assert ranges["huge"]["max"] == "9" * 38
    assert float(ranges["nearly_infinite"]["avg"]) == 1.5e308
    assert (ranges["digits"]["min"], ranges["digits"]["max"]) == ("9.0", "100.0")


@pytest.mark.parametrize("by", [[], ["part"]])
def test_unpivoting_wide_table_preserves_results(spark, monkeypatch, by):
    col_exprs = [
        f"CAST(nullif(id, {i}) AS {dtype}) AS {dtype}{i}"
        for i in range(12)
        for dtype in ("int", "string", "decimal", "boolean")
    ]
    df = spark.range(10).selectExpr(
        "id", "id % 2 AS part", "'word' AS note", *col_exprs
    )

    def build_report():
        return plan_checks(df, CheckSpec(["id", "int0"]), COLUMN_CHECKS, by).drop(
            "checked_at"
        )

    unpivoted_report = build_report()
    assert "posexplode" in executed_plan(unpivoted_report)
    monkeypatch.setattr(profile, "_MOST_AGGREGATES", 10_000)
    assert_rows(unpivoted_report, build_report().collect())


def test_nan_propagates_to_max_and_mean(frame):
    _, details = check(
        frame("id int, x double", [(1, 1.0), (2, math.nan)]), "values_range"
    )
    assert details["values_range_details"] == {
        "x": {"max": "NaN", "min": "1.0", "avg": "NaN"}
    }


def test_mean_stays_between_min_and_max(spark):
    _, details = check(
        spark.range(0, 3, 1, 1).selectExpr("id", "0.1D AS x"), "values_range"
    )
    assert details["values_range_details"]["x"]["avg"] == "0.1"


def test_key_density_breaks_ties_by_smallest_value_with_nulls_last(frame):
    _, details = check(
        frame("id int", [(10,), (10,), (9,), (9,), (3,), (None,)]), "key_density"
    )
    density = details["key_density_details"]["id"]
    assert (density["max_count"]["value"], density["min_count"]["value"]) == ("9", "3")


def test_maps_and_struct_fields_can_be_keys(spark):
    df = spark.range(3).selectExpr(
        "map('k', id div 2) AS m", "named_struct('x', id div 2) AS s"
    )
    report = to_dict(run_checks(df, CheckSpec(["m", "S.X"])))
    assert report["find_duplicates"]["details"] == {"duplicated_rows_count": 1}
    density = report["key_density"]["details"]["key_density_details"]
    assert density["m"]["max_count"] == {"value": '{"k":0}', "count": "2"}
    assert density["s.x"]["min_count"] == {"value": "1", "count": "1"}


@pytest.mark.parametrize(
    ("sizes", "status"),
    [
        ([10] * 6 + [4], "Passed"),
        ([10] * 6 + [3], "Failed"),
        ([10] * 6 + [100], "Passed"),
        ([1000] + [10] * 6 + [4], "Passed"),
    ],
)
def test_load_volume_at_threshold(frame, sizes, status):
    assert (
        check(
            make_loads_df(frame, sizes, days_apart=30), "lud_density", load_column="day"
        )[0]
        == status
    )


def test_load_volume_fails_when_history_is_shorter_than_lookback(frame):
    df = make_loads_df(frame, [10] * 6)
    status, details = check(df, "lud_density", load_column="day")
    assert (status, list(details["moving_average"])) == ("Failed", ["error"])
    assert (
        check(df, "lud_density", load_column="day", limits=Limits(lookback=5))[0]
        == "Passed"
    )


def test_null_load_date_sorts_as_oldest(frame):
    df = make_loads_df(frame, [1] * 6).union(frame("id int, day date", [(1, None)]))
    status, details = check(df, "lud_density", load_column="day")
    assert status == "Passed"
    assert details["moving_average"]["dates_analyzed"]["analyzed_dates"][-1] is None


def test_load_column_accepts_expression(frame):
    _, details = check(
        make_loads_df(frame, [1] * 40), "lud_density", load_column=month("day")
    )
    assert details["max_count"] == {"value": "1", "count": "31"}


def test_empty_key_list_treats_table_as_one_group(frame):
    df = frame("x int", [(1,), (2,)])
    assert get_statuses(run_checks(df, CheckSpec([]))) == ["Failed"] + ["Passed"] * 4


def test_checks_support_special_column_names(spark):
    names = [
        "count",
        "a.b",
        "has space",
        "ID",
        "row_count",
        "load_value",
        "it's `${x}` \\",
    ]
    df = spark.range(2).selectExpr(*["id"] * len(names)).toDF(*names)
    report = to_dict(run_checks(df, CheckSpec(["count", "id", "row_count"], "a.b")))
    assert [entry["status"] for entry in report.values()] == ["Passed"] * 5 + ["Failed"]
    completeness = report["check_completeness"]["details"]["nulls_percentage_by_column"]
    assert list(completeness) == ["a.b", "has space", "load_value", names[-1]]


def test_column_resolution_respects_session_case_sensitivity(spark, setting):
    setting("spark.sql.caseSensitive", "true")
    assert check(spark.range(1), "find_nulls", ["ID"])[0] == "Error"


def test_missing_key_column_affects_only_dependent_checks(frame):
    df = make_loads_df(frame, [1] * 7)
    spec = CheckSpec(["id", "gone"], "day")
    expected = ["Error", "Error", "Passed", "Passed", "Error", "Passed"]
    assert (
        get_statuses(run_checks(df, spec))
        == get_statuses(plan_checks(df, spec))
        == expected
    )
    assert get_statuses(plan_checks(df, spec, by=["id"])) == expected
    assert (
        "gone" in to_dict(run_checks(df, spec, ["find_nulls"]))["find_nulls"]["details"]
    )


def test_column_read_error_affects_only_dependent_checks(spark):
    df = spark.range(9).selectExpr(
        "id", "IF(id = 5, raise_error('torn page'), id) AS x"
    )
    report = run_checks(df, CheckSpec(["id"], "id"))
    assert get_statuses(report) == [
        "Passed",
        "Passed",
        "Error",
        "Error",
        "Passed",
        "Passed",
    ]
    assert "torn page" in to_dict(report)["values_range"]["details"]


def test_job_cancellation_raises_instead_of_reporting_errors(spark):
    spark_context = spark.sparkContext
    spark_context.setJobGroup("abandoned", "")
    spark_context._jsc.sc().cancelJobGroupAndFutureJobs("abandoned")
    try:
        with pytest.raises(Exception, match="SPARK_JOB_CANCELLED") as exc_info:
            run_checks(spark.range(9), CheckSpec(["id"]))
    finally:
        spark_context._jsc.clearJobGroup()
    assert not isinstance(exc_info.value, UnreadableTableError)


def test_grouped_checks_match_separate_runs_per_group(frame):
    rows = [(i % 5, [None, "a"][i % 2], i if i % 3 else None) for i in range(16)]
    df = frame("id int, region string, day int", rows)
    spec = CheckSpec(["id"], "day")
    expected = [
        (region, *row)
        for region in (None, "a")
        for row in metric_rows(
            run_checks(df.where(df.region.eqNullSafe(region)), spec)
        ).collect()
    ]
    assert_rows(metric_rows(plan_checks(df, spec, by=["region"]), ["region"]), expected)


@pytest.mark.parametrize("keys", [["id"], [], ["gone"]])
def test_empty_table_raises(spark, keys):
    key_checks = ["find_duplicates", "find_nulls", "key_density"]
    with pytest.raises(EmptyScopeError):
        run_checks(spark.range(0), CheckSpec(keys), key_checks)


def test_unreadable_table_raises(spark, tmp_path):
    with pytest.raises(UnreadableTableError):
        check_table(spark, "default", "no_such_table", ["id"])
    # Simulate a corrupt Parquet file.
    (tmp_path / "part.parquet").write_text("not a Parquet file")
    with pytest.raises(UnreadableTableError):
        run_checks(
            spark.read.schema("id int").parquet(str(tmp_path)), CheckSpec(["id"])
        )


@pytest.mark.parametrize(
    "arguments",
    [(None, "t", ["id"]), ("s", 1, ["id"]), ("s", "t", "id"), ("s", "t", ["id", None])],
)
def test_invalid_arguments_are_rejected_before_any_read(spark, arguments):
    with pytest.raises(ValueError):
        check_table(spark, *arguments)


@pytest.mark.parametrize("checks", [["find_typos"], [], ["lud_density"], "find_nulls"])
def test_unknown_or_inapplicable_checks_are_rejected(spark, checks):
    with pytest.raises(ValueError):
        run_checks(spark.range(1), CheckSpec(["id"]), checks)


@pytest.mark.parametrize(
    "limit", [{"max_null_pct": 101}, {"lookback": 0}, {"min_ratio": -1}]
)
def test_out_of_range_limits_are_rejected(limit):
    with pytest.raises(ValueError):
        Limits(**limit)
