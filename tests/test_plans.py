"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from tablevet import CheckSpec, plan_checks
from tablevet.operators.density import hot_keys
from tablevet.operators.loads import load_volume_by_grain, load_volume_check
from tablevet.operators.uniqueness import duplicate_texts, uniqueness_check
from tests.support import executed_plan


@pytest.fixture
def table(spark, tmp_path):
    def create_table(num_measures):
        measures = [f"id / {i + 1} AS m{i}" for i in range(num_measures)]
        dimensions = [
            "id % 7 AS part",
            "string(id) AS note",
            "timestamp_seconds(id) AS moment",
        ]
        spark.range(100).selectExpr("id", *dimensions, *measures).write.parquet(
            str(tmp_path / "t")
        )
        return spark.read.parquet(str(tmp_path / "t"))

    return create_table


def scanned_columns(df):
    """Return the columns read by each Parquet scan in the plan, sorted by column count."""
    scans = re.findall(r"FileScan parquet \[(.*?)\]", executed_plan(df))
    return sorted((re.findall(r"(\w+)#", scan) for scan in scans), key=len)


@pytest.mark.parametrize(("width", "profile_scans"), [(5, 1), (100, 2), (500, 2)])
def test_checks_scan_each_measure_once_at_any_table_width(
    table, setting, width, profile_scans
):
    setting("spark.sql.debug.maxToStringFields", "1000")
    df = table(width)
    scans = scanned_columns(plan_checks(df, CheckSpec(["id", "part"], "moment")))
    assert scans[:3] == [["moment"], ["id", "part"], ["id", "part"]]
    assert len(scans[3:]) == profile_scans
    assert sorted(name for scan in scans[3:] for name in scan) == sorted(df.columns)


def test_duplicate_and_density_checks_share_shuffle_for_single_column_key(table):
    report_df = plan_checks(
        table(2), CheckSpec(["id"]), ["find_duplicates", "key_density"]
    )
    assert scanned_columns(report_df) == [["id"]]


def test_checks_use_no_python_udfs(table):
    assert "Python" not in executed_plan(
        plan_checks(table(2), CheckSpec(["id"], "moment"))
    )


def test_key_counts_are_partially_aggregated_before_shuffle(table):
    plan = executed_plan(uniqueness_check(table(2), ["part"]))
    assert plan.rindex("partial_count") > plan.rindex("Exchange hashpartitioning")


def test_latest_loads_are_selected_without_global_sort(table):
    plan = executed_plan(load_volume_check(table(0), "moment"))
    assert "TakeOrderedAndProject(limit=7" in plan and "rangepartitioning" not in plan


def test_ranked_reports_apply_group_limit_before_shuffle_and_scan_once(table):
    df = table(0)
    for result_df in (hot_keys(df, "id", ["part"]), load_volume_by_grain(df, "moment")):
        assert re.search(r"WindowGroupLimit .* Partial", executed_plan(result_df))
        assert len(scanned_columns(result_df)) == 1


def test_long_texts_are_hashed_before_shuffle(table):
    texts_df = table(0).selectExpr("id", "repeat(part, 1000) AS text")
    plan = executed_plan(duplicate_texts(texts_df, "text", "id"))
    assert "sha2" in plan[plan.rindex("Exchange") :]
