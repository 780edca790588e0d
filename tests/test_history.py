"""Tests for reports, metrics and sketches persisted across runs."""

import pytest

from tablevet import CheckSpec
from tablevet.operators.ranges import column_metrics
from tablevet.plans.history import (
    KeySketchHistory,
    MetricHistory,
    ReportHistory,
    StoredReport,
)
from tests.support import Stopped, assert_rows, stop_at_commit

ROW_SCHEMA = "id int, day int"


def test_check_rerun_overwrites_only_its_own_entry(spark, frame, tmp_path):
    df = frame(ROW_SCHEMA, [(1, None), (1, None)])
    report = StoredReport(spark, str(tmp_path), CheckSpec(["id"]))
    report.run(df, 1)
    other_entries = report.read().where("position > 1").collect()
    for _ in range(2):
        report.run(df.distinct(), 2, ["find_duplicates"])
    assert_rows(
        report.read().where("position = 1").select("run_no", "status"), [(2, "Passed")]
    )
    assert_rows(report.read().where("position > 1"), other_entries)


def test_backfill_resumes_and_recheck_overwrites_results(spark, frame, tmp_path):
    history = ReportHistory(
        spark, str(tmp_path), CheckSpec(["id"], "day"), ["find_nulls"]
    )

    def read_timeline():
        return history.read().select(
            "load_value", "status", "previous_status", "status_since"
        )

    with pytest.raises(Stopped), stop_at_commit(2):
        history.backfill(
            frame(ROW_SCHEMA, [(1, 1), (None, 2), (None, 9)]), loads_per_step=2
        )
    repaired_df = frame(ROW_SCHEMA, [(1, 1), (1, 2), (1, 9), (None, None)])
    history.backfill(repaired_df)
    assert_rows(
        read_timeline(),
        [
            (1, "Passed", None, 1),
            (2, "Failed", "Passed", 2),
            (9, "Passed", "Failed", 9),
        ],
    )
    history.check(repaired_df.where("day = 2"))
    assert_rows(
        read_timeline(),
        [
            (1, "Passed", None, 1),
            (2, "Passed", "Passed", 1),
            (9, "Passed", "Passed", 1),
        ],
    )


def test_incremental_metrics_match_full_table_profile(spark, frame, tmp_path):
    history = MetricHistory(spark, str(tmp_path), ["id"], "day")
    history.measure(frame(ROW_SCHEMA, [(1, None), (1000, 1)]))
    history.measure(frame(ROW_SCHEMA, [(2, 1), (4, 1), (None, 2)]))
    full_df = frame(ROW_SCHEMA, [(1, None), (2, 1), (4, 1), (None, 2)])
    latest_metrics_df = (
        history.as_of_each_load().where("load_value = 2").drop("load_value")
    )
    assert_rows(latest_metrics_df, column_metrics(full_df, ["id"]).collect())


def test_sketches_deduplicate_keys_across_runs(spark, frame, tmp_path):
    history = KeySketchHistory(spark, str(tmp_path), ["id"], "day")
    history.measure(frame(ROW_SCHEMA, [(None, 1), (7, 2), (8, 2)]))
    history.measure(frame(ROW_SCHEMA, [(8, 3), (9, 4)]))
    expected = [(1, 1, 0, 0, 0), (2, 2, 2, 2, 2), (3, 1, 1, 2, 2), (4, 1, 1, 2, 3)]
    assert_rows(history.rolling(recent_loads=2), expected)
