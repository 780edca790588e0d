"""Columns named like the library's own helpers are kept and measured, or clearly refused."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from tablevet import CheckSpec, ColumnClashError, metric_rows, plan_checks
from tablevet.gates.audit import audited_write
from tablevet.gates.publish import PublishGate
from tablevet.gates.quarantine import KeyQuarantine
from tablevet.gates.upsert import UpsertTable
from tablevet.operators import drift
from tablevet.operators.loads import load_counts
from tablevet.operators.triage import delivery_features
from tablevet.operators.uniqueness import duplicate_conflicts, duplicate_rows
from tablevet.plans.history import MetricHistory, ReportHistory
from tablevet.sources.stored import SnapshotTable
from tablevet.streaming.cleaning import StreamCleaner
from tablevet.streaming.columns import ColumnMetricsMonitor
from tablevet.streaming.keys import DuplicateKeyMonitor, KeyDensityMonitor
from tablevet.streaming.loads import LoadReportMonitor, LoadVolumeMonitor
from tablevet.streaming.monitor import parquet_stream
from tests.support import assert_rows

NAMES = "destination outcome status count tally value side key_rows window_start _load _lane _rows"
SCHEMA = (
    "id int, day timestamp_ntz, load_value int, "
    + " int, ".join(NAMES.split())
    + " int"
)
DAY = datetime(2025, 1, 1)

# ``load_value`` is null throughout, and the other columns hold ten times the id.
ROWS = [(no, DAY, None, *[10 * no] * len(NAMES.split())) for no in (1, 2)]
SPEC = CheckSpec(["id"], "day")


@pytest.fixture
def df(frame):
    return frame(SCHEMA, ROWS)


def test_gates_keep_every_column(spark, df, tmp_path):
    gate = PublishGate(spark, f"{tmp_path}/published", SPEC)
    quarantine = KeyQuarantine(spark, f"{tmp_path}/quarantine", ["outcome"])
    latest = UpsertTable(
        spark, f"{tmp_path}/latest", ["count"], ["tally"], col("count")
    )
    for name in ("first", "again"):
        gate.publish(df)
        latest.merge(df, name)
    quarantine.split(df)
    audited_write(df, f"{tmp_path}/audited", ["status"])
    audited = SnapshotTable(spark, f"{tmp_path}/audited")
    for result in (
        gate.published.read(),
        quarantine.clean(),
        latest.read(),
        audited.read(),
    ):
        assert result.columns == df.columns
        assert_rows(result, ROWS)

    quarantine.split(df.union(df))
    assert quarantine.quarantined().columns == [*df.columns, "outcome_"]
    assert_rows(quarantine.quarantined(), [(*row, "duplicate_key") for row in ROWS * 2])


def test_drift_measures_the_columns_themselves(frame):
    days = [(1, day, 5, 5) for day in range(1, 7)]
    df = frame(
        "id int, day int, load_value int, count int",
        [*days, (2, 7, None, 9), (3, 7, 8, 9)],
    )

    def newest(result, *columns):
        return result.where("load_value = 7").select(*columns)

    both = ["load_value", "count"]
    nulls = newest(drift.completeness_drift(df, "day"), "column_name", "null_count")
    assert_rows(nulls, [("id", 0), ("load_value", 1), ("count", 0)])
    ranges = newest(
        drift.numeric_range_drift(df, both, "day"), "max_value", "outside_count"
    )
    assert_rows(ranges, [(8.0, 1), (9.0, 2)])
    moves = newest(
        drift.value_frequency_drift(df, both, "day"), "column_name", "new_values"
    )
    assert_rows(moves, [("load_value", 2), ("count", 1)])
    assert_rows(
        newest(drift.key_churn(df, ["load_value"], "day"), "added_keys"), [(2,)]
    )


def test_histories_and_triage_measure_the_columns_themselves(spark, df, tmp_path):
    metrics = MetricHistory(
        spark, f"{tmp_path}/metrics", ["load_value", "count"], "day"
    )
    metrics.measure(df)
    measured = metrics.as_of_each_load().select("load_value", "null_count", "max_value")
    assert_rows(measured, [(DAY, 2, None), (DAY, 0, 20.0)])
    reports = ReportHistory(spark, f"{tmp_path}/reports", SPEC, ["check_completeness"])
    reports.backfill(df)
    assert_rows(reports.read().select("load_value", "observed"), [(DAY, 1.0)])
    features = delivery_features(df, CheckSpec(["load_value"], "day"), [], ["count"])
    assert_rows(features.select("load_value", "key_null_share"), [(DAY, 1.0)])
    assert "key_rows" in duplicate_conflicts(df, ["day"]).first().differing_columns


def test_monitors_keep_and_measure_every_column(spark, df, tmp_path):
    df.write.parquet(f"{tmp_path}/inbox")

    def results(monitor_class, *arguments):
        monitor = monitor_class(
            spark, f"{tmp_path}/{monitor_class.__name__}", *arguments
        )
        return monitor.catch_up(parquet_stream(spark, f"{tmp_path}/inbox", SCHEMA))

    assert_rows(
        results(StreamCleaner, ["status"], "tally"),
        [(*row, "accepted") for row in ROWS],
    )
    reports = results(LoadReportMonitor, CheckSpec(["count"], "day"), ["tally"])
    assert_rows(reports, [(tally, DAY, 1, 0, 0, 1, "Failed") for tally in (10, 20)])
    density = results(KeyDensityMonitor, ["load_value", "count"])
    assert_rows(
        density.select("column_name", "null_count"), [("load_value", 2), ("count", 0)]
    )
    assert_rows(
        results(DuplicateKeyMonitor, ["load_value"], "count"), [(None, 2, 10, 20)]
    )
    metrics = results(ColumnMetricsMonitor, ["window_start"], "day")
    assert_rows(metrics.select("window_start", "max_value"), [(DAY, 20.0)])
    assert_rows(results(LoadVolumeMonitor, SPEC).select("current_load"), [(DAY,)])


def test_reports_can_be_grouped_by_columns_named_like_their_helpers(df):
    report = metric_rows(
        plan_checks(df, SPEC, by=["value", "count", "_rows"]), ["value"]
    )
    assert report.where("status = 'Error'").isEmpty()
    incomplete = report.where("metric = 'null_pct' AND metric_value > 0")
    assert_rows(
        incomplete.select("value", "column_name"),
        [(10, "load_value"), (20, "load_value")],
    )


def test_a_name_that_the_result_needs_is_refused(spark, df, tmp_path):
    for name, attempt in {
        "status": lambda: plan_checks(df, SPEC, by=["status"]),
        "load_value": lambda: load_counts(df, "day", ["load_value"]),
        "key_rows": lambda: duplicate_rows(df, ["id"]),
        "STATUS": lambda: LoadReportMonitor(spark, str(tmp_path), SPEC, ["STATUS"]),
    }.items():
        with pytest.raises(ColumnClashError, match=f"Rename the column {name}"):
            attempt()
