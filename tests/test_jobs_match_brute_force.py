"""Compare warehouse jobs that have no SQL equivalent with Python reference implementations."""

import json
import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import date, datetime
from fractions import Fraction

import numpy as np
import pytest

from tablevet.metering import (
    changes,
    keys,
    measures,
    nulls,
    reports,
    scopes,
    skew,
    streams,
    volumes,
)
from tablevet.metering.warehouse import READINGS_SPEC, TABLE_SPECS
from tests.support import assert_rows, read_table_rows


@pytest.fixture(scope="module")
def readings(warehouse):
    return read_table_rows(warehouse, "meter_readings")


def get_finite_values(rows, column):
    values = (float(row[column]) for row in rows if row[column] is not None)
    return [value for value in values if math.isfinite(value)]


def group_rows_by(rows, column):
    groups = defaultdict(list)
    for row in rows:
        groups[row[column]].append(row)
    return groups


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def reference_validate_config(config, tables):
    """Return the expected validation outcome and in-scope rows for a check config."""
    schema = config["table_schema"]
    name = config["table_name"]
    key_cols = config["key_columns"]
    if None in (schema, name, key_cols) or None in key_cols:
        return "invalid", None
    rows = tables.get(name.lower()) if schema.lower() == "metering" else None
    column = config["partition_column"]
    if rows is None or (column is not None and column.lower() not in rows[0]):
        return "unreadable", None
    if column is not None:
        dtype = next(
            type(row[column.lower()]) for row in rows if row[column.lower()] is not None
        )
        filter_values = []
        for text in config["partition_values"] or []:
            with suppress(ValueError):
                if text is not None:
                    filter_values.append(
                        date.fromisoformat(text) if dtype is date else dtype(text)
                    )
        rows = [row for row in rows if row[column.lower()] in filter_values]
    return ("ready" if rows else "empty"), rows


def expected_statuses(config, rows):
    """Return the expected status of each check for a config whose outcome is "ready"."""
    key_cols = [name.lower() for name in config["key_columns"]]
    non_key_cols = [name for name in rows[0] if name not in key_cols]
    check_failed = {"values_range": False}
    statuses = {} if non_key_cols else {"check_completeness": "Skipped"}
    if non_key_cols:
        max_null_count = max(
            sum(row[name] is None for row in rows) for name in non_key_cols
        )
        check_failed["check_completeness"] = max_null_count * 20 > len(rows)
    if set(key_cols) <= set(rows[0]):
        key_values = [[row[name] for name in key_cols] for row in rows]
        check_failed["find_duplicates"] = len(set(map(repr, key_values))) < len(rows)
        check_failed["find_nulls"] = any(None in value for value in key_values)
        check_failed["key_density"] = False
    else:
        statuses |= dict.fromkeys(
            ["find_duplicates", "find_nulls", "key_density"], "Error"
        )
    if (load_col := (config["lud_column"] or "").lower()) in rows[0]:
        counts = Counter(row[load_col] for row in rows)
        sizes = [
            counts[v]
            for v in sorted(counts, key=lambda v: (v is not None, v), reverse=True)
        ]
        check_failed["lud_density"] = len(sizes) < 7 or sizes[0] * 15 < sum(sizes[1:7])
    elif load_col:
        statuses["lud_density"] = "Error"
    return statuses | {
        name: "Failed" if failed else "Passed" for name, failed in check_failed.items()
    }


@pytest.fixture(scope="module")
def guarded(warehouse):
    tables = {name: read_table_rows(warehouse, name) for name in TABLE_SPECS}
    return [
        (config, *reference_validate_config(config, tables))
        for config in read_table_rows(warehouse, "check_configs")
    ]


def test_row_count_guard(spark, warehouse, guarded):
    expected = [
        (config["config_id"], outcome, None if rows is None else len(rows))
        for config, outcome, rows in guarded
    ]
    assert_rows(scopes.row_count_guard(spark, warehouse), expected)


def test_quality_report_all_tables(spark, warehouse, guarded):
    expected = [
        (config["config_id"], *check_result)
        for config, _, rows in guarded
        for check_result in (
            expected_statuses(config, rows) if rows else {"load": "Error"}
        ).items()
    ]
    assert_rows(reports.quality_report_all_tables(spark, warehouse), expected)


def test_report_json(spark, warehouse, readings):
    north = group_rows_by(readings, "district")["north"]
    entries = reports.report_json(spark, warehouse).collect()
    config = {"key_columns": READINGS_SPEC.keys, "lud_column": "load_date"}
    assert {entry.check_name: entry.status for entry in entries} == expected_statuses(
        config, north
    )
    assert [entry.position for entry in entries] == [1, 2, 3, 4, 5, 6]
    assert all(datetime.fromisoformat(entry.checked_at).tzinfo for entry in entries)

    details = {entry.check_name: json.loads(entry.details) for entry in entries}
    key_null_counts = {
        name: sum(row[name] is None for row in north) for name in READINGS_SPEC.keys
    }
    assert details["find_nulls"]["nulls_by_column"] == key_null_counts
    latest, *earlier = sorted(
        {str(r["load_date"]) for r in north if r["load_date"]}, reverse=True
    )
    dates_analyzed = details["lud_density"]["moving_average"]["dates_analyzed"]
    assert dates_analyzed == {"current_date": latest, "analyzed_dates": earlier[:6]}


def test_single_batch_stream_report_matches_batch_report(spark, warehouse):
    stream_report_df = streams.stream_batch_reports(spark, warehouse)
    batch_report_df = reports.quality_report(spark, warehouse)
    assert_rows(
        stream_report_df.select(*batch_report_df.columns), batch_report_df.collect()
    )


def test_approx_key_density(spark, warehouse, readings):
    results = skew.approx_key_density(spark, warehouse).collect()
    assert sorted(row.column_name for row in results) == ["*", *READINGS_SPEC.keys]
    for row in results:
        columns = READINGS_SPEC.keys if row.column_name == "*" else [row.column_name]
        values = [tuple(reading[name] for name in columns) for reading in readings]
        assert row.total_records == len(values)
        assert row.null_rows == sum(None in value for value in values)
        assert is_within_tolerance(row.distinct_estimate, len(set(values)))
        assert row.avg_count == len(values) / row.distinct_estimate


def test_approx_hot_keys(spark, warehouse, readings):
    exact_counts = Counter(
        (name, None if row[name] is None else str(row[name]))
        for row in readings
        for name in ("account_id", "meter_code")
    )
    hot_keys = {
        row[:2]: row for row in skew.approx_hot_keys(spark, warehouse).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count * 100 > len(readings)
    } <= set(hot_keys)
    for key, row in hot_keys.items():
        assert row.total_records == len(readings) <= exact_counts[key] * 200
        assert abs(row.count_estimate - exact_counts[key]) * 200 <= len(readings)


def test_approx_numeric_quantiles(spark, warehouse, readings):
    values = {
        (district, name): sorted(get_finite_values(rows, name))
        for district, rows in group_rows_by(readings, "district").items()
        for name in ("usage_kwh", "signal_pct", "charge", "retries")
    }
    results = measures.approx_numeric_quantiles(spark, warehouse).collect()
    assert len(results) == 5 * sum(map(bool, values.values()))
    for row in results:
        sorted_vals = values[row.district, row.column_name]
        quantile = row.percentile / 100
        assert row.value_count == len(sorted_vals) and row.estimate in sorted_vals
        assert (
            bisect_left(sorted_vals, row.estimate)
            <= (quantile + 0.001) * len(sorted_vals) + 1
        )
        assert (
            bisect_right(sorted_vals, row.estimate)
            >= (quantile - 0.001) * len(sorted_vals) - 1
        )


def test_approx_rolling_distinct_keys(spark, warehouse, readings):
    loads = sorted(
        (day, rows) for day, rows in group_rows_by(readings, "load_date").items() if day
    )
    codes_by_load = [{row["meter_code"] for row in rows} - {None} for _, rows in loads]
    results = sorted(skew.approx_rolling_distinct_keys(spark, warehouse).collect())
    assert [row[:2] for row in results] == [(day, len(rows)) for day, rows in loads]
    for i, row in enumerate(results):
        assert is_within_tolerance(row.load_keys, len(codes_by_load[i]))
        assert is_within_tolerance(
            row.recent_keys, len(set().union(*codes_by_load[: i + 1][-7:]))
        )
        assert is_within_tolerance(
            row.total_keys, len(set().union(*codes_by_load[: i + 1]))
        )


def test_sampled_completeness(spark, warehouse, readings):
    results = nulls.sampled_completeness(spark, warehouse).collect()
    total = len(readings)
    assert {row.column_name for row in results} == set(readings[0]) - set(
        READINGS_SPEC.keys
    )
    for row in results:
        exact_null_pct = (
            100 * sum(reading[row.column_name] is None for reading in readings) / total
        )
        assert (
            row.total_records == total
            and abs(row.sample_rows - total / 10) <= 2 * total**0.5
        )
        assert row.margin == pytest.approx(300 / row.sample_rows**0.5)
        assert abs(row.null_pct_estimate - exact_null_pct) <= (
            row.margin if exact_null_pct else 0
        )


def test_null_cause_drilldown(spark, warehouse, readings):
    def count_nulls(rows):
        return sum(row["signal_pct"] is None for row in rows)

    remaining_dims, rows = [
        "channel",
        "district",
        "firmware",
        "read_type",
        "tariff",
    ], readings
    steps = [(0, None, None, len(rows), count_nulls(rows))]
    while remaining_dims:
        null_rate = Fraction(count_nulls(rows), len(rows))
        neg_excess_nulls, dim_index, _, value, segment = min(
            (
                len(segment) * null_rate - count_nulls(segment),
                dim_index,
                value is None,
                value,
                segment,
            )
            for dim_index, name in enumerate(remaining_dims)
            for value, segment in group_rows_by(rows, name).items()
        )
        if neg_excess_nulls >= 0:
            break
        rows = segment
        steps.append(
            (
                len(steps),
                remaining_dims.pop(dim_index),
                value,
                len(rows),
                count_nulls(rows),
            )
        )
    assert_rows(nulls.null_cause_drilldown(spark, warehouse), steps)


def test_clipped_numeric_range(spark, warehouse, readings):
    expected = []
    for name in ("usage_kwh", "signal_pct", "charge"):
        inliers = all_values = get_finite_values(readings, name)
        iterations = 0
        while iterations < 10:
            mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
            within_bounds = [
                value for value in inliers if abs(value - mean) <= 4 * stddev
            ]
            if len(within_bounds) == len(inliers):
                break
            inliers, iterations = within_bounds, iterations + 1
        counts = len(inliers), len(all_values) - len(inliers)
        expected.append(
            (
                name,
                iterations,
                *counts,
                min(inliers),
                max(inliers),
                statistics.mean(inliers),
            )
        )
    assert_rows(measures.clipped_numeric_range(spark, warehouse), expected)


def test_load_volume_forecast(spark, warehouse, readings):
    valid_rows = [
        row for row in readings if row["district"] is not None and row["load_date"]
    ]
    latest_date = max(row["load_date"] for row in valid_rows)

    def build_features(day):
        return [
            *(day.weekday() == weekday for weekday in range(7)),
            (day - latest_date).days,
        ]

    expected = []
    for district, rows in group_rows_by(valid_rows, "district").items():
        counts = Counter(row["load_date"] for row in rows)
        train_days = [day for day in counts if (latest_date - day).days >= 14]
        if any(
            sum(day.weekday() == weekday for day in train_days) < 2
            for weekday in range(7)
        ):
            continue
        coefs = np.linalg.lstsq(
            [build_features(d) for d in train_days], [counts[d] for d in train_days]
        )[0]
        for day in counts.keys() - train_days:
            forecast = max(float(coefs @ build_features(day)), 1.0)
            ratio = counts[day] / forecast
            status = "Failed" if ratio < 0.4 else "Passed"
            expected.append((district, day, counts[day], forecast, ratio, status))
    assert expected
    assert_rows(volumes.load_volume_forecast(spark, warehouse), expected)


def test_classifier_scores_and_labels_all_recent_loads(spark, warehouse, readings):
    row_counts = Counter((row["district"], row["load_date"]) for row in readings)
    row_counts = {
        load_key: count
        for load_key, count in row_counts.items()
        if None not in load_key
    }
    labels = defaultdict(list)
    for row in read_table_rows(warehouse, "load_reviews"):
        if row["rejected"] is not None:
            labels[row["district"], row["load_date"]].append(row["rejected"])
    latest_date = max(day for _, day in row_counts)
    expected = [
        (*load_key, count, max(labels[load_key], default=None), True)
        for load_key, count in row_counts.items()
        if (latest_date - load_key[1]).days < 28
    ]
    scored_df = changes.bad_load_classifier(spark, warehouse)
    assert_rows(scored_df.withColumn("score", scored_df.score.between(0, 1)), expected)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_classifier_meets_auc_threshold_on_holdout_set(spark, data_root, size):
    scored = changes.bad_load_classifier(spark, str(data_root / size)).collect()
    positives, negatives = (
        [row.score for row in scored if row.rejected is label]
        for label in (True, False)
    )
    roc_auc = statistics.mean(
        (p > n) + (p == n) / 2 for p in positives for n in negatives
    )
    assert roc_auc >= 0.8


def test_suggested_keys_are_nearly_unique(spark, warehouse):
    suggestions = keys.suggest_check_config(spark, warehouse).collect()
    assert [row.table_name for row in suggestions] == [*TABLE_SPECS, "field_visits"]
    for row in suggestions:
        records = read_table_rows(warehouse, row.table_name)
        assert row.row_count == len(records)
        if row.key_columns is not None:
            distinct_keys = {
                tuple(r[name] for name in row.key_columns.split(",")) for r in records
            }
            uniqueness = len(distinct_keys) / len(set(map(repr, records)))
            assert 0.9 <= row.key_uniqueness == pytest.approx(uniqueness, abs=0.03)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_suggestions_match_held_out_configs(spark, data_root, size):
    suggestions_df = keys.suggest_check_config(spark, str(data_root / size))
    assert_rows(
        suggestions_df.select(
            "table_name", "key_columns", "lud_column", "partition_column"
        ),
        [
            # The configured key also includes the account, which functionally depends on the meter.
            ("meter_readings", "meter_code,reading_date", "load_date", "district"),
            ("supply_accounts", "account_id", "updated_on", "segment"),
            ("account_meters", "account_id,meter_code", None, None),
            ("meter_snapshots", "meter_code,snapshot_day", "snapshot_day", None),
            ("invoice_feed", "invoice_no,line_no", "load_day", "currency"),
            ("interval_profiles", "meter_code,profile_date", "load_date", None),
            ("field_visits", "meter_code,visit_date,task", "synced_on", "depot"),
        ],
    )
