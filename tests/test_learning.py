"""Tests for learned thresholds and models. Evaluation data must not leak into training."""

from datetime import date, timedelta

import pytest

from tablevet import CheckSpec
from tablevet.operators.load_history import load_volume_forecast
from tablevet.operators.outliers import clipped_range, learned_range_limits
from tablevet.operators.triage import rank_deliveries
from tests.support import assert_rows

DAYS = [date(2025, 1, 6) + timedelta(i) for i in range(28)]
ROW_SCHEMA = "site string, day date, id int, x double"


@pytest.fixture
def scores(frame):
    """Return a function that trains on the given labels and scores the last four days.

    On alternate days, all rows have the same key.
    """
    rows = [
        ("a", day, n * (i % 2), 1.0) for i, day in enumerate(DAYS) for n in range(4)
    ]

    def compute_scores(labels):
        labels_df = frame(
            "site string, day date, rejected boolean", [("a", *row) for row in labels]
        )
        spec = CheckSpec(["id"], "day")
        ranked_df = rank_deliveries(
            frame(ROW_SCHEMA, rows), spec, ["site"], ["x"], labels_df, scored_days=4
        )
        return [row.score for row in sorted(ranked_df.collect())]

    return compute_scores


def test_holdout_labels_do_not_affect_scores(scores):
    train_labels = [
        (DAYS[0], True),
        (DAYS[0], False),
        (DAYS[1], False),
        (DAYS[2], None),
    ]
    baseline = scores(train_labels)
    assert [score > 0.5 for score in baseline] == [True, False, True, False]
    assert scores(
        [*train_labels, (DAYS[-4], False), (DAYS[-1], True)]
    ) == pytest.approx(baseline)


def test_scores_default_to_half_with_single_class_training_data(scores):
    assert scores([(DAYS[0], True), (DAYS[-1], False)]) == [0.5] * 4


def test_forecast_captures_weekly_seasonality_and_is_unaffected_by_volume_drop(frame):
    baseline = {
        day: (2 if day.weekday() >= 5 else 100) + i for i, day in enumerate(DAYS)
    }
    row_counts = baseline | {DAYS[-3]: 30}
    df = frame(
        ROW_SCHEMA,
        [("a", day, 0, 0.0) for day, n in row_counts.items() for _ in range(n)],
    )
    forecast_df = load_volume_forecast(df, "day", ["site"])
    assert_rows(
        forecast_df.select("load_value", "expected_count", "status"),
        [
            (day, float(baseline[day]), "Failed" if day == DAYS[-3] else "Passed")
            for day in DAYS[14:]
        ],
    )


def test_evaluated_values_do_not_widen_learned_limits(frame):
    history = [("a", DAYS[0], 0, float(value)) for value in range(1, 21)]
    latest = [("a", DAYS[1], 0, value) for value in (0.5, 1.0, 19.0, *[1e6] * 50)]
    result_df = learned_range_limits(
        frame(ROW_SCHEMA, history + latest), ["x"], "day", judged_loads=1
    )
    assert_rows(result_df, [(DAYS[1], "x", 1.0, 19.0, 53, 1, 50)])


@pytest.mark.parametrize(
    ("values", "clips", "greatest"),
    [([0.0] * 16 + [17.0], 0, 17.0), ([1.0, 2.0] * 20 + [1e200, 1.7e308], 2, 2.0)],
)
def test_clipping_handles_four_sigma_boundary_and_extreme_values(
    frame, values, clips, greatest
):
    [row] = clipped_range(
        frame("x double", [(value,) for value in values]), ["x"]
    ).collect()
    assert (row.clips, row.max_value) == (clips, greatest)
