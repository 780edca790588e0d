"""Tests for operator edge cases, using small tables with hand-computed expected results."""

import math
from datetime import date, datetime

from tablevet.operators import (
    completeness,
    density,
    drift,
    load_history,
    loads,
    ranges,
    relations,
    shapes,
    timeliness,
    uniqueness,
)
from tests.support import assert_rows


def march(day):
    return date(2025, 3, day)


def test_duplicate_key_groups_and_rows(frame):
    duplicates = [(1, "a", "x"), (1, "a", "y"), *[(None, None, "z")] * 3]
    df = frame(
        "id int, code string, note string", [*duplicates, (1, "A", "x"), (1, None, "x")]
    )
    keys = ["id", "code"]
    assert_rows(
        uniqueness.duplicate_key_groups(df, keys), [(1, "a", 2), (None, None, 3)]
    )
    expected = [(1, "a", "x", 2), (1, "a", "y", 2), *[(None, None, "z", 3)] * 3]
    assert_rows(uniqueness.duplicate_rows(df, keys), expected)


def test_distinguishes_exact_duplicates_versions_and_conflicts(frame):
    rows = [
        *[(1, 1, math.nan, "a"), (1, 1, -math.nan, "a")],
        *[(2, 2, 0.0, None), (2, 3, -0.0, None)],
        *[(3, 4, 1.0, None), (3, 5, 2.0, ""), (3, 5, 2.0, "")],
        (4, 6, 1.0, "alone"),
    ]
    df = frame("id int, stamp int, x double, note string", rows)
    assert_rows(
        uniqueness.duplicate_conflicts(df, ["id"], ["stamp"]),
        [(1, 2, 1, "", False), (2, 2, 2, "", False), (3, 3, 2, "x,note", True)],
    )


def test_duplicate_texts_compares_long_strings_in_full(frame):
    long_prefix = "é😀" * 40_000
    texts = [
        long_prefix + "a",
        long_prefix + "b",
        long_prefix + "a",
        None,
        "",
        None,
        "",
        " ",
    ]
    df = frame("id int, text string", list(enumerate(texts)))
    expected = [(0, 2, 80_001), (3, 2, None), (4, 2, 0)]
    assert_rows(uniqueness.duplicate_texts(df, "text", "id"), expected)


def test_spelling_variants_normalises_only_ascii_case_and_surrounding_spaces(frame):
    codes = ["ab", "ab", "AB", "AB", " Ab ", "ab\t", "é", "É", "x", "x", None, None]
    df = frame("code string", [(code,) for code in codes])
    assert_rows(uniqueness.spelling_variants(df, "code"), [("AB", 3, 5, "AB", 3)])


def test_orphan_keys_and_functional_dependency_violations(frame):
    rows = [
        (1, 5),
        (1, 5),
        (1, None),
        (2, 4),
        (2, 3),
        (2, 4),
        (2, 3),
        (2, 9),
        (None, 1),
        (3, None),
    ]
    df = frame("id int, day int", rows)
    parent_df = frame("id int", [(1,), (1,), (None,)])
    orphans_df = relations.orphan_keys(df, parent_df, ["id"], "day")
    assert_rows(orphans_df, [(2, 5, 3, 9), (3, 1, None, None)])
    assert_rows(relations.dependency_violations(df, ["id"], "day"), [(2, 3, 5, 3, 3)])


def test_null_patterns(frame):
    rows = [
        (1, math.nan, 2),
        (1, 0.0, 1),
        (None, None, 3),
        (None, None, 3),
        (1, None, None),
    ]
    assert_rows(
        completeness.null_patterns(
            frame("id int, x double, day int", rows), ["id"], "day"
        ),
        [
            ("", 2, False, 1, 2),
            ("id,x", 2, True, 3, 3),
            ("x,day", 1, False, None, None),
        ],
    )


def test_blanks_at_and_above_five_percent(frame):
    edge_rows = [
        (None, "", "n/a "),
        (" \t\r\n", "\x0b", "\tNULL\n"),
        ("n / a", " ", "-"),
    ]
    df = frame("a string, b string, c string", edge_rows + [("x", "x", "x")] * 37)
    assert_rows(
        completeness.blank_value_profile(df),
        [
            ("a", 40, 1, 1, 0, False),
            ("b", 40, 0, 2, 0, False),
            ("c", 40, 0, 0, 3, True),
        ],
    )


def test_histogram_bin_edges(frame):
    values = [0.0, 1.9, 2.0, 8.0, 8.0, math.inf, math.nan, None]
    df = frame("x double, same int, none int", [(x, 7, None) for x in values])
    varying_col_bins = [
        ("x", 0, 0.0, 2),
        ("x", 1, 2.0, 1),
        ("x", 2, 4.0, 0),
        ("x", 3, 6.0, 2),
    ]
    constant_col_bins = [
        ("same", 0, 7.0, 8),
        ("same", 1, 7.0, 0),
        ("same", 2, 7.0, 0),
        ("same", 3, 7.0, 0),
    ]
    assert_rows(
        ranges.numeric_histogram(df, df.columns, bins=4),
        varying_col_bins + constant_col_bins,
    )


def test_frequency_histogram(frame):
    df = frame("code string", [(code,) for code in ["a", "A", "b", "b", *[None] * 4]])
    assert_rows(
        density.frequency_histogram(df, ["code"]),
        [("code", 1, 2, 0.25), ("code", 2, 1, 0.5), ("code", 4, 1, 1.0)],
    )


def test_hot_keys_breaks_tie_at_rank_ten_by_smallest_value(frame):
    rows = [("north", key) for key in [None, *range(12, 0, -1), 12, 12, 12]] + [
        (None, None)
    ]
    tied_rows = [("north", key + 1, key, 1, 0.0625) for key in range(1, 10)]
    assert_rows(
        density.hot_keys(frame("district string, id int", rows), "id", ["district"]),
        [("north", 1, 12, 4, 0.25), *tied_rows, (None, 1, None, 1, 1.0)],
    )


def test_load_volume_at_raw_hourly_and_daily_grain(frame):
    earlier = [datetime(2025, 3, 9, hour) for hour in range(6)] * 5
    latest = [datetime(2025, 3, 9, 8, 10), datetime(2025, 3, 9, 8, 59, 59, 999_999)]
    df = frame("moment timestamp_ntz", [(timestamp,) for timestamp in earlier + latest])
    columns = (
        "grain distinct_values current_load current_count trailing_avg status".split()
    )
    assert_rows(
        loads.load_volume_by_grain(df, "moment").select(*columns),
        [
            ("raw", 8, latest[1], 1, 26 / 6, "Failed"),
            ("hour", 7, datetime(2025, 3, 9, 8), 2, 5.0, "Passed"),
            ("day", 1, datetime(2025, 3, 9), 32, None, "Failed"),
        ],
    )


def test_load_volume_history_uses_six_load_trailing_average(frame):
    sizes = {None: 5, 1: 5, 2: 5, 3: 5, 5: 5, 8: 5, 9: 2, 20: 1}
    df = frame("day int", [(day,) for day, size in sizes.items() for _ in range(size)])
    insufficient_history = [
        (day, 5, None, None, "Failed") for day in (None, 1, 2, 3, 5, 8)
    ]
    assert_rows(
        load_history.load_volume_history(df, "day"),
        [
            *insufficient_history,
            (9, 2, 5.0, 0.4, "Passed"),
            (20, 1, 4.5, 2 / 9, "Failed"),
        ],
    )


def test_freshness_fails_for_stale_and_new_partitions(frame):
    rows = [("steady", march(day)) for day in [1, 2, 3, 4, 5, 6] * 5 + [10, 10]]
    rows += [("silent", march(1))] * 3 + [(None, march(10)), ("undated", None)]
    assert_rows(
        timeliness.partition_freshness(
            frame("name string, day date", rows), "day", ["name"]
        ),
        [
            ("steady", march(10), 0, 2, 5.0, 0.4, "Passed"),
            ("silent", march(1), 9, 0, 0.5, 0.0, "Failed"),
            (None, march(10), 0, 1, 0.0, 0.0, "Failed"),
        ],
    )


def test_missing_load_days_reports_closed_and_open_gaps(frame):
    rows = [("gappy", march(day)) for day in (1, 1, 3, 4)] + [
        ("late", march(7)),
        ("gappy", None),
    ]
    assert_rows(
        timeliness.missing_load_days(
            frame("name string, day date", rows), "day", ["name"]
        ),
        [
            ("gappy", march(2), march(2), 1, False),
            ("gappy", march(5), march(7), 3, True),
        ],
    )


def test_late_arrival_profile_counts_on_time_late_early_and_undated_rows(frame):
    rows = [(march(10), day and march(day)) for day in (10, 9, 8, 8, 1, 11, None)]
    df = frame("day date, dated date", [*rows, (march(11), None), (None, march(1))])
    assert_rows(
        timeliness.late_arrival_profile(df, "day", "dated"),
        [(march(10), 7, 2, 3, 1, 1, 2, 9), (march(11), 1, 0, 0, 0, 1, 0, None)],
    )


def test_null_rate_increase_of_exactly_five_points_is_not_flagged(frame):
    null_counts = {day: (1, 1) for day in range(1, 7)} | {9: (4, 5)}
    rows = [
        (day, None if i < a_nulls else 0, None if i < b_nulls else 0)
        for day, (a_nulls, b_nulls) in null_counts.items()
        for i in range(60)
    ]
    result = drift.completeness_drift(frame("day int, a int, b int", rows), "day")
    assert_rows(
        result.where("load_value >= 6"),
        [
            (6, "a", 60, 1, 5 / 3, None, None),
            (6, "b", 60, 1, 5 / 3, None, None),
            (9, "a", 60, 4, 20 / 3, 5 / 3, False),
            (9, "b", 60, 5, 25 / 3, 5 / 3, True),
        ],
    )


def test_range_drift_counts_values_outside_range_of_previous_six_loads(frame):
    rows = [
        (1, -50.0),
        (2, 1.0),
        (3, 3.0),
        (4, math.inf),
        (5, None),
        (6, 2.0),
        (7, 2.0),
    ]
    rows += [(8, x) for x in (0.0, 1.0, 3.0, 4.0, 4.0, math.nan)]
    assert_rows(
        drift.numeric_range_drift(frame("day int, x double", rows), ["x"], "day").where(
            "load_value IN (4, 7, 8)"
        ),
        [
            (4, "x", None, None, None, None, None, None),
            (7, "x", 2.0, 2.0, 2.0, -50.0, 3.0, 0),
            (8, "x", 0.0, 4.0, 2.4, 1.0, 3.0, 3),
        ],
    )


def test_frequency_drift_detects_disappearing_and_reappearing_values(frame):
    rows = [(1, "old"), *[(day, "usual") for day in range(2, 9)], (8, "old"), (9, None)]
    assert_rows(
        drift.value_frequency_drift(frame("day int, v string", rows), ["v"], "day"),
        [(7, "v", 1 / 6, 0, 1), (8, "v", 0.5, 1, 0), (9, "v", 1.0, 1, 2)],
    )


def test_key_churn_counts_retained_added_removed_and_returning_keys(frame):
    keys_by_load = {1: "aabc", 5: "ad", 9: "abe", None: "z"}
    df = frame(
        "day int, code string",
        [(day, c) for day, codes in keys_by_load.items() for c in codes],
    )
    expected = [(5, 1, 2, 1, 1, 2, 0), (9, 5, 3, 1, 2, 1, 1)]
    assert_rows(drift.key_churn(df, ["code"], "day"), expected)


def test_text_shapes(frame):
    rows = [
        ("INV-007", 2),
        ("A-1", 3),
        (" +1.50 ", None),
        ("", 1),
        ("Aé😀bc", 1),
        (None, 0),
    ]
    assert_rows(
        shapes.text_shapes(frame("v string, day int", rows), ["v"], "day"),
        [
            ("v", "A-9", 2, 0.4, 3, 7, "A-1", 2),
            ("v", " +9.9 ", 1, 0.2, 7, 7, " +1.50 ", None),
            ("v", "", 1, 0.2, 0, 0, "", 1),
            ("v", "Aé😀a", 1, 0.2, 5, 5, "Aé😀bc", 1),
        ],
    )
