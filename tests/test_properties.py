"""Property-based tests: reports on small tables match Python counts under any partitioning."""

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tablevet import CheckSpec, metric_rows, run_checks
from tablevet.operators.frames import create_small_df
from tablevet.operators.load_history import clean_baseline_history
from tablevet.operators.outliers import clipped_range

few_examples = settings(max_examples=10, deadline=None, derandomize=True, database=None)
rows = st.tuples(
    st.none() | st.integers(0, 3),
    st.none() | st.sampled_from(["", "a", "A"]),
    st.none() | st.integers(-9, 9),
)


@few_examples
@given(st.lists(rows, min_size=1, max_size=40), st.integers(1, 4))
def test_metrics_match_reference_counts(spark, data, num_partitions):
    df = create_small_df(spark, data, "a int, b string, day int").repartition(
        num_partitions
    )
    report_df = metric_rows(run_checks(df, CheckSpec(["a", "b"], "day")))
    metrics = {
        (row.column_name, row.metric): row.metric_value for row in report_df.collect()
    }

    duplicate_key_count = sum(
        count > 1 for count in Counter(row[:2] for row in data).values()
    )
    assert metrics["*", "duplicated_rows_count"] == duplicate_key_count
    assert metrics["day", "null_pct"] == 100 * sum(
        row[2] is None for row in data
    ) // len(data)
    for name, values in zip(df.columns, zip(*data, strict=True), strict=True):
        counts = Counter(values).values()
        assert metrics[name, "distinct_values"] == len(counts)
        assert metrics[name, "min_count"] == min(counts)
        assert metrics[name, "max_count"] == max(counts)
        assert metrics[name, "avg_count"] == len(data) / len(counts)


@few_examples
@given(st.integers(1, 12))
def test_sustained_volume_drop_is_excluded_from_baseline(spark, low_volume_days):
    row_counts = [10] * 6 + [3] * low_volume_days + [4]
    data = [(day,) for day, count in enumerate(row_counts) for _ in range(count)]
    results = sorted(
        clean_baseline_history(create_small_df(spark, data, "day int"), "day").collect()
    )
    assert [row.accepted for row in results] == [count != 3 for count in row_counts]


@few_examples
@given(st.sampled_from([0.0, 1e6, -1e12]))
def test_clipping_is_translation_invariant(spark, offset):
    values = [*range(50), 1000, 10**9]
    df = create_small_df(spark, [(value + offset,) for value in values], "x double")
    [row] = clipped_range(df, ["x"]).collect()
    assert (row.clips, row.dropped_count, row.max_value) == (2, 2, 49 + offset)
