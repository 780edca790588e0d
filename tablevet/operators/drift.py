"""Drift detection between each load and prior loads. Rows with a null load value are excluded.

Every window here holds one row per load, so use a load column with daily or hourly granularity.
"""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions.fields import (
    Field,
    get_fields_except,
    field_name_at,
    resolve_fields,
)
from tablevet.functions.numbers import widen_count
from tablevet.functions.sql import (
    array,
    to_aliased_columns,
    over,
    quote_identifiers,
    total,
)
from tablevet.operators.density import frequencies
from tablevet.operators.load_history import aggregate_over_prior_loads
from tablevet.operators.loads import select_with_non_null_load, load_counts
from tablevet.operators.lookup import join_lookup, join_null_safe
from tablevet.operators.profile import column_profile, finite_fields, null_counts
from tablevet.sources.workspace import materialise_checkpoint


def completeness_drift(
    df: DataFrame,
    load_column: str,
    max_rise_points: float = 5,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each column's null percentage per load with that of the pooled prior loads."""
    loads_df, fields = select_with_non_null_load(
        df, load_column, get_fields_except(df, [load_column])
    )
    counts_df = null_counts(loads_df, fields, ["load_value"])
    # Cross-multiply so that rounding cannot flag an increase exactly equal to the threshold.
    threshold = Fraction(str(max_rise_points)) / 100
    rise_expr = f"{widen_count('null_count')} * earlier_rows - {widen_count('earlier_nulls')} * row_count"
    scale_expr = f"{widen_count('row_count')} * earlier_rows"
    return counts_df.selectExpr(
        "*",
        f"{aggregate_over_prior_loads('sum(row_count)', ['column_no'], limits)} AS earlier_rows",
        f"{aggregate_over_prior_loads('sum(null_count)', ['column_no'], limits)} AS earlier_nulls",
    ).selectExpr(
        "load_value",
        "column_name",
        "row_count",
        "null_count",
        "null_count * 100 / row_count AS null_pct",
        "earlier_nulls * 100 / earlier_rows AS baseline_pct",
        f"({rise_expr}) * {threshold.denominator} > {scale_expr} * {threshold.numerator} AS jumped",
    )


def numeric_range_drift(
    df: DataFrame,
    columns: Sequence[str],
    load_column: str,
    by: Sequence[str] = (),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Return each load's range of finite values and the count outside the range of prior loads."""
    loads_df, fields = select_with_non_null_load(
        df, load_column, finite_fields(resolve_fields(df, columns)), by
    )
    load_keys = [*by, "load_value"]
    series_keys = [*by, "column_no"]
    ranges_df = materialise_checkpoint(
        column_profile(loads_df, fields, load_keys).selectExpr(
            "*",
            f"{aggregate_over_prior_loads('min(min_value)', series_keys, limits)} AS prior_min",
            f"{aggregate_over_prior_loads('max(max_value)', series_keys, limits)} AS prior_max",
        )
    )
    out_of_range_df = _count_out_of_range(loads_df, fields, ranges_df, load_keys)
    return join_null_safe(ranges_df, out_of_range_df, load_keys, "left").selectExpr(
        *quote_identifiers(load_keys),
        "column_name",
        "min_value",
        "max_value",
        "avg_value",
        "prior_min",
        "prior_max",
        "IF(prior_min IS NULL, NULL, coalesce(outside[column_no], 0)) AS outside_count",
    )


def value_frequency_drift(
    df: DataFrame,
    columns: Sequence[str],
    load_column: str,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compare each load's value distribution with that of the pooled prior loads.

    ``distance`` is the total variation distance, from 0 (identical) to 1 (disjoint).
    Frequencies are not replicated for every baseline they belong to. The distance equals the sum of
    the *increases* in relative frequency, which needs only the values present in the load, and lost
    values are derived from the gaps between each value's occurrences.
    """
    loads_df, fields = select_with_non_null_load(
        df, load_column, resolve_fields(df, columns)
    )
    load_totals_df = load_counts(loads_df, "load_value").selectExpr(
        "load_value",
        f"row_number() {over([], 'load_value')} AS load_no",
        "row_count AS load_rows",
        f"{aggregate_over_prior_loads('sum(row_count)', [], limits)} AS baseline_rows",
    )
    counts_df = frequencies(loads_df, [field.sql for field in fields], ["load_value"])
    value_keys = ["column_no", "value_text"]
    baseline_window = over(
        value_keys,
        "load_no",
        f"RANGE BETWEEN {limits.lookback} PRECEDING AND 1 PRECEDING",
    )
    occurrences_df = join_lookup(
        counts_df, load_totals_df, ["load_value"], "load_rows"
    ).selectExpr(
        "*",
        f"coalesce(sum(row_count) {baseline_window}, 0) AS baseline_count",
        f"lead(load_no) {over(value_keys, 'load_no')} - load_no AS back_after",
    )
    offsets = range(1, limits.lookback + 1)
    per_load_df = occurrences_df.groupBy("column_no", "load_no", "load_value").agg(
        *to_aliased_columns(
            distance="sum(greatest(row_count / load_rows - baseline_count / baseline_rows, 0D))",
            new_values="count_if(baseline_count = 0)",
            **{
                f"away{n}": f"count_if(back_after IS NULL OR back_after > {n})"
                for n in offsets
            },
        )
    )
    lost_values_expr = total(
        f"lag(away{n}, {n}) {over(['column_no'], 'load_no')}" for n in offsets
    )
    return (
        per_load_df.selectExpr("*", f"{lost_values_expr} AS lost_values")
        .where(f"load_no > {limits.lookback}")
        .selectExpr(
            "load_value",
            f"{field_name_at(fields, 'column_no')} AS column_name",
            "least(distance, 1D) AS distance",
            "new_values",
            "lost_values",
        )
    )


def key_churn(df: DataFrame, keys: Sequence[str], load_column: str) -> DataFrame:
    """Count the keys retained, added and removed between consecutive full snapshots.

    ``returned_keys`` counts the added keys that also appeared in an older snapshot.
    """
    keys_df, key_fields = select_with_non_null_load(
        df, load_column, resolve_fields(df, keys)
    )
    last_seen_expr = (
        f"lag(load_value) {over([field.sql for field in key_fields], 'load_value')}"
    )
    load_window = over([], "load_value")
    retained_expr = "IF(latest.last_seen = previous_load, latest.count, 0)"
    return (
        keys_df.distinct()
        .selectExpr("load_value", f"{last_seen_expr} AS last_seen")
        .groupBy("load_value", "last_seen")
        .count()
        .groupBy("load_value")
        .agg(
            *to_aliased_columns(
                key_count="sum(count)",
                known_keys="sum(IF(last_seen IS NULL, 0, count))",
                latest="max(struct(last_seen, count))",
            )
        )
        .selectExpr(
            "*",
            f"lag(load_value) {load_window} AS previous_load",
            f"lag(key_count) {load_window} AS previous_count",
        )
        .where("previous_load IS NOT NULL")
        .selectExpr(
            "load_value",
            "previous_load",
            "key_count",
            f"{retained_expr} AS kept_keys",
            f"key_count - {retained_expr} AS added_keys",
            f"previous_count - {retained_expr} AS removed_keys",
            f"known_keys - {retained_expr} AS returned_keys",
        )
    )


def _count_out_of_range(
    df: DataFrame,
    fields: Sequence[Field],
    ranges_df: DataFrame,
    load_keys: Sequence[str],
) -> DataFrame:
    """Count values outside the prior range per field, for loads with a new minimum or maximum."""
    bounds_df = (
        ranges_df.groupBy(*quote_identifiers(load_keys))
        .agg(
            *to_aliased_columns(
                _rows="max(row_count)",
                _bounds="sort_array(collect_list(struct(column_no, prior_min, prior_max)))",
                _exceeded="bool_or(min_value < prior_min OR max_value > prior_max)",
            )
        )
        .where("_exceeded")
    )
    counts_expr = array(
        f"count_if({field.sql} < _bounds[{i}].prior_min OR {field.sql} > _bounds[{i}].prior_max)"
        for i, field in enumerate(fields)
    )
    joined_df = join_lookup(df, bounds_df, load_keys, "_rows")
    return joined_df.groupBy(*quote_identifiers(load_keys)).agg(
        *to_aliased_columns(outside=counts_expr)
    )
