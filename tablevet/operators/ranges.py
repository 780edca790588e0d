"""Ranges and distributions of numeric columns and of string columns that contain numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions import numbers, rules
from tablevet.functions.fields import (
    Field,
    get_fields_except,
    field_name_at,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import array, to_aliased_columns, quote_identifiers
from tablevet.operators.profile import (
    column_profile,
    finite_fields,
    finite_values,
    measure_columns,
)


def numeric_range(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the min, max and mean of each non-key numeric column that is not entirely null.

    NaN sorts above all other values and makes the mean NaN. ``min_text`` and ``max_text`` preserve
    the precision that the doubles ``min_value`` and ``max_value`` lose beyond 2**53.
    """
    return _compute_ranges(
        df, [field for field in get_fields_except(df, keys) if field.is_number]
    )


def numeric_text_range(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the min, max and mean of each non-key string column that contains only numbers.

    Values are compared numerically, so '100' is greater than '9'.
    """
    return _compute_ranges(
        df, [field for field in get_fields_except(df, keys) if field.is_text]
    )


def column_metrics(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute completeness and range metrics for the given numeric columns, even if all null."""
    return evaluate_metrics(
        column_profile(df, resolve_fields(df, columns), by), by, limits
    )


def evaluate_metrics(
    profile_df: DataFrame, by: Sequence[str], limits: Limits
) -> DataFrame:
    """Check a column profile against the null limit and select the ``column_metrics`` columns."""
    return profile_df.selectExpr(
        *quote_identifiers(by),
        "column_name",
        "row_count",
        "null_count",
        f"{rules.exceeds_null_limit(limits)} AS over_limit",
        "min_value",
        "max_value",
        "avg_value",
    )


def numeric_text_rejects(
    df: DataFrame, columns: Sequence[str], load_column: str
) -> DataFrame:
    """Return each non-numeric string in ``columns`` with its row count and first and last load."""
    fields = resolve_fields(df, columns)
    is_number = numbers.is_finite(numbers.try_parse_double("bad_value"))
    return (
        df.selectExpr(
            f"{resolve_field(df, load_column).sql} AS load_value",
            f"posexplode({array(field.sql for field in fields)}) AS (column_no, bad_value)",
        )
        .where(f"bad_value IS NOT NULL AND {is_number} IS NOT TRUE")
        .groupBy(
            *to_aliased_columns(column_name=field_name_at(fields, "column_no")),
            "bad_value",
        )
        .agg(
            *to_aliased_columns(
                row_count="count(1)",
                first_load="min(load_value)",
                last_load="max(load_value)",
            )
        )
    )


def numeric_histogram(
    df: DataFrame, columns: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compute an equal-width histogram of each column's finite values, from its min to its max.

    Empty bins are included. One pass finds the bounds and a second counts the values.
    """
    fields = resolve_fields(df, columns)
    bounds_df = measure_columns(
        df,
        finite_fields(fields),
        lambda f: {"low": f"min({f.sql})", "high": f"max({f.sql})"},
    )
    all_bounds = bounds_df.selectExpr(
        "sort_array(collect_list(struct(column_no, low, high)))"
    ).scalar()
    column_bounds = all_bounds[col("column_no")].alias("span")
    range_width = "(span.high - span.low)"
    bin_index = (
        f"int(least(floor((value - span.low) / {range_width} * {bins}), {bins - 1}))"
    )
    return (
        finite_values(df, fields)
        .select("column_no", "value", column_bounds)
        .groupBy(
            "column_no",
            *to_aliased_columns(bin_no=f"IF({range_width} = 0, 0, {bin_index})"),
        )
        .count()
        .groupBy("column_no")
        .agg(
            *to_aliased_columns(
                filled="map_from_entries(collect_list(struct(bin_no, count)))"
            )
        )
        .select("column_no", "filled", column_bounds)
        .selectExpr("*", f"explode(sequence(0, {bins - 1})) AS bin_no")
        .selectExpr(
            f"{field_name_at(fields, 'column_no')} AS column_name",
            "bin_no",
            f"span.low + {range_width} * bin_no / {bins} AS lower_edge",
            "coalesce(filled[bin_no], 0) AS value_count",
        )
    )


def _compute_ranges(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    numeric_profile_df = column_profile(df, fields).where("is_numeric")
    return numeric_profile_df.drop("column_no", "row_count", "null_count", "is_numeric")
