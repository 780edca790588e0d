"""Null checks for key and non-key columns, and detection of blank and placeholder values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions import rules, text
from tablevet.functions.fields import (
    Field,
    any_null,
    get_fields_except,
    concat_names_where,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import to_aliased_columns
from tablevet.operators.profile import measure_columns, null_counts


def non_key_columns(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the non-key columns, which the completeness and range checks apply to."""
    return df.selectExpr(*[field.sql for field in get_fields_except(df, keys)])


def key_null_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``null_count`` of each key column, including columns with no nulls."""
    return null_counts(df, resolve_fields(df, keys)).select("column_name", "null_count")


def key_null_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``key_null_counts`` with table-level ``total_null_count`` and ``status`` on each row."""
    return _with_table_totals(
        key_null_counts(df, keys),
        total_null_count="sum(null_count)",
        status=rules.status_from_failure("sum(null_count) > 0"),
    )


def completeness_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each non-key column's null count and a percentage label such as ``5%``."""
    counts_df = null_counts(df, get_fields_except(df, keys)).where("row_count > 0")
    label_expr = f"{rules.format_null_pct()} AS null_pct_label"
    return counts_df.selectExpr("column_name", "null_count", "row_count", label_expr)


def completeness_check(
    df: DataFrame, keys: Sequence[str], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return ``completeness_profile`` with per-column ``over_limit`` and table-level ``status``."""
    over_limit_expr = f"{rules.exceeds_null_limit(limits)} AS over_limit"
    checked_df = completeness_profile(df, keys).selectExpr("*", over_limit_expr)
    return _with_table_totals(
        checked_df, status=rules.status_from_failure("bool_or(over_limit)")
    )


def sampled_completeness(
    df: DataFrame, keys: Sequence[str], fraction: float = 0.1, seed: int | None = None
) -> DataFrame:
    """Estimate each non-key column's null percentage from a random sample of rows.

    ``margin`` is six standard errors, in percentage points, for the worst case of a column that
    is 50% null.
    """
    total_rows = df.selectExpr("count(1)").scalar()
    counts_df = null_counts(
        df.sample(fraction=fraction, seed=seed), get_fields_except(df, keys)
    )
    return counts_df.where("row_count > 0").select(
        "column_name",
        total_rows.alias("total_records"),
        *to_aliased_columns(
            sample_rows="row_count",
            null_pct_estimate="null_count * 100 / row_count",
            margin="300 / sqrt(row_count)",
        ),
    )


def null_patterns(df: DataFrame, keys: Sequence[str], load_column: str) -> DataFrame:
    """Return each combination of null columns with its row count and its first and last load."""
    load_expr = resolve_field(df, load_column).sql
    pattern_expr = concat_names_where(
        (field, f"{field.sql} IS NULL") for field in get_fields_except(df)
    )
    return df.groupBy(expr(f"{pattern_expr} AS null_columns")).agg(
        *to_aliased_columns(
            row_count="count(1)",
            touches_key=f"bool_or({any_null(resolve_fields(df, keys))})",
            first_load=f"min({load_expr})",
            last_load=f"max({load_expr})",
        )
    )


def blank_value_profile(
    df: DataFrame,
    placeholders: Sequence[str] = text.PLACEHOLDERS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Count nulls, blanks and placeholders per text column and check their sum against the limit."""

    def build_measures(field: Field) -> dict[str, str]:
        return {
            "null_count": f"count(1) - count({field.sql})",
            "blank_count": f"count_if({text.is_blank(field.sql)})",
            "placeholder_count": f"count_if({text.is_placeholder(field.sql, placeholders)})",
        }

    counts_df = measure_columns(
        df, [field for field in get_fields_except(df) if field.is_text], build_measures
    )
    over_limit_expr = rules.exceeds_null_limit(
        limits, "null_count + blank_count + placeholder_count"
    )
    return counts_df.drop("column_no").selectExpr(
        "*", f"{over_limit_expr} AS over_limit"
    )


def _with_table_totals(per_column_df: DataFrame, **total_exprs: str) -> DataFrame:
    aggregated_df = per_column_df.agg(
        *to_aliased_columns(columns="collect_list(struct(*))", **total_exprs)
    )
    return aggregated_df.selectExpr("inline(columns)", *total_exprs)
