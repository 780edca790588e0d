"""Per-column value frequency distributions and skew statistics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, desc, row_number

from tablevet.functions.fields import (
    Field,
    get_fields_except,
    field_name_at,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import to_aliased_columns, quote_identifiers
from tablevet.operators.lookup import join_null_safe

# The ``summarise_counts`` output columns that describe how evenly rows are distributed.
DENSITY_COLUMNS = (
    "most_value",
    "most_count",
    "least_value",
    "least_count",
    "avg_count",
    "distinct_values",
)

_VALUE_PREFIX = "_value"


def frequencies(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Return one row per group, column and distinct value, using a single scan.

    Each value appears as ``value_text`` (null for a null value) and, in its own type, in one of
    the columns from ``get_typed_value_fields``. Each row has a ``row_count``, or the given
    aggregates instead. Partial aggregation runs before the shuffle, so skewed values add no cost.
    """
    fields = resolve_fields(df, columns)
    if not fields:
        raise ValueError("at least one column is needed")
    value_fields = [
        replace(field, sql=f"{_VALUE_PREFIX}{i}") for i, field in enumerate(fields)
    ]
    value_exprs = {
        target.sql: source.sql
        for target, source in zip(value_fields, fields, strict=True)
    }
    group_cols = quote_identifiers(by)
    when_clauses = " ".join(
        f"WHEN grouping({name}) = 0 THEN {i}" for i, name in enumerate(value_exprs)
    )
    measures = measures or {"row_count": "count(1)"}
    return (
        df.select("*", *to_aliased_columns(**value_exprs))
        .groupingSets(
            [[*group_cols, name] for name in value_exprs], *group_cols, *value_exprs
        )
        .agg(*to_aliased_columns(column_no=f"CASE {when_clauses} END", **measures))
        .selectExpr(
            *group_cols,
            "column_no",
            f"{field_name_at(value_fields, 'column_no')} AS column_name",
            f"coalesce({', '.join(field.as_text for field in value_fields)}) AS value_text",
            *[f"{field.sortable} AS {field.sql}" for field in value_fields],
            *measures,
        )
    )


def get_typed_value_fields(frequency_df: DataFrame) -> list[Field]:
    """Return the typed value columns of a ``frequencies`` result. At most one is set per row."""
    return [
        field
        for field in get_fields_except(frequency_df)
        if field.name.startswith(_VALUE_PREFIX)
    ]


def value_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the full frequency table of each column."""
    return frequencies(df, columns).select("column_name", "value_text", "row_count")


def density(df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Return ``summarise_counts`` for each column, with values formatted as text."""
    frequency_df = frequencies(df, columns, by)
    value_fields = get_typed_value_fields(frequency_df)
    min_values = ", ".join(
        replace(field, sql=f"min({field.sql})").as_text for field in value_fields
    )
    is_null_expr = " AND ".join(f"{field.sql} IS NULL" for field in value_fields)
    group_cols = [*by, "column_no", "column_name"]
    return summarise_counts(
        frequency_df, group_cols, f"coalesce({min_values})", is_null_expr
    )


def summarise_counts(
    counts_df: DataFrame, by: Sequence[str], min_value_expr: str, is_null_expr: str
) -> DataFrame:
    """Summarise a table with a ``row_count`` per distinct value. Empty input yields no rows.

    Returns the most and least frequent values with their counts and ties, the mean rows per value,
    and exact counts of distinct values, rows, null rows and duplicated values.

    Values with the same count are first aggregated with ``min_value_expr``. This breaks ties
    deterministically and reduces even a billion unique IDs to one row per task.
    """
    histogram_df = counts_df.groupBy(*quote_identifiers(by), "row_count").agg(
        *to_aliased_columns(
            value=min_value_expr, ties="count(1)", holds_null=f"bool_or({is_null_expr})"
        )
    )
    return summarise_count_histogram(histogram_df, by)


def summarise_count_histogram(histogram_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``summarise_counts`` from ``ties``, ``value`` and ``holds_null`` per ``row_count``."""
    summary_df = histogram_df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns(
            most_value="max_by(value, row_count)",
            most_count="max(row_count)",
            most_ties="max_by(ties, row_count)",
            least_value="min_by(value, row_count)",
            least_count="min(row_count)",
            least_ties="min_by(ties, row_count)",
            avg_count="try_divide(sum(row_count * ties), sum(ties))",
            distinct_values="sum(ties)",
            total_records="sum(row_count * ties)",
            null_count="max(IF(holds_null, row_count, 0))",
            duplicate_groups="sum(IF(row_count > 1, ties, 0))",
        )
    )
    return summary_df.where("total_records > 0")


def frequency_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count each column's distinct values by frequency, with their cumulative share of rows.

    A table of n rows has at most sqrt(2n) distinct frequencies, so the window stays small.
    """
    row_total_expr = "sum(rows_per_value * value_count)"
    share_expr = (
        f"{row_total_expr} OVER (PARTITION BY column_name ORDER BY rows_per_value)"
        f" / {row_total_expr} OVER (PARTITION BY column_name)"
    )
    return (
        frequencies(df, columns)
        .groupBy("column_name", *to_aliased_columns(rows_per_value="row_count"))
        .agg(*to_aliased_columns(value_count="count(1)"))
        .selectExpr("*", f"{share_expr} AS cumulative_share")
    )


def hot_keys(
    df: DataFrame, column: str, by: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return a column's ``top_n`` most frequent values per partition, with their share of its rows.

    Ties are broken by ascending value, nulls last. Spark applies the rank limit in each task before
    the shuffle, so no single task has to rank all the values of a large partition.
    """
    group_cols = quote_identifiers(by)
    value_expr = resolve_field(df, column).sql
    counts_df = df.groupBy(*group_cols, *to_aliased_columns(value=value_expr)).agg(
        *to_aliased_columns(row_count="count(1)")
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("row_count"), asc_nulls_last("value")
    )
    top_df = counts_df.withColumn("key_rank", row_number().over(rank_window)).where(
        f"key_rank <= {top_n}"
    )
    totals_df = counts_df.groupBy(*group_cols).agg(
        *to_aliased_columns(all_rows="sum(row_count)")
    )
    return join_null_safe(top_df, totals_df, by).selectExpr(
        *group_cols,
        "key_rank",
        "value",
        "row_count",
        "row_count / all_rows AS row_share",
    )
