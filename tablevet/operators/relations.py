"""Referential integrity and functional dependency checks.

Rows with a null in any checked column are skipped and left to the null checks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.functions.fields import any_null, resolve_fields, resolve_field
from tablevet.functions.sql import to_aliased_columns, quote_identifiers


def orphan_keys(
    df: DataFrame, parent_df: DataFrame, keys: Sequence[str], load_column: str
) -> DataFrame:
    """Return each key missing from ``parent_df`` with its row count and first and last load.

    Both tables are reduced to one row per key before the join to avoid skew.
    """
    load_expr = resolve_field(df, load_column).sql
    grouped = _filled(df, keys).groupBy(*quote_identifiers(keys))
    key_stats_df = grouped.agg(
        *to_aliased_columns(
            row_count="count(1)",
            first_load=f"min({load_expr})",
            last_load=f"max({load_expr})",
        )
    )
    return key_stats_df.join(
        parent_df.select(*quote_identifiers(keys)).distinct(), list(keys), "left_anti"
    )


def dependency_violations(
    df: DataFrame, keys: Sequence[str], dependent: str
) -> DataFrame:
    """Return each key that maps to more than one value of the ``dependent`` column.

    ``usual_value`` is the most frequent value, with ties broken by the smallest. ``other_rows``
    counts the rows with any other value.
    """
    return (
        _filled(df, [*keys, dependent])
        .groupBy(
            *quote_identifiers(keys),
            *to_aliased_columns(_value=resolve_field(df, dependent).sql),
        )
        .agg(*to_aliased_columns(_rows="count(1)"))
        .groupBy(*quote_identifiers(keys))
        .agg(
            *to_aliased_columns(
                value_count="count(1)",
                row_count="sum(_rows)",
                usual_value="min(struct(-_rows, _value))._value",
                other_rows="sum(_rows) - max(_rows)",
            )
        )
        .where("value_count > 1")
    )


def _filled(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(f"NOT {any_null(resolve_fields(df, columns))}")
