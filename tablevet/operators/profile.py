"""Profiling of many columns with a single scan of each."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType

from tablevet.functions import numbers
from tablevet.functions.fields import Field, field_name_at
from tablevet.functions.sql import (
    array,
    literal,
    to_aliased_columns,
    quote_identifiers,
    named_struct,
)
from tablevet.operators.frames import union_all

Measures = Callable[[Field], dict[str, str]]

# Above roughly this many aggregates, Spark disables whole-stage code generation. Each value then
# takes three times as long to process as when the columns are unpivoted and share a few aggregates.
_MOST_AGGREGATES = 100
_MIN_FIELDS_TO_UNPIVOT = 4

_NULL_DOUBLE = "double(NULL)"
_EMPTY_RANGE_MEASURES = {
    "value_count": "0L",
    "min_value": _NULL_DOUBLE,
    "max_value": _NULL_DOUBLE,
    "avg_value": _NULL_DOUBLE,
    "min_text": "string(NULL)",
    "max_text": "string(NULL)",
    "from_text": "false",
}


def measure_columns(
    df: DataFrame, fields: Sequence[Field], measures: Measures, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``column_no``, ``column_name``, ``row_count`` and measures per group and field.

    ``measures`` returns the named aggregate expressions for a field. Their names and result
    types must be the same for every field. ``column_no`` is the field's index in ``fields``.
    """
    if not fields:
        return _aggregate_wide(
            df, {0: Field("", _NULL_DOUBLE, DoubleType())}, measures, by
        ).limit(0)

    # A streaming query allows only one aggregation.
    unpivot_groups = [] if df.isStreaming else _choose_unpivot_groups(fields, measures)
    result_dfs = [
        _aggregate_unpivoted(df, group, measures, by) for group in unpivot_groups
    ]
    if wide_fields := {
        i: f for i, f in enumerate(fields) if not any(i in g for g in unpivot_groups)
    }:
        result_dfs.append(_aggregate_wide(df, wide_fields, measures, by))
    return union_all(result_dfs)


def null_counts(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``null_count`` per field. NaN, empty strings and empty collections are not null."""
    return measure_columns(df, fields, _null_measures, by)


def column_profile(
    df: DataFrame,
    fields: Sequence[Field],
    by: Sequence[str] = (),
    without_range: Collection[Field] = (),
) -> DataFrame:
    """Compute the ``null_count`` and numeric range of each field.

    The range consists of ``value_count``, ``min_value``, ``max_value`` and ``avg_value``, plus the
    full-precision ``min_text`` and ``max_text``. It is only meaningful where ``is_numeric``: the
    field has non-null values, and all of them are numbers or strings that parse as finite numbers.
    """
    excluded_names = {field.name for field in without_range}

    def build_measures(field: Field) -> dict[str, str]:
        needs_range = (
            field.is_number or field.is_text
        ) and field.name not in excluded_names
        return _null_measures(field) | (
            _range_measures(field) if needs_range else _EMPTY_RANGE_MEASURES
        )

    all_finite = (
        f"{numbers.is_finite('min_value')} AND {numbers.is_finite('max_value')}"
    )
    all_numeric = (
        f"value_count + null_count = row_count AND (NOT from_text OR {all_finite})"
    )
    return measure_columns(df, fields, build_measures, by).selectExpr(
        *quote_identifiers(by),
        "column_no",
        "column_name",
        "row_count",
        "null_count",
        f"value_count > 0 AND {all_numeric} AS is_numeric",
        "value_count",
        "min_value",
        "max_value",
        f"{numbers.clamp('avg_value', 'min_value', 'max_value')} AS avg_value",
        "min_text",
        "max_text",
    )


def finite_fields(fields: Sequence[Field]) -> list[Field]:
    """Cast the fields to double, replacing NaN and infinite values with null."""
    return [
        Field(field.name, numbers.finite_or_null(field.sql), DoubleType())
        for field in fields
    ]


def finite_values(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the fields into ``column_no`` and a double ``value``, keeping only finite values."""
    values_expr = array(f"double({field.sql})" for field in fields)
    unpivoted_df = df.selectExpr(
        *quote_identifiers(by), f"posexplode({values_expr}) AS (column_no, value)"
    )
    return unpivoted_df.where(numbers.is_finite("value"))


def _null_measures(field: Field) -> dict[str, str]:
    return {"null_count": f"count(1) - count({field.sql})"}


def _range_measures(field: Field) -> dict[str, str]:
    numeric_expr = numbers.try_parse_double(field.sql) if field.is_text else field.sql
    return {
        "value_count": f"count({numeric_expr})",
        "min_value": f"double(min({numeric_expr}))",
        "max_value": f"double(max({numeric_expr}))",
        "avg_value": numbers.mean(numeric_expr),
        "min_text": f"string(min({numeric_expr}))",
        "max_text": f"string(max({numeric_expr}))",
        "from_text": str(field.is_text),
    }


def _choose_unpivot_groups(
    fields: Sequence[Field], measures: Measures
) -> list[dict[int, Field]]:
    """Choose groups of fields with the same type and measures to unpivot.

    The most expensive groups are chosen first, until few enough aggregates remain.
    """
    groups = defaultdict(dict)
    for i, field in enumerate(fields):
        groups[field.dtype, *measures(_as_unpivoted_field(field)).values()][i] = field
    costs = {
        key: len(groups[key]) * sum("_cell" in sql for sql in key[1:]) for key in groups
    }
    unpivot_groups = []
    remaining_cost = sum(costs.values())
    for key in sorted(groups, key=costs.get, reverse=True):
        if (
            remaining_cost > _MOST_AGGREGATES
            and len(groups[key]) >= _MIN_FIELDS_TO_UNPIVOT
        ):
            unpivot_groups.append(groups[key])
            remaining_cost -= costs[key]
    return unpivot_groups


def _aggregate_wide(
    df: DataFrame, fields: dict[int, Field], measures: Measures, by: Sequence[str]
) -> DataFrame:
    results_expr = array(
        named_struct(
            column_no=i,
            column_name=literal(f.name),
            row_count="count(1)",
            **measures(f),
        )
        for i, f in fields.items()
    )
    aggregated_df = df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns(_results=results_expr)
    )
    return aggregated_df.selectExpr(*quote_identifiers(by), "inline(_results)")


def _aggregate_unpivoted(
    df: DataFrame, fields: dict[int, Field], measures: Measures, by: Sequence[str]
) -> DataFrame:
    agg_exprs = {"row_count": "count(1)"} | measures(
        _as_unpivoted_field(next(iter(fields.values())))
    )
    # Build the array in a separate projection to keep it out of the per-element explode loop.
    array_df = df.selectExpr(
        *quote_identifiers(by), f"{array(f.sql for f in fields.values())} AS _cells"
    )
    unpivoted_df = array_df.selectExpr(
        *quote_identifiers(by), "posexplode(_cells) AS (_position, _cell)"
    )
    result_df = unpivoted_df.groupBy(*quote_identifiers(by), "_position").agg(
        *to_aliased_columns(**agg_exprs)
    )
    if not by:
        # An empty table produces no groups, but each column still needs a result row.
        positions = f"explode(sequence(0, {len(fields) - 1}))"
        defaults_df = (
            unpivoted_df.limit(0)
            .agg(*to_aliased_columns(**agg_exprs))
            .selectExpr(positions, "*")
        )
        grouped = result_df.union(defaults_df).groupBy("_position")
        result_df = grouped.agg(
            *to_aliased_columns(result="max_by(struct(*), row_count)")
        ).select("result.*")
    return result_df.selectExpr(
        *quote_identifiers(by),
        f"{array(map(str, fields))}[_position] AS column_no",
        f"{field_name_at(fields.values(), '_position')} AS column_name",
        *agg_exprs,
    )


def _as_unpivoted_field(field: Field) -> Field:
    return replace(field, sql="_cell")
