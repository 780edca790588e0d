"""Drill-down analysis to find the slice of a table where a column's nulls are concentrated."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import asc_nulls_last, desc, expr

from tablevet.functions.fields import resolve_fields, resolve_field
from tablevet.functions.numbers import widen_count
from tablevet.functions.sql import to_aliased_columns
from tablevet.operators.density import frequencies, get_typed_value_fields
from tablevet.operators.frames import create_small_df
from tablevet.sources.workspace import materialise_checkpoint

_STEP_SCHEMA = "step_no int, column_name string, value_text string, row_count bigint, null_count bigint"
_TOTAL_AGGREGATES = {
    "row_count": "coalesce(sum(_rows), 0)",
    "null_count": "coalesce(sum(_nulls), 0)",
}


def null_cause_drilldown(
    df: DataFrame, column: str, dimensions: Sequence[str]
) -> DataFrame:
    """Greedily drill down to the dimension values that explain the most nulls in ``column``.

    Each step filters to the dimension value with the most nulls in excess of those expected from
    the current slice's null rate. The search stops when no value has an excess. Ties are broken by
    dimension order, then by ascending value. Step 0 is the whole table.

    The table is scanned once and pre-aggregated by all dimensions.
    """
    fields = resolve_fields(df, dimensions)
    null_count_expr = f"count_if({resolve_field(df, column).sql} IS NULL)"
    grouped = df.groupBy(
        *to_aliased_columns(**{field.name: field.sql for field in fields})
    )
    counts_df = materialise_checkpoint(
        grouped.agg(*to_aliased_columns(_rows="count(1)", _nulls=null_count_expr))
    )

    current_slice = counts_df.agg(*to_aliased_columns(**_TOTAL_AGGREGATES)).first()
    steps = [(0, None, None, current_slice.row_count, current_slice.null_count)]
    for step_no in range(1, len(fields) + 1):
        if current_slice.null_count in (0, current_slice.row_count):
            break
        current_slice = _find_max_null_excess(counts_df, dimensions, current_slice)
        if current_slice is None:
            break
        dimension_col = expr(
            resolve_field(counts_df, current_slice.column_name).as_text
        )
        counts_df = counts_df.where(dimension_col.eqNullSafe(current_slice.value_text))
        steps.append((step_no, *current_slice))
    return create_small_df(df.sparkSession, steps, _STEP_SCHEMA)


def _find_max_null_excess(
    counts_df: DataFrame, dimensions: Sequence[str], totals: Row
) -> Row | None:
    """Return the dimension value with the most excess nulls, or None if no value has any.

    A dimension already filtered on has one remaining value with zero excess, so it is not reused.
    """
    excess_expr = f"{widen_count('null_count')} * {totals.row_count} - {widen_count('row_count')} * {totals.null_count}"
    candidates_df = frequencies(counts_df, dimensions, **_TOTAL_AGGREGATES)
    value_order = [
        asc_nulls_last(field.name) for field in get_typed_value_fields(candidates_df)
    ]
    return (
        candidates_df.selectExpr("*", f"{excess_expr} AS excess")
        .where("excess > 0")
        .orderBy(desc("excess"), "column_no", *value_order)
        .select("column_name", "value_text", *_TOTAL_AGGREGATES)
        .first()
    )
