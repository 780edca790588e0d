"""Format pattern profiling for string columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tablevet.functions import text
from tablevet.functions.fields import field_name_at, resolve_fields
from tablevet.functions.sql import array, to_aliased_columns
from tablevet.operators.loads import select_with_load
from tablevet.sources.workspace import materialise_checkpoint


def text_shapes(df: DataFrame, columns: Sequence[str], load_column: str) -> DataFrame:
    """Profile the format patterns (shapes) in each column, such as ``A-9`` for ``INV-007``.

    For each pattern, return its row count, fraction of the column's non-null values, min and max
    length, smallest value as an ``example``, and the ``first_load`` in which it appeared.
    """
    selected_df, fields = select_with_load(df, load_column, resolve_fields(df, columns))
    unpivoted_df = selected_df.selectExpr(
        "load_value",
        f"posexplode({array(field.as_text for field in fields)}) AS (column_no, cell)",
    )
    agg_exprs = {
        "min_length": "min(length(cell))",
        "max_length": "max(length(cell))",
        "example": "min(cell)",
        "first_load": "min(load_value)",
    }
    patterns_df = materialise_checkpoint(
        unpivoted_df.where("cell IS NOT NULL")
        .groupBy("column_no", *to_aliased_columns(shape=text.shape("cell")))
        .agg(*to_aliased_columns(row_count="count(1)", **agg_exprs))
    )
    # The totals have one row per column, so they are safe to broadcast.
    totals_df = patterns_df.groupBy("column_no").agg(
        *to_aliased_columns(cells="sum(row_count)")
    )
    return patterns_df.join(broadcast(totals_df), "column_no").selectExpr(
        f"{field_name_at(fields, 'column_no')} AS column_name",
        "shape",
        "row_count",
        "row_count / cells AS row_share",
        *agg_exprs,
    )
