"""Row counts per load and low-volume checks for the latest load.

Loads follow the sort order of the load column's type, with null treated as the oldest. Days without
rows do not count as loads, and results do not depend on the current date.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc_nulls_last, expr

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions import periods, rules
from tablevet.functions.fields import Field, check_name_collisions, resolve_field
from tablevet.functions.sql import (
    array,
    literal,
    to_aliased_columns,
    over,
    quote_identifiers,
)
from tablevet.operators.density import DENSITY_COLUMNS, summarise_counts
from tablevet.operators.frames import merge_summaries


def get_load_column(df: DataFrame, load_column: str | Column) -> Column:
    """Return the Column that identifies each row's load, resolving it by name if needed."""
    return (
        expr(resolve_field(df, load_column).sql)
        if isinstance(load_column, str)
        else load_column
    )


def select_with_load(
    df: DataFrame,
    load_column: str | Column,
    fields: Sequence[Field] = (),
    by: Sequence[str] = (),
) -> tuple[DataFrame, list[Field]]:
    """Select ``by``, ``load_value`` and ``fields``, returning the DataFrame and the aliased fields.

    The fields get numbered aliases, so a field named ``load_value`` does not cause a collision.
    """
    check_name_collisions(by, ["load_value"])
    aliased_fields = [
        replace(field, sql=f"_field{i}") for i, field in enumerate(fields)
    ]
    cols = to_aliased_columns(
        **{new.sql: old.sql for new, old in zip(aliased_fields, fields, strict=True)}
    )
    return (
        df.select(
            *quote_identifiers(by),
            get_load_column(df, load_column).alias("load_value"),
            *cols,
        ),
        aliased_fields,
    )


def select_with_non_null_load(
    df: DataFrame,
    load_column: str | Column,
    fields: Sequence[Field] = (),
    by: Sequence[str] = (),
) -> tuple[DataFrame, list[Field]]:
    """Apply ``select_with_load`` and drop rows with a null ``load_value``."""
    selected_df, aliased_fields = select_with_load(df, load_column, fields, by)
    return selected_df.where("load_value IS NOT NULL"), aliased_fields


def load_counts(
    df: DataFrame, load_column: str | Column, by: Sequence[str] = ()
) -> DataFrame:
    """Return the ``row_count`` of each load."""
    check_name_collisions(by, ["load_value", "row_count"])
    grouped = df.groupBy(
        *quote_identifiers(by), get_load_column(df, load_column).alias("load_value")
    )
    return grouped.agg(*to_aliased_columns(row_count="count(1)"))


def load_density(df: DataFrame, load_column: str | Column) -> DataFrame:
    """Return one row with the largest and smallest loads, the mean load size and the load count."""
    return _summarise_load_density(load_counts(df, load_column), ()).drop(
        "total_records"
    )


def recent_loads(
    df: DataFrame, load_column: str | Column, num_loads: int = 7
) -> DataFrame:
    """Return the most recent loads with their row counts; ``load_rank`` 1 is the latest."""
    return (
        _newest(load_counts(df, load_column), num_loads, ())
        .selectExpr("posexplode(recent) AS (place, load)")
        .selectExpr("place + 1 AS load_rank", "load.*")
    )


def load_volume_check(
    df: DataFrame,
    load_column: str | Column,
    by: Sequence[str] = (),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check the latest load's volume against the mean of the prior loads in ``earlier_loads``.

    ``reason`` distinguishes the two failure modes: ``low_volume`` and ``short_history``.
    """
    return _check_latest_load_volume(load_counts(df, load_column, by), by, limits)


def summarise_loads(
    counts_df: DataFrame, by: Sequence[str] = (), limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Combine the density summary and the volume check for a ``load_counts`` result."""
    return merge_summaries(
        _summarise_load_density(counts_df, by),
        _check_latest_load_volume(counts_df, by, limits),
        by,
    )


def load_volume_by_grain(
    df: DataFrame,
    timestamp_column: str,
    grains: Sequence[str] = periods.GRAINS,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Run ``summarise_loads`` with the timestamp truncated to each ``grain``, using a single scan."""
    timestamp_field = replace(resolve_field(df, timestamp_column), sql="load_value")
    period_starts = array(
        periods.period_start(timestamp_field, grain) for grain in grains
    )
    counts_df = (
        load_counts(df, timestamp_column)
        .selectExpr("row_count", f"posexplode({period_starts}) AS (grain_no, period)")
        .groupBy("grain_no", *to_aliased_columns(load_value="period"))
        .agg(*to_aliased_columns(row_count="sum(row_count)"))
    )
    summary_df = summarise_loads(counts_df, ["grain_no"], limits)
    grain_expr = f"{array(map(literal, grains))}[grain_no] AS grain"
    return summary_df.selectExpr(grain_expr, "* EXCEPT (grain_no)")


def _summarise_load_density(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    summary_df = summarise_counts(
        counts_df, by, "min(load_value)", "load_value IS NULL"
    )
    return summary_df.select(*quote_identifiers(by), *DENSITY_COLUMNS, "total_records")


def _check_latest_load_volume(
    counts_df: DataFrame, by: Sequence[str], limits: Limits
) -> DataFrame:
    required_loads = limits.lookback + 1
    prior_rows_expr = (
        f"IF(size(recent) = {required_loads}, recent_rows - recent[0].row_count, NULL)"
    )
    checked_df = _newest(counts_df, required_loads, by).select(
        *quote_identifiers(by),
        *to_aliased_columns(
            current_load="recent[0].load_value",
            current_count="recent[0].row_count",
            earlier_loads=f"slice(recent.load_value, 2, {limits.lookback})",
            **rules.volume_check_exprs(limits, "recent[0].row_count", prior_rows_expr),
        ),
    )
    return checked_df.selectExpr(
        "*",
        "CASE WHEN ratio IS NULL THEN 'short_history'"
        f" WHEN status = '{rules.FAILED}' THEN 'low_volume' END AS reason",
    )


def _newest(counts_df: DataFrame, num_loads: int, by: Sequence[str]) -> DataFrame:
    """Return each group's latest loads as the array ``recent``, with total rows as ``recent_rows``.

    In both branches Spark applies the limit per task first, so this scales to millions of timestamps.
    """
    if by:
        rank_expr = f"row_number() {over(by, 'load_value DESC NULLS LAST')}"
        latest_df = counts_df.selectExpr("*", f"{rank_expr} AS _place").where(
            f"_place <= {num_loads}"
        )
    else:
        latest_df = counts_df.orderBy(desc_nulls_last("load_value")).limit(num_loads)
    aggregated_df = latest_df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns(
            recent="sort_array(collect_list(struct(load_value, row_count)), false)",
            recent_rows="sum(row_count)",
        )
    )
    return aggregated_df.where("recent_rows > 0")
