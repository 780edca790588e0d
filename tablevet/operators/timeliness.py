"""Detect missing loads and late-arriving rows. The load column must contain dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions import rules
from tablevet.functions.fields import resolve_field
from tablevet.functions.sql import to_aliased_columns, over, quote_identifiers
from tablevet.operators.loads import select_with_non_null_load, load_counts
from tablevet.sources.workspace import materialise_checkpoint


def partition_freshness(
    df: DataFrame, load_column: str, by: Sequence[str], limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Check each partition's volume in the *whole table's* latest loads, counting 0 where absent.

    A partition that has stopped receiving data fails, even if its own latest load looks normal.
    """
    counts_df = _materialise_load_counts(df, load_column, by)
    required_loads = limits.lookback + 1
    latest_loads_df = (
        counts_df.select("load_value")
        .distinct()
        .orderBy(desc("load_value"))
        .limit(required_loads)
    )
    recent_loads = latest_loads_df.selectExpr(
        "sort_array(collect_list(load_value), false)"
    ).scalar()
    load_rank = "array_position(recent, load_value)"
    return (
        counts_df.withColumn("recent", recent_loads)
        .groupBy(*quote_identifiers(by))
        .agg(
            *to_aliased_columns(
                last_load="max(load_value)",
                days_behind="min(datediff(recent[0], load_value))",
                current_count=f"sum(IF({load_rank} = 1, row_count, 0))",
                earlier_rows=f"sum(IF({load_rank} > 1, row_count, 0))"
                f" FILTER (WHERE size(recent) = {required_loads})",
            )
        )
        .select(
            "*",
            *to_aliased_columns(
                **rules.volume_check_exprs(limits, "current_count", "earlier_rows")
            ),
        )
        .drop("earlier_rows")
    )


def missing_load_days(df: DataFrame, load_column: str, by: Sequence[str]) -> DataFrame:
    """Find date gaps between each partition's first load and the table's latest load."""
    counts_df = _materialise_load_counts(df, load_column, by)
    next_load = f"lead(load_value) {over(by, 'load_value')}"
    return (
        counts_df.withColumn("newest", counts_df.selectExpr("max(load_value)").scalar())
        .selectExpr(
            *quote_identifiers(by),
            "date_add(load_value, 1) AS gap_start",
            f"coalesce(date_sub({next_load}, 1), newest) AS gap_end",
            f"{next_load} IS NULL AS still_open",
        )
        .where("gap_start <= gap_end")
        .selectExpr(
            "* EXCEPT (still_open)",
            "datediff(gap_end, gap_start) + 1 AS missing_days",
            "still_open",
        )
    )


def late_arrival_profile(
    df: DataFrame, load_column: str, event_column: str, on_time_days: int = 1
) -> DataFrame:
    """Break down each load's row count by the lag in days from event date to load date."""
    loads_df, (event_field,) = select_with_non_null_load(
        df, load_column, [resolve_field(df, event_column)]
    )
    return (
        loads_df.groupBy(
            "load_value",
            *to_aliased_columns(lag=f"datediff(load_value, {event_field.sql})"),
        )
        .count()
        .groupBy("load_value")
        .agg(
            *to_aliased_columns(
                row_count="sum(count)",
                on_time_rows=f"sum(IF(lag BETWEEN 0 AND {on_time_days}, count, 0))",
                late_rows=f"sum(IF(lag > {on_time_days}, count, 0))",
                future_rows="sum(IF(lag < 0, count, 0))",
                undated_rows="sum(IF(lag IS NULL, count, 0))",
                days_touched=f"count_if(lag > {on_time_days})",
                max_lag="max(lag)",
            )
        )
    )


def _materialise_load_counts(
    df: DataFrame, load_column: str, by: Sequence[str]
) -> DataFrame:
    """Checkpoint per-load row counts so that finding the latest load does not rescan the table."""
    return materialise_checkpoint(
        load_counts(df, load_column, by).where("load_value IS NOT NULL")
    )
