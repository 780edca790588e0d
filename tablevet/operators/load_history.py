"""Volume checks for historical loads against rolling, accepted-load and forecast baselines.

The table is first aggregated to one row per partition and load, so with a daily or hourly load
column the windows here hold a few thousand rows regardless of table size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import datediff

from tablevet.config import DEFAULT_LIMITS, Limits
from tablevet.functions import rules
from tablevet.functions.sql import (
    double,
    to_aliased_columns,
    over,
    quote_identifiers,
    named_struct,
)
from tablevet.operators.loads import load_counts
from tablevet.sources.workspace import materialise_checkpoint


def aggregate_over_prior_loads(agg_expr: str, by: Sequence[str], limits: Limits) -> str:
    """Build SQL that aggregates over the previous ``lookback`` loads, or is null if there are fewer.

    The expression expects a table with one row per group and ``load_value``.
    """
    frame = f"ROWS BETWEEN {limits.lookback} PRECEDING AND 1 PRECEDING"
    window = over(by, "load_value NULLS FIRST", frame)
    return f"IF(count(1) {window} = {limits.lookback}, {agg_expr} {window}, NULL)"


def load_volume_history(
    df: DataFrame,
    load_column: str,
    by: Sequence[str] = (),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check each load's volume against a rolling baseline of prior loads, including failed ones."""
    prior_rows_expr = aggregate_over_prior_loads("sum(row_count)", by, limits)
    return (
        load_counts(df, load_column, by)
        .selectExpr("*", f"{prior_rows_expr} AS earlier_rows")
        .select(
            "*",
            *to_aliased_columns(
                **rules.volume_check_exprs(limits, "row_count", "earlier_rows")
            ),
        )
        .drop("earlier_rows")
    )


def clean_baseline_history(
    df: DataFrame,
    load_column: str,
    by: Sequence[str] = (),
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check each non-null load's volume against the most recent *accepted* loads.

    This stops a sustained drop in volume from lowering its own baseline and eventually passing. The
    first ``lookback`` loads are accepted unchecked. Each result depends on the earlier ones, so
    this uses a fold over each partition's loads rather than a window.
    """
    ratio_expr = rules.volume_ratio(limits, "load.row_count", "baseline_rows")
    return (
        load_counts(df, load_column, by)
        .where("load_value IS NOT NULL")
        .groupBy(*quote_identifiers(by))
        .agg(
            *to_aliased_columns(
                load="sort_array(collect_list(struct(load_value, row_count)))"
            )
        )
        .selectExpr(
            "*", f"{_accepted_totals_sql('load.row_count', limits)} AS baseline_rows"
        )
        .selectExpr(*quote_identifiers(by), "inline(arrays_zip(load, baseline_rows))")
        .selectExpr(
            *quote_identifiers(by),
            "load.*",
            f"baseline_rows / {limits.lookback} AS baseline_avg",
            f"{ratio_expr} AS ratio",
            f"coalesce({ratio_expr} >= {double(limits.min_ratio)}, true) AS accepted",
        )
    )


def load_volume_forecast(
    df: DataFrame,
    load_column: str,
    by: Sequence[str],
    evaluation_days: int = 14,
    limits: Limits = DEFAULT_LIMITS,
) -> DataFrame:
    """Check the loads in the last ``evaluation_days`` against a forecast trained on older loads.

    Each partition gets a least-squares fit with one intercept per weekday and a shared trend. The
    fit has a closed form: the trend is the regression slope after subtracting each weekday's
    means. Partitions with fewer than two training loads on any weekday are excluded.
    """
    counts_df = materialise_checkpoint(
        load_counts(df, load_column, by).where("load_value IS NOT NULL")
    )
    latest_load = counts_df.selectExpr("max(load_value)").scalar()
    partition_window = over(by)
    weekday_window = over([*by, "weekday"])
    forecast_expr = "greatest(mean_rows + slope * (day - mean_day), 1D)"
    return (
        counts_df.repartition(*quote_identifiers(by))
        .withColumn("day", datediff("load_value", latest_load))
        .selectExpr(
            "*",
            "weekday(load_value) AS weekday",
            f"day <= -{evaluation_days} AS trains",
        )
        .selectExpr(
            "*",
            f"count_if(trains) {weekday_window} AS weekday_loads",
            f"avg(IF(trains, day, NULL)) {weekday_window} AS mean_day",
            f"avg(IF(trains, row_count, NULL)) {weekday_window} AS mean_rows",
        )
        .selectExpr(
            "*",
            f"regr_slope(IF(trains, row_count - mean_rows, NULL), day - mean_day) {partition_window}"
            " AS slope",
            f"size(collect_set(IF(weekday_loads >= 2, weekday, NULL)) {partition_window}) AS weekdays",
        )
        .where("NOT trains AND weekdays = 7")
        .selectExpr(
            *quote_identifiers(by),
            "load_value",
            "row_count",
            f"{forecast_expr} AS expected_count",
        )
        .selectExpr("*", "row_count / expected_count AS ratio")
        .selectExpr(
            "*",
            f"{rules.status_from_failure(f'ratio < {double(limits.min_ratio)}')} AS status",
        )
    )


def _accepted_totals_sql(sizes_expr: str, limits: Limits) -> str:
    """Build SQL mapping each load size in an array to the sum of the prior ``lookback`` accepted sizes."""
    empty_array = "CAST(array() AS ARRAY<BIGINT>)"
    accepted_sum = "aggregate(past.accepted, 0L, (so_far, one) -> so_far + one)"
    baseline = f"IF(size(past.accepted) = {limits.lookback}, {accepted_sum}, NULL)"
    is_low_volume = f"{rules.volume_ratio(limits, 'load_size', baseline)} < {double(limits.min_ratio)}"
    next_accepted = (
        f"slice(array_prepend(past.accepted, load_size), 1, {limits.lookback})"
    )
    next_state = named_struct(
        accepted=f"IF({is_low_volume}, past.accepted, {next_accepted})",
        totals=f"array_append(past.totals, {baseline})",
    )
    initial_state = named_struct(accepted=empty_array, totals=empty_array)
    return f"aggregate({sizes_expr}, {initial_state}, (past, load_size) -> {next_state}, past -> past.totals)"
