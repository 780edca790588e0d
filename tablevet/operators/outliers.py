"""Numeric ranges that are robust to outliers. Non-finite values are ignored."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc

from tablevet.functions import numbers
from tablevet.functions.fields import field_name_at, resolve_fields
from tablevet.functions.sql import array, double, to_aliased_columns, quote_identifiers
from tablevet.operators.frames import create_small_df
from tablevet.operators.loads import select_with_non_null_load
from tablevet.operators.lookup import join_lookup
from tablevet.operators.profile import finite_values
from tablevet.operators.quantiles import exact_quantiles
from tablevet.sources.workspace import materialise_checkpoint

# Squares are summed around an estimated mean. If the estimate is off by more than this many
# standard deviations, the sum loses too much precision. In that case, or on overflow, it is
# recomputed with a better estimate and scale factor.
_MAX_MEAN_ESTIMATE_ERROR = 100

_CLIPPED_RANGE_SCHEMA = (
    "column_name STRING, clips INT, kept_count BIGINT, dropped_count BIGINT,"
    " min_value DOUBLE, max_value DOUBLE, avg_value DOUBLE"
)


def learned_range_limits(
    df: DataFrame,
    columns: Sequence[str],
    load_column: str,
    by: Sequence[str] = (),
    judged_loads: int = 7,
    tail_fraction: float = 0.05,
) -> DataFrame:
    """Count the values in the latest loads that fall outside the range learned from older loads.

    The limits are the exact quantiles at ``tail_fraction`` and ``1 - tail_fraction``.
    """
    selected_df, fields = select_with_non_null_load(
        df, load_column, resolve_fields(df, columns), by
    )
    loads_df = selected_df.select("load_value").distinct()
    recent_loads_df = materialise_checkpoint(
        loads_df.orderBy(desc("load_value")).limit(judged_loads)
    )
    is_recent = (
        col("load_value") >= recent_loads_df.selectExpr("min(load_value)").scalar()
    )

    group_cols = [*by, "column_no"]
    tail = Fraction(str(tail_fraction))
    training_df = finite_values(selected_df.where(~is_recent), fields, by)
    limits_df = exact_quantiles(
        training_df, group_cols, {"lower_limit": tail, "upper_limit": 1 - tail}
    )
    recent_df = finite_values(selected_df.where(is_recent), fields, [*by, "load_value"])
    count_exprs = {
        "value_count": "count(1)",
        "below_count": "count_if(value < lower_limit)",
        "above_count": "count_if(value > upper_limit)",
    }
    return (
        join_lookup(recent_df, limits_df, group_cols, "value_count")
        .groupBy(
            *quote_identifiers(group_cols), "load_value", "lower_limit", "upper_limit"
        )
        .agg(*to_aliased_columns(**count_exprs))
        .selectExpr(
            *quote_identifiers(by),
            "load_value",
            f"{field_name_at(fields, 'column_no')} AS column_name",
            "lower_limit",
            "upper_limit",
            *count_exprs,
        )
    )


def clipped_range(
    df: DataFrame, columns: Sequence[str], num_stddevs: float = 4, max_clips: int = 10
) -> DataFrame:
    """Compute each column's range after iterative sigma clipping.

    Each iteration drops values more than ``num_stddevs`` population standard deviations from the
    mean of the remaining values. ``clips`` counts the iterations that dropped a value. The table
    is scanned once to count distinct values, and all columns are clipped together on those counts.
    """
    fields = resolve_fields(df, columns)
    counts_df = materialise_checkpoint(
        finite_values(df, fields).groupBy("column_no", "value").count()
    )
    ranges = [_ClippedRange() for _ in fields]
    while True:
        moments = _compute_clipped_moments(counts_df, ranges).collect()
        changed = [
            ranges[row.column_no].clip(row, num_stddevs, max_clips) for row in moments
        ]
        if not any(changed):
            break
    rows = [(fields[i].name, ranges[i].clips, *stats) for i, _, *stats in moments]
    return create_small_df(df.sparkSession, rows, _CLIPPED_RANGE_SCHEMA)


@dataclass
class _ClippedRange:
    """Sigma-clipping state for one column. The retained values always form a single interval."""

    low: float = -math.inf
    high: float = math.inf
    clips: int = 0
    mean_guess: float = 0.0
    # Scale factor, set only while the moments are recomputed for numerical stability.
    unit: float | None = None

    def clip(self, moments: Row, num_stddevs: float, max_clips: int) -> bool:
        """Narrow the interval using its moments. Return True if they must be recomputed."""
        if self.clips == max_clips or moments.min_value == moments.max_value:
            return False
        stddev = self._deviation(moments)
        self.mean_guess = moments.mean
        if stddev is None:
            self.unit = max(abs(moments.min_value), abs(moments.max_value))
            return True
        low = moments.mean - num_stddevs * stddev
        high = moments.mean + num_stddevs * stddev
        if low <= moments.min_value and moments.max_value <= high:
            return False
        self.low, self.high, self.unit = max(self.low, low), min(self.high, high), None
        self.clips += 1
        return True

    def _deviation(self, moments: Row) -> float | None:
        """Return the standard deviation, or None if a first pass lost precision or overflowed."""
        scale = self.unit or 1.0
        mean_error = (moments.mean - self.mean_guess) / scale
        stddev = math.sqrt(max(moments.mean_square - mean_error * mean_error, 0.0))
        is_accurate = abs(mean_error) <= _MAX_MEAN_ESTIMATE_ERROR * stddev < math.inf
        return stddev * scale if is_accurate or self.unit else None


def _compute_clipped_moments(
    counts_df: DataFrame, ranges: Sequence[_ClippedRange]
) -> DataFrame:
    def index_by_column(values: Iterable[float]) -> str:
        return f"{array(map(double, values))}[column_no]"

    low = index_by_column(r.low for r in ranges)
    high = index_by_column(r.high for r in ranges)
    shift = index_by_column(r.mean_guess for r in ranges)
    scale = index_by_column(r.unit or 1 for r in ranges)
    return (
        counts_df.selectExpr(
            "*", f"IF(value BETWEEN {low} AND {high}, value, NULL) AS x"
        )
        .selectExpr(
            "*",
            "IF(x IS NULL, 0, count) AS weight",
            f"(x - {shift}) / {scale} AS offset",
        )
        .groupBy("column_no")
        .agg(
            *to_aliased_columns(
                mean_square=numbers.weighted_mean("offset * offset", "weight"),
                kept_count="sum(weight)",
                dropped_count="sum(count - weight)",
                min_value="min(x)",
                max_value="max(x)",
                mean=numbers.clamp(
                    numbers.weighted_mean("x", "weight"), "min(x)", "max(x)"
                ),
            )
        )
    )
