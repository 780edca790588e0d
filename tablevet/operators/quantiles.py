"""Exact quantiles of groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame

from tablevet.functions.sql import any_of, to_aliased_columns, over, quote_identifiers
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_checkpoint


def exact_quantiles(
    df: DataFrame, by: Sequence[str], probabilities: Mapping[str, Fraction]
) -> DataFrame:
    """Return the ``value`` at rank ``ceil(p * n)`` for each group and named probability ``p``.

    Distinct values are counted and range-partitioned into slices of roughly equal size,
    regardless of their distribution. Cumulative counts locate the slice that contains each
    target rank, and only that slice is sorted.
    """
    group_cols = quote_identifiers(by)
    slice_keys = [*by, "slice_no"]
    # Checkpoint to fix the partition boundaries, which Spark resamples on every evaluation.
    partitioned_df = materialise_checkpoint(
        df.groupBy(*group_cols, "value")
        .count()
        .repartitionByRange(*group_cols, "value")
        .selectExpr("*", "spark_partition_id() AS slice_no")
    )
    ranks = {name: _quantile_rank_sql(p) for name, p in probabilities.items()}
    target_slices_df = (
        partitioned_df.groupBy(*quote_identifiers(slice_keys))
        .agg(*to_aliased_columns(inside="sum(count)"))
        .selectExpr(
            "*",
            f"sum(inside) {over(by, 'slice_no')} - inside AS before",
            f"sum(inside) {over(by)} AS group_size",
        )
        .where(
            any_of(f"{rank} - before BETWEEN 1 AND inside" for rank in ranks.values())
        )
    )
    quantile_exprs = {
        name: f"min(value) FILTER (WHERE reached >= {rank})"
        for name, rank in ranks.items()
    }
    return (
        join_lookup(partitioned_df, target_slices_df, slice_keys, "inside")
        .selectExpr("*", f"before + sum(count) {over(slice_keys, 'value')} AS reached")
        .groupBy(*group_cols)
        .agg(*to_aliased_columns(**quantile_exprs, value_count="max(group_size)"))
    )


def _quantile_rank_sql(probability: Fraction) -> str:
    ceil_numerator = (
        f"group_size * {probability.numerator} + {probability.denominator - 1}"
    )
    return f"greatest(({ceil_numerator}) div {probability.denominator}, 1)"
