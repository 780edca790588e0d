"""Approximate statistics from mergeable sketches, for tables where exact results are too costly.

Only sketches are shuffled, never rows. They are merged in two stages, first by a salt derived
from the input partition ID, so that no single task has to merge the sketches of every partition.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.functions.fields import Field, any_null, resolve_fields
from tablevet.functions.sql import (
    array,
    double,
    literal,
    to_aliased_columns,
    over,
    quote_identifiers,
    named_struct,
    total,
)
from tablevet.operators.loads import select_with_non_null_load
from tablevet.operators.profile import finite_fields, measure_columns

# HyperLogLog with 2**14 registers has a standard error of 0.8%, so 5% is six standard errors.
PRECISION = 14

_SALT_EXPR = "spark_partition_id() % 256 AS _lane"

# A KLL sketch of this size has a rank error of at most 0.04%, with 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192


def estimate_distinct(
    df: DataFrame, field_sets: Sequence[Sequence[Field]], count_nulls: bool = False
) -> DataFrame:
    """Return a ``distinct_estimate`` for each field set, identified by its index ``set_no``.

    Null counts as a distinct value. ``total_records`` is exact. ``count_nulls`` adds
    ``null_rows``, the exact number of rows with a null in any field of the set.
    """
    fields = list(
        dict.fromkeys(field for field_set in field_sets for field in field_set)
    )
    # Hash each field once with its own seed, so that the hash of a field set is a cheap XOR.
    hashed_df = df.selectExpr(
        "*",
        _SALT_EXPR,
        *[f"{_null_safe_hash(field, i)} AS _hash{i}" for i, field in enumerate(fields)],
    )
    set_hashes = [
        f"{total([f'_hash{fields.index(field)}' for field in field_set], '^')} AS _set{i}"
        for i, field_set in enumerate(field_sets)
    ]
    summaries_sql = array(
        named_struct(
            set_no=i,
            row_count="count(1)",
            null_rows=f"count_if({any_null(field_set)})" if count_nulls else "0",
            sketch=f"hll_sketch_agg(_set{i}, {PRECISION})",
        )
        for i, field_set in enumerate(field_sets)
    )
    estimates_df = (
        hashed_df.selectExpr("*", *set_hashes)
        .groupBy("_lane")
        .agg(*to_aliased_columns(summaries=summaries_sql))
        .selectExpr("inline(summaries)")
        .groupBy("set_no")
        .agg(
            *to_aliased_columns(
                total_records="sum(row_count)",
                null_rows="sum(null_rows)",
                distinct_estimate=f"least({_union_estimate_sql()}, sum(row_count))",
            )
        )
    )
    return estimates_df if count_nulls else estimates_df.drop("null_rows")


def approx_key_density(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate cardinality and mean rows per value for each key column and the full key (``*``)."""
    fields = resolve_fields(df, keys)
    labels_sql = array(
        literal(name) for name in [*(field.name for field in fields), "*"]
    )
    field_sets = [*([field] for field in fields), fields]
    return estimate_distinct(df, field_sets, count_nulls=True).selectExpr(
        f"{labels_sql}[set_no] AS column_name",
        "* EXCEPT (set_no)",
        "total_records / distinct_estimate AS avg_count",
    )


def approx_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find the values in each column that account for more than ``min_share`` of the rows.

    The frequent-items sketch is sized to keep the count error below a fifth of ``min_share``
    of the rows. Every value above that share is therefore reported, and none below half of it.
    """
    max_items_tracked = math.ceil(20 / min_share)
    sketches_df = measure_columns(
        df.selectExpr("*", _SALT_EXPR),
        resolve_fields(df, columns),
        lambda field: {
            "sketch": f"approx_top_k_accumulate({field.as_text}, {max_items_tracked})"
        },
        by=["_lane"],
    )
    return (
        sketches_df.groupBy("column_name")
        .agg(
            *to_aliased_columns(
                total_records="sum(row_count)", sketch="approx_top_k_combine(sketch)"
            )
        )
        .selectExpr(
            "*", f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)}))"
        )
        .where(f"count > total_records * {double(0.75 * min_share)}")
        .selectExpr(
            "column_name",
            "item AS value_text",
            "count AS count_estimate",
            "total_records",
        )
    )


def approx_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
    by: Sequence[str] = (),
) -> DataFrame:
    """Estimate percentiles of each column's finite values. Each ``estimate`` is an input value."""

    def build_agg_exprs(field: Field) -> dict[str, str]:
        return {
            "value_count": f"count({field.sql})",
            "sketch": f"kll_sketch_agg_double({field.sql}, {_QUANTILE_SKETCH_SIZE})",
        }

    fields = finite_fields(resolve_fields(df, columns))
    estimates_sql = array(
        named_struct(
            percentile=p,
            estimate=f"kll_sketch_get_quantile_double(sketch, {double(p / 100)})",
        )
        for p in percentiles
    )
    return (
        measure_columns(
            df.selectExpr("*", _SALT_EXPR), fields, build_agg_exprs, [*by, "_lane"]
        )
        .where("value_count > 0")
        .groupBy(*quote_identifiers(by), "column_name")
        .agg(
            *to_aliased_columns(
                value_count="sum(value_count)",
                sketch=f"kll_merge_agg_double(sketch, {_QUANTILE_SKETCH_SIZE})",
            )
        )
        .selectExpr("*", f"inline({estimates_sql})")
        .select(
            *quote_identifiers(by),
            "column_name",
            "percentile",
            "value_count",
            "estimate",
        )
    )


def key_sketches(df: DataFrame, keys: Sequence[str], load_column: str) -> DataFrame:
    """Return each non-null load's ``row_count`` and a 16 KB ``sketch`` of its null-free keys."""
    loads_df, fields = select_with_non_null_load(
        df, load_column, resolve_fields(df, keys)
    )
    key_hash = f"IF({any_null(fields)}, NULL, xxhash64({', '.join(map(_null_safe_hash, fields))}))"
    return (
        loads_df.selectExpr("load_value", _SALT_EXPR, f"{key_hash} AS key_hash")
        .groupBy("load_value", "_lane")
        .agg(
            *to_aliased_columns(
                row_count="count(1)", sketch=f"hll_sketch_agg(key_hash, {PRECISION})"
            )
        )
        .groupBy("load_value")
        .agg(
            *to_aliased_columns(
                row_count="sum(row_count)", sketch="hll_union_agg(sketch)"
            )
        )
    )


def rolling_distinct_keys(sketches_df: DataFrame, recent_loads: int = 7) -> DataFrame:
    """Estimate per-load, rolling and cumulative distinct keys from ``key_sketches`` output."""
    rolling_window = over(
        [], "load_value", f"ROWS BETWEEN {recent_loads - 1} PRECEDING AND CURRENT ROW"
    )
    return sketches_df.selectExpr(
        "load_value",
        "row_count",
        "hll_sketch_estimate(sketch) AS load_keys",
        f"{_union_estimate_sql(rolling_window)} AS recent_keys",
        f"{_union_estimate_sql(over([], 'load_value'))} AS total_keys",
    )


def _union_estimate_sql(window: str = "") -> str:
    return f"hll_sketch_estimate(hll_union_agg(sketch) {window})"


def _null_safe_hash(field: Field, seed: int = 0) -> str:
    """Build a hash that treats null as a value. Spark's hashes skip nulls, even nested ones."""
    value = field.as_text if field.is_nested else field.sql
    return f"xxhash64({seed}, {field.sql} IS NULL, {value})"
