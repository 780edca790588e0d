"""Per-group aggregates for tables with heavily skewed keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

# A hot group holds more than 1 / _MAX_GROUP_PARTS of all rows. This bounds the number of hot
# groups, so their aggregates can always be broadcast.
_MAX_GROUP_PARTS = 200_000
_SMALL_GROUP_SIZE = 128


def with_group_aggregates(
    rows: DataFrame, row_count: int, key: str, salt_column: str, **totals: Column
) -> DataFrame:
    """Add group aggregates to every row, like a window partitioned by ``key``.

    Hot groups use partial aggregation and a broadcast join, so their rows are never shuffled to a
    single task. ``rows`` is scanned twice and should be read directly from storage.

    Args:
        row_count: the number of rows, or an upper bound.
        key: a fixed-width, non-null grouping column.
        salt_column: a column that distinguishes rows within a group, used to salt hot keys.
        totals: fixed-width aggregate expressions, keyed by output column name.
    """
    hot_groups = (
        rows.groupBy(key)
        .agg(
            count("*").alias("_size"),
            struct(*[agg_expr.alias(name) for name, agg_expr in totals.items()]).alias(
                "_hot"
            ),
        )
        .where(col("_size") > max(row_count // _MAX_GROUP_PARTS, _SMALL_GROUP_SIZE))
    )
    is_hot = col("_hot").isNotNull()
    joined_df = rows.join(broadcast(hot_groups), key, "left")
    salted_df = joined_df.withColumn("_salt", when(is_hot, col(salt_column)))
    window = Window.partitionBy(key, "_salt")
    return salted_df.select(
        *rows.columns,
        *[
            when(is_hot, col("_hot")[name]).otherwise(agg_expr.over(window)).alias(name)
            for name, agg_expr in totals.items()
        ],
    )


def hash_uniform(seed: int, *columns: Column | str) -> Column:
    """Hash the seed and columns to a deterministic pseudorandom number in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(1 << 53)
