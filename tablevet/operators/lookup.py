"""Skew-aware joins and repartitioning for large tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)

from tablevet.functions.fields import Field, make_unique_column_name, resolve_fields
from tablevet.functions.sql import quote_identifier, quote_identifiers
from tablevet.sources.workspace import materialise_checkpoint, materialise_parquet

MAX_BROADCAST_BYTES = 32 << 20
ROWS_PER_SALT = 250_000

# A salt bucket is sized for at least 1 / _MOST_LANES of all rows. Fewer than _MOST_LANES keys can
# need a second bucket, so the hot keys, at 16 bytes each, are always small enough to broadcast.
_MOST_LANES = 500_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    weight: str | None,
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
    rows_per_lane: int = ROWS_PER_SALT,
    reused: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per join key, using null-safe equality.

    The lookup is materialised and its size estimated first. A small lookup is broadcast to avoid
    shuffling ``rows``. Otherwise, hot keys are salted to spread them across several tasks.

    Args:
        weight: the lookup column with the approximate row count of each key in ``rows``, or None
            if the key is unique in ``rows`` and needs no salting.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        reused: whether the result is read several times. If so, a shuffle join is materialised
            eagerly as Parquet in the shared workspace.
    """
    lookup = materialise_checkpoint(lookup)
    weights = col(quote_identifier(weight)) if weight else lit(1)
    size_bytes, total_weight = _estimate_size_and_weight(lookup, weights)
    if size_bytes <= max_broadcast_bytes:
        return join_null_safe(rows, broadcast(lookup), on, how)
    if weight is None:
        joined_df = join_null_safe(rows, lookup, on, how)
    else:
        hot_keys_df = _find_hot_keys(
            lookup, on, weights / max(rows_per_lane, total_weight / _MOST_LANES)
        )
        salt_col = make_unique_column_name("_lane", rows, lookup)
        salted_df = _add_salt(rows, on, hot_keys_df, salt_col, _assign_salt)
        salted_lookup_df = _add_salt(lookup, on, hot_keys_df, salt_col, _explode_salts)
        joined_df = join_null_safe(
            salted_df, salted_lookup_df, [*on, salt_col], how
        ).drop(salt_col)
    return materialise_parquet(joined_df) if reused else joined_df


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe equality, keeping ``left``'s columns and ``right``'s non-key columns."""
    keys_by_alias = {
        make_unique_column_name(f"_key{i}", left, right): field
        for i, field in enumerate(resolve_fields(right, on))
    }
    key_names = {field.name for field in keys_by_alias.values()}
    aliased_df = right.selectExpr(
        *[f"{field.sql} AS {alias}" for alias, field in keys_by_alias.items()],
        *quote_identifiers(name for name in right.columns if name not in key_names),
    )
    key_pairs = zip(resolve_fields(left, on), keys_by_alias, strict=True)
    join_condition = " AND ".join(
        f"{field.sql} <=> {alias}" for field, alias in key_pairs
    )
    return left.join(aliased_df, expr(join_condition), how).drop(*keys_by_alias)


def repartition_with_salt(
    df: DataFrame, by: Sequence[str], count_first: bool = True
) -> DataFrame:
    """Repartition so that each value of ``by`` spans as few partitions as its size allows.

    This keeps the file count of a partitioned write low while avoiding skewed tasks.

    Args:
        count_first: whether to scan ``df`` an extra time to find hot keys. Without that scan,
            Spark splits the shuffle partitions that exceed its advisory partition size.
    """
    if not count_first:
        return df.hint("rebalance", *quote_identifiers(by))
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    count_col = make_unique_column_name("_rows", df)
    salt_col = make_unique_column_name("_lane", df)
    counts_df = df.groupBy(*quote_identifiers(by)).agg(count("*").alias(count_col))
    fraction = col(count_col) / counts_df.select(F.sum(count_col)).scalar()
    # Salt buckets of half the average partition size balance out, even if several hash to the
    # same partition. Fewer than 2 * num_partitions keys can need more than one bucket.
    salted_df = _add_salt(
        df,
        by,
        _find_hot_keys(counts_df, by, fraction * num_partitions * 2),
        salt_col,
        _assign_salt,
    )
    return salted_df.hint("rebalance", *quote_identifiers(by), salt_col).drop(salt_col)


def _find_hot_keys(keys_df: DataFrame, on: Sequence[str], lanes: Column) -> DataFrame:
    """Return the hash and salt bucket count of each key that needs more than one bucket."""
    return (
        keys_df.select(
            _hash_fields(resolve_fields(keys_df, on)).alias("key_hash"),
            ceil(lanes).alias("lanes"),
        )
        .where("lanes > 1")
        .groupBy("key_hash")
        .agg(F.max("lanes"))
    )


def _add_salt(
    df: DataFrame,
    on: Sequence[str],
    hot_keys_df: DataFrame,
    salt_col: str,
    salt_fn: Callable[[Column], Column],
) -> DataFrame:
    hash_col = make_unique_column_name("_key_hash", df)
    num_salts_col = make_unique_column_name("_lanes", df)
    is_hot_key = _hash_fields(resolve_fields(df, on)) == col(hash_col)
    joined_df = df.join(
        broadcast(hot_keys_df.toDF(hash_col, num_salts_col)), is_hot_key, "left"
    )
    return joined_df.select(
        *quote_identifiers(df.columns),
        salt_fn(coalesce(num_salts_col, lit(1))).alias(salt_col),
    )


def _assign_salt(lanes: Column) -> Column:
    # Salting by input partition ID spreads even exact duplicates and, unlike a random salt, is
    # deterministic across task retries.
    return spark_partition_id() % lanes


def _explode_salts(lanes: Column) -> Column:
    return explode(sequence(lit(0), lanes - 1))


def _hash_fields(fields: Sequence[Field]) -> Column:
    return xxhash64(*[expr(field.sql) for field in fields])


def _estimate_size_and_weight(df: DataFrame, weights: Column) -> tuple[int, float]:
    """Return the estimated size of ``df`` in bytes and the sum of ``weights``."""
    row_bytes = expr(f"octet_length(string(struct(*))) + {8 * len(df.columns)}")
    size_bytes, total_weight = df.select(F.sum(row_bytes), F.sum(weights)).first()
    return size_bytes or 0, float(total_weight or 0)
