"""Helpers for creating and combining summary DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablevet.functions.sql import (
    to_aliased_columns,
    quote_identifier,
    quote_identifiers,
)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def merge_summaries(
    left_df: DataFrame, right_df: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Merge two summaries that each hold at most one row per group.

    Unlike a join, this needs no special handling for null grouping keys or an empty ``by``.
    """
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    agg_exprs = {
        name: f"first({quote_identifier(name)}, true)"
        for name in union_df.columns
        if name not in by
    }
    merged_df = union_df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns(**agg_exprs, _parts="count(1)")
    )
    return merged_df.where("_parts > 0").drop("_parts")


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
