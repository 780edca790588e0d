"""Partition and row filters that define the scope of the checks."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.types import DateType, FractionalType, TimestampNTZType, TimestampType

from tablevet.errors import EmptyScopeError, reading
from tablevet.functions.fields import Field, make_unique_column_name, resolve_field
from tablevet.functions.sql import quote_identifiers
from tablevet.operators.lookup import MAX_BROADCAST_BYTES, join_lookup
from tablevet.sources.workspace import materialise_checkpoint

# A string must fully match its type's pattern, because Spark's cast is lenient: it would parse
# '2025-03' as 1 March, and '2025-03-05 to 2025-03-09' as 5 March.
_DATE_PATTERN = r"[+-]?\d{4,7}-\d\d?-\d\d?"
_TIME_PATTERN = r"[ T]\d\d?:\d\d(:\d\d(\.\d{1,6}0*)?)?"
_PATTERNS_BY_TYPE = {
    DateType: _DATE_PATTERN,
    TimestampNTZType: f"{_DATE_PATTERN}({_TIME_PATTERN})?",
    TimestampType: rf"{_DATE_PATTERN}({_TIME_PATTERN}( ?[A-Za-z+-]\S*)?)?",
    FractionalType: r"[+-]?((\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|(?i:inf|infinity|nan))",
}


@dataclass(frozen=True)
class PerKey:
    """A filter condition on ``keys`` only, evaluated once per distinct key instead of per row.

    Use it for a subquery on another table. Spark's own join would send all rows of a hot key to
    one task if that table is large, and would be recomputed for every scan the checks make. Here
    the matching keys are broadcast if they fit. Otherwise hot keys are salted, the join runs
    once, and the checks read the materialised result from the shared workspace.
    """

    keys: Sequence[str]
    condition: str | Column
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES

    def filter(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key satisfies the condition."""
        count_col = make_unique_column_name("_rows", df)
        counts_df = df.groupBy(*quote_identifiers(self.keys)).agg(
            count("*").alias(count_col)
        )
        # Checkpoint to prevent predicate pushdown below the aggregation.
        matching_keys_df = materialise_checkpoint(counts_df).where(self.condition)
        return join_lookup(
            df,
            matching_keys_df,
            self.keys,
            count_col,
            "left_semi",
            self.max_broadcast_bytes,
            reused=True,
        )


Partition = Mapping[str, object]
Condition = str | Column | PerKey
Where = Condition | Sequence[Condition] | None


def apply_scope(
    df: DataFrame, partition: Partition | None = None, where: Where = None
) -> DataFrame:
    """Return the rows in the given partitions that satisfy every condition in ``where``.

    ``partition`` maps each column to a value or a list of values, any of which may match. It is
    applied as a plain filter, so Spark can prune partitions and row groups. Conditions can be any
    predicate that Spark accepts, including subqueries on other tables.
    """
    conditions = [where] if isinstance(where, Condition) else where or []
    with reading("apply the scope"):
        scoped_df = df.where(in_partition(df, partition)) if partition else df
        for condition in conditions:
            scoped_df = (
                condition.filter(scoped_df)
                if isinstance(condition, PerKey)
                else scoped_df.where(condition)
            )
        return scoped_df


def in_partition(df: DataFrame, partition: Partition | None) -> Column:
    """Build a predicate requiring every column in ``partition`` to match one of its listed values.

    Values are treated as literals, never as SQL. Strings are cast to the column's type. A string
    that cannot be cast matches no rows, and neither does ``None`` or an empty list.
    """
    conditions = []
    for name, requested in (partition or {}).items():
        field = resolve_field(df, name)
        values = requested if isinstance(requested, list | tuple | set) else [requested]
        conditions.append(
            expr(field.sql).isin([_to_typed_literal(field, value) for value in values])
        )
    return reduce(and_, conditions, lit(True))


def split_newest_load(df: DataFrame, load_column: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with an earlier or null load, and rows in the latest load.

    The latest load is resolved once, eagerly. Both DataFrames then filter on a literal, so they
    allow partition pruning and keep the same split value if a newer load arrives.
    """
    with reading("find the newest load"):
        field = resolve_field(df, load_column)
        latest_text = df.selectExpr(f"string(max({field.sql}))").first()[0]
    load = expr(field.sql)
    latest_load = lit(latest_text).cast(field.dtype)
    return df.where(load.isNull() | (load != latest_load)), df.where(
        load == latest_load
    )


def require_rows(df: DataFrame) -> int:
    """Return the row count, raising an error if ``df`` is empty or cannot be read."""
    with reading("read the table"):
        row_count = df.count()
    if row_count == 0:
        raise EmptyScopeError
    return row_count


def _to_typed_literal(field: Field, value: object) -> Column:
    literal = lit(
        None
        if isinstance(value, str) and not _matches_type_format(field, value)
        else value
    )
    return (
        literal.try_cast(field.dtype)
        if isinstance(value, str) or field.is_text
        else literal
    )


def _matches_type_format(field: Field, text: str) -> bool:
    for data_type, pattern in _PATTERNS_BY_TYPE.items():
        if isinstance(field.dtype, data_type):
            return bool(re.fullmatch(pattern, text.strip(), re.ASCII))
    # Strings cannot be cast to a struct, array or map, and Spark rejects even a try_cast.
    return not field.is_nested
