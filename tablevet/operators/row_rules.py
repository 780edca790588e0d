"""Declarative row-level validation rules: bounds, allowed values, formats and column comparisons."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tablevet.functions.fields import (
    any_null,
    make_unique_column_name,
    resolve_fields,
    resolve_field,
)
from tablevet.operators.loads import get_load_column


@dataclass(frozen=True)
class RowRule:
    """A validation rule that applies only to rows where all of its columns are non-null.

    Attributes:
        holds: builds the predicate from the columns. A row that the rule applies to violates it
            if the predicate is false or null.
    """

    columns: Sequence[str]
    holds: Callable[..., Column]

    def judges(self, df: DataFrame) -> Column:
        return ~expr(any_null(resolve_fields(df, self.columns)))

    def is_broken(self, df: DataFrame) -> Column:
        values = [expr(resolve_field(df, name).sql) for name in self.columns]
        return self.judges(df) & ~self.holds(*values).eqNullSafe(True)


def between(column: str, low: object, high: object) -> RowRule:
    """Require a value between ``low`` and ``high`` inclusive. NaN is greater than every number."""
    return RowRule([column], lambda value: value.between(low, high))


def one_of(column: str, allowed: Collection[object]) -> RowRule:
    """Require an exact match with one of the ``allowed`` values."""
    return RowRule([column], lambda value: value.isin(list(allowed)))


def matches(column: str, pattern: str) -> RowRule:
    """Require the entire string, including any trailing newline, to match a Java regex."""
    return RowRule([column], lambda value: value.rlike(rf"\A(?:{pattern})\z"))


def not_after(earlier: str, later: str) -> RowRule:
    """Require the ``earlier`` column to be less than or equal to the ``later`` column."""
    return RowRule([earlier, later], lambda first, second: first <= second)


def find_invalid_rows(df: DataFrame, rules: Mapping[str, RowRule]) -> DataFrame:
    """Return the rows that violate any rule, adding all violated rule names as ``broken_rules``."""
    violations_col = make_unique_column_name("broken_rules", df)
    violations = [when(rule.is_broken(df), name) for name, rule in rules.items()]
    invalid_df = df.where(coalesce(*violations, lit(None)).isNotNull())
    return invalid_df.withColumn(
        violations_col, array_compact(array(violations).cast("array<string>"))
    )


def rule_violations(
    df: DataFrame,
    rules: Mapping[str, RowRule],
    load_column: str | Column,
    id_column: str,
) -> DataFrame:
    """Compute ``row_count``, ``judged_rows`` and ``violations`` for each load and rule.

    ``first_id`` is the smallest ID among the violating rows. All rules are evaluated in a single
    scan that reads only the referenced columns.
    """
    if not rules:
        raise ValueError("at least one rule is needed")
    row_id = expr(resolve_field(df, id_column).sql)
    rule_metrics = [
        struct(
            lit(name).alias("rule_name"),
            count("*").alias("row_count"),
            count_if(rule.judges(df)).alias("judged_rows"),
            count_if(rule.is_broken(df)).alias("violations"),
            F.min(when(rule.is_broken(df), row_id)).alias("first_id"),
        )
        for name, rule in rules.items()
    ]
    grouped = df.groupBy(get_load_column(df, load_column).alias("load_value"))
    return grouped.agg(array(rule_metrics).alias("tallies")).select(
        "load_value", inline("tallies")
    )
