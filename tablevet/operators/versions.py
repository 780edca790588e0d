"""Compute cell-level diffs between consecutive full snapshots of a table."""

from collections.abc import Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tablevet.functions.fields import (
    Field,
    any_null,
    get_fields_except,
    field_name_at,
    check_name_collisions,
    resolve_fields,
)
from tablevet.functions.sql import array, to_aliased_columns, over, named_struct
from tablevet.operators.loads import select_with_non_null_load, load_counts
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_parquet

_KEY_COUNTS = {
    "compared_keys": "count_if(NOT ambiguous)",
    "ambiguous_keys": "count_if(ambiguous)",
}
_CELL_COUNTS = {
    "changed_cells": "count_if(old_text IS NOT NULL AND new_text IS NOT NULL)",
    "lost_cells": "count_if(new_text IS NULL)",
    "filled_cells": "count_if(old_text IS NULL)",
}


class VersionDifferences(NamedTuple):
    """Snapshot diff results. Both DataFrames start with ``load_value`` and ``previous_load``.

    Attributes:
        cells: every differing cell, with its key, ``column_name``, ``old_text`` and ``new_text``.
        counts: for each snapshot after the first and each non-key column, ``compared_keys``,
            ``ambiguous_keys``, and how many cells changed value, became null or became non-null.
    """

    cells: DataFrame
    counts: DataFrame


def compare_versions(
    df: DataFrame, keys: Sequence[str], load_column: str
) -> VersionDifferences:
    """Compare rows by key between consecutive snapshots.

    Exact duplicates count once. A key with conflicting rows in either snapshot is ambiguous and
    not compared. Rows with a null key column or load are excluded. NaNs compare equal, as do 0.0
    and -0.0. Partial aggregation reduces each key's rows in a snapshot to their min and max before
    the shuffle, which avoids skew and leaves one row per snapshot in each window partition.
    """
    check_name_collisions(
        keys, ["load_value", "previous_load", "column_name", "old_text", "new_text"]
    )
    key_fields = resolve_fields(df, keys)
    compared_fields = [
        _to_orderable_field(field)
        for field in get_fields_except(df, [*keys, load_column])
    ]
    if not compared_fields:
        raise ValueError("the table has no column to compare besides its key and load")
    loads_df, fields = select_with_non_null_load(
        df, load_column, [*key_fields, *compared_fields]
    )
    key_fields, compared_fields = fields[: len(key_fields)], fields[len(key_fields) :]
    loads_df = loads_df.where(f"NOT {any_null(key_fields)}")

    previous_load_sql = f"lag(load_value) {over([], 'load_value')} AS previous_load"
    snapshots_df = materialise_parquet(
        load_counts(loads_df, "load_value").selectExpr("*", previous_load_sql).dropna()
    )
    pairs_df = materialise_parquet(
        _pairs(
            loads_df, [field.sql for field in key_fields], compared_fields, snapshots_df
        )
    )
    cells_df = pairs_df.selectExpr("*", "inline(differences)")
    column_name = to_aliased_columns(
        column_name=field_name_at(compared_fields, "column_no")
    )

    join_keys = ["load_value", "column_no"]
    counts_df = (
        snapshots_df.join(
            pairs_df.groupBy("load_value").agg(*to_aliased_columns(**_KEY_COUNTS)),
            "load_value",
            "left",
        )
        .selectExpr(
            "*", f"explode(sequence(0, {len(compared_fields) - 1})) AS column_no"
        )
        .join(
            cells_df.groupBy(*join_keys).agg(*to_aliased_columns(**_CELL_COUNTS)),
            join_keys,
            "left",
        )
        .fillna(0, [*_KEY_COUNTS, *_CELL_COUNTS])
    )
    key_columns = to_aliased_columns(**{field.name: field.sql for field in key_fields})
    return VersionDifferences(
        cells_df.select(
            "load_value",
            "previous_load",
            *key_columns,
            *column_name,
            "old_text",
            "new_text",
        ),
        counts_df.select(
            "load_value", "previous_load", *column_name, *_KEY_COUNTS, *_CELL_COUNTS
        ),
    )


def _to_orderable_field(field: Field) -> Field:
    return (
        field
        if field.sortable == field.sql
        else Field(field.name, field.as_text, StringType())
    )


def _pairs(
    df: DataFrame, keys: Sequence[str], fields: Sequence[Field], snapshots_df: DataFrame
) -> DataFrame:
    """Compute ``ambiguous`` and ``differences`` for each key in two consecutive snapshots."""
    row_struct = f"struct({', '.join(field.sql for field in fields)})"
    versions_df = df.groupBy(*keys, "load_value").agg(
        *to_aliased_columns(
            new=f"min({row_struct})", several=f"min({row_struct}) != max({row_struct})"
        )
    )
    previous_version_sql = f"lag(struct(load_value, new AS row, several)) {over(keys, 'load_value')} AS last"
    differences_sql = array(_cell_diff_sql(i, field) for i, field in enumerate(fields))
    return (
        join_lookup(
            versions_df.selectExpr("*", previous_version_sql),
            snapshots_df,
            ["load_value"],
            "row_count",
        )
        .where("last.load_value = previous_load")
        .selectExpr(
            "load_value",
            "previous_load",
            *keys,
            "several OR last.several AS ambiguous",
            f"IF(ambiguous, NULL, array_compact({differences_sql})) AS differences",
        )
    )


def _cell_diff_sql(column_index: int, field: Field) -> str:
    old_field = replace(field, sql=f"last.row.{field.sql}")
    new_field = replace(field, sql=f"new.{field.sql}")
    diff_struct = named_struct(
        column_no=column_index, old_text=old_field.as_text, new_text=new_field.as_text
    )
    return f"IF({old_field.sql} <=> {new_field.sql}, NULL, {diff_struct})"
