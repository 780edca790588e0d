"""Detect duplicate keys and inspect the rows that share them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablevet.functions import rules, text
from tablevet.functions.fields import (
    Field,
    get_fields_except,
    make_unique_column_name,
    concat_names_where,
    count_null_fields,
    check_name_collisions,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import (
    to_aliased_columns,
    quote_identifier,
    quote_identifiers,
)
from tablevet.operators.lookup import join_lookup


def key_violations(
    df: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``row_count``, ``duplicate_groups`` and ``key_nulls`` per group from one shuffle.

    ``duplicate_groups`` counts keys, not rows: three rows with the same key count as 1.
    ``key_nulls`` counts cells: a row with two null key columns counts as 2.
    """
    counts_df, key_fields = _count_combinations(df, resolve_fields(df, keys), by)
    return counts_df.groupBy(*quote_identifiers(by)).agg(
        *to_aliased_columns(
            row_count="coalesce(sum(_rows), 0)",
            duplicate_groups="count_if(_rows > 1)",
            key_nulls=f"coalesce(sum(_rows * {count_null_fields(key_fields)}), 0)",
        )
    )


def uniqueness_check(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row with the duplicate key count and a ``status`` that passes only if it is 0."""
    status = rules.status_from_failure("duplicate_groups > 0")
    return key_violations(df, keys).selectExpr(
        "duplicate_groups", f"{status} AS status"
    )


def duplicate_key_groups(
    df: DataFrame, keys: Sequence[str], count_as: str = "row_count"
) -> DataFrame:
    """Return each duplicate key with its row count."""
    check_name_collisions(keys, [count_as])
    counts_df, key_fields = _count_combinations(df, resolve_fields(df, keys))
    return counts_df.where("_rows > 1").selectExpr(
        *_alias_to_field_names(key_fields), f"_rows AS {quote_identifier(count_as)}"
    )


def with_key_rows(
    df: DataFrame, keys: Sequence[str], how: str = "left", count_as: str = "key_rows"
) -> DataFrame:
    """Add ``key_rows``: the number of rows sharing each row's key, or null if the key is unique."""
    check_name_collisions(df.columns, [count_as])
    return join_lookup(
        df, duplicate_key_groups(df, keys, count_as), keys, count_as, how
    )


def duplicate_rows(
    df: DataFrame, keys: Sequence[str], count_as: str = "key_rows"
) -> DataFrame:
    """Return all rows with a duplicate key, including the first occurrence, with ``key_rows``."""
    return with_key_rows(df, keys, "inner", count_as)


def duplicate_conflicts(
    df: DataFrame, keys: Sequence[str], audit_columns: Sequence[str] = ()
) -> DataFrame:
    """For each duplicate key, count its distinct rows and list the columns in which they differ.

    Differences in ``audit_columns``, such as load timestamps, count as separate versions but not
    as a conflict.
    """
    key_fields = resolve_fields(df, keys)
    duplicates_df = duplicate_rows(df, keys, make_unique_column_name("_key_rows", df))
    versions_df, aliased_fields = _count_combinations(
        duplicates_df, [*key_fields, *get_fields_except(df, keys)]
    )
    aliased_keys = aliased_fields[: len(key_fields)]
    aliased_non_keys = aliased_fields[len(key_fields) :]
    compared_names = {field.name for field in get_fields_except(df, audit_columns)}
    differing_columns = concat_names_where(
        (field, _has_multiple_values(field))
        for field in aliased_non_keys
        if field.name in compared_names
    )
    return (
        versions_df.groupBy(*[field.sql for field in aliased_keys])
        .agg(
            *to_aliased_columns(
                row_count="sum(_rows)",
                version_count="count(1)",
                differing_columns=differing_columns,
            )
        )
        .selectExpr(
            *_alias_to_field_names(aliased_keys),
            "row_count",
            "version_count",
            "differing_columns",
            "differing_columns != '' AS conflicting",
        )
    )


def duplicate_texts(df: DataFrame, text_column: str, id_column: str) -> DataFrame:
    """Return one row per duplicate text, identified by the smallest ID among its rows.

    Full texts are compared by SHA-256 digest and length, so that only a few dozen bytes per row
    are shuffled regardless of text size.
    """
    text_sql = resolve_field(df, text_column).sql
    return (
        df.groupBy(
            *to_aliased_columns(
                digest=f"unhex(sha2({text_sql}, 256))",
                text_length=f"length({text_sql})",
            )
        )
        .agg(
            *to_aliased_columns(
                first_id=f"min({resolve_field(df, id_column).sql})",
                row_count="count(1)",
            )
        )
        .where("row_count > 1")
        .selectExpr("first_id", "row_count", "bigint(text_length) AS text_length")
    )


def spelling_variants(df: DataFrame, column: str) -> DataFrame:
    """Find values with multiple spellings that differ only in ASCII case or surrounding spaces.

    ``usual_spelling`` is the most frequent spelling, with ties broken by the smallest value.
    """
    return (
        df.groupBy(*to_aliased_columns(spelling=resolve_field(df, column).sql))
        .agg(*to_aliased_columns(uses="count(1)"))
        .where("spelling IS NOT NULL")
        .groupBy(*to_aliased_columns(plain_form=text.normalize_text("spelling")))
        .agg(
            *to_aliased_columns(
                spelling_count="count(1)",
                row_count="sum(uses)",
                usual_spelling="min(struct(-uses, spelling)).spelling",
                other_rows="sum(uses) - max(uses)",
            )
        )
        .where("spelling_count > 1")
    )


def _count_combinations(
    df: DataFrame, fields: Sequence[Field], by: Sequence[str] = ()
) -> tuple[DataFrame, list[Field]]:
    """Return a ``_rows`` count per value combination and the fields with collision-free aliases."""
    aliased_fields = [
        Field(field.name, f"_part{i}", field.dtype) for i, field in enumerate(fields)
    ]
    group_exprs = {
        aliased.sql: field.sql
        for aliased, field in zip(aliased_fields, fields, strict=True)
    }
    return (
        df.groupBy(*quote_identifiers(by), *to_aliased_columns(**group_exprs)).agg(
            *to_aliased_columns(_rows="count(1)")
        ),
        aliased_fields,
    )


def _alias_to_field_names(fields: Sequence[Field]) -> list[str]:
    return [f"{field.sql} AS {quote_identifier(field.name)}" for field in fields]


def _has_multiple_values(field: Field) -> str:
    partly_null = f"count({field.sql}) NOT IN (0, count(1))"
    return f"({partly_null} OR min({field.sortable}) != max({field.sortable}))"
