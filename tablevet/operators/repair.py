"""Null imputation using lookup tables or forward fill.

Rows are identified by a non-null ID that is unique except for exact duplicates. A *fills* table
has one row per ID and imputed column: ``row_id``, ``column_name``, the value as a string in
``new_text``, the ``source_id`` of the source row, the ``row_count`` including duplicates, and the
struct ``new``, which holds the typed value in a field named after the column.
"""

from collections.abc import Collection, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce

from tablevet.functions.fields import (
    Field,
    any_null,
    get_fields_except,
    make_unique_column_name,
    field_name_at,
    resolve_fields,
    resolve_field,
)
from tablevet.functions.sql import (
    any_of,
    array,
    literal,
    to_aliased_columns,
    over,
    quote_identifier,
    named_struct,
)
from tablevet.operators.lookup import join_lookup
from tablevet.sources.workspace import materialise_checkpoint, materialise_parquet


def fills_from_lookup(
    df: DataFrame, id_column: str, column: str, lookup: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Build fills for ``column`` where ``lookup`` has one distinct non-null value for the key."""
    field = resolve_field(df, column)
    id_field = resolve_field(df, id_column)
    join_keys = _alias_by_position("key", resolve_fields(df, on))
    missing_df = materialise_parquet(
        df.where(f"{field.sql} IS NULL AND NOT {any_null(resolve_fields(df, on))}")
        .groupBy(*to_aliased_columns(row_id=id_field.sql, **join_keys))
        .agg(*to_aliased_columns(row_count="count(1)"))
    )
    lookup_value = resolve_field(lookup, column).sql
    unambiguous_df = (
        lookup.groupBy(
            *to_aliased_columns(**_alias_by_position("key", resolve_fields(lookup, on)))
        )
        .agg(
            *to_aliased_columns(
                value=f"min({lookup_value})", other=f"max({lookup_value})"
            )
        )
        .where("value = other")
        .join(missing_df.groupBy(*join_keys).count(), list(join_keys))
    )
    matched_df = join_lookup(missing_df, unambiguous_df, list(join_keys), "count")
    return _build_fills(
        matched_df, {field: "value"}, column_no="0", source_id="IF(false, row_id, NULL)"
    )


def fills_from_earlier_rows(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str],
    on: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Build fills that forward-fill ``columns`` with the last non-null value per ``on`` key.

    Rows are ordered by ``order_by`` and then by ID. Rows with a null in ``on`` are ignored.
    Non-skewed keys are shuffled once. Hot keys are first range-partitioned into slices to spread
    them across tasks. Each slice is filled from its own rows, falling back to earlier slices.
    """
    fields = resolve_fields(df, columns)
    keys = _alias_by_position("key", resolve_fields(df, on))
    sort_cols = _alias_by_position("order", resolve_fields(df, order_by)) | {
        "row_id": resolve_field(df, id_column).sql
    }
    value_cols = _alias_by_position("cell", fields)
    keyed_df = df.where(f"NOT {any_null(resolve_fields(df, on))}").select(
        *to_aliased_columns(**keys, **sort_cols, **value_cols)
    )

    hot_keys_df = _find_hot_keys(keyed_df, keys)
    if hot_keys_df is None:
        candidates_df = materialise_parquet(
            _find_fill_sources(_with_null_slice(keyed_df), keys, sort_cols, value_cols)
        )
    else:
        sliced_df = _slice_hot_keys(keyed_df, hot_keys_df, keys, sort_cols)
        candidates_df = materialise_parquet(
            _find_fill_sources(sliced_df, [*keys, "slice"], sort_cols, value_cols)
        )
        candidates_df = _forward_fill_across_slices(candidates_df, keys, value_cols)

    fillable_flags = array(f"{c} IS NULL AND for_{c} IS NOT NULL" for c in value_cols)
    fillable_df = candidates_df.selectExpr(
        "*", f"posexplode({fillable_flags}) AS (column_no, offered)"
    ).where("offered")
    value_exprs = {
        field: f"for_{c}.value" for field, c in zip(fields, value_cols, strict=True)
    }
    source_id = f"{array(f'for_{c}.row_id' for c in value_cols)}[column_no]"
    return _build_fills(fillable_df, value_exprs, "column_no", source_id)


def union_fills(fills_dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the fills for different columns into one DataFrame."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), fills_dfs)


def apply_fills(df: DataFrame, id_column: str, fills_df: DataFrame) -> DataFrame:
    """Replace nulls in ``df`` with the values in ``fills_df``, keeping all rows and columns."""
    filled_cols = fills_df.schema["new"].dataType.names
    new_col = make_unique_column_name("_new", df)
    count_col = make_unique_column_name("_copies", df)
    values_sql = ", ".join(
        f"first(new.{quote_identifier(name)}, true) AS {quote_identifier(name)}"
        for name in filled_cols
    )
    fills_by_id_df = fills_df.groupBy(*to_aliased_columns(**{id_column: "row_id"})).agg(
        *to_aliased_columns(
            **{new_col: f"struct({values_sql})", count_col: "max(row_count)"}
        )
    )
    select_exprs = {
        f.name: (
            f"coalesce({f.sql}, {new_col}.{f.sql})" if f.name in filled_cols else f.sql
        )
        for f in get_fields_except(df)
    }
    return join_lookup(df, fills_by_id_df, [id_column], count_col, "left").select(
        *to_aliased_columns(**select_exprs)
    )


def _alias_by_position(prefix: str, fields: Sequence[Field]) -> dict[str, str]:
    return {f"{prefix}{i}": field.sql for i, field in enumerate(fields)}


def _find_hot_keys(df: DataFrame, keys: Collection[str]) -> DataFrame | None:
    """Return the keys with more rows than an average shuffle partition, or None if there are none.

    There are always fewer hot keys than shuffle partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts_df = materialise_checkpoint(df.groupBy(*keys).count())
    max_count, threshold = counts_df.selectExpr(
        "max(count)", f"ceil(sum(count) / {num_partitions})"
    ).first()
    return (
        counts_df.where(f"count > {threshold}").drop("count")
        if max_count and max_count > threshold
        else None
    )


def _with_null_slice(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", "1L AS row_count", "int(NULL) AS slice")


def _slice_hot_keys(
    df: DataFrame,
    hot_keys_df: DataFrame,
    keys: Collection[str],
    sort_cols: Collection[str],
) -> DataFrame:
    """Add ``row_count`` and ``slice``, the range partition ID for hot keys and null otherwise.

    Hot-key rows are deduplicated first, since range partitioning cannot split identical rows.
    """
    non_skewed_df = df.join(broadcast(hot_keys_df), list(keys), "left_anti")
    sliced_df = (
        df.join(broadcast(hot_keys_df), list(keys), "left_semi")
        .groupBy(*df.columns)
        .agg(*to_aliased_columns(row_count="count(1)"))
        .repartitionByRange(*keys, *sort_cols)
        .selectExpr("*", "spark_partition_id() AS slice")
    )
    return _with_null_slice(non_skewed_df).unionByName(sliced_df)


def _find_fill_sources(
    df: DataFrame,
    partition_cols: Collection[str],
    sort_cols: Collection[str],
    value_cols: Collection[str],
) -> DataFrame:
    """Return the candidate rows for filling and the last row of each slice, deduplicated.

    The fill source ``for_<column>`` is the latest row in the window partition, up to and including
    the current row, in which that column is not null.
    """
    order_by = ", ".join([*sort_cols, *value_cols])
    sort_fields = {name: name for name in sort_cols}
    running_window = over(partition_cols, order_by, "ROWS UNBOUNDED PRECEDING")
    source_exprs = {
        f"for_{c}": f"max(IF({c} IS NULL, NULL, {named_struct(**sort_fields, value=c)})) {running_window}"
        for c in value_cols
    }
    is_last_in_slice = (
        f"slice IS NOT NULL AND lead(slice) {over(partition_cols, order_by)} IS NULL"
    )
    is_candidate = any_of(
        f"{c} IS NULL AND (for_{c} IS NOT NULL OR slice IS NOT NULL)"
        for c in value_cols
    )
    # Sort before adding the source structs to keep them out of both the shuffle and the sort.
    return (
        df.repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, *sort_cols, *value_cols)
        .select("*", *to_aliased_columns(**source_exprs, ends_slice=is_last_in_slice))
        .where(f"{is_candidate} OR ends_slice")
        .groupBy(*partition_cols, *sort_cols, *value_cols)
        .agg(
            *to_aliased_columns(
                row_count="sum(row_count)", **{c: f"max({c})" for c in source_exprs}
            )
        )
    )


def _forward_fill_across_slices(
    candidates_df: DataFrame, keys: Collection[str], value_cols: Collection[str]
) -> DataFrame:
    slice_keys = [*keys, "slice"]
    source_cols = [f"for_{c}" for c in value_cols]
    preceding_window = over(
        keys, "slice", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    earlier_sources_df = (
        candidates_df.where("slice IS NOT NULL")
        .groupBy(*slice_keys)
        .agg(*to_aliased_columns(**{c: f"max({c})" for c in source_cols}))
        .selectExpr(
            *slice_keys,
            *[f"max({c}) {preceding_window} AS earlier_{c}" for c in source_cols],
        )
    )
    latest_sources = {c: coalesce(c, f"earlier_{c}") for c in source_cols}
    return join_lookup(
        candidates_df, earlier_sources_df, slice_keys, None, "left"
    ).withColumns(latest_sources)


def _build_fills(
    df: DataFrame, value_exprs: dict[Field, str], column_no: str, source_id: str
) -> DataFrame:
    """Convert each row to a fill for the field at index ``column_no`` in ``value_exprs``."""
    typed_fields = [
        Field(field.name, f"CAST({value} AS {field.dtype.simpleString()})", field.dtype)
        for field, value in value_exprs.items()
    ]
    struct_args = ", ".join(
        f"{literal(field.name)}, IF({column_no} = {i}, {field.sql}, NULL)"
        for i, field in enumerate(typed_fields)
    )
    new_text = f"{array(field.as_text for field in typed_fields)}[{column_no}]"
    return df.select(
        "row_id",
        *to_aliased_columns(
            column_name=field_name_at(typed_fields, column_no),
            new_text=new_text,
            source_id=source_id,
        ),
        "row_count",
        *to_aliased_columns(new=f"named_struct({struct_args})"),
    )
