"""Apply NumPy and Arrow functions to a DataFrame in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NullType, StructField, StructType

from tablevet.functions.fields import get_fields_except, resolve_field
from tablevet.llm.arrays import lengths_to_offsets, find_runs

# Spark sizes Arrow batches by row count. Intermediate arrays use tens of times as much memory as
# the input text, so batches are further sliced by text length.
SLICE_SIZE = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | list]


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions in later operators."""
    return docs.selectExpr(
        f"bigint({resolve_field(docs, id_column).sql}) AS doc_id",
        f"string({resolve_field(docs, text_column).sql}) AS text",
    )


def map_slices(
    df: DataFrame,
    slice_column: str,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` to slices whose total ``slice_column`` length is at most ``SLICE_SIZE``.

    An oversized value gets its own slice and is never split.
    """
    return stream_slices(df, slice_column, lambda slices: map(func, slices), schema)


def stream_slices(
    df: DataFrame,
    slice_column: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Like ``map_slices``, but ``func`` receives an iterator over all slices in a task."""
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _iter_slices(batch, slice_column)
        ):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def derive_columns(
    df: DataFrame, source_column: str, func: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Replace ``source_column`` with the columns ``func`` derives from it, one row per input row.

    Other columns are passed through unless their name collides with a new column.
    """
    derived_schema = StructType.fromDDL(schema)
    field = resolve_field(df, source_column)
    passthrough = get_fields_except(df, [source_column, *derived_schema.names])
    source_expr = (
        f"string({field.sql})" if isinstance(field.dtype, NullType) else field.sql
    )
    aliased_df = df.selectExpr(
        *[f"{column.sql} AS _{i}" for i, column in enumerate(passthrough)],
        f"{source_expr} AS source",
    )
    passthrough_fields = [
        StructField(f"_{i}", column.dtype) for i, column in enumerate(passthrough)
    ]
    derived_df = map_slices(
        aliased_df,
        "source",
        lambda batch: [*batch.columns[:-1], *func(batch["source"])],
        StructType([*passthrough_fields, *derived_schema]),
    )
    return derived_df.toDF(
        *[column.name for column in passthrough], *derived_schema.names
    )


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Group by the integer column ``key`` and stream each group's rows through ``func``.

    Unlike ``applyInArrow``, small groups share Arrow batches on both input and output.
    """
    arrow_schema = _resolve_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for _, slices in groupby(_split_batches_by_key(batches, key), itemgetter(0)):
            for columns in func(map(itemgetter(1), slices)):
                buffer.append(_to_record_batch(columns, arrow_schema))
                buffered_bytes += 1024 + buffer[-1].nbytes
                if buffered_bytes >= SLICE_SIZE:
                    yield pa.concat_batches(buffer)
                    buffer, buffered_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)

    return (
        df.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )


def decode_strings(strings: pa.Array) -> list[str]:
    """Decode to Python strings. Nulls become empty, and invalid UTF-8 is replaced with U+FFFD."""
    values = (
        strings.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    )
    return [value.decode(errors="replace") for value in values]


def _iter_slices(batch: pa.RecordBatch, slice_column: str) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_list(batch[slice_column].type)
        else pc.binary_length
    )
    offsets = lengths_to_offsets(
        length_func(batch[slice_column]).fill_null(0).to_numpy()
    )
    start = 0
    while start < len(batch):
        end = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + SLICE_SIZE, "right") - 1,
        )
        yield batch.slice(start, end - start)
        start = end


def _split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, length in zip(
            *find_runs(keys[1:] != keys[:-1], len(keys)), strict=True
        ):
            yield keys[start], batch.slice(start, length)


def _resolve_arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        column.cast(dtype) if isinstance(column, pa.Array) else pa.array(column, dtype)
        for column, dtype in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
