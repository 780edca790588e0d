"""Write a table and reconcile the written data against its source."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.types import DecimalType

from tablevet.errors import AuditError
from tablevet.functions import numbers
from tablevet.functions.fields import Field, get_fields_except
from tablevet.functions.sql import to_aliased_columns
from tablevet.operators.frames import create_small_df
from tablevet.operators.lookup import repartition_with_salt
from tablevet.sources.stored import SnapshotTable

# Means need a tolerance because floating-point sums depend on row order.
_MEAN_TOLERANCE = 1e-9


def audited_write(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the ``SnapshotTable`` at ``path`` with ``df`` if source and output metrics match.

    Source metrics are observed during the write; output metrics come from reading the files back.

    Returns:
        Two rows, with ``side`` set to ``source`` and ``written``. Each has ``row_count``, then
        ``<column>_nulls`` for every column, ``_min``, ``_max`` and ``_avg`` for numeric columns,
        and the exact ``_total`` for decimals.

    Raises:
        AuditError: if the metrics differ. Readers continue to see the previous snapshot.
    """
    metrics = _build_audit_metrics(df)
    observation = Observation()
    metrics_by_side: dict[str, dict] = {}

    def validate_output(output_df: DataFrame) -> None:
        metrics_by_side.update(
            source=observation.get, written=output_df.agg(*metrics).first().asDict()
        )
        if mismatches := _find_metric_mismatches(**metrics_by_side):
            raise AuditError(f"Source and output differ in {mismatches}")

    partitioned_df = repartition_with_salt(df, partition_by) if partition_by else df
    table = SnapshotTable(df.sparkSession, path)
    table.replace(
        partitioned_df.observe(observation, *metrics),
        partition_by,
        audit=validate_output,
    )

    schema = df.agg(*metrics).selectExpr("'' AS side", "*").schema
    rows = [(side, *values.values()) for side, values in metrics_by_side.items()]
    return create_small_df(df.sparkSession, rows, schema)


def _build_audit_metrics(df: DataFrame) -> list[Column]:
    metrics = {"row_count": "count(1)"}
    for field in get_fields_except(df):
        metrics |= {
            f"{field.name}_{statistic}": sql
            for statistic, sql in _build_field_metrics(field).items()
        }
    return to_aliased_columns(**metrics)


def _build_field_metrics(field: Field) -> dict[str, str]:
    metrics = {"nulls": f"count(1) - count({field.sql})"}
    if field.is_number:
        min_expr = f"min({field.sql})"
        max_expr = f"max({field.sql})"
        metrics |= {"min": min_expr, "max": max_expr, "avg": numbers.mean(field.sql)}
    if isinstance(field.dtype, DecimalType):
        metrics["total"] = f"try_sum({field.sql})"
    return metrics


def _find_metric_mismatches(source: dict, written: dict) -> dict[str, tuple]:
    def metric_matches(name: str) -> bool:
        expected, actual = source[name], written[name]
        if expected == actual or expected is None or actual is None:
            return expected == actual
        if not (math.isfinite(expected) and math.isfinite(actual)):
            return math.isnan(expected) and math.isnan(actual)
        column, _, statistic = name.rpartition("_")
        if statistic != "avg":
            return False
        magnitude = max(abs(source[f"{column}_min"]), abs(source[f"{column}_max"]))
        return abs(expected - actual) <= _MEAN_TOLERANCE * float(magnitude)

    return {
        name: (source[name], written[name])
        for name in source
        if not metric_matches(name)
    }
