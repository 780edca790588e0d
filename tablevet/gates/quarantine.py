"""Quarantine rows that fail a key check."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablevet.functions.fields import any_null, make_unique_column_name, resolve_fields
from tablevet.functions.sql import quote_identifiers
from tablevet.operators.uniqueness import with_key_rows
from tablevet.sources.stored import SnapshotTable


class KeyQuarantine:
    """Split a table into clean rows and quarantined rows with null or duplicate keys.

    Both are partitions of a single write, so every row is always in exactly one of them.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]) -> None:
        self.keys = keys
        self.rows = SnapshotTable(spark, path)

    def split(self, df: DataFrame) -> None:
        """Overwrite both outputs. All rows that share a duplicate key are quarantined."""
        count_col, outcome_col, partition_col = (
            make_unique_column_name(name, df) for name in ("_rows", "outcome", "side")
        )
        outcome_expr = (
            f"CASE WHEN {any_null(resolve_fields(df, self.keys))} THEN 'null_key'"
            f" WHEN {count_col} > 1 THEN 'duplicate_key' ELSE 'clean' END"
        )
        classified_df = (
            with_key_rows(df, self.keys, count_as=count_col)
            .selectExpr(
                *quote_identifiers(df.columns), f"{outcome_expr} AS {outcome_col}"
            )
            .selectExpr(
                "*",
                f"IF({outcome_col} = 'clean', 'clean', 'quarantine') AS {partition_col}",
            )
        )
        self.rows.replace(classified_df, [partition_col])

    def clean(self) -> DataFrame:
        """Return rows with a unique, non-null key, keeping only the original columns."""
        df = self._on_side("clean")
        return df.drop(df.columns[-1])

    def quarantined(self) -> DataFrame:
        """Return quarantined rows, with ``outcome`` set to ``null_key`` or ``duplicate_key``.

        The column is named ``outcome_`` if the input already has an ``outcome`` column.
        """
        return self._on_side("quarantine")

    def _on_side(self, partition_value: str) -> DataFrame:
        df = self.rows.read()
        partition_col = df.columns[-1]
        return df.where(f"{partition_col} = '{partition_value}'").drop(partition_col)
