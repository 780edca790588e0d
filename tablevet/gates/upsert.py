"""Upsert loads into a table with one row per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64

from tablevet.errors import AuditError
from tablevet.functions.fields import (
    any_null,
    make_unique_column_name,
    check_name_collisions,
    resolve_fields,
)
from tablevet.functions.sql import over, quote_identifiers
from tablevet.operators.lookup import repartition_with_salt, join_lookup
from tablevet.operators.uniqueness import key_violations
from tablevet.sources.stored import AppendTable, BucketedTable
from tablevet.sources.workspace import materialise_parquet


class UpsertTable:
    """A table that keeps the latest row per key, regardless of merge order.

    The table is bucketed, and a merge reads and rewrites only the affected buckets. As long as a
    batch's keys are small enough to broadcast, existing rows are shuffled only if they match an
    incoming key.

    Args:
        arrival_order: ordering columns, by precedence. The row with the highest values is kept.
        cluster_by: an expression over the *key* columns that assigns the buckets. Choose one with
            few distinct values per load, such as a date in the key.
        buckets: maximum number of buckets. Like ``cluster_by``, it is fixed for a table's lifetime.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        arrival_order: Sequence[str],
        cluster_by: Column,
        buckets: int = 4096,
    ) -> None:
        self.keys = keys
        self.arrival_order = arrival_order
        self.target = BucketedTable(spark, f"{path}/target")
        self.quarantine = AppendTable(spark, f"{path}/quarantine")
        self._bucket = pmod(xxhash64(cluster_by), lit(buckets)).alias(
            BucketedTable.BUCKET
        )

    def merge(self, batch_df: DataFrame, batch_name: str) -> None:
        """Insert new keys, update existing keys, and quarantine rows with a null key column.

        ``batch_name`` must uniquely identify the batch, which makes the merge idempotent.

        Raises:
            AuditError: if the merged rows fail a key check. The target table is left unchanged.
        """
        check_name_collisions(batch_df.columns, [BucketedTable.BUCKET])
        has_null_key = any_null(resolve_fields(batch_df, self.keys))
        self.quarantine.append(batch_df.where(has_null_key), tag=batch_name)

        incoming_df = batch_df.where(f"NOT {has_null_key}").select("*", self._bucket)
        if not self.target.exists():
            self.target.replace_buckets(
                self._arranged(incoming_df), audit=self._confirm_keys
            )
            return

        incoming_keys = materialise_parquet(
            incoming_df.select(*quote_identifiers(self.keys)).distinct()
        )
        affected_buckets = {
            row[0] for row in incoming_keys.select(self._bucket).distinct().collect()
        }
        existing_df = self.target.read(affected_buckets).select("*", self._bucket)

        def join_incoming_keys(df: DataFrame, how: str) -> DataFrame:
            return join_lookup(df, incoming_keys, self.keys, None, how)

        latest_df = self._arranged(
            incoming_df.unionByName(join_incoming_keys(existing_df, "left_semi"))
        )
        self.target.replace_buckets(
            latest_df.unionByName(join_incoming_keys(existing_df, "left_anti")),
            # Unmatched rows are copied unchanged and were validated when they were merged.
            audit=lambda merged_df: self._confirm_keys(
                join_incoming_keys(merged_df, "left_semi")
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self.target.read()

    def _arranged(self, df: DataFrame) -> DataFrame:
        """Keep the latest row per key and repartition to limit the number of files per bucket."""
        latest_df = materialise_parquet(self._latest(df))
        return repartition_with_salt(
            latest_df, [BucketedTable.BUCKET], count_first=False
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        """Deduplicate to the latest row per key.

        Spark keeps one row per key in each task before the shuffle, which limits hot-key skew.
        """
        newest_first = ", ".join(
            f"{column} DESC" for column in quote_identifiers(self.arrival_order)
        )
        row_number_col = make_unique_column_name("_place", df)
        ranked_df = df.selectExpr(
            "*", f"row_number() {over(self.keys, newest_first)} AS {row_number_col}"
        )
        return ranked_df.where(f"{row_number_col} = 1").drop(row_number_col)

    def _confirm_keys(self, merged_df: DataFrame) -> None:
        violations = key_violations(merged_df, self.keys).first()
        if violations.duplicate_groups or violations.key_nulls:
            raise AuditError(
                f"The merged rows fail the key checks: {violations.asDict()}"
            )
