"""Publish staged loads only if they pass the key checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablevet.config import CheckSpec
from tablevet.functions import rules
from tablevet.functions.fields import make_unique_column_name
from tablevet.operators.loads import load_counts, get_load_column
from tablevet.operators.lookup import join_lookup, join_null_safe
from tablevet.operators.uniqueness import key_violations
from tablevet.sources.stored import AppendTable, UpsertTable

_LOAD_KEY = ["load_value"]


class PublishGate:
    """Publish each valid load atomically and record the check result for every load."""

    def __init__(self, spark: SparkSession, path: str, spec: CheckSpec) -> None:
        self.spec = spec
        self.published = AppendTable(spark, f"{path}/published")
        self.verdicts = UpsertTable(spark, f"{path}/verdicts", _LOAD_KEY)

    def publish(self, staged_df: DataFrame) -> None:
        """Validate each staged load independently and publish those that pass.

        Already published loads are identified from the published table itself, so a load is never
        published twice, regardless of where a previous run stopped. A failed load is retried when
        it is staged again.
        """
        load_col = make_unique_column_name("_load", staged_df)
        pending_df = staged_df.withColumn(
            load_col, get_load_column(staged_df, self.spec.load_column)
        )
        if self.published.exists():
            # Staged loads are mostly recent, so this bound lets Parquet skip most of the table.
            is_recent = col(load_col).isNull() | (
                col(load_col) >= pending_df.select(F.min(load_col)).scalar()
            )
            published_loads = (
                self._sizes().withColumnRenamed("load_value", load_col).where(is_recent)
            )
            pending_df = join_lookup(
                pending_df, published_loads, [load_col], "published_rows", "left_anti"
            )

        status = rules.status_from_failure("duplicate_groups + key_nulls > 0")
        new_results = key_violations(pending_df, self.spec.keys, [load_col]).selectExpr(
            "*", f"{status} AS status", "current_timestamp() AS checked_at"
        )
        self.verdicts.put(new_results.withColumnRenamed(load_col, "load_value"))
        all_results = self.verdicts.read().withColumnRenamed("load_value", load_col)
        passed_loads = all_results.where(f"status = '{rules.PASSED}'")
        accepted_df = join_lookup(
            pending_df, passed_loads, [load_col], "row_count", "left_semi"
        )
        self.published.append(accepted_df.drop(load_col))

    def decisions(self) -> DataFrame:
        """Return each load's check result with its published row count in ``published_rows``."""
        joined_df = join_null_safe(
            self.verdicts.read(), self._sizes(), _LOAD_KEY, "left"
        )
        return joined_df.fillna({"published_rows": 0})

    def _sizes(self) -> DataFrame:
        counts = load_counts(self.published.read(), self.spec.load_column)
        return counts.withColumnRenamed("row_count", "published_rows")
