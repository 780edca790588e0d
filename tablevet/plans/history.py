"""Check results and metrics persisted across runs, so that each run processes only new data."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablevet.config import DEFAULT_LIMITS, CheckSpec, Limits
from tablevet.functions import numbers
from tablevet.functions.fields import make_unique_column_name, resolve_fields
from tablevet.functions.sql import over
from tablevet.operators.loads import (
    select_with_non_null_load,
    get_load_column,
    select_with_load,
)
from tablevet.operators.profile import column_profile
from tablevet.operators.ranges import evaluate_metrics
from tablevet.operators.scope import apply_scope
from tablevet.operators.sketches import key_sketches, rolling_distinct_keys
from tablevet.plans.checks import CHECK_NAMES, COUNTING_CHECKS
from tablevet.plans.suite import plan_checks, run_checks
from tablevet.sources.stored import UpsertTable
from tablevet.sources.workspace import materialise_checkpoint


class StoredReport:
    """A table's latest report. Rerunning a check replaces only that check's result."""

    def __init__(self, spark: SparkSession, path: str, spec: CheckSpec) -> None:
        self.spec = spec
        self.entries = UpsertTable(spark, path, ["check_name"])

    def run(
        self, df: DataFrame, run_no: int, checks: Sequence[str] = CHECK_NAMES
    ) -> None:
        """Run the named checks on ``df`` and upsert their results with ``run_no``."""
        report = run_checks(df, self.spec, checks)
        self.entries.put(report.withColumn("run_no", lit(run_no)))

    def read(self) -> DataFrame:
        """Return the report, including the ``run_no`` that last wrote each result."""
        return self.entries.read()


class ReportHistory:
    """One report per non-null load, each computed from that load's rows only."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: CheckSpec,
        checks: Sequence[str] = COUNTING_CHECKS,
    ) -> None:
        self.spec = spec
        self.checks = checks
        self.entries = UpsertTable(spark, path, ["load_value", "check_name"])

    def check(self, df: DataFrame) -> None:
        """Check every load in ``df`` in a single query and upsert the results."""
        load_col = make_unique_column_name("_load", df)
        with_load_df = df.withColumn(
            load_col, get_load_column(df, self.spec.load_column)
        ).dropna(subset=load_col)
        spec = replace(self.spec, ignored=[*self.spec.ignored, load_col])
        reports = plan_checks(with_load_df, spec, self.checks, by=[load_col])
        self.entries.put(reports.withColumnRenamed(load_col, "load_value"))

    def backfill(self, df: DataFrame, loads_per_step: int = 100) -> None:
        """Check the loads in ``df`` that have no stored results yet, oldest first.

        Each batch reads only its own loads and commits their results atomically. After an
        interruption, the same call resumes from the first uncommitted batch.
        """
        loads_df = select_with_non_null_load(df, self.spec.load_column)[0].distinct()
        if self.entries.exists():
            loads_df = loads_df.join(self.entries.read(), "load_value", "left_anti")
        pending_df = materialise_checkpoint(loads_df).orderBy("load_value")
        for offset in range(0, pending_df.count(), loads_per_step):
            batch_df = (
                pending_df.offset(offset)
                .limit(loads_per_step)
                .selectExpr("string(load_value)")
            )
            self.check(
                apply_scope(
                    df, {self.spec.load_column: [row[0] for row in batch_df.collect()]}
                )
            )
        if not self.entries.exists():
            # Write an empty history for a table with no loads, to distinguish it from a missing one.
            self.check(df.limit(0))

    def read(self) -> DataFrame:
        """Return results with ``previous_status`` and ``status_since`` (load of the last change)."""
        check_window = over(["check_name"], "load_value")
        changed_at = "IF(status <=> previous_status, NULL, load_value)"
        return (
            self.entries.read()
            .selectExpr("*", f"lag(status) {check_window} AS previous_status")
            .selectExpr("*", f"max({changed_at}) {check_window} AS status_since")
        )


class MetricHistory:
    """Per-load completeness and range metrics that roll up to table-level metrics."""

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str], load_column: str
    ) -> None:
        self.columns = columns
        self.load_column = load_column
        self.metrics = UpsertTable(spark, path, ["load_value", "column_name"])

    def measure(self, df: DataFrame) -> None:
        """Compute and upsert the metrics for each load. ``df`` must contain complete loads."""
        with_load_df, fields = select_with_load(
            df, self.load_column, resolve_fields(df, self.columns)
        )
        self.metrics.put(column_profile(with_load_df, fields, ["load_value"]))

    def as_of_each_load(self, limits: Limits = DEFAULT_LIMITS) -> DataFrame:
        """Return cumulative column metrics as of each load, using only the stored metrics."""
        cumulative_window = over(["column_name"], "load_value NULLS FIRST")
        running_min = f"min(min_value) {cumulative_window}"
        running_max = f"max(max_value) {cumulative_window}"
        running_mean = numbers.weighted_mean(
            "avg_value", "value_count", cumulative_window
        )
        cumulative_df = self.metrics.read().selectExpr(
            "load_value",
            "column_name",
            f"sum(row_count) {cumulative_window} AS row_count",
            f"sum(null_count) {cumulative_window} AS null_count",
            f"{running_min} AS min_value",
            f"{running_max} AS max_value",
            f"{numbers.clamp(running_mean, running_min, running_max)} AS avg_value",
        )
        return evaluate_metrics(cumulative_df, ["load_value"], limits)


class KeySketchHistory:
    """Per-load key sketches for estimating distinct key counts over any range of loads."""

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], load_column: str
    ) -> None:
        self.keys = keys
        self.load_column = load_column
        self.sketches = UpsertTable(spark, path, ["load_value"])

    def measure(self, df: DataFrame) -> None:
        """Compute and upsert the key sketch for each load. ``df`` must contain complete loads."""
        self.sketches.put(key_sketches(df, self.keys, self.load_column))

    def rolling(self, recent_loads: int = 7) -> DataFrame:
        """Return per-load, rolling and cumulative distinct key estimates for each load."""
        return rolling_distinct_keys(self.sketches.read(), recent_loads)
