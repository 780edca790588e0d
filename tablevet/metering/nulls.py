"""Jobs for null checks and completeness profiling."""

from pyspark.sql import DataFrame, SparkSession

from tablevet.metering.warehouse import (
    INVOICES_SPEC,
    READINGS_SPEC,
    run_check_on_tables,
    load_readings,
    table,
)
from tablevet.operators import completeness, drilldown


def key_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each key column of the readings."""
    return completeness.key_null_counts(
        load_readings(spark, data_dir), READINGS_SPEC.keys
    )


def key_null_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the key columns of three tables, failing a table if any key value is null."""
    table_names = ["meter_readings", "invoice_feed", "supply_accounts"]
    return run_check_on_tables(
        spark,
        data_dir,
        table_names,
        lambda df, spec: completeness.key_null_check(df, spec.keys),
    )


def completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the null percentage of each non-key column in the staged invoices."""
    return completeness.completeness_profile(
        table(spark, data_dir, "invoice_feed"), INVOICES_SPEC.keys
    )


def completeness_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check completeness of three tables, failing a table if a non-key column is over 5% null."""
    table_names = ["meter_readings", "meter_snapshots", "supply_accounts"]
    return run_check_on_tables(
        spark,
        data_dir,
        table_names,
        lambda df, spec: completeness.completeness_check(df, spec.keys),
    )


def sampled_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate null percentages from a 10% random sample of the readings."""
    return completeness.sampled_completeness(
        load_readings(spark, data_dir), READINGS_SPEC.keys, 0.1, seed=1
    )


def null_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns in the readings that are null together, suggesting a common cause."""
    return completeness.null_patterns(
        load_readings(spark, data_dir), READINGS_SPEC.keys, "load_date"
    )


def blank_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile blanks and placeholders in the staged invoices, which null counts miss."""
    return completeness.blank_value_profile(table(spark, data_dir, "invoice_feed"))


def null_cause_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the segment of readings where ``signal_pct`` is most often null."""
    dimensions = ["channel", "district", "firmware", "read_type", "tariff"]
    return drilldown.null_cause_drilldown(
        load_readings(spark, data_dir), "signal_pct", dimensions
    )
